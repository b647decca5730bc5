"""Test queries on small synthetic inputs against results hand-computed from each query's intended behaviour."""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest

from gapscout.catalog import FEATURE_NAMES
from gapscout.queries import features, modelling, planning, quality, radio
from gapscout.sources.schemas import TABLE_SCHEMAS
from tests.helpers import (
    assert_same_rows,
    cell_id,
    append_source_file,
    make_grid_cell,
    collect_records,
)

DAY = date(2025, 3, 10)
WEEK_AGO = date(2025, 3, 3)
REBUILT = date(2025, 2, 24)
YEAR_AGO = date(2024, 3, 4)
DEGREES_PER_KM = 180 / math.pi / 6371.0088
# Cells along the equator: A and B are adjacent in one block, C is adjacent to B in the next block, and D is isolated.
A, B, C, D = map(cell_id, (0, 1, 343, 344))
GRID = [
    make_grid_cell(cell_no, 0.0, km * DEGREES_PER_KM) | {"area_km2": 0.5}
    for cell_no, km in ((0, 0), (1, 1), (343, 2), (344, 20))
]
NORTH_MARKET = {"market_id": "north", "density_tier": "urban"}


def midnight(day, **offset):
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(**offset)


EARLY_TIMESTAMP = midnight(date(2025, 1, 1))


def coordinates_at_km(km):
    return {"latitude": 0.0, "longitude": km * DEGREES_PER_KM}


def make_sector(sector_id, km, status="active", **overrides):
    return {
        "tower_id": sector_id[0],
        "sector_id": sector_id,
        **coordinates_at_km(km),
        "status": status,
        "ingested_at": EARLY_TIMESTAMP,
        **overrides,
    }


def make_subscriber(subscriber_id, km, **overrides):
    return {
        "subscriber_id": subscriber_id,
        **coordinates_at_km(km),
        "updated_at": EARLY_TIMESTAMP,
        "ingested_at": EARLY_TIMESTAMP,
        **overrides,
    }


def make_geo_points(*point_specs):
    rows = [
        {
            "layer": layer,
            **coordinates_at_km(km),
            "ingested_at": EARLY_TIMESTAMP,
            **dict(*overrides),
        }
        for layer, km, *overrides in point_specs
    ]
    return [{"geo_id": geo_id, **row} for geo_id, row in enumerate(rows)]


def drive_test(km, day, gap_found):
    return "drive_test", km, {"observed_date": day, "gap_found": gap_found}


def sample(cell=A, **overrides):
    return {
        "sector_id": "S",
        "h3_index": cell,
        "event_time": EARLY_TIMESTAMP,
        "ingested_at": EARLY_TIMESTAMP,
        **overrides,
    }


def stored(cell, day=DAY, hour=0, **overrides):
    return {
        "h3_index": cell,
        "feature_date": day,
        "market_id": "north",
        "created_at": midnight(day, hours=hour),
    } | overrides


def make_predictions(cell, *scores, day=WEEK_AGO, market_id="north"):
    base_row = {
        "h3_index": cell,
        "market_id": market_id,
        "scenario_date": day,
        "scored_at": midnight(day),
    }
    return [
        {
            **base_row,
            "intervention_type": intervention_type,
            "capex_usd": 1000.0 * intervention_type,
            "predicted_gap_score": score,
        }
        for intervention_type, score in enumerate(scores)
    ]


def make_single_leaf_model(model_name, leaf_value):
    return {
        "model_name": model_name,
        "tree_no": 0,
        "nodes": [{"leaf_value": leaf_value, "cover": 1.0}],
    }


# ROI is 1.2 for A's macro tower, 1.8 for A's small cell and 2.4 for B's macro tower; no intervention improves C.
PRICED_SCENARIO_TABLES = {
    "scenario_predictions": [
        *make_predictions(A, 0.2, 0.3, 0.5),
        *make_predictions(B, 0.4, 0.6, 0.1),
        *make_predictions(C, 0.9, market_id="other"),
    ],
    "feature_snapshots": [
        stored(
            cell,
            WEEK_AGO,
            revenue_per_km2=1000.0,
            pop_density_per_km2=pop_density,
            churn_rate=churn_rate,
        )
        | {"coverage_gap_label": label}
        for cell, pop_density, churn_rate, label in (
            (A, 300.0, 0.1, 1),
            (B, 100.0, 0.3, 0),
            (C, 0.0, None, 1),
        )
    ],
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query on the given tables; the grid and markets have defaults, and all others are empty."""

    def run_query(query, **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for table in TABLE_SCHEMAS:
            append_source_file(
                data_dir,
                table,
                {"grid_cells": GRID, "markets": [NORTH_MARKET], **tables}.get(
                    table, ()
                ),
            )
        return collect_records(query(spark, str(data_dir)))

    return run_query


def assert_report_rows(actual, columns, *expected):
    column_names = columns.split()
    projected_rows = [{name: row[name] for name in column_names} for row in actual]
    assert_same_rows(
        projected_rows, [dict(zip(column_names, row, strict=True)) for row in expected]
    )


def test_market_grid(run):
    bbox = {
        "min_lat": -0.45 / 111.195,
        "max_lat": 0.45 / 111.195,
        "min_lon": 0.0,
        "max_lon": 1 / 111.195,
    }
    actual = run(
        features.market_grid,
        markets=[
            NORTH_MARKET | bbox,
            {"market_id": "wide", "density_tier": "rural", **bbox},
        ],
    )
    expected = [
        ("north", 0, 0, 8),
        ("north", 0, 1, 8),
        ("north", 1, 0, 8),
        ("wide", 0, 0, 7),
    ]
    assert_report_rows(actual, "market_id grid_row grid_col h3_resolution", *expected)


def test_sites_within_radius_counts_towers_with_an_active_sector(run):
    inventory = [
        make_sector("T1", 4.5),
        make_sector("T2", 4.6),
        make_sector("U1", 0, "planned"),
        make_sector("V1", 6.5),
    ]
    actual = run(
        features.sites_within_radius,
        network_inventory=inventory,
        geo_layers=make_geo_points(("competitor", -3.5)) * 2,
    )
    expected = [
        (A, 1.0, 1.0, True),
        (B, 1.0, 1.0, True),
        (C, 2.0, 0.0, False),
        (D, 0.0, 0.0, True),
    ]
    assert_report_rows(
        actual,
        "h3_index tower_density_5km competitor_density_5km has_coverage_hole",
        *expected
    )


def test_area_densities(run):
    layers = make_geo_points(
        ("population", 0.4, {"residents": 30.0}),
        ("population", 0),
        ("building", 0.6),
        ("building", 9),
    )
    subscribers = [
        make_subscriber(1, 0),
        make_subscriber(2, 0, churned=True),
        make_subscriber(1, 1, updated_at=midnight(REBUILT)),
    ]
    actual = run(
        features.area_densities, geo_layers=layers, subscriber_records=subscribers
    )
    expected = [
        (A, 60.0, 2.0, 0.0),
        (B, 0.0, 0.0, 2.0),
        (C, 0.0, 0.0, 0.0),
        (D, 0.0, 0.0, 0.0),
    ]
    assert_report_rows(
        actual,
        "h3_index pop_density_per_km2 subscriber_density_per_km2 building_density_per_km2",
        *expected
    )


def test_business_features(run):
    subscribers = [
        make_subscriber(1, 0, monthly_revenue_usd=130.0, nps=9, complaints=1),
        make_subscriber(2, 0, monthly_revenue_usd=-10.0, nps=6),
        make_subscriber(3, 0, monthly_revenue_usd=500.0, nps=7, churned=True),
        make_subscriber(4, 0, nps=11),
    ]
    columns = "revenue_per_km2 churn_rate complaint_rate_per_1k nps_promoter_pct nps_detractor_pct arpu_tier"
    assert_report_rows(
        run(features.business_features, subscriber_records=subscribers),
        columns,
        (240.0, 0.25, 250.0, 1 / 3, 1 / 3, 3),
    )


def test_terrain_features(run):
    measurements = [
        {"elevation_m": -4.0, "slope_deg": 1.0},
        {"elevation_m": 10.0, "slope_deg": 2.0},
        None,
    ]
    actual = run(
        features.terrain_features,
        geo_layers=make_geo_points(
            *[("terrain", 0, {"terrain": terrain}) for terrain in measurements]
        ),
    )
    assert_report_rows(
        actual,
        "terrain_points terrain_elevation_m terrain_slope_deg urban_clutter_index",
        (3, 3.0, 1.5, None),
    )


def test_label_lookahead_covers_day_0_through_day_180(run):
    drive_tests = [
        (0, -1, True),
        (0, 0, False),
        (0, 181, True),
        (1, 180, True),
        (1, 5, False),
        (2, 5, None),
    ]
    layers = make_geo_points(
        *[
            drive_test(km, REBUILT + timedelta(days), gap_found)
            for km, days, gap_found in drive_tests
        ]
    )
    expected = [(A, 1, 0, 0, REBUILT), (B, 2, 1, 1, REBUILT + timedelta(5))]
    actual = run(features.lookahead_labels, geo_layers=layers)
    assert_report_rows(
        actual, "h3_index tests gap_tests coverage_gap_label first_observed", *expected
    )


def test_features_ignore_data_on_or_after_the_feature_date(run):
    def make_source_tables(timestamp, km, rsrp):
        return {
            "network_inventory": [make_sector("T1", km, ingested_at=timestamp)],
            "subscriber_records": [
                make_subscriber(1, km, updated_at=timestamp, monthly_revenue_usd=40.0)
            ],
            "rf_samples": [sample(event_time=timestamp, rsrp_dbm=rsrp)],
        }

    past_tables = make_source_tables(midnight(REBUILT, microseconds=-1), 0.25, -90.0)
    future_tables = make_source_tables(midnight(REBUILT), 2, -130.0)
    snapshot = run(features.feature_snapshot_job, **past_tables)
    combined_tables = {
        name: past_tables[name] + future_tables[name] for name in future_tables
    }
    assert_same_rows(run(features.feature_snapshot_job, **combined_tables), snapshot)
    cell_a_rows = [row for row in snapshot if row["h3_index"] == A]
    assert_report_rows(
        cell_a_rows,
        "dist_nearest_tower_km rsrp_median_dbm revenue_per_km2 arpu_tier",
        (0.25, -90.0, 80.0, 2),
    )


def test_simulation_features(run):
    population_points = make_geo_points(
        *[
            ("population", km, {"residents": residents})
            for km, residents in ((0.1, 5.0), (1.2, 20.0), (1.5, 70.0))
        ]
    )
    actual = run(
        features.simulation_features,
        network_inventory=[make_sector("T1", 3), make_sector("T2", 3)],
        geo_layers=population_points,
    )

    def interference_rise_db(new_site_km, active_site_km):
        return 10 * math.log10(1 + (new_site_km / active_site_km) ** -3.52 / 2)

    radius_km = 10 ** (7 / 35.2)
    cell_a_delta_db = (interference_rise_db(0.1, 3) + interference_rise_db(1, 2)) / 2
    selected_rows = [row for row in actual if row["h3_index"] in (A, D)]
    columns = "h3_index sim_coverage_radius_km sim_pop_reach sim_interference_delta"
    assert_report_rows(
        selected_rows,
        columns,
        (A, radius_km, 25.0, cell_a_delta_db),
        (D, radius_km, 0.0, None),
    )


def test_feature_matrix_preserves_null_positions(run):
    row = stored(
        A, dist_nearest_tower_km=2.5, sim_pop_reach=7.0, has_coverage_hole=True
    )
    (actual,) = run(features.feature_matrix, feature_snapshots=[row])
    assert actual["features"] == [
        None if row.get(name) is None else float(row[name]) for name in FEATURE_NAMES
    ]
    assert (actual["bool_features"], actual["synthetic_features"]) == (
        [None, 1.0],
        [None, 7.0, None],
    )


def test_reconcile_counts_allows_two_percent(run):
    payload = json.dumps({"sector_id": "S", "h3_index": A}).encode()
    timestamps = {"publish_time": EARLY_TIMESTAMP, "arrived_at": EARLY_TIMESTAMP}
    messages = [
        {
            "message_id": message_id,
            **timestamps,
            "payload": payload if message_id else b"{",
        }
        for message_id in range(50)
    ]
    subscribers = [
        make_subscriber(subscriber_id, 0 if subscriber_id else 9)
        for subscriber_id in range(49)
    ]
    actual = run(
        quality.reconcile_counts,
        rf_messages=messages * 2,
        subscriber_records=subscribers,
    )
    populated_domains = [
        ("rf_performance", 50, 1, True),
        ("customer_commercial", 49, 1, False),
    ]
    empty_domains = [
        ("network_inventory", 0, 0, False),
        ("geospatial_external", 0, 0, False),
    ]
    assert_report_rows(
        actual,
        "domain source_records rejected_records passed",
        *populated_domains,
        *empty_domains
    )


def test_source_completeness_must_exceed_95_percent(run):
    actual = run(
        quality.source_completeness,
        rf_samples=[sample(sector_id="", rsrp_dbm=999.0)] * 19 + [sample()],
    )
    expected = [
        ("sector_id", 20, True),
        ("h3_index", 20, True),
        ("rsrp_dbm", 19, False),
    ]
    assert_report_rows(actual, "field_name filled_rows passed", *expected)


def test_snapshot_grid_coverage(run):
    required_features = {"rsrp_median_dbm": -90.0, "pop_density_per_km2": 1.0}
    rows = [
        stored(A, **required_features),
        stored(B, **required_features),
        stored(B, hour=1),
        stored("elsewhere", **required_features),
    ]
    actual = run(quality.snapshot_grid_coverage, feature_snapshots=rows)
    assert_report_rows(
        actual,
        "expected_cells missing_cells incomplete_cells unusable_share passed",
        (4, 2, 1, 0.75, False),
    )


def test_leakage_audit_at_window_boundaries(run):
    start = midnight(REBUILT, days=-90)
    end = midnight(REBUILT)
    timestamps = [
        (start - timedelta(seconds=1), end),
        (start, start),
        (start, end),
        (end, end),
    ]
    actual = run(
        quality.leakage_audit,
        rf_samples=[
            sample(event_time=event_time, ingested_at=ingested_at)
            for event_time, ingested_at in timestamps
        ],
    )
    expected = [
        ("rf_samples", 1, 2, 1, 1),
        ("subscriber_records", 0, 0, 0, 0),
        ("network_inventory", 0, 0, 0, 0),
    ]
    assert_report_rows(
        actual, "table_name older_rows lookback_rows future_rows late_rows", *expected
    )


def test_feature_parity_and_stats_of_corrected_rows(run):
    versions = [
        stored(A, churn_rate=0.1),
        stored(A, hour=1, churn_rate=0.9),
        stored(B, churn_rate=0.3),
    ]
    rows = [*versions, stored(A, hour=2, churn_rate=0.1, has_coverage_hole=False)]
    actual = run(quality.feature_parity, feature_snapshots=rows)
    assert_report_rows(
        actual,
        "h3_index feature_name training_value serving_value",
        (A, "has_coverage_hole", None, 0.0),
    )
    actual = run(quality.feature_stats, feature_snapshots=rows)
    assert_report_rows(
        actual,
        "n_values mean_value std_value",
        (2, 0.2, math.sqrt(0.02)),
        *[(0, None, None)] * 4
    )


def test_training_set_export_and_fold_reports(run):
    rows = [
        stored(cell, coverage_gap_label=label)
        for cell, label in ((A, 0), (B, 1), (C, 1), (D, 1))
    ]
    tables = {"feature_snapshots": [*rows, stored(D, hour=1)]}
    block_by_cell = {
        row["h3_index"]: row["block_id"]
        for row in run(modelling.export_training_set_job, **tables)
    }
    assert block_by_cell == {
        A: "85280003fffffff",
        B: "85280003fffffff",
        C: "85280007fffffff",
    }
    columns = "n_samples label_positive_rate n_blocks avg_fold_size min_fold_samples usable_folds"
    assert_report_rows(
        run(modelling.fold_report, **tables), columns, (3, 2 / 3, 2, 1, 1, 2)
    )
    # The labels of B and C are both 1/3 above the mean, and the variance is 2/9.
    assert_report_rows(
        run(modelling.fold_boundary_morans_i, **tables),
        "fold boundary_pairs morans_i",
        (0, 1, 0.5),
        (1, 1, 0.5),
    )


@pytest.mark.parametrize(
    ("champion_log_odds", "promoted"), [(0.0, "champion"), (-3.0, "alpha")]
)
def test_promotion_tie_break_prefers_passing_champion_then_model_name(
    run, champion_log_odds, promoted
):
    models = [
        make_single_leaf_model("beta", 2.0),
        make_single_leaf_model("champion", champion_log_odds),
        make_single_leaf_model("alpha", 1.0),
    ]
    rows = [stored(A, coverage_gap_label=0), stored(B, coverage_gap_label=1)]
    actual = run(
        modelling.champion_challenger, model_trees=models, feature_snapshots=rows
    )
    assert [
        (row["model_name"], row["roc_auc"]) for row in actual if row["promoted"]
    ] == [(promoted, 0.5)]


def test_precision_recall_curve_and_metrics_by_tier(run):
    expected_curve = [
        (1, 0.9, 1.0, 0.5, False),
        (2, 0.4, 0.5, 0.5, False),
        (3, 0.2, 2 / 3, 1.0, True),
    ]
    actual = run(modelling.precision_recall_curve, **PRICED_SCENARIO_TABLES)
    assert_report_rows(
        actual,
        "point_no threshold gap_precision gap_recall strictest_passing",
        *expected_curve
    )
    expected_tiers = [("urban", 2, 0.0, 0.5, 0.0), ("unknown", 1, None, 1.0, 1.0)]
    assert_report_rows(
        run(modelling.metrics_by_tier, **PRICED_SCENARIO_TABLES),
        "density_tier cells roc_auc average_precision f1",
        *expected_tiers
    )


def test_scenario_comparison(run):
    expected = [
        (A, 1.2, 30.0, "small_cell"),
        (B, 2.4, -30.0, "macro_tower"),
        (C, None, None, None),
    ]
    actual = run(planning.scenario_comparison, **PRICED_SCENARIO_TABLES)
    assert_report_rows(
        actual, "h3_index macro_tower_roi small_cell_uplift recommended", *expected
    )


def test_executive_kpis(run):
    north_kpis = (2, 0.5, 0.2, 2, 3000.0, 2.0)
    other_kpis = (1, 0.0, None, 0, 0.0, None)
    expected = [
        ("north", *north_kpis),
        ("urban", *north_kpis),
        ("other", *other_kpis),
        ("unknown", *other_kpis),
    ]
    columns = "scope_name cells coverage_pct mean_churn_rate builds capex_usd capex_productivity"
    assert_report_rows(
        run(planning.executive_kpis, **PRICED_SCENARIO_TABLES),
        columns,
        *expected,
        ("all", 3, 1 / 3, 0.2, 2, 3000.0, 2.0)
    )


def test_score_heatmap(run):
    high_zoom_rows = [
        (zoom, *metrics)
        for zoom in (5, 6)
        for metrics in ((2, 1, 30.0, 25.0), (1, 1, 90.0, None))
    ]
    columns = "zoom_resolution cells gap_cells mean_score population_weighted_score"
    assert_report_rows(
        run(planning.score_heatmap, **PRICED_SCENARIO_TABLES),
        columns,
        (4, 3, 2, 50.0, 25.0),
        *high_zoom_rows
    )


def test_map_layers_count_a_tower_with_any_active_sector(run):
    decommissioned_sector = make_sector(
        "U1", 0, "decommissioned", ingested_at=midnight(DAY)
    )
    inventory = [
        make_sector("T1", 0, "planned"),
        make_sector("T2", 0),
        make_sector("T3", 0),
        make_sector("U1", 0),
        decommissioned_sector,
    ]
    layers = make_geo_points(
        ("competitor", 1), ("road", 2), ("population", 2, {"residents": 8.0})
    )
    actual = run(planning.map_layers, network_inventory=inventory, geo_layers=layers)
    lowest_zoom_rows = [row for row in actual if row["zoom_resolution"] == 4]
    assert_report_rows(
        lowest_zoom_rows,
        "towers competitor_sites residents road_points",
        (1, 1, 8.0, 1),
    )


def test_backtest_builds(run):
    prior_year_tables = {
        "scenario_predictions": [
            row | {"scenario_date": YEAR_AGO}
            for row in PRICED_SCENARIO_TABLES["scenario_predictions"]
        ],
        "feature_snapshots": [
            row | {"feature_date": YEAR_AGO}
            for row in PRICED_SCENARIO_TABLES["feature_snapshots"]
        ],
    }
    commissioned_sites = zip("PQRST", (0, 1, 2, 1, 1), (0, 364, 9, 365, -1))
    inventory = [
        make_sector(sector_id, km, commissioned_date=YEAR_AGO + timedelta(days))
        for sector_id, km, days in commissioned_sites
    ]
    actual = run(
        planning.backtest_builds, network_inventory=inventory, **prior_year_tables
    )
    assert_report_rows(
        actual, "sites listed_sites hit_rate median_rank", (3, 2, 2 / 3, 1.5)
    )


def test_planned_site_review_agrees_only_where_a_build_reduces_gap_probability(run):
    inventory = [make_sector("T1", 0, "planned"), make_sector("U1", 1, "planned")]
    actual = run(
        planning.planned_site_review,
        network_inventory=inventory,
        **PRICED_SCENARIO_TABLES
    )
    assert_report_rows(
        actual,
        "tower_id verdict better_cell better_cell_km",
        ("T", "unlisted", B, 1.0),
        ("U", "agrees", None, None),
    )


def test_drive_tests_are_compared_within_cells(run):
    drive_tests = [
        (0, -1, True),
        (0, -90, True),
        (0, 0, False),
        (1, -5, False),
        (1, 89, False),
        (1, 90, True),
        (2, 1, True),
    ]
    layers = make_geo_points(
        *[
            drive_test(km, REBUILT + timedelta(days), gap_found)
            for km, days, gap_found in drive_tests
        ]
    )
    inventory = [
        make_sector(sector_id, km, commissioned_date=REBUILT)
        for km, sector_id in enumerate("TUV")
    ]
    actual = run(
        planning.drive_test_impact, network_inventory=inventory, geo_layers=layers
    )
    assert_report_rows(
        actual,
        "paired_cells tests_before tests_after gap_rate_before gap_rate_change",
        (2, 3, 2, 0.5, -0.5),
    )


def test_build_churn_impact_tracks_subscriber_moves_and_record_versions(run):
    subscribers = [
        *[
            make_subscriber(1, 0, churned=True),
            make_subscriber(1, 0, updated_at=midnight(REBUILT)),
        ],
        *[
            make_subscriber(2, 2),
            make_subscriber(2, 2, churned=True, updated_at=midnight(DAY)),
        ],
        *[
            make_subscriber(3, 20),
            make_subscriber(3, 1, churned=True, updated_at=midnight(WEEK_AGO)),
        ],
        *[make_subscriber(4, 20), make_subscriber(4, 9, updated_at=midnight(WEEK_AGO))],
    ]
    inventory = [
        make_sector("T1", 0, commissioned_date=REBUILT),
        make_sector("U1", 20, commissioned_date=REBUILT),
    ]
    actual = run(
        planning.build_churn_impact,
        network_inventory=inventory,
        subscriber_records=subscribers,
    )
    columns = "tower_id measured_date subscribers_before subscribers_after churn_reduction market_churn_reduction"
    assert_report_rows(actual, columns, ("T", DAY, 2, 3, 1 / 2 - 1 / 3, 1 / 4 - 1 / 3))


def test_build_signal_impact(run):
    readings = [
        (-91, -50.0),
        (-90, -120.0),
        (-1, -100.0),
        (0, -95.0),
        (1, 0.0),
        (90, -50.0),
    ]
    samples = [
        sample(event_time=midnight(REBUILT, days=days), rsrp_dbm=rsrp)
        for days, rsrp in readings
    ]
    inventory = [make_sector("T1", 0, commissioned_date=REBUILT)]
    actual = run(
        planning.build_signal_impact, network_inventory=inventory, rf_samples=samples
    )
    assert_report_rows(
        actual,
        "samples_before samples_after weak_pct_before rsrp_gain_db",
        (2, 1, 0.5, 15.0),
    )


def test_samples_use_the_spectrum_band_as_of_event_time(run):
    retuned_at = midnight(REBUILT)
    inventory = [
        make_sector("S", 0, spectrum_band="700"),
        make_sector("S", 0, spectrum_band="850", ingested_at=retuned_at),
    ]
    readings = [
        (EARLY_TIMESTAMP - timedelta(seconds=1), -80.0),
        (EARLY_TIMESTAMP, -120.0),
        (EARLY_TIMESTAMP, -100.0),
        (retuned_at, -90.0),
    ]
    samples = [
        sample(event_time=event_time, rsrp_dbm=rsrp) for event_time, rsrp in readings
    ]
    actual = run(
        radio.rf_band_performance, network_inventory=inventory * 2, rf_samples=samples
    )
    assert_report_rows(
        actual,
        "spectrum_band samples rsrp_median_dbm",
        ("unknown", 1, -80.0),
        ("700", 2, -110.0),
        ("850", 1, -90.0),
    )


def test_worst_sectors_require_at_least_twenty_samples(run):
    sinr_by_sector = {"few": [-10] * 19, "bad": range(-8, 12), "fair": range(-3, 17)}
    samples = [
        sample(sector_id=sector_id, sinr_db=float(sinr))
        for sector_id, readings in sinr_by_sector.items()
        for sinr in readings
    ]
    actual = run(radio.rf_worst_sectors, rf_samples=samples)
    assert_report_rows(
        actual,
        "list_position sector_id poor_sinr_pct sinr_p10_db",
        (1, "bad", 0.25, -6.0),
        (2, "fair", 0.0, -1.0),
    )
