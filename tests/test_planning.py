"""Test the feature catalog, scenarios, ROI, lookups and validation checks against hand-computed cases."""

import math
from datetime import date

import pytest

from gapscout import catalog
from gapscout.model.autocorrelation import market_morans_i
from gapscout.planning.build_list import UpliftDirection, build_list
from gapscout.planning.lookups import best_builds, ranked_list
from gapscout.planning.portfolio import capex_frontier
from gapscout.planning.requests import recommendation_cards
from gapscout.planning.scenarios import scenario_features
from tests.helpers import (
    collect_column_by_key,
    create_df,
    make_hex_grid,
    create_source_df,
)

DAY, EARLIER = date(2025, 3, 3), date(2025, 2, 3)


def snapshot(spark, *cells):
    return create_source_df(
        spark,
        "feature_snapshots",
        [{"feature_date": DAY, "market_id": "m", **cell} for cell in cells],
    )


def test_catalog_groups_cover_each_feature_once():
    assert len(set(catalog.FEATURE_NAMES)) == 33
    assert catalog.NUMERIC_FEATURES + catalog.BOOLEAN_FEATURES == catalog.FEATURE_NAMES
    assert len(catalog.SYNTHETIC_FEATURES) == 3 and set(
        catalog.SYNTHETIC_FEATURES
    ) < set(catalog.NUMERIC_FEATURES)


def test_schema_validation_reports_missing_features_and_type_mismatches(spark):
    invalid_df = snapshot(spark).selectExpr(
        "* EXCEPT (churn_rate, arpu_tier)", "string(arpu_tier) AS arpu_tier"
    )
    with pytest.raises(
        ValueError,
        match="churn_rate should be double but is missing; arpu_tier should be bigint",
    ):
        catalog.validate_feature_schema(invalid_df.schema)


def test_interventions_update_five_features(spark):
    baseline = {
        "dist_nearest_tower_km": 2.0,
        "tower_density_5km": 3.0,
        "rsrp_median_dbm": None,
        "weak_signal_pct": 0.5,
        "dist_nearest_fiber_km": 0.6,
    }
    cell = {**baseline, "sim_coverage_radius_km": 1.5}
    cells = snapshot(
        spark,
        *({**cell, "is_regulatory_constrained": flag} for flag in (False, True, None)),
    )
    actual = (
        scenario_features(cells)
        .orderBy("intervention_type")
        .select("capex_usd", *baseline)
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (0, 2.0, 3.0, None, 0.5, 0.6),
        (350_000, 0.5, 4.0, -105, 0.0, 0.6),
        (45_000, 1.7, 3.5, -109, pytest.approx(0.1), 0.6),
        (80_000, 2.0, 3.0, -112, 0.3, 0.6),
        (120_000, 2.0, 3.0, None, 0.5, 0.1),
    ]


def test_null_distance_is_not_clamped_to_minimum(spark):
    scenarios = scenario_features(
        snapshot(
            spark, {"dist_nearest_tower_km": 0.02, "is_regulatory_constrained": False}
        )
    )
    rows = scenarios.orderBy("intervention_type").collect()
    assert [row.dist_nearest_tower_km for row in rows] == [0.02, None, 0.05, 0.02, 0.02]
    assert {row.dist_nearest_fiber_km for row in rows} == {None}


@pytest.fixture
def run(spark):
    """Return scenario predictions and a feature snapshot.

    One cell is complete. The others lack revenue, a baseline, a baseline in their market, or a snapshot row.
    """
    costs = [0.0, 350_000.0, 45_000.0, 80_000.0, 120_000.0]
    scores = [
        ("a", "m", intervention, score)
        for intervention, score in enumerate([0.40, 0.65, 0.50, 0.40, 0.30])
    ]
    scores += [(cell, "m", 1, 0.9) for cell in "bcde"]
    scores += [("b", "m", 0, 0.1), ("d", "other", 0, 0.1), ("e", "m", 0, 0.1)]
    predictions = create_df(
        spark,
        "h3_index string, market_id string, intervention_type bigint, predicted_gap_score double,"
        " capex_usd double, scenario_date date",
        [(*score, costs[score[2]], DAY) for score in scores],
    )
    cells_with_revenue = [{"h3_index": cell, "revenue_per_km2": 1e5} for cell in "acd"]
    return predictions, snapshot(spark, {"h3_index": "b"}, *cells_with_revenue)


def collect_build_summary(builds):
    metric_exprs = [
        "predicted_annual_revenue_uplift_usd",
        "round(roi_ratio, 4)",
        "roi_rank_global",
    ]
    return (
        builds.orderBy("roi_rank_global")
        .selectExpr("h3_index", "intervention_name", *metric_exprs)
        .collect()
    )


def test_builds_rank_by_roi_with_null_revenue_last(run):
    assert collect_build_summary(build_list(*run)) == [
        ("a", "small_cell", 120_000, 2.6667, 1),
        ("a", "macro_tower", 300_000, 0.8571, 2),
        ("b", "macro_tower", None, None, 3),
    ]
    assert collect_build_summary(build_list(*run, UpliftDirection.GAP_REDUCTION)) == [
        ("a", "fiber_backhaul", 120_000, 1.0, 1)
    ]


def test_lookups_handle_zero_filters_unknown_market_and_invalid_top_n(run):
    builds = build_list(*run)
    filter_cases = [
        {},
        {"min_roi": 0},
        {"intervention_type": 0},
        {"market_id": "nowhere"},
        {"top_n": 1},
    ]
    assert [ranked_list(builds, **filters).count() for filters in filter_cases] == [
        3,
        2,
        0,
        0,
        1,
    ]
    for lookup in (ranked_list, best_builds):
        for top_n in (0, 1001):
            with pytest.raises(ValueError, match="top_n"):
                lookup(builds, top_n)


def test_capex_frontier_stops_funding_at_first_build_over_budget(spark):
    rows = [("a", 3.0, 50.0), ("b", 2.0, 100.0), ("c", 1.0, 1.0)]
    placeholder_columns = (
        "market_id",
        "scenario_date",
        "intervention_type",
        "predicted_annual_revenue_uplift_usd",
    )
    builds = create_df(
        spark, "h3_index string, roi_ratio double, capex_usd double", rows
    ).selectExpr("*", *(f"1 AS {column}" for column in placeholder_columns))
    frontier = (
        capex_frontier(builds, budget_usd=60)
        .orderBy("list_position")
        .select("cumulative_capex_usd", "funded")
    )
    assert frontier.collect() == [(50, True), (150, False), (151, False)]


def test_recommendation_requires_gap_reduction_and_known_payback(spark):
    schema = (
        "request_id int, intervention_type int, intervention_name string, capex_usd double,"
        " coverage_opportunity_score double, roi_ratio double"
    )
    options = [
        (1, 3, "spectrum_upgrade", 80_000.0, 20.0, 0.5),
        (1, 2, "small_cell", 45_000.0, 35.5, 0.5),
        (2, 1, "macro_tower", 350_000.0, 70.0, 0.9),
        (2, 2, "small_cell", 45_000.0, 10.0, None),
    ]
    cell_exprs = ["'c' AS h3_index", "'m' AS market_id", "60D AS baseline_score"]
    responses = create_df(spark, schema, options).selectExpr(
        "*", *cell_exprs, "60 - coverage_opportunity_score AS score_uplift"
    )
    assert collect_column_by_key(
        recommendation_cards(responses), "request_id", "advice"
    ) == {
        1: "A small cell for $45,000 takes the gap score from 60.0 to 35.5 and pays back in 24 months.",
        2: "None of the builds asked about is known to pay back here.",
    }


def test_morans_i_for_cell_chain_with_increasing_labels(spark):
    cells = make_hex_grid(1, 4, 10.0, 10.0)
    labels = snapshot(
        spark,
        *({**cell, "coverage_gap_label": label} for label, cell in enumerate(cells, 1)),
    )
    actual = market_morans_i(
        labels, create_source_df(spark, "grid_cells", cells)
    ).first()
    assert (actual.links, actual.morans_i, actual.expected_i) == pytest.approx(
        (6, 1 / 3, -1 / 3)
    )
