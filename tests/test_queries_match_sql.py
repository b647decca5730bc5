"""Compare each SQL-expressible query with its reference SQL, on sample tables and copies with added nulls and skew."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gapscout.cli import discover_commands
from gapscout.features.radio import compute_rolling_percentiles
from gapscout.queries import quality, radio
from gapscout.queries.statements import has_expected_sql
from gapscout.session import session_settings
from gapscout.sources.tables import SourceTables
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    run_expected_sql,
    collect_records,
)

QUERIES_WITH_SQL = {
    name: query for name, query in discover_commands().items() if has_expected_sql(name)
}

# Non-nullable columns of the tables that allow nulls and duplicate rows.
NON_NULL_COLUMNS = {
    "rf_samples": {"event_time", "ingested_at"},
    "rf_messages": {"message_id", "publish_time", "arrived_at", "payload"},
    "network_inventory": {
        "tower_id",
        "sector_id",
        "latitude",
        "longitude",
        "ingested_at",
    },
    "subscriber_records": {"subscriber_id", "updated_at", "ingested_at"},
    "geo_layers": {"geo_id", "layer", "ingested_at"},
    "feature_snapshots": {
        "h3_index",
        "feature_date",
        "market_id",
        "h3_resolution",
        "created_at",
    },
    "scenario_predictions": {
        "h3_index",
        "market_id",
        "scenario_date",
        "intervention_type",
        "scored_at",
    },
}
UNIQUE_TABLES = (
    "inventory_lines",
    "markets",
    "grid_cells",
    "scenario_requests",
    "model_trees",
)


@pytest.fixture(scope="module")
def rough_dir(tiny_dir, tmp_path_factory):
    """Copy the tiny tables and, where allowed, inject nulls and duplicate one row to make up a third of the table."""
    output_dir = tmp_path_factory.mktemp("rough")
    for table in [*NON_NULL_COLUMNS, *UNIQUE_TABLES]:
        source_table = pq.read_table(f"{tiny_dir}/{table}.parquet")
        rows = source_table.to_pylist()
        if table in NON_NULL_COLUMNS:
            for row in rows:
                rng = random.Random(str(row))
                row.update(
                    {
                        name: None
                        for name in row
                        if name not in NON_NULL_COLUMNS[table] and rng.random() < 0.08
                    }
                )
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        random.Random(1).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def prefetch_query_results(request, spark, data_dir, settings):
    """Yield futures of (actual, expected) rows, keyed by query name, for the selected tests using the calling fixture.

    A small query uses about one core, so several run concurrently, each in its own Spark session.
    """

    def collect_actual_and_expected(name):
        session = spark.newSession()
        with session_settings(session, settings):
            return collect_records(
                QUERIES_WITH_SQL[name](session, data_dir)
            ), run_expected_sql(name, data_dir)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        query_names = [test.callspec.params["name"] for test in selected_tests]
        yield {
            name: pool.submit(collect_actual_and_expected, name) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def plain_results(request, spark, small_dir):
    yield from prefetch_query_results(request, spark, small_dir, {})


@pytest.fixture(scope="module")
def rough_results(request, spark, rough_dir):
    config_overrides = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
    }
    yield from prefetch_query_results(
        request, spark, rough_dir, {**LARGE_DATA_SETTINGS, **config_overrides}
    )


def rolling_percentiles_of_busy_cells(spark, data_dir):
    mondays = [date(2025, 3, 10) - timedelta(weeks=weeks_ago) for weeks_ago in range(7)]
    return compute_rolling_percentiles(
        SourceTables(spark, data_dir).read("rf_samples"), mondays, max_gathered_rows=20
    )


ROLLING_READINGS_CASE = (
    "rolling_readings",
    ("feature_date", "h3_index"),
    ("rsrp_p10_dbm", "rsrp_median_dbm", "rsrp_p90_dbm"),
    0.02,
)


@pytest.mark.parametrize(
    ("query", "exact", "keys", "columns", "slack"),
    [
        (
            quality.feature_profile,
            "profiled_values",
            ("feature_date", "feature_name"),
            ("p10", "p50", "p90"),
            0.01,
        ),
        (
            quality.score_distribution,
            "macro_tower_scores",
            ("scenario_date", "market_id"),
            ("p10", "p50", "p90"),
            0.01,
        ),
        (radio.rf_rolling_percentiles, *ROLLING_READINGS_CASE),
        (rolling_percentiles_of_busy_cells, *ROLLING_READINGS_CASE),
    ],
)
def test_approximate_percentiles_are_within_rank_error_tolerance(
    spark, small_dir, query, exact, keys, columns, slack
):
    actual = collect_records(query(spark, small_dir))
    expected = run_expected_sql(exact, small_dir)
    values_by_key = {
        tuple(row[key] for key in keys): row.pop("sorted_values") for row in expected
    }
    for row in actual:
        values = values_by_key[tuple(row[key] for key in keys)]
        for quantile, column in zip((0.1, 0.5, 0.9), columns):
            lower_index = max(0, math.floor(len(values) * (quantile - slack)) - 1)
            upper_index = min(
                len(values) - 1, math.floor(len(values) * (quantile + slack)) + 1
            )
            assert values[lower_index] <= row.pop(column) <= values[upper_index]
    assert_same_rows(actual, expected)


def test_market_health_matches_sql_except_approximate_sector_count(spark, small_dir):
    actual = collect_records(radio.rf_market_health_stream(spark, small_dir))
    expected = run_expected_sql("exact_market_health", small_dir)
    sector_counts = {
        (row["market_id"], row["hour_start"]): row.pop("reporting_sectors")
        for row in expected
    }
    for row in actual:
        exact_count = sector_counts[row["market_id"], row["hour_start"]]
        assert abs(row.pop("reporting_sectors") - exact_count) <= max(
            2, exact_count / 10
        )
    assert_same_rows(actual, expected)
