"""Check the physical plan properties that jobs need to scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from gapscout.features.radio import filter_lookback_samples
from gapscout.functions.clock import utc_date
from gapscout.operators.ordering import rank_descending
from gapscout.queries import features, planning, radio
from gapscout.session import session_settings
from gapscout.sources.tables import SourceTables
from tests.helpers import assert_same_rows


def get_executed_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_stages(monkeypatch):
    """Capture the physical plan of every intermediate table written during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        features.assign_cells,
        features.nearest_distances,
        features.constraint_overlay,
        features.simulation_features,
        radio.rf_cell_features,
        planning.build_list_gap_reduction,
        planning.cell_report,
    ],
)
def test_large_data_plans_avoid_broadcast_cartesian_single_partition_and_row_udfs(
    spark, tiny_dir, like_large_data, stored_stages, query
):
    plans = "".join([get_executed_plan(query(spark, tiny_dir)), *stored_stages])
    assert not re.findall("Broadcast|Cartesian|SinglePartition|BatchEvalPython", plans)


def test_ranking_shuffles_rows_once_without_joins(spark, like_large_data):
    df = spark.range(900).selectExpr(
        "id AS payload", "id % 7 AS part", "if(id % 3 = 0, NULL, id) AS value"
    )
    plan = get_executed_plan(
        rank_descending(df, "value", {"in_part": ["part"], "overall": []})
    )
    assert (
        "Join" not in plan and plan.count("Exchange shufflepartitionidpassthrough") == 1
    )


def test_assign_cells_avoids_extra_shuffle_for_small_grid(spark, tiny_dir):
    assert (
        get_executed_plan(features.assign_cells(spark, tiny_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_attribution_lists_are_never_broadcast(spark, tiny_dir):
    assert "Broadcast" not in get_executed_plan(planning.cell_report(spark, tiny_dir))


def test_business_features_prunes_pii_columns(spark, tiny_dir):
    assert not re.findall(
        "holder_name|care_note",
        get_executed_plan(features.business_features(spark, tiny_dir)),
    )


def test_date_and_cell_filters_are_pushed_down(spark, tiny_dir):
    plan = get_executed_plan(
        planning.cell_report(spark, tiny_dir, cells=["8928308280fffff"])
    )
    assert "EqualTo(feature_date,2025-03-10)" in plan
    assert plan.count("EqualTo(h3_index,8928308280fffff)") == 2


def test_lookback_filter_prunes_date_partitions(spark, tiny, warehouse):
    feature_date = date(2025, 3, 8)
    recent_df = tiny.read("rf_samples").filter("event_time >= '2025-03-01'")
    warehouse.append(
        "rf_samples",
        recent_df.withColumn("event_date", utc_date("event_time")),
        ["event_date"],
    )
    actual = filter_lookback_samples(
        SourceTables(spark, warehouse.root).read("rf_samples"),
        feature_date,
        lookback_days=3,
    )
    assert re.search(r"PartitionFilters: \[[^\]]*event_date", get_executed_plan(actual))
    assert_same_rows(
        actual.drop("event_date"),
        filter_lookback_samples(recent_df, feature_date, lookback_days=3),
    )
