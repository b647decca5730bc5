"""Integration tests for jobs sharing a warehouse, where each job must see the output of upstream jobs."""

import statistics
from datetime import date

import pytest
from gapscout.ingest.inventory import get_latest_sectors
from gapscout.model.boosting import BoostingSettings
from gapscout.plans import promotion, serving
from gapscout.sources.tables import SourceTables
from tests.helpers import (
    assert_same_rows,
    collect_column_by_key,
    append_source_file,
    collect_records,
)

DAY = date(2025, 3, 10)
LAST_WEEK = date(2025, 3, 3)
TOMORROW = date(2025, 3, 11)


def test_first_source_directory_overrides_only_matching_date_partition(
    spark, tiny, tiny_dir, warehouse
):
    warehouse.replace(
        "feature_snapshots", tiny.snapshot(DAY).limit(3), {"feature_date": DAY}
    )
    tables = tiny.behind(warehouse.root)
    assert (tables.snapshot(DAY).count(), tables.snapshot(LAST_WEEK).count()) == (
        3,
        tiny.snapshot(LAST_WEEK).count(),
    )


def test_lookups_return_no_rows_for_empty_warehouse(spark, warehouse):
    assert serving.lookup_list(spark, warehouse.root).isEmpty()
    assert serving.lookup_cells(spark, warehouse.root).isEmpty()


def test_promotion_is_idempotent_and_registers_candidate_only_after_reports(
    small_dir, warehouse, tmp_path, monkeypatch
):
    constant_tree = {
        "model_name": "champion",
        "tree_no": 0,
        "nodes": [{"leaf_value": 0.0, "cover": 1.0}],
    }
    append_source_file(tmp_path, "model_trees", [constant_tree])
    tables = SourceTables(warehouse.spark, f"{tmp_path},{small_dir}")
    promotion_args = (tables, warehouse, DAY, 0.7, BoostingSettings(n_estimators=3))

    def simulate_failure(*_):
        raise OSError("the machine was lost")

    def count_registered_trees():
        return collect_column_by_key(
            warehouse.read("registered_models").groupBy("model_name").count(),
            "model_name",
            "count",
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(promotion, "backtest", simulate_failure)
        promotion.promote_model(*promotion_args)
    assert count_registered_trees() == {"champion": 1}
    first_result = collect_records(promotion.promote_model(*promotion_args))
    assert all(
        (cell["winner"], cell["served_score"]) == ("candidate", cell["candidate_score"])
        for cell in first_result
    )
    assert_same_rows(promotion.promote_model(*promotion_args), first_result)
    assert count_registered_trees() == {"champion": 1, "candidate": 3}
    assert all(
        warehouse.exists(f"reports/model_{name}")
        for name in ("metrics", "boundary", "backtest")
    )
