"""Tests for warehouse state after initial job runs, reruns, interruptions and failed quality checks."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gapscout import cli
from gapscout.plans import scoring
from gapscout.queries import planning
from gapscout.sources import scratch
from tests.helpers import assert_same_rows, run_expected_sql, create_df, collect_records

DAY = date(2025, 3, 10)
LAST_WEEK = date(2025, 3, 3)
RUN_TABLES = (
    scoring.SCENARIOS,
    scoring.PREDICTIONS,
    scoring.CELL_SCORES,
    scoring.ATTRIBUTIONS,
    scoring.BUILD_LIST,
)


def collect_tables(warehouse, tables=RUN_TABLES):
    return {
        table: collect_records(warehouse.read(table).drop("scored_at"))
        for table in tables
    }


def test_partition_overwrite_preserves_other_partitions_even_with_empty_input(
    spark, warehouse
):
    writes = [
        ("a/b=c", [1]),
        ("other", [2]),
        ("a/b=c", [3, 4]),
        ("emptied", [5]),
        ("emptied", []),
        ("new", []),
    ]
    for partition_value, ids in writes:
        stored_df = warehouse.replace(
            "table",
            create_df(spark, "id int", [(row_id,) for row_id in ids]),
            {"part": partition_value},
        )
        assert sorted(row.id for row in stored_df.collect()) == ids
    assert sorted(warehouse.read("table").collect()) == [
        (2, "other"),
        (3, "a/b=c"),
        (4, "a/b=c"),
    ]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    valid_df = spark.range(3)
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) AS id"
    )
    replace = partial(warehouse.replace, "dated", partition={"day": DAY})
    publish = partial(warehouse.publish_version, "merged")
    for write in (replace, publish):
        write(valid_df)
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert (
        warehouse.read("dated").count()
        == warehouse.current_version("merged").count()
        == 3
    )
    assert (
        publish(spark.range(5)).count()
        == warehouse.current_version("merged").count()
        == 5
    )


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
    unscoped_file = scratch.materialize(spark.range(3)).inputFiles()[0]
    assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in unscoped_file
    assert [
        Path(path.removeprefix("file://")).exists()
        for path in (scoped_file, unscoped_file)
    ] == [False, True]


def test_drop_scratch_table_ignores_non_scratch_tables(spark, tmp_path):
    tables = [
        scratch.materialize(spark.range(3)),
        scratch.materialize(spark.range(3), str(tmp_path / "given")),
    ]
    paths = [Path(table.inputFiles()[0].removeprefix("file://")) for table in tables]
    for table in tables:
        scratch.drop_scratch_table(table)
    assert [path.exists() for path in paths] == [False, True]


def test_build_list_files_are_in_rank_order(
    spark, small_dir, warehouse, like_large_data
):
    planning.build_list_job(spark, small_dir, out=warehouse.root)
    files = sorted(
        Path(warehouse.path(scoring.BUILD_LIST, {"scenario_date": LAST_WEEK})).glob(
            "part-*"
        )
    )
    ranks = [
        rank
        for file in files
        for rank in pq.read_table(file)["roi_rank_global"].to_pylist()
    ]
    assert len(files) > 1 and ranks == sorted(ranks)


def test_resumed_backfill_adds_only_missing_dates(spark, tiny_dir, warehouse):
    planning.build_list_job(spark, tiny_dir, out=warehouse.root)
    published_rows = collect_records(warehouse.read(scoring.BUILD_LIST))
    history_df = planning.build_list_backfill(
        spark, tiny_dir, resume=True, out=warehouse.root
    )
    assert_same_rows(history_df, run_expected_sql("build_list_backfill", tiny_dir))
    assert_same_rows(
        warehouse.read(scoring.BUILD_LIST, {"scenario_date": LAST_WEEK}), published_rows
    )


def test_resumed_backfill_completes_partially_committed_partition(
    spark, tiny_dir, warehouse
):
    partial_df = (
        planning.build_list_job(spark, tiny_dir)
        .limit(5)
        .selectExpr("*", "current_timestamp() AS scored_at")
    )
    warehouse.append(scoring.BUILD_LIST, partial_df, ["scenario_date"])
    history_df = planning.build_list_backfill(
        spark, tiny_dir, resume=True, out=warehouse.root
    )
    assert_same_rows(history_df, run_expected_sql("build_list_backfill", tiny_dir))


def test_market_rerun_is_idempotent(spark, tiny_dir, warehouse):
    first_run_rows = collect_records(
        planning.build_list_market_rerun(spark, tiny_dir, out=warehouse.root)
    )
    assert_same_rows(
        planning.build_list_market_rerun(spark, tiny_dir, out=warehouse.root),
        first_run_rows,
    )


def test_older_run_does_not_overwrite_newer_scores(spark, tiny_dir, warehouse):
    for run_date in (LAST_WEEK, date(2024, 3, 4), date(2025, 2, 3), date(2024, 3, 4)):
        scores_df = planning.latest_cell_score(
            spark, tiny_dir, run_dates=[run_date], out=warehouse.root
        )
    assert_same_rows(scores_df, run_expected_sql("latest_cell_score", tiny_dir))


def test_ranked_list_csv_has_header_and_is_not_overwritten_by_market_export(
    spark, tiny_dir, warehouse
):
    ranked_df = planning.ranked_list(spark, tiny_dir, top_n=7, out=warehouse.root)
    assert planning.ranked_list(
        spark, tiny_dir, market_id="unknown", out=warehouse.root
    ).isEmpty()
    export_dir = warehouse.path(
        "exports/ranked_list", {"scenario_date": LAST_WEEK, "scope": "all"}
    )
    assert_same_rows(
        spark.read.csv(export_dir, ranked_df.schema, header=True, enforceSchema=False),
        ranked_df,
    )


def test_each_request_is_answered_or_rejected_exactly_once(spark, tiny_dir, warehouse):
    for _ in range(2):
        answers_df = planning.what_if_job(spark, tiny_dir, out=warehouse.root)
    assert_same_rows(answers_df, run_expected_sql("what_if_job", tiny_dir))
    statuses = [
        (row["request_id"], row["status"])
        for row in run_expected_sql("request_status_stream", tiny_dir)
    ]
    rejected_requests = (
        warehouse.read(scoring.REFUSALS).select("request_id", "reason").collect()
    )
    assert sorted(rejected_requests) == sorted(
        status for status in statuses if status[1] != "submitted"
    )


def test_what_if_answers_are_stored_separately_per_model(spark, tiny_dir, warehouse):
    initial_count = planning.what_if_job(spark, tiny_dir, out=warehouse.root).count()
    answers_df = planning.what_if_job(
        spark, tiny_dir, model="challenger", out=warehouse.root
    )
    assert_same_rows(
        answers_df, planning.what_if_job(spark, tiny_dir, model="challenger")
    )
    assert warehouse.read(scoring.ANSWERS).count() == 2 * initial_count


def test_cli_passes_typed_options(spark, tiny_dir, tmp_path):
    options = [
        "--run-date",
        "2025-03-03",
        "--top-n",
        "100",
        "--intervention-type",
        "none",
        "--min-roi",
        "none",
    ]
    assert (
        cli.main(
            [
                "ranked_list_filtered",
                tiny_dir,
                *options,
                "--save",
                str(tmp_path / "list"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "list")),
        run_expected_sql("ranked_list", tiny_dir),
    )


def test_cli_defaults_to_full_hyperparameter_search():
    options = cli.build_parser().parse_args(["train_gap_model_job", "tables"])
    assert (
        options.n_folds,
        options.n_trials,
        options.min_trees,
        options.max_trees,
    ) == (5, 50, 200, 1000)


def test_every_command_is_documented():
    command_docs = (Path(__file__).parents[1] / "docs" / "commands.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^### `(\w+)`", command_docs, re.MULTILINE) == list(
        cli.discover_commands()
    )
