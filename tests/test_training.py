"""Test folds and metrics against hand-computed cases, and check the held-out accuracy of trained models."""

import random
import statistics
from dataclasses import replace
from datetime import date

import pytest

from gapscout.model import boosting, market_models
from gapscout.model.boosting import BoostingSettings
from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.folds import (
    assign_block_folds,
    summarize_fold_splits,
    get_labeled_rows,
    split_fold,
    usable_folds,
)
from gapscout.model.metrics import classification_metrics, evaluate_recall_gate
from gapscout.model.tuning import SearchSpace, prepare_training_folds
from gapscout.queries import modelling
from gapscout.sources.tables import SourceTables, filter_by_market
from tests.helpers import (
    assert_same_rows,
    cell_id,
    collect_column_by_key,
    run_expected_sql,
    create_df,
    collect_records,
    roc_auc,
    create_source_df,
)

RUN_DATE = date(2025, 3, 10)
FAST_BOOSTING_SETTINGS = BoostingSettings(
    n_estimators=3, max_depth=3, subsample=0.8, colsample=0.7
)


def create_labeled_blocks_df(spark, num_blocks):
    cells = [
        {"h3_index": cell_id(343 * block + label), "coverage_gap_label": label}
        for block in range(num_blocks)
        for label in (0, 1)
    ]
    return get_labeled_rows(
        create_source_df(
            spark, "feature_snapshots", [*cells, {"h3_index": cell_id(343 * 99)}]
        )
    )


@pytest.mark.parametrize(
    ("count", "folds"),
    [(12, [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, None, None]), (3, [0, 1, 2]), (1, [0])],
)
def test_blocks_are_assigned_to_folds_in_order(spark, count, folds):
    fold_by_block = collect_column_by_key(
        assign_block_folds(create_labeled_blocks_df(spark, count)), "block_id", "fold"
    )
    assert [fold_by_block[block] for block in sorted(fold_by_block)] == folds


def test_split_fold_trains_on_unassigned_blocks_and_keeps_splits_disjoint(spark):
    splits = split_fold(assign_block_folds(create_labeled_blocks_df(spark, 12)), 4)
    train_blocks, test_blocks = (
        set(collect_column_by_key(split_df, "block_id", "fold")) for split_df in splits
    )
    assert (len(train_blocks), len(test_blocks), train_blocks & test_blocks) == (
        10,
        2,
        set(),
    )


def test_classification_metrics_match_hand_computed_values(spark):
    groups = {
        "mixed": [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)],
        "tied": [(0.2, 0), (0.2, 1)],
        "no gaps": [(0.1, 0)],
    }
    rows = [
        (name, score, label) for name, pairs in groups.items() for score, label in pairs
    ]
    scored_df = create_df(
        spark,
        "name string, predicted_gap_score double, coverage_gap_label bigint",
        rows,
    )
    actual = {
        row[0]: row[3:] for row in classification_metrics(scored_df, ["name"]).collect()
    }
    assert actual["mixed"] == pytest.approx((0.75, 5 / 6, 0.5, 0.5, 0.5))
    assert actual["tied"] == (0.5, 0.5, 0, 0, 0)
    assert actual["no gaps"] == (None, None, 0, 0, 0)


def test_recall_gate_passes_at_the_minimum_and_fails_without_labels(spark):
    rows = [(date(2025, 3, 3), 0.4 if i < 7 else 0.39, 1) for i in range(10)]
    scored_df = create_df(
        spark,
        "scenario_date date, predicted_gap_score double, coverage_gap_label bigint",
        rows,
    )
    runs_df = create_df(spark, "scenario_date date", [(date(2025, 3, 3),), (RUN_DATE,)])
    actual = (
        evaluate_recall_gate(scored_df, runs_df)
        .orderBy("scenario_date")
        .select("gap_recall", "passed", "is_current")
        .collect()
    )
    assert actual == [(0.7, True, True), (0.0, False, False)]


def test_sampled_hyperparameters_are_distinct_reproducible_and_in_range():
    search_space = SearchSpace()
    trials = search_space.sample(50)
    assert len(set(trials)) == 50 and trials == search_space.sample(50)
    assert all(
        low <= getattr(trial, name) <= high
        for trial in trials
        for name, (low, high) in vars(search_space).items()
    )


def test_deep_tree_scores_match_the_fitted_model(spark, small_dir):
    snapshot_df = SourceTables(spark, small_dir).snapshot(RUN_DATE)
    model = boosting.fit_boosted_trees(
        get_labeled_rows(snapshot_df), BoostingSettings(n_estimators=2, max_depth=8)
    )
    assert min(tree.numNodes for tree in model.trees) > 70
    expected_df = boosting.with_probability(snapshot_df, model).select(
        "h3_index", "predicted_gap_score"
    )
    assert_same_rows(
        TreeEnsemble(boosting.to_model_table(spark, model)).score(
            snapshot_df, ["h3_index"]
        ),
        expected_df,
    )


def test_model_table_scores_match_the_fitted_model(spark, tiny):
    snapshot_df = tiny.snapshot(RUN_DATE)
    model = boosting.fit_boosted_trees(
        get_labeled_rows(snapshot_df), FAST_BOOSTING_SETTINGS
    )
    trees_df = boosting.to_model_table(spark, model)
    splits = [
        node
        for row in collect_records(trees_df)
        for node in row["nodes"]
        if node["feature_name"]
    ]
    double_columns = {name for name, dtype in snapshot_df.dtypes if dtype == "double"}
    cells = collect_records(snapshot_df)
    threshold_rows = [
        {**cell, split["feature_name"]: split["threshold"]}
        for split in splits
        if split["feature_name"] in double_columns
        for cell in cells
    ]
    indexed_rows = [
        {**cell, "h3_index": str(i)}
        for i, cell in enumerate([*cells, *threshold_rows, {}])
    ]
    input_df = create_source_df(spark, "feature_snapshots", indexed_rows)
    expected_df = boosting.with_probability(input_df, model).select(
        "h3_index", "predicted_gap_score"
    )
    assert_same_rows(TreeEnsemble(trees_df).score(input_df, ["h3_index"]), expected_df)


def test_cross_validated_models_generalize_to_unseen_blocks(spark, small_dir):
    *folds, mean_row = sorted(
        collect_records(modelling.block_cross_validate(spark, small_dir)),
        key=lambda row: -row["fold"],
    )
    expected_splits = {
        (row["fold"], row["side"]): row
        for row in run_expected_sql("fold_splits", small_dir)
    }
    for fold in folds:
        train = expected_splits[fold["fold"], "train"]
        test = expected_splits[fold["fold"], "test"]
        assert fold["train_cells"] == train["cells"]
        assert (fold["test_cells"], fold["test_gaps"]) == (
            test["cells"],
            test["gap_cells"],
        )
        assert fold["f1"] == pytest.approx(
            statistics.harmonic_mean([fold["gap_precision"], fold["gap_recall"]])
        )
    assert (len(folds), mean_row["fold"], mean_row["test_cells"]) == (5, -1, None)
    assert mean_row["roc_auc"] == pytest.approx(
        statistics.fmean(fold["roc_auc"] for fold in folds)
    )
    assert mean_row["roc_auc"] >= 0.85 and mean_row["gap_recall"] >= 0.7


def test_tuning_marks_and_stores_the_best_trial(spark, small_dir, warehouse):
    search_params = {"n_trials": 2, "min_trees": 3, "max_trees": 5}
    trials = collect_records(
        modelling.tune_gap_model(spark, small_dir, **search_params, out=warehouse.root)
    )
    (best_trial,) = [trial for trial in trials if trial["is_best"]]
    assert best_trial["mean_auc"] == max(trial["mean_auc"] for trial in trials) >= 0.8
    assert [(trial["trial_no"], trial["folds_scored"]) for trial in trials] == [
        (1, 5),
        (2, 5),
    ]
    assert (
        warehouse.read("tuning_trials").filter("is_best").first().trial_no
        == best_trial["trial_no"]
    )


def test_training_saves_a_model_and_records_the_run(spark, small_dir, warehouse):
    search_params = {"n_trials": 1, "min_trees": 5, "max_trees": 5}
    cells = collect_records(
        modelling.train_gap_model_job(
            spark, small_dir, **search_params, out=warehouse.root
        )
    )
    fold_by_cell = {
        row["h3_index"]: row["fold"]
        for row in run_expected_sql("assign_block_folds", small_dir)
    }
    assert len(cells) == len(run_expected_sql("newest_snapshot", small_dir))
    for cell in cells:
        assert cell["fold"] == fold_by_cell.get(cell["h3_index"])
        assert (cell["held_out_score"] is None) == (cell["fold"] is None) and 0 <= cell[
            "predicted_gap_score"
        ] <= 1
    assert (
        min(roc_auc(cells, "held_out_score"), roc_auc(cells, "predicted_gap_score"))
        >= 0.8
    )
    (run,) = collect_records(warehouse.read("model_runs"))
    assert (run["n_samples"], run["n_features"], run["n_folds"], run["threshold"]) == (
        len(fold_by_cell),
        33,
        5,
        0.4,
    )
    assert run["is_promotable"] == (run["gap_recall"] >= 0.7)


def test_models_beat_the_base_rate_on_a_held_out_region(spark, small_dir, warehouse):
    cells = collect_records(
        modelling.holdout_baselines(spark, small_dir, out=warehouse.root)
    )
    report = spark.read.json(warehouse.path("reports/baselines")).first()
    assert (report.prior_auc, report.boosted_auc) == pytest.approx(
        (0.5, roc_auc(cells, "boosted_score"))
    )
    assert min(report.boosted_auc, roc_auc(cells, "logistic_score")) >= 0.8


def test_markets_with_few_labels_fall_back_to_the_global_model(
    spark, tiny_dir, small_dir
):
    for data_dir in (tiny_dir, small_dir):
        cells = collect_records(modelling.market_gap_models(spark, data_dir))
        labeled_cells = [
            cell for cell in cells if cell["coverage_gap_label"] is not None
        ]
        assert len(cells) == len(run_expected_sql("newest_snapshot", data_dir))
        for market in {cell["market_id"] for cell in cells}:
            market_cells = [
                cell for cell in labeled_cells if cell["market_id"] == market
            ]
            gap_count = sum(cell["coverage_gap_label"] for cell in market_cells)
            expected = (
                ("market", len(market_cells))
                if min(gap_count, len(market_cells) - gap_count) >= 25
                else ("all", len(labeled_cells))
            )
            scopes = {
                (cell["model_scope"], cell["training_cells"])
                for cell in cells
                if cell["market_id"] == market
            }
            assert scopes == {expected}
            assert (
                expected[0] == "all"
                or roc_auc(market_cells, "predicted_gap_score") >= 0.9
            )


def test_market_model_depends_only_on_its_rows_seed_and_settings(spark, small_dir):
    snapshot_df = SourceTables(spark, small_dir).snapshot(RUN_DATE)
    largest_market = max(
        collect_records(market_models.markets_with_enough_labels(snapshot_df)),
        key=lambda market: market["cells"],
    )

    def fit_and_score(cells_df, settings=FAST_BOOSTING_SETTINGS, seed=42, **options):
        markets_df = market_models.markets_with_enough_labels(cells_df)
        trees_df = market_models.fit_market_models(
            get_labeled_rows(cells_df), markets_df, settings, seed
        )
        scored_df = market_models.score_with_market_models(
            cells_df, markets_df, trees_df, **options
        )
        return collect_records(filter_by_market(scored_df, largest_market["market_id"]))

    market_df = filter_by_market(snapshot_df, largest_market["market_id"])
    baseline_scores = fit_and_score(market_df)
    assert (
        len(baseline_scores) == largest_market["cells"]
        and roc_auc(baseline_scores, "predicted_gap_score") >= 0.85
    )
    assert_same_rows(fit_and_score(snapshot_df, max_rows_in_task=50), baseline_scores)
    for variant_scores in (
        fit_and_score(market_df, seed=7),
        fit_and_score(market_df, replace(FAST_BOOSTING_SETTINGS, min_leaf_rows=60)),
    ):
        assert roc_auc(variant_scores, "predicted_gap_score") != roc_auc(
            baseline_scores, "predicted_gap_score"
        )


def create_market_snapshots_df(spark, market_sizes):
    # Synthetic cells: weak signal far from a tower makes a gap likely, and some RSRP values are null or NaN.
    rng, cells = random.Random(1), []
    for market, size in enumerate(market_sizes):
        for _ in range(size):
            rsrp = rng.uniform(-120, -80)
            distance = rng.uniform(0, 10)
            cell = {
                "h3_index": cell_id(len(cells)),
                "market_id": f"market {market}",
                "rsrp_median_dbm": rng.choices([rsrp, None, float("nan")], [18, 1, 1])[
                    0
                ],
                "dist_nearest_tower_km": float(round(distance)),
                "coverage_gap_label": int(rsrp - 2 * distance + rng.gauss(0, 8) < -110),
            }
            cells.append(cell)
    return create_source_df(spark, "feature_snapshots", cells)


def fit_market_trees(cells_df, settings, **options):
    markets_df = market_models.markets_with_enough_labels(cells_df)
    return market_models.fit_market_models(
        get_labeled_rows(cells_df), markets_df, settings, **options
    )


def test_spark_job_count_does_not_grow_with_market_count(spark):
    sc = spark.sparkContext

    def count_jobs(num_markets):
        job_group = f"fitting {num_markets} markets"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            trees = collect_records(
                fit_market_trees(
                    create_market_snapshots_df(spark, [100] * num_markets),
                    FAST_BOOSTING_SETTINGS,
                )
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert len(trees) == num_markets * FAST_BOOSTING_SETTINGS.n_estimators
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Adaptive query execution may plan a join differently, which adds or removes a job.
    assert 0 < count_jobs(12) <= count_jobs(2) + 3


@pytest.mark.parametrize(
    "limits", [{}, {"min_gain": 0.03, "scale_pos_weight": 1.5}, {"max_depth": 0}]
)
def test_market_model_scores_match_mllib(spark, limits):
    settings = BoostingSettings(
        n_estimators=6, learning_rate=0.2, min_leaf_rows=15, **limits
    )
    cells_df = create_market_snapshots_df(spark, [600, 100])
    market_df = filter_by_market(cells_df, "market 0")
    expected_df = boosting.with_probability(
        market_df, boosting.fit_boosted_trees(market_df, settings)
    )
    actual_df = TreeEnsemble(
        filter_by_market(fit_market_trees(cells_df, settings), "market 0")
    ).score(market_df, ["h3_index"])
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns), tolerance=1e-6)


def test_sharding_a_market_produces_identical_trees(spark, like_large_data):
    cells_df = create_market_snapshots_df(spark, [700, 300, 100])
    settings = replace(FAST_BOOSTING_SETTINGS, n_estimators=2, scale_pos_weight=1.7)
    unsharded_trees, sharded_trees = (
        sorted(
            map(
                tuple,
                fit_market_trees(
                    cells_df, settings, max_rows_in_task=max_rows
                ).collect(),
            )
        )
        for max_rows in (1000, 120)
    )
    assert len(unsharded_trees) == 6 and sharded_trees == unsharded_trees


def test_training_partition_count_is_at_least_two_and_scales_with_rows_and_cores():
    cases = [(100, 8), (40_000, 8), (5_000_000, 8), (5_000_000, 400), (5_000_000, 4000)]
    assert [boosting.num_training_partitions(*case) for case in cases] == [
        2,
        8,
        20,
        400,
        1000,
    ]


def test_uplift_model_beats_the_mean_on_held_out_blocks(spark, small_dir, warehouse):
    cells = collect_records(
        modelling.revenue_uplift_model(spark, small_dir, out=warehouse.root)
    )
    labeled_cells = [cell for cell in cells if cell["roi_label_usd"] is not None]
    train_mean = statistics.fmean(
        cell["roi_label_usd"] for cell in labeled_cells if not cell["is_held_out"]
    )
    held_out_cells = [cell for cell in labeled_cells if cell["is_held_out"]]
    mae = statistics.fmean(
        abs(cell["roi_label_usd"] - cell["predicted_uplift_usd"])
        for cell in held_out_cells
    )
    assert mae < 0.8 * statistics.fmean(
        abs(cell["roi_label_usd"] - train_mean) for cell in held_out_cells
    )
    saved_metrics = spark.read.json(
        warehouse.path("uplift_models", {"version": 1}) + "/error"
    ).first()
    assert saved_metrics.mean_absolute_error == pytest.approx(mae)
    block_by_cell = {
        row["h3_index"]: row["block_id"]
        for row in run_expected_sql("cell_blocks", small_dir)
    }
    sorted_blocks = sorted({block_by_cell[cell["h3_index"]] for cell in cells})
    assert all(
        cell["is_held_out"] == (block_by_cell[cell["h3_index"]] in sorted_blocks[4::5])
        for cell in cells
    )
