"""Queries for training sets, cross-validation folds, model training, evaluation and explainability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.features.grid import with_density_tier
from gapscout.model import autocorrelation, explanations, folds, metrics, tuning
from gapscout.model.boosting import BoostingSettings
from gapscout.model.comparison import CHAMPION
from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.folds import N_FOLDS, get_labeled_rows
from gapscout.model.metrics import MIN_RECALL
from gapscout.model.tuning import SearchSpace
from gapscout.planning.build_list import UpliftDirection
from gapscout.plans import promotion, scoring, training
from gapscout.plans.serving import BuildLists
from gapscout.plans.training import TrainingOptions
from gapscout.queries.defaults import (
    LAST_RUN_DATE,
    RUN_DATE,
    load_saved_model,
    open_warehouse,
)
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables


def _load_labeled_rows(spark: SparkSession, data_dir: str, *dates: date) -> DataFrame:
    return get_labeled_rows(SourceTables(spark, data_dir).snapshot(*dates))


def _load_historical_scores(tables: SourceTables, *dates: date) -> DataFrame:
    return metrics.join_scores_with_labels(
        tables.predictions(*dates), tables.snapshot(*dates)
    )


def export_training_set_job(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    market_id: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write a date's labelled cells and their spatial blocks to Parquet, and read them back.

    Snapshots may be corrected later; the export preserves the exact data a model was trained on.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    return training.export_training_set(tables, warehouse, feature_date, market_id)


def assign_block_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return the block and cross-validation fold of each labelled cell.

    Adjacent cells are highly correlated, so folds are assigned by block. Blocks left over from the
    even split have no fold and are always in the training set.
    """
    folds_df = folds.assign_block_folds(
        _load_labeled_rows(spark, data_dir, feature_date), n_folds
    )
    return folds_df.select("h3_index", "market_id", "block_id", "fold")


def fold_splits(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    n_folds: int = N_FOLDS,
    out: str | None = None,
) -> DataFrame:
    """Write the labelled cells with their features and fold, and summarize each train/test split.

    Rows are stored once; use ``model.folds.split_fold`` to derive any fold's train and test sets.
    """
    folds_df = folds.assign_block_folds(
        _load_labeled_rows(spark, data_dir, feature_date), n_folds
    )
    stored_df = open_warehouse(spark, out).replace(
        "fold_rows", folds_df, {"feature_date": feature_date}, order_by=["fold"]
    )
    return folds.summarize_fold_splits(stored_df, n_folds)


def fold_report(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = N_FOLDS,
    out: str | None = None,
) -> DataFrame:
    """Write a JSON report on the size, gap rate and blocks of each date's training set.

    Check it before a long hyperparameter search: too few or very small blocks make cross-validation unreliable.
    """
    report_df = materialize(
        folds.fold_report(_load_labeled_rows(spark, data_dir), n_folds)
    )
    scoped_df = report_df.withColumn("scope", F.lit("all"))
    open_warehouse(spark, out).replace_partitions(
        "reports/folds", scoped_df, ["scope", "feature_date"], file_format="json"
    )
    return report_df


def market_morans_i(
    spark: SparkSession, data_dir: str, *, feature_date: date = RUN_DATE
) -> DataFrame:
    """Compute the spatial autocorrelation of gap labels in each market.

    Moran's I is near 1 when adjacent cells share a label, and near ``expected_i`` when labels are
    randomly distributed. High autocorrelation is the reason for using spatial folds.
    """
    grid_df = SourceTables(spark, data_dir).read("grid_cells")
    return autocorrelation.market_morans_i(
        _load_labeled_rows(spark, data_dir, feature_date), grid_df
    )


def fold_boundary_morans_i(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute the spatial autocorrelation of labels across each fold's boundary.

    High values indicate leakage between the train and test sets, which inflates that fold's metrics.
    """
    folds_df = folds.assign_block_folds(
        _load_labeled_rows(spark, data_dir, feature_date), n_folds
    )
    return autocorrelation.fold_boundary_morans_i(
        folds_df, SourceTables(spark, data_dir).read("grid_cells")
    )


def block_cross_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Evaluate a small gap model with spatial block cross-validation, returning per-fold and mean metrics.

    The row with fold -1 holds the unweighted means over the folds that contain at least one gap.
    """
    settings = BoostingSettings(
        n_estimators=20, max_depth=3, learning_rate=0.1, scale_pos_weight=2.0
    )
    training_folds = tuning.prepare_training_folds(
        _load_labeled_rows(spark, data_dir, feature_date), n_folds
    )
    return tuning.block_cross_validate(training_folds, settings)


def tune_gap_model(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    n_trials: int = 4,
    min_trees: int = 10,
    max_trees: int = 30,
    out: str | None = None,
) -> DataFrame:
    """Run a random hyperparameter search on spatial folds and write the trials; the default search is short.

    All trials use the same folds, and the one with the highest mean ROC AUC is marked best. The CLI
    defaults to the full search of 50 trials with 200 to 1,000 trees.
    """
    options = TrainingOptions(
        n_trials=n_trials, space=SearchSpace(n_estimators=(min_trees, max_trees))
    )
    training_folds = tuning.prepare_training_folds(
        _load_labeled_rows(spark, data_dir, feature_date)
    )
    search_result = training.search_settings(
        training_folds, open_warehouse(spark, out), feature_date, None, options
    )
    return search_result.trials.drop("min_leaf_rows", "min_gain")


def train_gap_model_job(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    market_id: str | None = None,
    n_folds: int = N_FOLDS,
    n_trials: int = 3,
    min_trees: int = 10,
    max_trees: int = 30,
    out: str | None = None,
) -> DataFrame:
    """Fit and save the gap model after a short hyperparameter search, then score every cell with the saved model.

    ``held_out_score`` is the out-of-fold prediction and should be used for evaluation.
    The run is recorded, and marked as not promotable if its held-out recall is below 0.70.
    """
    tables = SourceTables(spark, data_dir)
    options = TrainingOptions(
        n_folds, n_trials, SearchSpace(n_estimators=(min_trees, max_trees))
    )
    trained_model = training.train_gap_model(
        tables, open_warehouse(spark, out), feature_date, market_id, options
    )
    if trained_model is None:
        raise ValueError(f"there are no labelled cells on {feature_date}")
    return trained_model.score_cells(tables.snapshot(feature_date, market_id=market_id))


def market_gap_models(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Score every cell with a per-market model, falling back to a shared model where labels are insufficient.

    Gaps have different causes in dense and rural markets. A market needs at least 25 labelled cells of
    each class to get its own model.
    """
    return training.train_market_models(
        SourceTables(spark, data_dir), open_warehouse(spark, out), feature_date
    )


def holdout_baselines(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Score a held-out region with boosted trees, logistic regression and a constant gap rate baseline.

    A stored report shows whether the boosted model justifies its complexity by outperforming both baselines.
    """
    return training.compare_with_baselines(
        SourceTables(spark, data_dir), open_warehouse(spark, out), feature_date
    )


def revenue_uplift_model(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Predict the revenue uplift of a build in each cell, using a model trained on past builds.

    Every fifth block is held out, and the holdout error is saved with the model.
    """
    return training.train_uplift_model(
        SourceTables(spark, data_dir), open_warehouse(spark, out), feature_date
    )


def champion_challenger(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    min_recall: float = MIN_RECALL,
    out: str | None = None,
) -> DataFrame:
    """Evaluate every saved model against a date's labels, and record which one should be served.

    Selects the highest ROC AUC among the models that meet ``min_recall``; ties go to the champion.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    return training.audit_saved_models(tables, warehouse, feature_date, min_recall)


def model_promotion_job(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE,
    min_recall: float = MIN_RECALL,
    out: str | None = None,
) -> DataFrame:
    """Train a candidate, compare it with the registered model on a held-out region, and register the winner.

    ``out`` holds the registry, which is initialized with the saved champion. Per-tier metrics, leakage
    across the holdout boundary and a backtest are written first. ``served_score`` comes from the model
    that is registered after the comparison.
    """
    return promotion.promote_model(
        SourceTables(spark, data_dir),
        open_warehouse(spark, out),
        feature_date,
        min_recall,
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision for each historical run.

    Both metrics are exact and independent of the decision threshold.
    """
    metrics_df = metrics.classification_metrics(
        _load_historical_scores(SourceTables(spark, data_dir)), ["scenario_date"]
    )
    return metrics_df.select(
        "scenario_date", "cells", "gap_cells", "roc_auc", "average_precision"
    )


def check_recall_threshold(
    spark: SparkSession, data_dir: str, *, min_recall: float = MIN_RECALL
) -> DataFrame:
    """Compute each historical run's confusion counts at the decision threshold, and check it meets ``min_recall``.

    Recall is the only criterion, because a missed gap costs more than a wasted site visit. The latest
    passing run is marked current.
    """
    tables = SourceTables(spark, data_dir)
    return metrics.evaluate_recall_gate(
        _load_historical_scores(tables), tables.read("scenario_predictions"), min_recall
    )


def precision_recall_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Compute a run's precision and recall at every possible decision threshold.

    Used for threshold selection: the highest threshold that meets ``min_recall`` is flagged.
    """
    return metrics.precision_recall_curve(
        _load_historical_scores(SourceTables(spark, data_dir), run_date), min_recall
    )


def metrics_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each historical run's classification metrics for urban, suburban and rural markets.

    Most cells are urban, so national metrics can hide poor performance in rural markets.
    """
    tables = SourceTables(spark, data_dir)
    scores_df = with_density_tier(
        _load_historical_scores(tables), tables.read("markets")
    )
    return metrics.classification_metrics(scores_df, ["scenario_date", "density_tier"])


def explain_cells_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model: str = CHAMPION,
    out: str | None = None,
) -> DataFrame:
    """Compute and write the feature attributions for each cell's score.

    Attributions are exact Shapley values in log-odds, since approximations could change the feature
    ranking. Together with ``base_value`` they sum to the cell's log-odds.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    ensemble = load_saved_model(tables, warehouse, model, run_date)
    return scoring.write_attributions(
        tables.snapshot(run_date), ensemble, warehouse, run_date
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model: str = CHAMPION,
) -> DataFrame:
    """Compute a model's feature importance per market.

    Features that describe a hypothetical tower are flagged as synthetic to show how much the model relies on them.
    """
    tables = SourceTables(spark, data_dir)
    ensemble = TreeEnsemble.named(tables.read("model_trees"), model)
    return explanations.feature_importance(tables.snapshot(run_date), ensemble)


def top_attributions(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    model: str = CHAMPION,
    max_rank: int = 100,
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Return the top ten feature attributions for the highest-ranked cells on each market's build list.

    Shows planners why a location was recommended.
    """
    tables = SourceTables(spark, data_dir)
    snapshot_df = tables.snapshot(run_date)
    ensemble = TreeEnsemble.named(tables.read("model_trees"), model)
    ranked_df = BuildLists(tables, direction).ranked(run_date)
    return explanations.explain_top_cells(ranked_df, snapshot_df, ensemble, max_rank)
