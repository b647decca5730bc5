"""Training jobs. Each saves its model, hyperparameters and evaluation metrics."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL, GAP_SCORE, GAP_THRESHOLD
from gapscout.model import comparison, market_models, uplift
from gapscout.model.boosting import (
    SEED,
    SETTINGS_SCHEMA,
    BoostingSettings,
    to_model_table,
    fit_boosted_trees,
)
from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.folds import N_FOLDS, fold_report, get_labeled_rows
from gapscout.model.metrics import METRICS, MIN_RECALL
from gapscout.model.registry import ModelRegistry, run_partition
from gapscout.model.tuning import (
    N_TRIALS,
    SearchResult,
    SearchSpace,
    average_fold_metrics,
    prepare_training_folds,
    tune_model,
)
from gapscout.operators.skew import LookupTable
from gapscout.session import run_concurrently
from gapscout.sources.literals import create_literal_df
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables
from gapscout.sources.warehouse import Warehouse

TRAINING_SETS = "training_sets"
TUNING_TRIALS = "tuning_trials"
MARKET_MODELS = "market_models"
SHARED_MARKET_MODEL = "shared_market_model"
UPLIFT_MODELS = "uplift_models"
MODEL_AUDIT = "model_audit"

_CELL_COLUMNS = ("h3_index", "market_id", GAP_LABEL)
_RUN_SCHEMA = (
    "scope string, feature_date date, market_id string, n_folds bigint, n_trials bigint, n_samples bigint,"
    f" n_features bigint, label_positive_rate double, threshold double, {SETTINGS_SCHEMA},"
    f" {', '.join(f'{metric} double' for metric in METRICS)}, min_recall double, is_promotable boolean"
)


@dataclass(frozen=True)
class TrainingOptions:
    """Hyperparameter search options and the minimum required recall for the gap model."""

    n_folds: int = N_FOLDS
    n_trials: int = N_TRIALS
    space: SearchSpace = SearchSpace()
    min_recall: float = MIN_RECALL
    seed: int = SEED


@dataclass(frozen=True)
class TrainedModel:
    """A saved model reloaded from the warehouse, with its cross-validation results."""

    model: TreeEnsemble
    folded: DataFrame
    held_out: DataFrame
    is_promotable: bool

    def score_cells(self, snapshot: DataFrame) -> DataFrame:
        """Return each cell's final model score alongside its out-of-fold score."""
        out_of_fold = self.held_out.selectExpr(
            "h3_index", "fold", f"{GAP_SCORE} AS held_out_score"
        )
        scored = self.model.score(snapshot, keep=_CELL_COLUMNS)
        return scored.join(out_of_fold, "h3_index", "left").select(
            *_CELL_COLUMNS, "fold", "held_out_score", GAP_SCORE
        )


def export_training_set(
    tables: SourceTables,
    warehouse: Warehouse,
    feature_date: date,
    market_id: str | None = None,
) -> DataFrame:
    """Write a date's labeled cells with their spatial block, so that a model can be traced to its exact input."""
    labeled = get_labeled_rows(tables.snapshot(feature_date, market_id=market_id))
    return warehouse.replace(
        TRAINING_SETS, labeled, run_partition(feature_date, market_id)
    )


def search_settings(
    training_folds: DataFrame,
    warehouse: Warehouse,
    feature_date: date,
    market_id: str | None,
    options: TrainingOptions,
) -> SearchResult:
    """Tune the gap model's hyperparameters and write all trials, with the best one flagged."""
    search = tune_model(training_folds, options.n_trials, options.space, options.seed)
    warehouse.replace(
        TUNING_TRIALS, search.trials.coalesce(1), run_partition(feature_date, market_id)
    )
    return search


def train_gap_model(
    tables: SourceTables,
    warehouse: Warehouse,
    feature_date: date,
    market_id: str | None = None,
    options: TrainingOptions = TrainingOptions(),
) -> TrainedModel | None:
    """Export the training set, tune with spatial block cross-validation, refit on the full set and save the model.

    Every run is recorded with a recall report. A run whose held-out recall is null or below the minimum is
    marked as not promotable. If there are no labeled cells, no model is saved and ``None`` is returned.
    """
    spark = warehouse.spark
    registry = ModelRegistry(warehouse)
    partition = run_partition(feature_date, market_id)
    labeled = export_training_set(tables, warehouse, feature_date, market_id)
    summary = warehouse.write_report(
        "folds", fold_report(labeled, options.n_folds), partition
    ).first()
    training_folds = prepare_training_folds(labeled, options.n_folds)
    search = search_settings(
        training_folds, warehouse, feature_date, market_id, options
    )
    if summary is not None:
        fitted_model = fit_boosted_trees(labeled, search.best, options.seed)
        registry.save_model(
            to_model_table(spark, fitted_model), feature_date, market_id
        )

    metrics = average_fold_metrics(search.fold_metrics).first()
    is_promotable = (
        metrics.gap_recall is not None and metrics.gap_recall >= options.min_recall
    )
    run_metadata = {
        **partition,
        "market_id": market_id,
        "n_folds": summary.usable_folds if summary else 0,
        "n_trials": options.n_trials,
        "n_samples": summary.n_samples if summary else 0,
        "n_features": len(FEATURE_NAMES),
        "label_positive_rate": summary.label_positive_rate if summary else None,
        "threshold": GAP_THRESHOLD,
        **asdict(search.best),
        **metrics.asDict(),
        "min_recall": options.min_recall,
        "is_promotable": is_promotable,
    }
    run_df = create_literal_df(spark, [run_metadata], _RUN_SCHEMA)
    registry.record_run(run_df)
    warehouse.write_report(
        "recall",
        run_df.selectExpr(*METRICS, "min_recall", "is_promotable AS passed"),
        partition,
    )
    if summary is None:
        return None
    return TrainedModel(
        registry.load_model(feature_date, market_id),
        training_folds,
        search.held_out,
        is_promotable,
    )


def train_market_models(
    tables: SourceTables,
    warehouse: Warehouse,
    feature_date: date,
    settings: BoostingSettings = BoostingSettings(learning_rate=0.2),
    seed: int = SEED,
) -> DataFrame:
    """Train and save a model per market with enough labels and a shared fallback for the rest, then score all cells."""
    spark = warehouse.spark
    partition = {"feature_date": feature_date}
    snapshot = materialize(tables.snapshot(feature_date))
    labeled = get_labeled_rows(snapshot)
    eligible_markets = materialize(market_models.markets_with_enough_labels(snapshot))
    fallback_cells = LookupTable(eligible_markets, ["market_id"]).attach_to(
        snapshot, "left_anti"
    )

    def fit_and_score_per_market() -> DataFrame:
        fitted_models = market_models.fit_market_models(
            labeled, eligible_markets, settings, seed
        )
        saved_models = warehouse.replace(
            MARKET_MODELS, fitted_models, partition, order_by=["market_id", "tree_no"]
        )
        scored = market_models.score_with_market_models(
            snapshot, eligible_markets, saved_models
        )
        return scored.withColumn("model_scope", F.lit("market"))

    def fit_and_score_shared() -> DataFrame:
        model_table = to_model_table(spark, fit_boosted_trees(labeled, settings, seed))
        saved_model = TreeEnsemble(
            warehouse.replace(SHARED_MARKET_MODEL, model_table, partition)
        )
        scored = saved_model.score(fallback_cells, keep=_CELL_COLUMNS)
        return scored.selectExpr(
            "*", "'all' AS model_scope", f"{labeled.count()}L AS training_cells"
        )

    jobs = (
        [fit_and_score_per_market]
        if fallback_cells.isEmpty()
        else [fit_and_score_per_market, fit_and_score_shared]
    )
    scores = reduce(DataFrame.unionByName, run_concurrently(spark, jobs))
    return scores.select(*_CELL_COLUMNS, "model_scope", "training_cells", GAP_SCORE)


def train_uplift_model(
    tables: SourceTables, warehouse: Warehouse, feature_date: date, seed: int = SEED
) -> DataFrame:
    """Train and save a new version of the revenue model with its holdout error, and predict each cell's uplift."""
    cells = materialize(uplift.mark_holdout_blocks(tables.snapshot(feature_date)))
    model = uplift.fit_uplift_model(cells, seed)
    predictions = materialize(uplift.predict_uplift(cells, model))
    version = len(warehouse.partition_values(UPLIFT_MODELS, "version")) + 1
    path = warehouse.path(UPLIFT_MODELS, {"version": version})
    holdout_error = uplift.compute_holdout_error(predictions).withColumn(
        "feature_date", F.lit(feature_date)
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: model.save(f"{path}/model"),
            lambda: holdout_error.write.json(f"{path}/error"),
        ],
    )
    return predictions


def compare_with_baselines(
    tables: SourceTables, warehouse: Warehouse, feature_date: date
) -> DataFrame:
    """Score a held-out region with the gap model and two baselines, and report whether the model outperforms them."""
    training_folds = prepare_training_folds(
        get_labeled_rows(tables.snapshot(feature_date))
    )
    scores = materialize(comparison.holdout_baselines(training_folds))
    warehouse.write_report(
        "baselines", comparison.baseline_report(scores), {"feature_date": feature_date}
    )
    return scores


def audit_saved_models(
    tables: SourceTables,
    warehouse: Warehouse,
    feature_date: date,
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Compare the saved models on a date's labels, and append the decision to the audit table."""
    labeled = get_labeled_rows(tables.snapshot(feature_date))
    decision = materialize(
        comparison.champion_challenger(labeled, tables.read("model_trees"), min_recall)
    )
    record_decision(decision, warehouse, feature_date)
    return decision


def record_decision(
    decision: DataFrame, warehouse: Warehouse, feature_date: date
) -> None:
    """Append a model comparison result to the audit table."""
    audit_cols = {
        "feature_date": F.lit(feature_date),
        "decided_at": F.current_timestamp(),
    }
    warehouse.append(MODEL_AUDIT, decision.withColumns(audit_cols))
