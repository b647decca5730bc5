"""Model promotion: evaluate a candidate against the champion, writing validation reports before promoting."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL, GAP_SCORE
from gapscout.features.grid import with_density_tier
from gapscout.model.autocorrelation import fold_boundary_morans_i
from gapscout.model.boosting import (
    SEED,
    BoostingSettings,
    to_model_table,
    fit_boosted_trees,
)
from gapscout.model.comparison import CHAMPION, choose_model
from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.folds import get_labeled_rows, split_fold, usable_folds
from gapscout.model.metrics import MIN_RECALL, classification_metrics
from gapscout.model.registry import ModelRegistry, run_partition
from gapscout.model.tuning import prepare_training_folds
from gapscout.operators.spatial import CellIndex
from gapscout.planning.build_list import (
    UpliftDirection,
    rank_in_market,
    get_positive_uplift_builds,
)
from gapscout.planning.hindsight import backtest
from gapscout.planning.scenarios import SCENARIO_COLUMNS, scenario_features
from gapscout.plans.training import record_decision
from gapscout.session import run_concurrently
from gapscout.sources.literals import create_literal_df
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables, filter_by_market
from gapscout.sources.warehouse import Warehouse

CANDIDATE = "candidate"
CANDIDATE_MODELS = "candidate_models"
CANDIDATE_SETTINGS = BoostingSettings(n_estimators=30, max_depth=3, learning_rate=0.2)
# Offset to the most recent Monday that is followed by twelve full months of actual builds.
BACKTEST_AGE = timedelta(weeks=53)

_SCORES = {name: f"{name}_score" for name in (CHAMPION, CANDIDATE)}
_RESULT_SCHEMA = (
    f"h3_index string, density_tier string, {GAP_LABEL} bigint, champion_score double, candidate_score double,"
    " winner string, served_score double"
)


def promote_model(
    tables: SourceTables,
    warehouse: Warehouse,
    feature_date: date,
    min_recall: float = MIN_RECALL,
    settings: BoostingSettings = CANDIDATE_SETTINGS,
    seed: int = SEED,
) -> DataFrame:
    """Hold out the largest fold, train a candidate on the rest, and register it if it wins on the holdout.

    The champion is the model registered before this date's promotion, so a rerun makes the same
    comparison. Returns the scored holdout cells, or an empty DataFrame if there are no usable folds.
    """
    spark = warehouse.spark
    registry = ModelRegistry(warehouse)
    try:
        champion = registry.registered_model(feature_date, disregarding=CANDIDATE)
    except LookupError:
        registry.enter(
            tables.read("model_trees").filter(F.col("model_name") == CHAMPION), CHAMPION
        )
        champion = registry.registered_model(feature_date, disregarding=CANDIDATE)
    folded = prepare_training_folds(get_labeled_rows(tables.snapshot(feature_date)))
    fold_sizes = usable_folds(folded)
    if not fold_sizes:
        return create_literal_df(spark, [], _RESULT_SCHEMA)
    holdout_fold = max(fold_sizes, key=fold_sizes.get)
    train, held_out = split_fold(folded, holdout_fold)
    model_table = to_model_table(spark, fit_boosted_trees(train, settings, seed))
    trees = warehouse.replace(
        CANDIDATE_MODELS, model_table, {"feature_date": feature_date}
    )
    candidate = TreeEnsemble(trees, CANDIDATE)

    for model, column in zip((champion, candidate), _SCORES.values()):
        held_out = model.score(held_out, held_out.columns).withColumnRenamed(
            GAP_SCORE, column
        )
    scored = materialize(held_out)
    stack_args = ", ".join(f"'{name}', {column}" for name, column in _SCORES.items())
    model_scores = scored.selectExpr(
        "market_id", GAP_LABEL, f"stack(2, {stack_args}) AS (model_name, {GAP_SCORE})"
    )
    holdout_split = folded.withColumn(
        "fold", F.when(F.col("fold") == holdout_fold, F.col("fold"))
    )
    write_reports = partial(
        write_validation_reports,
        tables,
        warehouse,
        candidate,
        model_scores,
        holdout_split,
        feature_date,
    )
    decision, _ = run_concurrently(
        spark,
        [lambda: materialize(choose_model(model_scores, min_recall)), write_reports],
    )

    is_promoted = not decision.filter(
        F.col("promoted") & (F.col("model_name") == CANDIDATE)
    ).isEmpty()
    record_decision(decision, warehouse, feature_date)
    if is_promoted:
        registry.enter(trees, CANDIDATE, feature_date)
    else:
        registry.withdraw(CANDIDATE, feature_date)
    output_columns = [
        "h3_index",
        "density_tier",
        GAP_LABEL,
        *_SCORES.values(),
        "winner",
    ]
    scored_with_winner = scored.withColumn(
        "winner", F.lit(CANDIDATE if is_promoted else CHAMPION)
    )
    cells = with_density_tier(scored_with_winner, tables.read("markets"))
    served_scores = registry.registered_model(feature_date).score(
        cells.select(*output_columns, *FEATURE_NAMES), output_columns
    )
    return served_scores.withColumnRenamed(GAP_SCORE, "served_score")


def write_validation_reports(
    tables: SourceTables,
    warehouse: Warehouse,
    model: TreeEnsemble,
    held_out: DataFrame,
    folded: DataFrame,
    feature_date: date,
    market_id: str | None = None,
) -> None:
    """Write a model's pre-deployment validation reports.

    The reports cover classification metrics for the ``held_out`` scores by ``model_name``, overall and per
    density tier; spatial autocorrelation of labels across fold boundaries (Moran's I); and a backtest of
    the past year's built sites against the build list that the model would have produced a year ago.
    """
    grid = tables.read("grid_cells")
    list_date = feature_date - BACKTEST_AGE

    def compute_tier_metrics() -> DataFrame:
        tiered_scores = with_density_tier(held_out, tables.read("markets"))
        scores_with_overall = tiered_scores.withColumn(
            "density_tier", F.expr("explode(array(density_tier, 'all'))")
        )
        return classification_metrics(
            scores_with_overall, ["model_name", "density_tier"]
        )

    def run_backtest() -> DataFrame:
        snapshot = materialize(tables.snapshot(list_date, market_id=market_id))
        predictions = model.score(scenario_features(snapshot), keep=SCENARIO_COLUMNS)
        historical_list = rank_in_market(
            get_positive_uplift_builds(
                predictions, snapshot, UpliftDirection.GAP_REDUCTION
            )
        )
        return filter_by_market(
            backtest(
                historical_list,
                tables.read("network_inventory"),
                CellIndex(grid),
                list_date,
            ),
            market_id,
        )

    report_builders = {
        "model_metrics": compute_tier_metrics,
        "model_boundary": partial(
            fold_boundary_morans_i, folded.drop("market_id"), grid
        ),
        "model_backtest": run_backtest,
    }

    def write_report(name: str) -> None:
        warehouse.write_report(
            name,
            report_builders[name](),
            {**run_partition(feature_date, market_id), "model": model.name},
        )

    run_concurrently(
        warehouse.spark, [partial(write_report, name) for name in report_builders]
    )
