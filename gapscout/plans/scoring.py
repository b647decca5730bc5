"""Scoring steps from a feature snapshot to a published build list. Rerunning a step overwrites that date's rows.

With a ``market_id``, a step overwrites only that market's rows for the date and preserves the other markets.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.explanations import explain_cells
from gapscout.model.registry import market_scope
from gapscout.operators.spatial import CellIndex
from gapscout.planning import lookups
from gapscout.planning.build_list import (
    OPTION_COLUMNS,
    RANKS,
    UpliftDirection,
    rank_builds,
    get_positive_uplift_builds,
)
from gapscout.planning.requests import (
    SUBMITTED,
    buildable_cells,
    resolve_requests,
    score_request_scenarios,
)
from gapscout.planning.scenarios import (
    SCENARIO_COLUMNS,
    scenario_candidates,
    scenario_features,
)
from gapscout.session import run_concurrently, get_shuffle_partitions
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables, filter_by_market
from gapscout.sources.warehouse import Warehouse

SCENARIOS = "scenario_features"
PREDICTIONS = "scenario_predictions"
CELL_SCORES = "coverage_opportunity_scores"
LATEST_SCORES = "latest_cell_scores"
ATTRIBUTIONS = "shap_values"
BUILD_LIST = "ranked_build_list"
ANSWERS = "what_if_answers"
REFUSALS = "what_if_refusals"

_SCENARIO_ORDER = ("h3_index", "intervention_type")
_LIST_ORDER = ("roi_rank_global", *_SCENARIO_ORDER)
ATTRIBUTION_SCHEMA = "h3_index string, run_date date, feature_name string, shap_value float, base_value float"


def _with_scored_at(df: DataFrame) -> DataFrame:
    return df.withColumn("scored_at", F.current_timestamp())


def _rank_for_output(scored_builds: DataFrame) -> DataFrame:
    return rank_builds(scored_builds).selectExpr(*OPTION_COLUMNS, *RANKS, "scored_at")


def write_scenarios(
    snapshot: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    market_id: str | None = None,
) -> DataFrame:
    """Write a date's scenarios sorted by cell. Cells are range-partitioned before being expanded into scenarios."""
    cells = scenario_candidates(filter_by_market(snapshot, market_id))
    scenarios = scenario_features(
        cells.repartitionByRange(get_shuffle_partitions(warehouse.spark), "h3_index")
    )
    return warehouse.replace_market(
        SCENARIOS, scenarios, {"scenario_date": run_date}, market_id, _SCENARIO_ORDER
    )


def predict(scenarios: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Predict the gap probability for each scenario and add a ``scored_at`` timestamp."""
    return _with_scored_at(model.score(scenarios, keep=SCENARIO_COLUMNS))


def write_predictions(
    scenarios: DataFrame,
    model: TreeEnsemble,
    warehouse: Warehouse,
    run_date: date,
    market_id: str | None = None,
) -> DataFrame:
    """Write the predicted gap probability for each scenario."""
    predictions = predict(filter_by_market(scenarios, market_id), model)
    return warehouse.replace_market(
        PREDICTIONS, predictions, {"scenario_date": run_date}, market_id
    )


def write_cell_scores(
    predictions: DataFrame,
    model: TreeEnsemble,
    warehouse: Warehouse,
    run_date: date,
    market_id: str | None = None,
) -> DataFrame:
    """Write each cell's baseline score with the name of the model that produced it."""
    partition = {"scenario_date": run_date}
    scores_with_model = lookups.cell_scores(predictions).withColumn(
        "model_name", F.lit(model.name)
    )
    scores = warehouse.replace_market(
        CELL_SCORES, scores_with_model, partition, market_id
    )
    warehouse.mark_complete(CELL_SCORES, partition)
    return scores.drop("model_name")


def merge_latest_scores(scores: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert scores from any dates into the one-row-per-cell table. Older scores never overwrite newer ones."""
    existing_scores = warehouse.current_version(LATEST_SCORES)
    all_scores = (
        scores if existing_scores is None else scores.unionByName(existing_scores)
    )
    return warehouse.publish_version(
        LATEST_SCORES, lookups.latest_cell_score(all_scores)
    )


def write_attributions(
    snapshot: DataFrame,
    model: TreeEnsemble,
    warehouse: Warehouse,
    run_date: date,
    market_id: str | None = None,
) -> DataFrame:
    """Write SHAP attributions for a date's cells and return the full date partition."""
    partition = {"run_date": run_date}
    cells = filter_by_market(snapshot, market_id)
    attributions = explain_cells(cells, model)
    if market_id is not None:
        retained = warehouse.read(ATTRIBUTIONS, partition, ATTRIBUTION_SCHEMA).join(
            cells, "h3_index", "left_anti"
        )
        attributions = attributions.unionByName(retained)
    return warehouse.replace(ATTRIBUTIONS, attributions, partition)


def publish_build_list(
    predictions: DataFrame,
    snapshot: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    market_id: str | None = None,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
) -> DataFrame:
    """Write a date's build list sorted by global rank and return the full list.

    When a single market is published, existing rows for other markets change only in their global rank.
    """
    partition = {"scenario_date": run_date}
    run_predictions = filter_by_market(predictions, market_id).filter(
        F.col("scenario_date") == run_date
    )
    builds = _with_scored_at(
        get_positive_uplift_builds(run_predictions, snapshot, direction)
    )
    if market_id is not None:
        builds = builds.unionByName(
            warehouse.other_markets(BUILD_LIST, partition, market_id, builds.schema)
        )
    published = warehouse.replace(
        BUILD_LIST, _rank_for_output(builds), partition, _LIST_ORDER
    )
    warehouse.mark_complete(BUILD_LIST, partition)
    return published


def backfill_build_lists(
    tables: SourceTables,
    warehouse: Warehouse,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
    resume: bool = False,
) -> DataFrame:
    """Backfill the build list for every scored date in one pass and return the full history.

    With ``resume``, dates already marked complete are skipped.
    """
    is_pending = ~F.col("scenario_date").isin(
        warehouse.complete_dates(BUILD_LIST, "scenario_date") if resume else []
    )
    pending_dates = (
        tables.read(PREDICTIONS).filter(is_pending).select("scenario_date").distinct()
    )
    partitions = [row.asDict() for row in pending_dates.collect()]
    history = _rank_for_output(
        _with_scored_at(
            get_positive_uplift_builds(
                tables.predictions().filter(is_pending), tables.snapshot(), direction
            )
        )
    )
    warehouse.replace_partitions(
        BUILD_LIST, history, ["scenario_date"], _LIST_ORDER, even_if_empty=partitions
    )
    for partition in partitions:
        warehouse.mark_complete(BUILD_LIST, partition)
    return warehouse.read(BUILD_LIST, schema=history.schema)


def export_ranked_list(
    ranked: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    market_id: str | None = None,
) -> None:
    """Export the ranked list for one or all markets as CSV with a header row, for planners' spreadsheets."""
    partition = {"scenario_date": run_date, "scope": market_scope(market_id)}
    sort_cols = ["market_id", "list_position"]
    warehouse.replace(
        "exports/ranked_list",
        ranked.repartition("market_id"),
        partition,
        sort_cols,
        file_format="csv",
    )


def answer_requests(
    requests: DataFrame,
    grid: DataFrame,
    snapshot: DataFrame,
    model: TreeEnsemble,
    warehouse: Warehouse,
    run_date: date,
) -> DataFrame:
    """Score what-if requests, write the results and rejection reasons, and return this batch's results.

    Both tables are partitioned by date and model. Within a partition, resubmitted requests are
    rescored and overwritten, while other requests from earlier calls are preserved.
    """
    resolved = materialize(
        resolve_requests(requests, CellIndex(grid), buildable_cells(snapshot))
    )
    rejected = resolved.filter(f"status != '{SUBMITTED}'").selectExpr(
        "request_id", "status AS reason", "h3_index"
    )
    partition = {"run_date": run_date, "model_name": model.name}

    def upsert(table: str, df: DataFrame) -> DataFrame:
        if not warehouse.exists(table, partition):
            return warehouse.replace(table, df, partition)
        retained = warehouse.read(table, partition, df.schema).join(
            resolved, "request_id", "left_anti"
        )
        return warehouse.replace(table, df.unionByName(retained), partition).join(
            resolved, "request_id", "left_semi"
        )

    writes = [
        lambda: upsert(ANSWERS, score_request_scenarios(resolved, snapshot, model)),
        lambda: upsert(REFUSALS, rejected),
    ]
    return run_concurrently(warehouse.spark, writes)[0]
