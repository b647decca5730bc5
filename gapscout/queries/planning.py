"""Queries for scenarios, the ranked build list, and the lookups and reports derived from it.

Reports use the build list published for their date in one of the input directories. If none exists,
or a ``direction`` is given, the list is computed from the stored predictions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.features import labels
from gapscout.ingest.geospatial import assign_records_to_cells
from gapscout.model.comparison import CHAMPION
from gapscout.model.ensemble import TreeEnsemble
from gapscout.model.explanations import compute_attribution_arrays
from gapscout.operators.spatial import CellIndex
from gapscout.operators.versions import get_earliest_records
from gapscout.planning import (
    churn,
    coverage_map,
    hindsight,
    lookups,
    portfolio,
    requests,
)
from gapscout.planning.build_list import (
    UpliftDirection,
    build_list,
    compute_scenario_roi,
)
from gapscout.planning.scenarios import SMALL_CELL, scenario_features
from gapscout.plans import scoring
from gapscout.plans.serving import BuildLists
from gapscout.queries.defaults import (
    LAST_RUN_DATE,
    RUN_DATE,
    YEAR_AGO_DATE,
    load_saved_model,
    open_warehouse,
)
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import PREDICTION_KEY, SourceTables, filter_by_market
from gapscout.streaming.requests import (
    REQUEST_STATUS,
    REQUEST_STATUS_SCHEMA,
    start_request_status,
)
from gapscout.streaming.runner import StreamRunner, await_termination


def _load_run_inputs(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return the current predictions and feature snapshot for ``run_date``."""
    tables = SourceTables(spark, data_dir)
    return tables.predictions(run_date), tables.snapshot(run_date)


def _create_build_lists(
    spark: SparkSession, data_dir: str, direction: UpliftDirection | None
) -> BuildLists:
    return BuildLists(SourceTables(spark, data_dir), direction)


def scenario_features_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    market_id: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write each buildable cell's features for the baseline and each of the four build scenarios.

    Type 0 is the no-build baseline against which the builds are later compared. Cells that are or may
    be restricted are excluded.
    """
    snapshot_df = SourceTables(spark, data_dir).snapshot(run_date)
    return scoring.write_scenarios(
        snapshot_df, open_warehouse(spark, out), run_date, market_id
    )


def score_scenarios_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model: str = CHAMPION,
    out: str | None = None,
) -> DataFrame:
    """Score all scenarios for a date with a saved model, and write the gap probabilities.

    ROI is computed in a separate step, so its formula can change without rescoring.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    scenarios_df = scenario_features(tables.snapshot(run_date))
    ensemble = load_saved_model(tables, warehouse, model, run_date)
    return scoring.write_predictions(scenarios_df, ensemble, warehouse, run_date).drop(
        "scored_at"
    )


def build_list_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    market_id: str | None = None,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
    out: str | None = None,
) -> DataFrame:
    """Compute ROI for a date's scored scenarios, rank the qualifying builds by ROI, and publish the list.

    A build's annual revenue is its score uplift applied as a fraction of the cell's revenue, and its ROI
    is that revenue divided by its cost. Builds with unknown ROI stay on the list and rank last.
    """
    predictions_df, snapshot_df = _load_run_inputs(spark, data_dir, run_date)
    warehouse = open_warehouse(spark, out)
    published_df = scoring.publish_build_list(
        predictions_df, snapshot_df, warehouse, run_date, market_id, direction
    )
    return published_df.drop("scored_at")


def build_list_gap_reduction(
    spark: SparkSession, data_dir: str, *, run_date: date = LAST_RUN_DATE
) -> DataFrame:
    """Return the build list with uplift defined as a reduction in gap probability instead of a score increase.

    For a given date, the two lists are disjoint.
    """
    return build_list(
        *_load_run_inputs(spark, data_dir, run_date), UpliftDirection.GAP_REDUCTION
    )


def build_list_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
    resume: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Backfill the build list for every date that has predictions; ``resume`` skips dates already written.

    Drift checks and backtests need the historical lists. ROI and ranks are computed independently per date.
    """
    history_df = scoring.backfill_build_lists(
        SourceTables(spark, data_dir), open_warehouse(spark, out), direction, resume
    )
    return history_df.drop("scored_at")


def build_list_market_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    market_id: str | None = None,
    direction: UpliftDirection | None = None,
    out: str | None = None,
) -> DataFrame:
    """Merge one market's corrected predictions into a published build list, defaulting to the largest market.

    If the date has no list yet, one is first published from the earliest version of each prediction.
    ``direction`` defaults to the uplift direction of the existing list.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    corrected_df, snapshot_df = _load_run_inputs(spark, data_dir, run_date)
    direction = _create_build_lists(spark, warehouse.root, direction).direction_of(
        run_date
    )
    if not warehouse.is_complete(scoring.BUILD_LIST, {"scenario_date": run_date}):
        earliest_df = get_earliest_records(
            tables.read("scenario_predictions"), PREDICTION_KEY, "scored_at"
        )
        scoring.publish_build_list(
            earliest_df, snapshot_df, warehouse, run_date, direction=direction
        )
    if market_id is None:
        market_counts_df = corrected_df.groupBy("market_id").count()
        market_id = market_counts_df.selectExpr(
            "min_by(market_id, struct(-count, market_id))"
        ).first()[0]
    merged_df = scoring.publish_build_list(
        corrected_df, snapshot_df, warehouse, run_date, market_id, direction
    )
    return merged_df.drop("scored_at").withColumn(
        "was_rerun", F.col("market_id").eqNullSafe(market_id)
    )


def ranked_list(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    top_n: int = 100,
    market_id: str | None = None,
    direction: UpliftDirection | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return the top builds by ROI for each market, or only ``market_id``, and export them as CSV.

    ``top_n`` must be between 1 and 1,000. Ties are broken by cell and type, so the result is deterministic.
    """
    builds_df = filter_by_market(
        _create_build_lists(spark, data_dir, direction).builds(run_date), market_id
    )
    top_builds_df = materialize(lookups.best_builds(builds_df, top_n))
    scoring.export_ranked_list(
        top_builds_df, open_warehouse(spark, out), run_date, market_id
    )
    return top_builds_df


def ranked_list_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    top_n: int = 25,
    intervention_type: int | None = SMALL_CELL.type,
    min_roi: float | None = 0.25,
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Return each market's top builds, filtered by type and minimum ROI; ``None`` disables either filter.

    Filters are applied before the limit, and builds keep their rank from the market's unfiltered list.
    """
    ranked_df = _create_build_lists(spark, data_dir, direction).ranked(run_date)
    return lookups.ranked_list(
        ranked_df, top_n, intervention_type=intervention_type, min_roi=min_roi
    )


def latest_cell_score(
    spark: SparkSession,
    data_dir: str,
    *,
    run_dates: Sequence[date] = (),
    out: str | None = None,
) -> DataFrame:
    """Upsert the given runs, or all runs by default, into the table of each cell's latest score.

    This table serves cell lookups. The upsert is idempotent and independent of run order.
    """
    scores_df = lookups.cell_scores(
        SourceTables(spark, data_dir).predictions(*run_dates)
    )
    return lookups.format_scored_at(
        scoring.merge_latest_scores(scores_df, open_warehouse(spark, out))
    )


def cell_report(
    spark: SparkSession,
    data_dir: str,
    *,
    cells: Sequence[str] | None = None,
    run_date: date = RUN_DATE,
    model: str = CHAMPION,
) -> DataFrame:
    """Return the latest score for all or selected cells, with their top ten feature attributions on ``run_date``.

    Cells without features on that date get an empty list, and unknown cells are omitted.
    """
    tables = SourceTables(spark, data_dir)
    scores_df = lookups.latest_cell_score(
        lookups.cell_scores(lookups.filter_cells(tables.predictions(), cells))
    )
    ensemble = TreeEnsemble.named(tables.read("model_trees"), model)
    attributions_df = compute_attribution_arrays(
        lookups.filter_cells(tables.snapshot(run_date), cells), ensemble
    )
    return lookups.cell_report(scores_df, attributions_df)


def what_if_job(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model: str = CHAMPION,
    out: str | None = None,
) -> DataFrame:
    """Process planners' what-if requests, computing the ROI of each requested build at its proposed site.

    Builds without positive uplift are included. Requests that cannot be scored are stored with a
    rejection reason instead.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    requests_df = tables.read("scenario_requests")
    grid_df = tables.read("grid_cells")
    ensemble = load_saved_model(tables, warehouse, model, run_date)
    return scoring.answer_requests(
        requests_df, grid_df, tables.snapshot(run_date), ensemble, warehouse, run_date
    )


def recommendation_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    model: str = CHAMPION,
) -> DataFrame:
    """Generate a one-sentence recommendation per valid request, naming the most cost-effective build, if any.

    A build is recommended only if it lowers the gap score and has a known, positive ROI.
    """
    tables = SourceTables(spark, data_dir)
    snapshot_df = tables.snapshot(run_date)
    cell_index = CellIndex(tables.read("grid_cells"))
    ensemble = TreeEnsemble.named(tables.read("model_trees"), model)
    resolved_df = requests.resolve_requests(
        tables.read("scenario_requests"),
        cell_index,
        requests.buildable_cells(snapshot_df),
    )
    scored_df = requests.score_request_scenarios(
        materialize(resolved_df), snapshot_df, ensemble, UpliftDirection.GAP_REDUCTION
    )
    return requests.recommendation_cards(scored_df)


def request_status_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Stream what-if requests into a table with each request's validation status and any rejection reason.

    Callers poll this table. Requests marked ``submitted`` are the ones that ``what_if_job`` scores.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    requests_df = tables.stream("scenario_requests", files_per_batch)
    grid_df = tables.read("grid_cells")
    await_termination(
        start_request_status(
            requests_df, StreamRunner(warehouse), grid_df, tables.snapshot(run_date)
        )
    )
    return warehouse.read(REQUEST_STATUS, schema=REQUEST_STATUS_SCHEMA)


def scenario_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Compare the four build scenarios for each cell and recommend one.

    Unlike the build list, this includes builds without positive uplift. The recommended build has the
    highest ROI among those with positive uplift.
    """
    direction = _create_build_lists(spark, data_dir, direction).direction_of(run_date)
    return portfolio.scenario_comparison(
        compute_scenario_roi(*_load_run_inputs(spark, data_dir, run_date), direction)
    )


def capex_frontier(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    budget_usd: float | None = None,
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Compute cumulative cost and revenue over the national build list, and flag the builds within budget.

    Only each cell's best build is included. Funding stops at the first build that would exceed the
    budget. ``budget_usd`` defaults to 10% of the list's total cost.
    """
    return portfolio.capex_frontier(
        _create_build_lists(spark, data_dir, direction).builds(run_date), budget_usd
    )


def executive_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    direction: UpliftDirection | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write a run's coverage, churn and capex KPIs, rolled up from market level to the grand total.

    Only each cell's best build is included, to avoid double-counting alternatives for the same location.
    """
    predictions_df, snapshot_df = _load_run_inputs(spark, data_dir, run_date)
    builds_df = _create_build_lists(spark, data_dir, direction).builds(run_date)
    markets_df = SourceTables(spark, data_dir).read("markets")
    kpis_df = portfolio.executive_kpis(
        predictions_df, snapshot_df, builds_df, markets_df
    )
    return open_warehouse(spark, out).replace(
        "executive_kpis", kpis_df, {"scenario_date": run_date}
    )


def score_heatmap(
    spark: SparkSession, data_dir: str, *, run_date: date = LAST_RUN_DATE
) -> DataFrame:
    """Aggregate a run's cell scores into coarser hexagons for zoomed-out map views.

    The population-weighted score reflects the people affected by gaps rather than the area.
    """
    return coverage_map.score_heatmap(*_load_run_inputs(spark, data_dir, run_date))


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate towers, competitors, residents and roads by heatmap hexagon for the map overlays.

    Points are aggregated via their grid cell, so the layers align with the scores.
    """
    tables = SourceTables(spark, data_dir)
    cell_index = CellIndex(tables.read("grid_cells"))
    return coverage_map.map_layers(
        tables.read("network_inventory"), tables.read("geo_layers"), cell_index
    )


def coverage_gap_regions(
    spark: SparkSession, data_dir: str, *, run_date: date = LAST_RUN_DATE
) -> DataFrame:
    """Group predicted gap cells into contiguous regions, each a potential project.

    A region is identified by its minimum cell ID and never crosses a market boundary.
    """
    tables = SourceTables(spark, data_dir)
    return coverage_map.coverage_gap_regions(
        tables.predictions(run_date), tables.read("grid_cells")
    )


def spaced_site_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    spacing_km: float = coverage_map.TOWER_SPACING_KM,
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Select non-overlapping macro towers from the build list, and map each skipped site to the tower serving it.

    Adjacent cells rank similarly, so the unfiltered list would put several towers in one gap. Sites are
    selected greedily by ROI, skipping any within ``spacing_km`` of an already selected site.
    """
    builds_df = _create_build_lists(spark, data_dir, direction).builds(run_date)
    return coverage_map.spaced_site_selection(
        builds_df, SourceTables(spark, data_dir).read("grid_cells"), spacing_km
    )


def backtest_builds(
    spark: SparkSession,
    data_dir: str,
    *,
    list_date: date = YEAR_AGO_DATE,
    top_n: int = 100,
    direction: UpliftDirection | None = None,
    out: str | None = None,
) -> DataFrame:
    """Backtest a historical build list against the sites built in the following year, and write the report.

    ``hit_rate`` is the fraction of a market's new sites whose cell ranked within ``top_n``.
    """
    tables = SourceTables(spark, data_dir)
    historical_list_df = BuildLists(tables, direction).ranked(list_date)
    cell_index = CellIndex(tables.read("grid_cells"))
    report_df = hindsight.backtest(
        historical_list_df,
        tables.read("network_inventory"),
        cell_index,
        list_date,
        top_n,
    )
    return open_warehouse(spark, out).write_report(
        "backtest", report_df, {"list_date": list_date}
    )


def planned_site_review(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_RUN_DATE,
    top_n: int = 100,
    radius_km: float = hindsight.ALTERNATIVE_RADIUS_KM,
    direction: UpliftDirection | None = None,
) -> DataFrame:
    """Report whether each planned site follows or overrides the build list, with a better nearby cell if one exists.

    Covers towers listed as planned in the inventory, whose location can still change. If no list is
    published, they are compared with the gap-reduction build list.
    """
    tables = SourceTables(spark, data_dir)
    ranked_df = BuildLists(
        tables, direction, unpublished=UpliftDirection.GAP_REDUCTION
    ).ranked(run_date)
    inventory_df = tables.read("network_inventory")
    grid_df = tables.read("grid_cells")
    return hindsight.planned_site_review(
        ranked_df, inventory_df, grid_df, top_n, radius_km
    )


def drive_test_impact(
    spark: SparkSession, data_dir: str, *, days: int = hindsight.IMPACT_DAYS
) -> DataFrame:
    """Compare drive test gap rates before and after site launches, per market.

    Uses the ``days`` before and after each cell's latest launch, and only cells tested in both
    windows. Each cell counts once, regardless of its number of tests.
    """
    tables = SourceTables(spark, data_dir)
    cell_index = CellIndex(tables.read("grid_cells"))
    drive_tests_df = assign_records_to_cells(
        tables.read("geo_layers"), cell_index, labels.LAYER
    )
    return hindsight.drive_test_impact(
        tables.read("network_inventory"), drive_tests_df, cell_index, days
    )


def build_signal_impact(
    spark: SparkSession, data_dir: str, *, days: int = hindsight.IMPACT_DAYS
) -> DataFrame:
    """Compare the signal in each new site's cell before and after launch.

    Used to validate the signal gains assumed by the scenarios against actual builds.
    """
    tables = SourceTables(spark, data_dir)
    cell_index = CellIndex(tables.read("grid_cells"))
    return hindsight.build_signal_impact(
        tables.read("network_inventory"), tables.read("rf_samples"), cell_index, days
    )


def build_churn_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RUN_DATE,
    days: int = hindsight.IMPACT_DAYS,
    radius_km: float = churn.AREA_RADIUS_KM,
    out: str | None = None,
) -> DataFrame:
    """Write a report comparing the post-launch change in churn around each new site with the market-wide change.

    The market-wide change serves as the control. The report contains only counts and rates.
    """
    tables = SourceTables(spark, data_dir)
    source_dfs = [
        tables.read(table)
        for table in ("network_inventory", "subscriber_records", "grid_cells")
    ]
    report_df = churn.build_churn_impact(*source_dfs, as_of, days, radius_km)
    return open_warehouse(spark, out).replace(
        "build_churn_impact", report_df, {"as_of_date": as_of}
    )
