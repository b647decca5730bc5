"""Read the outputs published by the weekly runs. Lookups use precomputed results and push filters down to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.planning import lookups
from gapscout.planning.build_list import (
    BUILD_LIST_SCHEMA,
    OPTION_COLUMNS,
    UpliftDirection,
    rank_in_market,
    get_positive_uplift_builds,
)
from gapscout.planning.scenarios import BASELINE
from gapscout.plans.scoring import (
    ATTRIBUTION_SCHEMA,
    ATTRIBUTIONS,
    BUILD_LIST,
    CELL_SCORES,
)
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables, filter_by_market
from gapscout.sources.warehouse import Warehouse

_SCORE_SCHEMA = (
    "h3_index string, market_id string, scenario_date date, model_name string, coverage_opportunity_score double,"
    " scored_at timestamp"
)


def lookup_cells(
    spark: SparkSession, warehouse_dir: str, *, cells: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest published score for all or selected cells, with the top SHAP features from the same run.

    Cells without a published score are omitted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    score_partitions = [
        {"scenario_date": day}
        for day in warehouse.complete_dates(CELL_SCORES, "scenario_date")
    ]
    score_history = lookups.filter_cells(
        warehouse.read_partitions(CELL_SCORES, score_partitions, _SCORE_SCHEMA), cells
    )
    latest_scores = materialize(
        lookups.latest_cell_score(score_history).drop("scored_at")
    )
    run_partitions = [
        {"run_date": day}
        for day in latest_scores.agg(F.collect_set("scenario_date")).first()[0]
    ]
    attributions = warehouse.read_partitions(
        ATTRIBUTIONS, run_partitions, ATTRIBUTION_SCHEMA
    )
    return lookups.with_top_shap_features(
        latest_scores, lookups.filter_cells(attributions, cells)
    )


def lookup_list(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    as_of: date | None = None,
    market_id: str | None = None,
    top_n: int = 100,
    intervention_type: int | None = None,
    min_roi: float | None = None,
) -> DataFrame:
    """Return the top builds matching the filters from the latest published list, up to ``as_of`` if given.

    ``previous_rank`` is the build's market rank in the previous list. An unknown market or an empty
    warehouse returns no rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dates = [
        day
        for day in warehouse.complete_dates(BUILD_LIST, "scenario_date")
        if day <= (as_of or day)
    ]
    join_keys = ["market_id", "h3_index", "intervention_type"]
    output_cols = [
        *lookups.LISTING_COLUMNS[:2],
        "scenario_date",
        *lookups.LISTING_COLUMNS[2:],
    ]
    latest = read_published_builds(warehouse, dates[-1:])
    ranked = lookups.ranked_list(
        latest,
        top_n,
        market_id,
        intervention_type,
        min_roi,
        [*output_cols, "intervention_type"],
    )
    previous = filter_by_market(
        read_published_builds(warehouse, dates[-2:-1]), market_id
    )
    previous_ranks = previous.selectExpr(
        *join_keys, "roi_rank_in_market AS previous_rank"
    )
    return ranked.join(previous_ranks, join_keys, "left").select(
        *output_cols, "previous_rank"
    )


def read_published_builds(warehouse: Warehouse, dates: Iterable[date]) -> DataFrame:
    """Read the build lists for the given dates, skipping partitions that are not marked complete."""
    partitions = [{"scenario_date": day} for day in sorted(set(dates))]
    complete_partitions = [
        partition
        for partition in partitions
        if warehouse.is_complete(BUILD_LIST, partition)
    ]
    return warehouse.read_partitions(BUILD_LIST, complete_partitions, BUILD_LIST_SCHEMA)


@dataclass(frozen=True)
class BuildLists:
    """Build list reader for reports and monitors.

    Each date's list is read from the first folder where it is published. Unpublished dates are computed from
    predictions, using the uplift direction of the published lists requested with them so that results are
    comparable, or ``unpublished`` if there are none. Setting ``direction`` recomputes every date.
    """

    tables: SourceTables
    direction: UpliftDirection | None = None
    unpublished: UpliftDirection = UpliftDirection.SCORE_INCREASE

    def builds(self, *dates: date, intervention_type: int | None = None) -> DataFrame:
        """Return unranked builds for the given dates (default: all), optionally filtered by intervention type."""
        published = self._published(dates)
        type_filter = (
            "true"
            if intervention_type is None
            else f"intervention_type IN ({BASELINE.type}, {intervention_type})"
        )
        build_dfs = [
            df.filter(type_filter).select(*OPTION_COLUMNS) for df in published.values()
        ]
        if not dates or set(dates) - set(published):
            predictions = (
                self.tables.predictions(*dates)
                .filter(type_filter)
                .filter(~F.col("scenario_date").isin(*published))
            )
            build_dfs.append(
                get_positive_uplift_builds(
                    predictions, self.tables.snapshot(*dates), self.direction_of(*dates)
                )
            )
        return reduce(DataFrame.union, build_dfs)

    def ranked(self, day: date) -> DataFrame:
        """Return one date's builds with their ``roi_rank_in_market``."""
        published = self._published([day])
        return published[day] if published else rank_in_market(self.builds(day))

    def direction_of(self, *dates: date) -> UpliftDirection:
        """Return the configured uplift direction, or infer it from the latest published list among the dates."""
        for _, df in sorted(self._published(dates).items(), reverse=True):
            if build := df.first():
                is_score_increase = (
                    build.coverage_opportunity_score > build.baseline_score
                )
                return (
                    UpliftDirection.SCORE_INCREASE
                    if is_score_increase
                    else UpliftDirection.GAP_REDUCTION
                )
        return self.direction or self.unpublished

    def _published(self, dates: Sequence[date]) -> dict[date, DataFrame]:
        folders = [] if self.direction else reversed(self.tables.folders)
        return {
            day: read_published_builds(warehouse, [day])
            for warehouse in (
                Warehouse(self.tables.spark, folder) for folder in folders
            )
            for day in warehouse.complete_dates(BUILD_LIST, "scenario_date")
            if day in dates or not dates
        }
