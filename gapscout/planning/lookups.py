"""Planner queries: cell scores, their feature attributions and the top builds per market.

Queries return an empty DataFrame when nothing matches and raise ``ValueError`` for out-of-range arguments.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.clock import format_utc_timestamp
from gapscout.operators.ordering import top_n_per_group
from gapscout.operators.versions import latest
from gapscout.planning.build_list import baseline_predictions, opportunity_score
from gapscout.sources.tables import filter_by_market

MAX_TOP_N = 1000
TOP_FEATURES = 10
LISTING_COLUMNS = (
    "market_id",
    "list_position",
    "h3_index",
    "intervention_name",
    "coverage_opportunity_score",
    "score_uplift",
    "predicted_annual_revenue_uplift_usd",
    "roi_ratio",
    "roi_rank_in_market",
    "capex_usd",
)


def filter_cells(df: DataFrame, cell_ids: Collection[str] | None) -> DataFrame:
    """Filter to the given H3 cells, or return all rows if ``cell_ids`` is ``None``."""
    return df if cell_ids is None else df.filter(F.col("h3_index").isin(list(cell_ids)))


def cell_scores(predictions: DataFrame) -> DataFrame:
    """Return the baseline opportunity score per cell and date."""
    baselines = baseline_predictions(predictions)
    return baselines.select(
        "h3_index", "market_id", "scenario_date", opportunity_score(), "scored_at"
    )


def latest_cell_score(scores: DataFrame) -> DataFrame:
    """Return the latest :func:`cell_scores` row per cell. A cell missing from a run keeps its previous score."""
    return latest(scores, ["h3_index"], "scenario_date", "scored_at")


def format_scored_at(scores: DataFrame) -> DataFrame:
    """Format ``scored_at`` as an ISO string in UTC for display."""
    return scores.withColumn("scored_at", format_utc_timestamp("scored_at"))


def top_features_by_attribution(
    attributions: Column, count: int = TOP_FEATURES
) -> Column:
    """Return the top ``count`` entries of a (``feature_name``, ``shap_value``) array by absolute SHAP value."""
    sortable_entries = F.transform(
        attributions,
        lambda entry: F.struct(-F.abs(entry["shap_value"]), entry.alias("entry")),
    )
    return F.slice(F.sort_array(sortable_entries), 1, count)["entry"]


def with_top_shap_features(
    scores: DataFrame, stored_attributions: DataFrame, count: int = TOP_FEATURES
) -> DataFrame:
    """Add ``top_shap_features`` to cell scores, using the attributions for the same cell and date."""
    join_keys = ["h3_index", "scenario_date"]
    entry = F.struct(
        "feature_name", F.col("shap_value").cast("double").alias("shap_value")
    )
    top_features = (
        stored_attributions.withColumnRenamed("run_date", "scenario_date")
        .groupBy(*join_keys)
        .agg(
            top_features_by_attribution(F.collect_list(entry), count).alias(
                "top_shap_features"
            )
        )
    )
    return scores.join(top_features.hint("merge"), join_keys).select(
        *scores.columns, "top_shap_features"
    )


def cell_report(
    latest_scores: DataFrame, explanations: DataFrame, count: int = TOP_FEATURES
) -> DataFrame:
    """Return each cell's latest score with its top ``attributions``, or an empty array if it has none."""
    top_features = explanations.select(
        "h3_index",
        top_features_by_attribution(F.col("attributions"), count).alias("strongest"),
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast too much data.
    return (
        format_scored_at(latest_scores)
        .join(top_features.hint("merge"), "h3_index", "left")
        .selectExpr(
            "h3_index",
            "market_id",
            "coverage_opportunity_score",
            "scored_at",
            "coalesce(strongest, array()) AS top_shap_features",
        )
    )


def best_ranked_cells(build_list: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Return each listed cell's ``best_rank`` in its market, optionally limited to ranks up to ``max_rank``."""
    builds = (
        build_list
        if max_rank is None
        else build_list.filter(f"roi_rank_in_market <= {int(max_rank)}")
    )
    return builds.groupBy("h3_index").agg(
        F.min("roi_rank_in_market").alias("best_rank")
    )


def ranked_list(
    build_list: DataFrame,
    top_n: int = 100,
    market_id: str | None = None,
    intervention_type: int | None = None,
    min_roi: float | None = None,
    columns: Sequence[str] = LISTING_COLUMNS,
) -> DataFrame:
    """Return the ``top_n`` builds per market from one date's build list, after applying the optional filters.

    Only ``None`` disables a filter; zero is a valid filter value. Ranks are not recomputed after
    filtering.
    """
    _validate_top_n(top_n)
    builds = filter_by_market(build_list, market_id)
    if intervention_type is not None:
        builds = builds.filter(F.col("intervention_type") == intervention_type)
    if min_roi is not None:
        builds = builds.filter(F.col("roi_ratio") >= min_roi)
    top_builds = top_n_per_group(
        builds,
        ["market_id"],
        ["roi_rank_in_market", "h3_index", "intervention_type"],
        top_n,
    )
    return top_builds.selectExpr(*columns)


def best_builds(builds: DataFrame, top_n: int = 100) -> DataFrame:
    """Compute the unfiltered :func:`ranked_list` directly from one date's unranked builds.

    Only each market's ``top_n`` rows need ranking, because no other row can outrank them.
    """
    _validate_top_n(top_n)
    top_builds = top_n_per_group(
        builds,
        ["market_id"],
        [F.desc("roi_ratio"), "h3_index", "intervention_type"],
        top_n,
    )
    rank = F.expr(
        "bigint(rank() OVER (PARTITION BY market_id ORDER BY roi_ratio DESC))"
    )
    return top_builds.withColumn("roi_rank_in_market", rank).selectExpr(
        *LISTING_COLUMNS
    )


def _validate_top_n(top_n: int) -> None:
    if not 1 <= top_n <= MAX_TOP_N:
        raise ValueError(f"top_n must be 1 to {MAX_TOP_N}, got {top_n}")
