"""Compute revenue uplift, ROI and the ranked build list from scenario predictions."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.ordering import first_row_per_group, rank_descending
from gapscout.planning.scenarios import BASELINE, get_intervention_name

OPTION_COLUMNS = (
    "h3_index",
    "market_id",
    "scenario_date",
    "intervention_type",
    "intervention_name",
    "capex_usd",
    "baseline_score",
    "coverage_opportunity_score",
    "score_uplift",
    "predicted_annual_revenue_uplift_usd",
    "roi_ratio",
)
RANKS = {
    "roi_rank_in_market": ("scenario_date", "market_id"),
    "roi_rank_global": ("scenario_date",),
}
BUILD_LIST_SCHEMA = (
    "h3_index string, market_id string, scenario_date date, intervention_type bigint, intervention_name string,"
    " capex_usd double, baseline_score double, coverage_opportunity_score double, score_uplift double,"
    " predicted_annual_revenue_uplift_usd double, roi_ratio double, roi_rank_in_market bigint, roi_rank_global bigint"
)


class UpliftDirection(StrEnum):
    """The direction of score change that counts as positive uplift.

    The score is the probability of a coverage gap, so an effective build lowers it. However, published
    lists have always treated an increase as uplift, so that remains the default to keep them comparable.
    """

    SCORE_INCREASE = "score_increase"
    GAP_REDUCTION = "gap_reduction"


_UPLIFT = {
    UpliftDirection.SCORE_INCREASE: "coverage_opportunity_score - baseline_score",
    UpliftDirection.GAP_REDUCTION: "baseline_score - coverage_opportunity_score",
}


def opportunity_score() -> Column:
    """Return the gap probability on a scale of 0 to 100, rounded to one decimal place."""
    return F.expr("round(predicted_gap_score * 100, 1) AS coverage_opportunity_score")


def baseline_predictions(predictions: DataFrame) -> DataFrame:
    """Return the baseline (no intervention) predictions that have a non-null score."""
    return predictions.filter(
        f"intervention_type = {BASELINE.type} AND predicted_gap_score IS NOT NULL"
    )


def attach_baseline(scored_df: DataFrame) -> DataFrame:
    """Add the cell's ``baseline_score``, dropping rows with no baseline for the same market and date.

    A window over the cell's few rows scans the predictions once, whereas a self-join would scan them
    twice. It also leaves them partitioned for :func:`attach_revenue`.
    """
    baseline_sql = f"if(intervention_type = {BASELINE.type}, struct(market_id, coverage_opportunity_score), NULL)"
    return (
        scored_df.selectExpr(
            "*",
            f"max({baseline_sql}) OVER (PARTITION BY h3_index, scenario_date) AS baseline",
        )
        .filter("baseline.market_id = market_id")
        .selectExpr(
            *scored_df.columns, "baseline.coverage_opportunity_score AS baseline_score"
        )
    )


def attach_revenue(scored_df: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add the cell's ``revenue_per_km2``, dropping rows with no snapshot row for their exact date."""
    revenue_df = snapshot.selectExpr(
        "h3_index", "feature_date AS scenario_date", "revenue_per_km2"
    )
    return scored_df.join(revenue_df, ["h3_index", "scenario_date"])


def with_roi_metrics(
    df: DataFrame, direction: UpliftDirection = UpliftDirection.SCORE_INCREASE
) -> DataFrame:
    """Add the score uplift, the annual revenue uplift and the ROI (revenue uplift per dollar of capex)."""
    annual_uplift_sql = "score_uplift / 100D * revenue_per_km2 * 12"
    return df.selectExpr(
        "*", f"{_UPLIFT[UpliftDirection(direction)]} AS score_uplift"
    ).selectExpr(
        "*",
        f"round({annual_uplift_sql}, 2) AS predicted_annual_revenue_uplift_usd",
        f"try_divide({annual_uplift_sql}, capex_usd) AS roi_ratio",
    )


def compute_scenario_roi(
    predictions: DataFrame,
    snapshot: DataFrame,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
) -> DataFrame:
    """Compute the ROI of every scored scenario, regardless of uplift. Both inputs must hold only current rows."""
    scored_df = predictions.filter("predicted_gap_score IS NOT NULL").select(
        "*", opportunity_score()
    )
    roi_df = with_roi_metrics(
        attach_revenue(attach_baseline(scored_df), snapshot), direction
    )
    return roi_df.withColumn("intervention_name", get_intervention_name()).selectExpr(
        *OPTION_COLUMNS
    )


def filter_positive_uplift(roi_df: DataFrame) -> DataFrame:
    """Keep the non-baseline scenarios with positive score uplift."""
    return roi_df.filter(f"intervention_type > {BASELINE.type} AND score_uplift > 0")


def get_positive_uplift_builds(
    predictions: DataFrame,
    snapshot: DataFrame,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
) -> DataFrame:
    """Return the unranked rows of the build list."""
    return filter_positive_uplift(
        compute_scenario_roi(predictions, snapshot, direction)
    )


def rank_builds(builds: DataFrame) -> DataFrame:
    """Rank each date's builds by ROI, within their market and globally, with nulls last.

    The result's partitions are ordered by rank.
    """
    return rank_descending(builds, "roi_ratio", RANKS)


def rank_in_market(builds: DataFrame) -> DataFrame:
    """Rank builds as in :func:`rank_builds`, without computing the global rank."""
    return rank_descending(
        builds, "roi_ratio", {"roi_rank_in_market": RANKS["roi_rank_in_market"]}
    )


def build_list(
    predictions: DataFrame,
    snapshot: DataFrame,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
) -> DataFrame:
    """Return the ranked build list for every date in ``predictions``."""
    return rank_builds(get_positive_uplift_builds(predictions, snapshot, direction))


def best_build_per_cell(builds: DataFrame) -> DataFrame:
    """Return the build with the highest non-null ROI per cell and date, breaking ties by lowest intervention type."""
    order_by = [F.desc("roi_ratio"), "intervention_type"]
    return first_row_per_group(
        builds.filter("roi_ratio IS NOT NULL"), ["h3_index", "scenario_date"], order_by
    )
