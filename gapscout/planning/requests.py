"""Validation, grid cell assignment and scoring of planners' what-if requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.geo import has_valid_coordinates_sql
from gapscout.model.ensemble import TreeEnsemble
from gapscout.operators.skew import LookupTable
from gapscout.operators.spatial import CellIndex
from gapscout.planning.build_list import (
    OPTION_COLUMNS,
    UpliftDirection,
    compute_scenario_roi,
)
from gapscout.planning.scenarios import (
    BUILDS,
    SCENARIO_COLUMNS,
    scenario_candidates,
    scenario_features,
)

SUBMITTED = "submitted"
DEFAULT_RESOLUTION = 8
MIN_RESOLUTION, MAX_RESOLUTION = 7, 9


def buildable_cells(snapshot: DataFrame) -> LookupTable:
    """Return a lookup table of the snapshot's cells that are eligible for what-if requests."""
    return LookupTable(
        scenario_candidates(snapshot).selectExpr("h3_index", "true AS is_buildable"),
        ["h3_index"],
    )


def resolve_requests(
    requests: DataFrame, cell_index: CellIndex, buildable_lookup: LookupTable
) -> DataFrame:
    """Resolve each request's ``status``, cell and distinct supported ``intervention_types``.

    The status is ``submitted`` or the first failed check. A null ``intervention_types`` defaults to
    all build types.
    """
    all_build_types = f"array({', '.join(f'{build.type}L' for build in BUILDS)})"
    is_valid_resolution = f"coalesce(h3_resolution, {DEFAULT_RESOLUTION}) BETWEEN {MIN_RESOLUTION} AND {MAX_RESOLUTION}"
    is_valid = f"{has_valid_coordinates_sql()} AND market_id IS NOT NULL AND {is_valid_resolution}"
    validated_requests = requests.selectExpr(
        "request_id",
        "latitude",
        "longitude",
        "market_id AS requested_market",
        f"{is_valid} AS is_valid",
        f"array_intersect({all_build_types}, coalesce(intervention_types, {all_build_types})) AS intervention_types",
    )
    status = f"""CASE WHEN NOT is_valid THEN 'invalid'
                      WHEN h3_index IS NULL THEN 'off_grid'
                      WHEN market_id != requested_market THEN 'wrong_market'
                      WHEN is_buildable IS NULL THEN 'not_buildable'
                      WHEN size(intervention_types) = 0 THEN 'nothing_to_score'
                      ELSE '{SUBMITTED}' END AS status"""
    requests_with_cells = buildable_lookup.attach_to(
        cell_index.assign_cells(validated_requests, ["request_id"])
    )
    return requests_with_cells.selectExpr(
        "request_id",
        status,
        "if(is_valid, h3_index, NULL) AS h3_index",
        "intervention_types",
    )


def score_request_scenarios(
    resolved_requests: DataFrame,
    snapshot: DataFrame,
    model: TreeEnsemble,
    direction: UpliftDirection = UpliftDirection.SCORE_INCREASE,
) -> DataFrame:
    """Compute the ROI of every build in each submitted request, including builds without positive uplift.

    Each cell is scored once, regardless of how many requests reference it.
    """
    submitted = resolved_requests.filter(f"status = '{SUBMITTED}'")
    requested_cells = snapshot.join(
        submitted.select("h3_index").distinct(), "h3_index", "left_semi"
    )
    predictions = model.score(scenario_features(requested_cells), keep=SCENARIO_COLUMNS)
    roi_lookup = LookupTable(
        compute_scenario_roi(predictions, snapshot, direction),
        ["h3_index", "intervention_type"],
    )
    requested_builds = submitted.selectExpr(
        "request_id", "h3_index", "explode(intervention_types) AS intervention_type"
    )
    detail_columns = [
        column
        for column in OPTION_COLUMNS
        if column not in ("scenario_date", "intervention_type")
    ]
    return roi_lookup.attach_to(requested_builds, "inner").selectExpr(
        "request_id", "intervention_type", *detail_columns
    )


def recommendation_cards(scored_requests: DataFrame) -> DataFrame:
    """Recommend the highest-ROI build with positive uplift and ROI for each request, with a text summary.

    ``scored_requests`` is the output of :func:`score_request_scenarios`.
    """
    option = F.struct(
        "intervention_name", "capex_usd", "coverage_opportunity_score", "roi_ratio"
    )
    ranking_key = F.expr(
        "if(score_uplift > 0 AND roi_ratio > 0, struct(roi_ratio, -intervention_type), NULL)"
    )
    advice = F.format_string(
        "A %s for $%,.0f takes the gap score from %.1f to %.1f and pays back in %,d %s.",
        F.translate("best.intervention_name", "_", " "),
        "best.capex_usd",
        "baseline_score",
        "best.coverage_opportunity_score",
        "payback_months",
        F.expr("if(payback_months = 1, 'month', 'months')"),
    )
    fallback_advice = "None of the builds asked about is known to pay back here."
    return (
        scored_requests.groupBy("request_id", "h3_index", "market_id", "baseline_score")
        .agg(
            F.count("*").alias("options_compared"),
            F.max_by(option, ranking_key).alias("best"),
        )
        .withColumn("payback_months", F.ceil(12 / F.col("best.roi_ratio")))
        .select(
            "request_id",
            "h3_index",
            "market_id",
            "options_compared",
            F.col("best.intervention_name").alias("recommended"),
            "best.roi_ratio",
            "payback_months",
            F.when(F.col("best").isNull(), fallback_advice)
            .otherwise(advice)
            .alias("advice"),
        )
    )
