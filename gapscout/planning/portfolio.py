"""Portfolio reports for budget owners: scenario comparison, capex frontier and executive KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import GAP_THRESHOLD
from gapscout.features.grid import with_density_tier
from gapscout.operators.ordering import running_totals
from gapscout.planning.build_list import baseline_predictions, best_build_per_cell
from gapscout.planning.scenarios import BUILDS

DEFAULT_BUDGET_SHARE = 0.1


def scenario_comparison(scenario_roi: DataFrame) -> DataFrame:
    """Pivot build uplift and ROI to one row per cell, and recommend the highest-ROI build with positive uplift."""
    pivot_columns = [
        F.expr(
            f"max({measure}) FILTER (WHERE intervention_type = {build.type}) AS {build.name}_{suffix}"
        )
        for build in BUILDS
        for measure, suffix in (("score_uplift", "uplift"), ("roi_ratio", "roi"))
    ]
    eligible_roi_exprs = {
        build.name: f"if({build.name}_uplift > 0, {build.name}_roi, NULL)"
        for build in BUILDS
    }
    when_clauses = " ".join(
        f"WHEN {roi} THEN '{name}'" for name, roi in eligible_roi_exprs.items()
    )
    return (
        scenario_roi.groupBy("h3_index", "scenario_date", "market_id", "baseline_score")
        .agg(*pivot_columns)
        .withColumn(
            "recommended",
            F.expr(
                f"CASE greatest({', '.join(eligible_roi_exprs.values())}) {when_clauses} END"
            ),
        )
        .drop("scenario_date")
    )


def capex_frontier(builds: DataFrame, budget_usd: float | None = None) -> DataFrame:
    """Rank each cell's best build by descending ROI, with cumulative capex and revenue uplift.

    Builds are ``funded`` strictly in that order until the budget is exhausted. The budget defaults to
    10% of the total capex of these builds.
    """
    candidates = best_build_per_cell(builds).selectExpr("*", "-roi_ratio AS best_first")
    cumulative_sums = {
        "list_position": "1",
        "cumulative_capex_usd": "capex_usd",
        "cumulative_uplift_usd": "predicted_annual_revenue_uplift_usd",
    }
    default_budget = F.expr(f"cumulative_capex_usd_total * {DEFAULT_BUDGET_SHARE}D")
    is_funded = F.col("cumulative_capex_usd") <= (
        default_budget if budget_usd is None else budget_usd
    )
    return running_totals(
        candidates, [], ["best_first", "h3_index"], cumulative_sums
    ).select(
        "h3_index",
        "market_id",
        "intervention_type",
        "capex_usd",
        "roi_ratio",
        *cumulative_sums,
        is_funded.alias("funded"),
    )


def executive_kpis(
    predictions: DataFrame, snapshot: DataFrame, builds: DataFrame, markets: DataFrame
) -> DataFrame:
    """Roll up coverage, churn and the capex and uplift of each cell's best build by market, tier and overall."""
    join_keys = ["h3_index", "scenario_date"]
    churn = snapshot.selectExpr(
        "h3_index", "feature_date AS scenario_date", "churn_rate"
    )
    best_builds = best_build_per_cell(builds).select(
        *join_keys, "capex_usd", "predicted_annual_revenue_uplift_usd"
    )
    additive_measures = {
        "cells": "count(*)",
        "covered_cells": f"count_if(predicted_gap_score < {GAP_THRESHOLD}D)",
        "churn_sum": "sum(churn_rate)",
        "churn_values": "count(churn_rate)",
        "builds": "count(capex_usd)",
        "capex_usd": "coalesce(sum(capex_usd), 0)",
        "annual_uplift_usd": "coalesce(sum(predicted_annual_revenue_uplift_usd), 0)",
    }
    market_totals = (
        baseline_predictions(predictions)
        .select(*join_keys, "market_id", "predicted_gap_score")
        .join(churn, join_keys, "left")
        .join(best_builds, join_keys, "left")
        .groupBy("market_id")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in additive_measures.items()])
    )
    scope_level = "CASE grouping_id() WHEN 0 THEN 'market' WHEN 1 THEN 'tier' ELSE 'total' END AS scope_level"
    return (
        with_density_tier(market_totals, markets)
        .rollup("density_tier", "market_id")
        .agg(
            F.expr(scope_level),
            *[F.expr(f"sum({name}) AS {name}") for name in additive_measures],
        )
        .selectExpr(
            "scope_level",
            "coalesce(market_id, density_tier, 'all') AS scope_name",
            "cells",
            "covered_cells / cells AS coverage_pct",
            "try_divide(churn_sum, churn_values) AS mean_churn_rate",
            "builds",
            "capex_usd",
            "annual_uplift_usd",
            "try_divide(annual_uplift_usd, capex_usd) AS capex_productivity",
        )
    )
