"""Per-cell demand features: densities and business metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.ingest.customers import aggregate_accounts_by_cell, get_latest_accounts
from gapscout.operators.spatial import CellIndex

DENSITY_LAYERS = ("population", "building")
# Lower bounds of ARPU tiers 2 and 3, as mean monthly revenue per account in USD.
ARPU_TIER_THRESHOLDS_USD = (40.0, 60.0)


def customer_totals(
    subscriber_records: DataFrame, cell_index: CellIndex, as_of: date
) -> DataFrame:
    """Aggregate accounts by cell, using each account's latest record before ``as_of``."""
    return aggregate_accounts_by_cell(
        cell_index.on_grid(
            get_latest_accounts(subscriber_records, before=as_of), ["subscriber_id"]
        )
    )


def compute_density_features(
    grid: DataFrame, geo_records: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compute each cell's residents, active subscribers and buildings per square km. Missing counts are zero.

    ``geo_records`` holds geospatial records assigned to cells, and ``totals`` comes from :func:`customer_totals`.
    """
    layer_counts = (
        geo_records.filter(F.col("layer").isin(*DENSITY_LAYERS))
        .groupBy("h3_index")
        .agg(
            F.expr("sum(residents) FILTER (WHERE layer = 'population') AS residents"),
            F.expr("count_if(layer = 'building') AS buildings"),
        )
    )
    active_subscribers = totals.selectExpr(
        "h3_index", "subscribers - churned_subscribers AS active_subscribers"
    )
    return (
        grid.join(layer_counts, "h3_index", "left")
        .join(active_subscribers, "h3_index", "left")
        .selectExpr(
            "h3_index",
            "try_divide(coalesce(residents, 0), area_km2) AS pop_density_per_km2",
            "try_divide(coalesce(active_subscribers, 0), area_km2) AS subscriber_density_per_km2",
            "try_divide(coalesce(buildings, 0), area_km2) AS building_density_per_km2",
        )
    )


def compute_business_features(
    totals: DataFrame,
    tier_thresholds_usd: tuple[float, float] = ARPU_TIER_THRESHOLDS_USD,
) -> DataFrame:
    """Compute revenue, churn, complaint and NPS features for each cell with subscribers."""
    arpu_sql = "try_divide(monthly_revenue_usd, billed_subscribers)"
    thresholds_met_sql = " + ".join(
        f"bigint({arpu_sql} >= {threshold})" for threshold in tier_thresholds_usd
    )
    return totals.selectExpr(
        "h3_index",
        "try_divide(monthly_revenue_usd, area_km2) AS revenue_per_km2",
        "churned_subscribers / subscribers AS churn_rate",
        "1000D * complaints / subscribers AS complaint_rate_per_1k",
        "try_divide(promoters, nps_answers) AS nps_promoter_pct",
        "try_divide(detractors, nps_answers) AS nps_detractor_pct",
        f"1 + {thresholds_met_sql} AS arpu_tier",
    )
