"""Customer account ingestion. Account data is only published as per-cell aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.clock import midnight_sql
from gapscout.ingest.validation import require_fields, validate_coordinates
from gapscout.operators.spatial import CellIndex
from gapscout.operators.versions import latest

DOMAIN = "customer_commercial"
REQUIRED_FIELDS = ("subscriber_id", "updated_at", "latitude", "longitude")
# Allowlist of account fields. Names and customer care notes are never read.
ACCOUNT_FIELDS = (
    *REQUIRED_FIELDS,
    "monthly_revenue_usd",
    "churned",
    "complaints",
    "nps",
)
CURATED_COLUMNS = (
    "h3_index",
    "market_id",
    "subscribers",
    "churned_subscribers",
    "monthly_revenue_usd",
    "complaints",
    "nps_answers",
    "promoters",
    "detractors",
)

_CELL_AGGREGATES = (
    "count(*) AS subscribers",
    "count_if(churned) AS churned_subscribers",
    "count(monthly_revenue_usd) FILTER (WHERE churned IS NOT TRUE) AS billed_subscribers",
    "coalesce(sum(monthly_revenue_usd) FILTER (WHERE churned IS NOT TRUE), 0) AS monthly_revenue_usd",
    "coalesce(sum(complaints), 0) AS complaints",
    "count_if(nps BETWEEN 0 AND 10) AS nps_answers",
    "count_if(nps BETWEEN 9 AND 10) AS promoters",
    "count_if(nps BETWEEN 0 AND 6) AS detractors",
)


def get_latest_accounts(records: DataFrame, before: date | None = None) -> DataFrame:
    """Return each subscriber's latest record, optionally before a cutoff date, excluding free-text PII."""
    filtered = (
        records
        if before is None
        else records.filter(f"updated_at < {midnight_sql(before)}")
    )
    return latest(filtered.select(*ACCOUNT_FIELDS), ["subscriber_id"], "updated_at")


def validate_customers(records: DataFrame, cell_index: CellIndex) -> DataFrame:
    """Assign the latest accounts to cells and validate them. Invalid rows get an ``error`` and a JSON ``record``."""
    off_grid_error = F.expr("if(h3_index IS NULL, 'home lies in no grid cell', NULL)")
    return (
        cell_index.assign_cells(get_latest_accounts(records), ["subscriber_id"])
        .withColumn(
            "error",
            F.coalesce(
                require_fields(REQUIRED_FIELDS), validate_coordinates(), off_grid_error
            ),
        )
        .withColumn(
            "record",
            F.expr(
                f"if(error IS NULL, NULL, to_json(struct({', '.join(ACCOUNT_FIELDS)})))"
            ),
        )
    )


def aggregate_accounts_by_cell(accounts_with_cells: DataFrame) -> DataFrame:
    """Aggregate account metrics per cell. Revenue excludes churned accounts."""
    return accounts_with_cells.groupBy("h3_index", "market_id", "area_km2").agg(
        *map(F.expr, _CELL_AGGREGATES)
    )
