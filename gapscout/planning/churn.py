"""Compare the churn reduction around each new site with that of its market."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscout.functions.clock import midnight_sql, utc_date
from gapscout.ingest.inventory import get_tower_sites
from gapscout.operators.skew import LookupTable
from gapscout.operators.spatial import CellIndex, join_within_radius
from gapscout.operators.versions import latest
from gapscout.session import run_concurrently
from gapscout.sources.scratch import materialize

AREA_RADIUS_KM = 3.0

_DATES = {"before": "commissioned_date", "after": "measured_date"}


def build_churn_impact(
    inventory: DataFrame,
    accounts: DataFrame,
    grid: DataFrame,
    as_of: date,
    horizon_days: int,
    radius_km: float,
) -> DataFrame:
    """Compute churn in the cells around each site at commissioning and ``horizon_days`` later, capped at ``as_of``.

    Measurement dates differ per site. To avoid recounting accounts for each one, they are aggregated
    once into daily deltas per cell. The count on any date is the cumulative sum of those deltas.
    Only sites with nearby subscribers on both dates are included.
    """
    cell_index = CellIndex(grid)
    date_columns = list(_DATES.values())

    def get_commissioned_sites() -> DataFrame:
        on_grid_df = cell_index.on_grid(
            get_tower_sites(inventory).filter(F.col("commissioned_date") < as_of),
            ["tower_id"],
        )
        measured_date = F.least(
            F.date_add("commissioned_date", horizon_days), F.lit(as_of)
        )
        dated_df = on_grid_df.withColumn("measured_date", measured_date)
        return materialize(
            dated_df.select(
                "tower_id", "market_id", "latitude", "longitude", *date_columns
            )
        )

    sites_df, deltas_df = run_concurrently(
        grid.sparkSession,
        [
            get_commissioned_sites,
            lambda: _daily_subscriber_deltas(accounts, cell_index, as_of),
        ],
    )

    def compute_site_churn() -> DataFrame:
        site_cells_df = materialize(
            join_within_radius(
                grid.select("h3_index", "latitude", "longitude"), sites_df, radius_km
            )
        )
        site_deltas_df = LookupTable(
            deltas_df.drop("market_id"), ["h3_index"]
        ).attach_to(site_cells_df, "inner")
        return _aggregate_churn(
            site_deltas_df, ["tower_id", "market_id", *date_columns]
        ).filter("churn_reduction IS NOT NULL")

    def build_market_churn_lookup() -> LookupTable:
        market_deltas_df = deltas_df.groupBy("market_id", "day").agg(
            *[F.sum(name).alias(name) for name in ("joined", "churned")]
        )
        joined_df = LookupTable(market_deltas_df, ["market_id"]).attach_to(
            sites_df.select("market_id", *date_columns).distinct(), "inner"
        )
        market_churn_df = _aggregate_churn(joined_df, ["market_id", *date_columns])
        join_keys = ["market_id", "commissioned_date"]
        return LookupTable(
            market_churn_df.selectExpr(
                *join_keys, "churn_reduction AS market_churn_reduction"
            ),
            join_keys,
        )

    site_churn_df, market_churn_lookup = run_concurrently(
        grid.sparkSession, [compute_site_churn, build_market_churn_lookup]
    )
    return market_churn_lookup.attach_to(site_churn_df).select(
        *site_churn_df.columns, "market_churn_reduction"
    )


def _daily_subscriber_deltas(
    accounts: DataFrame, cell_index: CellIndex, as_of: date
) -> DataFrame:
    """Compute the day-over-day change in start-of-day subscriber and churned counts per cell and ``day``."""
    history_df = accounts.filter(f"updated_at < {midnight_sql(as_of)}")
    first_day = F.date_add(utc_date("updated_at"), 1).alias("first_day")
    version_keys = ["subscriber_id", "first_day"]
    versions_df = history_df.select(
        "subscriber_id", first_day, "updated_at", "latitude", "longitude", "churned"
    )
    # Deduplicating to one version per day keeps window partitions small, even for frequently updated accounts.
    next_day = F.lead("first_day").over(
        Window.partitionBy("subscriber_id").orderBy("first_day")
    )
    on_grid_df = cell_index.on_grid(
        latest(versions_df, version_keys, "updated_at").withColumn(
            "next_day", next_day
        ),
        version_keys,
    )
    return materialize(
        on_grid_df.selectExpr(
            "h3_index",
            "market_id",
            "churned",
            "stack(2, first_day, 1, next_day, -1) AS (day, change)",
        )
        .filter("day IS NOT NULL")
        .groupBy("h3_index", "market_id", "day")
        .agg(
            F.expr("sum(change) AS joined"),
            F.expr("sum(if(churned, change, 0)) AS churned"),
        )
        .filter("joined != 0 OR churned != 0")
    )


def _aggregate_churn(deltas_df: DataFrame, keys: list[str]) -> DataFrame:
    count_exprs = [
        F.expr(f"sum(if(day <= {date_column}, {delta_column}, 0)) AS {metric}_{suffix}")
        for suffix, date_column in _DATES.items()
        for delta_column, metric in (("joined", "subscribers"), ("churned", "churned"))
    ]
    return (
        deltas_df.groupBy(*keys)
        .agg(*count_exprs)
        .selectExpr(
            *keys,
            *[f"subscribers_{suffix}" for suffix in _DATES],
            *[
                f"try_divide(churned_{suffix}, subscribers_{suffix}) AS churn_rate_{suffix}"
                for suffix in _DATES
            ],
            "churn_rate_before - churn_rate_after AS churn_reduction",
        )
    )
