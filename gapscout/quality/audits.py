"""Audits of model input data: ingestion loss, completeness, leakage and training-serving skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import feature_array, feature_name_at
from gapscout.features.radio import LOOKBACK_DAYS
from gapscout.functions.clock import date_array_sql, utc_date
from gapscout.operators.skew import LookupTable
from gapscout.quality.gates import CRITICAL_FEATURES, MIN_COMPLETENESS
from gapscout.sources.tables import SNAPSHOT_KEY, SourceTables

MAX_LOSS_SHARE = 0.02
MAX_UNUSABLE_SHARE = 0.05

# Fields in each source table that must be non-null for a row to be useful.
CRITICAL_FIELDS = {
    "network_inventory": ("spectrum_band", "market_id", "status"),
    "rf_samples": ("sector_id", "h3_index", "rsrp_dbm"),
    "subscriber_records": ("latitude", "longitude", "monthly_revenue_usd"),
    "geo_layers": ("latitude", "longitude"),
}
# Effective timestamp column of each table: the earliest time a row may be used in features.
EFFECTIVE_TIMES = {
    "rf_samples": "event_time",
    "subscriber_records": "updated_at",
    "network_inventory": "ingested_at",
}


def reconcile_counts(
    records_by_domain: Mapping[str, DataFrame], max_loss_share: float = MAX_LOSS_SHARE
) -> DataFrame:
    """Reconcile source and accepted counts per domain. Each input has one row per record and an ``error`` column."""
    counts = [
        records.select(
            F.lit(domain).alias("domain"),
            F.expr("count(*) AS source_records"),
            F.expr("count_if(error IS NULL) AS accepted_records"),
        )
        for domain, records in records_by_domain.items()
    ]
    return reduce(DataFrame.union, counts).selectExpr(
        "*",
        "source_records - accepted_records AS rejected_records",
        "try_divide(rejected_records, source_records) AS loss_share",
        f"coalesce(loss_share <= double({max_loss_share}), false) AS passed",
    )


def source_completeness(
    tables: SourceTables, min_completeness: float = MIN_COMPLETENESS
) -> DataFrame:
    """Compute the non-null rate of each critical field per source table and ingestion date."""

    def compute_daily_counts(table: str) -> DataFrame:
        non_null_counts_sql = ", ".join(
            f"'{field}', count({field})" for field in CRITICAL_FIELDS[table]
        )
        return (
            tables.read(table)
            .groupBy(utc_date("ingested_at").alias("ingest_date"))
            .agg(
                F.expr("count(*) AS total_rows"),
                F.expr(f"map({non_null_counts_sql}) AS filled"),
            )
            .selectExpr(
                f"'{table}' AS table_name",
                "*",
                "explode(filled) AS (field_name, filled_rows)",
            )
        )

    return reduce(
        DataFrame.union, map(compute_daily_counts, CRITICAL_FIELDS)
    ).selectExpr(
        "table_name",
        "ingest_date",
        "field_name",
        "total_rows",
        "filled_rows",
        "filled_rows / total_rows AS completeness",
        f"completeness > double({min_completeness}) AS passed",
    )


def snapshot_grid_coverage(
    snapshot: DataFrame,
    grid: DataFrame,
    feature_dates: Iterable[date],
    max_unusable_share: float = MAX_UNUSABLE_SHARE,
) -> DataFrame:
    """Count grid cells that are missing from the snapshot or have a null critical feature, per date and market."""
    is_incomplete_sql = " OR ".join(
        f"{feature} IS NULL" for feature in CRITICAL_FEATURES
    )
    actual_counts = (
        snapshot.selectExpr(*SNAPSHOT_KEY, f"{is_incomplete_sql} AS is_incomplete")
        .join(grid.select("h3_index", "market_id"), "h3_index")
        .groupBy("feature_date", "market_id")
        .agg(
            F.expr("count(*) AS present"),
            F.expr("count_if(is_incomplete) AS incomplete"),
        )
    )
    expected_counts = (
        grid.groupBy("market_id")
        .agg(F.expr("count(*) AS expected_cells"))
        .selectExpr("*", f"explode({date_array_sql(feature_dates)}) AS feature_date")
    )
    return expected_counts.join(
        actual_counts, ["feature_date", "market_id"], "left"
    ).selectExpr(
        "feature_date",
        "market_id",
        "expected_cells",
        "expected_cells - coalesce(present, 0) AS missing_cells",
        "coalesce(incomplete, 0) AS incomplete_cells",
        "(missing_cells + incomplete_cells) / expected_cells AS unusable_share",
        f"missing_cells = 0 AND unusable_share < double({max_unusable_share}) AS passed",
    )


def leakage_audit(
    tables: SourceTables,
    feature_dates: Iterable[date],
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count rows before, within and after the lookback window, plus late-arriving rows, per feature date and table.

    Late rows are in the window but were ingested on or after the feature date, so a rebuild sees them but the
    original run could not. Each table is pre-aggregated to daily counts, regardless of the number of dates.
    """

    def compute_daily_counts(table: str) -> DataFrame:
        date_cols = [
            utc_date(EFFECTIVE_TIMES[table]).alias("day"),
            utc_date("ingested_at").alias("landed"),
        ]
        # Add a zero-count placeholder row so that empty tables still appear in the report.
        placeholder = tables.spark.sql("SELECT date(NULL), date(NULL), 0L")
        return (
            tables.read(table)
            .groupBy(*date_cols)
            .count()
            .union(placeholder)
            .selectExpr("*", f"'{table}' AS table_name")
        )

    window_start = f"feature_date - {int(lookback_days)}"
    conditions = {
        "older_rows": f"day < {window_start}",
        "lookback_rows": f"day >= {window_start} AND day < feature_date",
        "future_rows": "day >= feature_date",
        "late_rows": f"day >= {window_start} AND day < feature_date AND landed >= feature_date",
    }
    return (
        reduce(DataFrame.union, map(compute_daily_counts, EFFECTIVE_TIMES))
        .selectExpr("*", f"explode({date_array_sql(feature_dates)}) AS feature_date")
        .groupBy("feature_date", "table_name")
        .agg(
            *[
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            ]
        )
    )


def feature_parity(stored_snapshots: DataFrame) -> DataFrame:
    """Return features whose latest stored value (used in serving) differs from the first (used in training).

    Corrections are rare, so rewritten cells are identified by key before any feature columns are shuffled.
    """
    key_cols = list(SNAPSHOT_KEY)
    versions = stored_snapshots.groupBy(*key_cols).agg(
        F.expr("min(created_at) < max(created_at) AS was_rewritten")
    )
    rewritten_keys = LookupTable(
        versions.filter("was_rewritten").select(*key_cols), key_cols
    )
    return (
        rewritten_keys.attach_to(stored_snapshots, "left_semi")
        .withColumn("features", feature_array())
        .groupBy(*key_cols)
        .agg(
            F.expr("min_by(features, created_at) AS training"),
            F.expr("max_by(features, created_at) AS serving"),
        )
        .selectExpr(
            *key_cols, "posexplode(arrays_zip(training, serving)) AS (position, pair)"
        )
        .filter("NOT pair.training <=> pair.serving")
        .withColumn("feature_name", feature_name_at("position"))
        .selectExpr(
            *key_cols,
            "feature_name",
            "pair.training AS training_value",
            "pair.serving AS serving_value",
        )
    )
