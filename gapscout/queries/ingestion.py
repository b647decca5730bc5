"""Ingestion and maintenance jobs for the inventory, customer and geospatial tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gapscout.ingest import customers, inventory
from gapscout.plans import ingestion
from gapscout.queries.defaults import RUN_DATE, open_warehouse
from gapscout.sources.exports import read_export_lines
from gapscout.sources.schemas import SECTOR_FIELDS
from gapscout.sources.tables import SourceTables


def _load_export_lines(
    spark: SparkSession, data_dir: str, exports: str | None
) -> DataFrame:
    if exports is None:
        return SourceTables(spark, data_dir).read("inventory_lines")
    return read_export_lines(spark, exports)


def inventory_load_job(
    spark: SparkSession,
    data_dir: str,
    *,
    exports: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load tower exports into the curated inventory, dead-letter invalid records, and return the stored rows.

    Each file is parsed using its own header, since exporters reorder columns. Lines are keyed by file
    path, file date and line number, so retries are idempotent. ``exports`` is a path to CSV files with
    headers; if omitted, the ``inventory_lines`` table is loaded.
    """
    load_result = ingestion.load_inventory(
        _load_export_lines(spark, data_dir, exports), open_warehouse(spark, out)
    )
    return load_result.curated.selectExpr("file_name", "line_no", *SECTOR_FIELDS)


def inventory_dead_letters(
    spark: SparkSession,
    data_dir: str,
    *,
    exports: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write and return the rejected export lines with their validation errors.

    Intended for the team that produces the exports: each row holds the raw line and only its first error.
    """
    validated_df = inventory.validate_inventory(
        _load_export_lines(spark, data_dir, exports)
    )
    dead_letters_df = ingestion.write_inventory_rejects(
        open_warehouse(spark, out), validated_df
    )
    return dead_letters_df.select("file_name", "line_no", "domain", "record", "error")


def inventory_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    exports: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Upsert daily exports into the one-row-per-sector table, and report which sectors were inserted or updated.

    Exports are partial, so unlisted sectors are left unchanged. A sector's latest valid line overwrites
    all its fields, so days can safely be replayed or applied out of order. Changes are computed against
    the earlier loads, so they are also unaffected by replays and ordering.
    """
    previous_loads_df = SourceTables(spark, data_dir).read("network_inventory")
    return ingestion.upsert_inventory(
        _load_export_lines(spark, data_dir, exports),
        previous_loads_df,
        open_warehouse(spark, out),
    )


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sector's configuration history with validity intervals (SCD Type 2).

    Loads repeat unchanged sectors. Collapsing these rows into intervals lets other jobs run
    point-in-time queries on the network.
    """
    return inventory.build_sector_history(
        SourceTables(spark, data_dir).read("network_inventory")
    )


def customer_ingest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    load_date: date = RUN_DATE,
    out: str | None = None,
) -> DataFrame:
    """Aggregate customer accounts into anonymous per-cell totals and write them.

    This is the privacy boundary: names and care notes are never read. An account is dead-lettered if
    its latest version has no home location on the grid.
    """
    tables = SourceTables(spark, data_dir)
    subscribers_df = tables.read("subscriber_records")
    grid_df = tables.read("grid_cells")
    load_result = ingestion.load_customers(
        subscribers_df, grid_df, open_warehouse(spark, out), load_date
    )
    return load_result.curated.filter(f"load_date = DATE '{load_date}'").selectExpr(
        *customers.CURATED_COLUMNS
    )


def geospatial_ingest_job(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate suppliers' geospatial records, assign them to grid cells and write them.

    Records with invalid coordinates and zones with invalid geometry are dead-lettered. Valid off-grid
    records are kept with a null cell, because distance features still use them.
    """
    tables = SourceTables(spark, data_dir)
    load_result = ingestion.load_geospatial(
        tables.read("geo_layers"), tables.read("grid_cells"), open_warehouse(spark, out)
    )
    return load_result.curated.select(
        "geo_id", "layer", "latitude", "longitude", "h3_index", "market_id"
    )
