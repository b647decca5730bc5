"""Batch ingestion by domain: valid records go to a curated table, invalid ones to a dead-letter table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.features.radio import KPI_WINDOWS, recompute_window_kpis
from gapscout.functions.clock import utc_date
from gapscout.ingest import customers, geospatial, inventory
from gapscout.ingest.telemetry import filter_attributable_samples
from gapscout.ingest.validation import (
    filter_valid_rows,
    dead_letters,
    add_ingestion_timestamp,
)
from gapscout.operators.spatial import CellIndex
from gapscout.operators.versions import latest
from gapscout.session import run_concurrently
from gapscout.sources.exports import read_export_lines
from gapscout.sources.scratch import materialize
from gapscout.sources.warehouse import Warehouse

SECTOR_TABLE = "sector_inventory"
ARCHIVE_KPIS = "rf_performance_history"


@dataclass(frozen=True)
class LoadResult:
    """A domain's curated and dead-letter tables after a load."""

    curated: DataFrame
    dead_letters: DataFrame


def write_dead_letters(
    warehouse: Warehouse,
    domain: str,
    validated: DataFrame,
    record_key: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append rejected records that are not already in the domain's dead-letter table."""
    rejects = add_ingestion_timestamp(
        dead_letters(
            validated, domain, list(dict.fromkeys([*record_key, *partition_by]))
        )
    )
    return warehouse.append_new(
        f"dead_letter_{domain}", rejects, record_key, partition_by
    )


def write_inventory_rejects(warehouse: Warehouse, validated: DataFrame) -> DataFrame:
    """Write rejected inventory export lines using :func:`write_dead_letters`."""
    return write_dead_letters(
        warehouse, inventory.DOMAIN, validated, inventory.LINE_KEY, ["export_date"]
    )


def ingest_domain(
    warehouse: Warehouse,
    domain: str,
    validated: DataFrame,
    record_key: Sequence[str],
    curate: Callable[[DataFrame], DataFrame] | None = None,
    curated_key: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
) -> LoadResult:
    """Ingest one batch for a domain. Retries are idempotent: only rows not yet written are appended.

    ``validated`` has one row per ``record_key``, with ``record`` and ``error`` columns. ``curate`` transforms
    the valid records into curated rows, which are keyed by ``curated_key`` (default: ``record_key``).
    """
    records = materialize(validated)
    valid_records = filter_valid_rows(records)
    curated = add_ingestion_timestamp(
        curate(valid_records) if curate else valid_records
    )
    write_tasks = [
        lambda: warehouse.append_new(
            domain, curated, curated_key or record_key, partition_by
        ),
        lambda: write_dead_letters(
            warehouse, domain, records, record_key, partition_by
        ),
    ]
    return LoadResult(*run_concurrently(warehouse.spark, write_tasks))


def load_inventory(lines: DataFrame, warehouse: Warehouse) -> LoadResult:
    """Load numbered inventory export lines. Records are not deduplicated by sector."""
    validated = inventory.validate_inventory(lines)
    return ingest_domain(
        warehouse,
        inventory.DOMAIN,
        validated,
        inventory.LINE_KEY,
        partition_by=["export_date"],
    )


def load_inventory_csv(path: str, warehouse: Warehouse) -> LoadResult:
    """Load the inventory CSV exports (with header rows) under ``path``."""
    return load_inventory(read_export_lines(warehouse.spark, path), warehouse)


def load_customers(
    records: DataFrame, grid: DataFrame, warehouse: Warehouse, load_date: date
) -> LoadResult:
    """Load daily customer aggregates per cell. Accounts, names and notes are excluded from the curated table."""

    def aggregate_accounts(accounts: DataFrame) -> DataFrame:
        return customers.aggregate_accounts_by_cell(accounts).select(
            *customers.CURATED_COLUMNS, F.lit(load_date).alias("load_date")
        )

    return ingest_domain(
        warehouse,
        customers.DOMAIN,
        customers.validate_customers(records, CellIndex(grid)).withColumn(
            "load_date", F.lit(load_date)
        ),
        record_key=["load_date", "subscriber_id"],
        curate=aggregate_accounts,
        curated_key=["load_date", "h3_index"],
        partition_by=["load_date"],
    )


def load_geospatial(
    geo_layers: DataFrame, grid: DataFrame, warehouse: Warehouse
) -> LoadResult:
    """Load geospatial records partitioned by layer, assigning each to a grid cell where possible."""
    cell_index = CellIndex(grid)

    def with_cells(records: DataFrame) -> DataFrame:
        renamed = records.withColumnRenamed("ingested_at", "delivered_at")
        return cell_index.assign_cells(renamed, ["geo_id"]).drop(
            "area_km2", "distance_km"
        )

    validated = geospatial.validate_geospatial(geo_layers)
    return ingest_domain(
        warehouse,
        geospatial.DOMAIN,
        validated,
        ["geo_id"],
        with_cells,
        partition_by=["layer"],
    )


def get_or_create_sector_table(
    previous_loads: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the sector table (one row per sector), creating it from ``previous_loads`` if it does not exist."""
    existing = warehouse.current_version(SECTOR_TABLE)
    if existing is not None:
        return existing
    return warehouse.publish_version(
        SECTOR_TABLE, inventory.build_initial_sector_table(previous_loads)
    )


def upsert_inventory(
    lines: DataFrame, previous_loads: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert one or more daily exports into the sector table and return the changes from ``previous_loads``."""
    current_sectors, validated = run_concurrently(
        warehouse.spark,
        [
            lambda: get_or_create_sector_table(previous_loads, warehouse),
            lambda: materialize(inventory.validate_inventory(lines)),
        ],
    )
    write_inventory_rejects(warehouse, validated)
    updated_sectors = warehouse.publish_version(
        SECTOR_TABLE,
        inventory.upsert_sector_records(current_sectors, filter_valid_rows(validated)),
    )
    return inventory.detect_sector_changes(
        inventory.get_latest_sectors(previous_loads), updated_sectors
    )


def backfill_window_kpis(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Recompute sector KPIs for the archive's time range and return the full history.

    Existing windows outside that range are preserved. A partially covered window is replaced only if
    the archive has at least as many samples for it.
    """
    kpis = recompute_window_kpis(archive)
    kpis_with_month = add_ingestion_timestamp(kpis).withColumn(
        "window_month", _truncate_to_month("window_start")
    )
    if warehouse.exists(ARCHIVE_KPIS):
        kpis_with_month = _merge_with_stored_windows(
            kpis_with_month, filter_attributable_samples(archive), warehouse
        )
    warehouse.replace_partitions(ARCHIVE_KPIS, kpis_with_month, ["window_month"])
    return warehouse.read(ARCHIVE_KPIS, schema=kpis.schema)


def _truncate_to_month(timestamp_expr: str) -> Column:
    return F.trunc(utc_date(timestamp_expr), "month")


def _merge_with_stored_windows(
    recomputed: DataFrame, samples: DataFrame, warehouse: Warehouse
) -> DataFrame:
    lookback_minutes = KPI_WINDOWS.minutes - 1
    first_month = _truncate_to_month(
        f"min(event_time) - INTERVAL {lookback_minutes} MINUTES"
    )
    months = F.sequence(
        first_month, _truncate_to_month("max(event_time)"), F.expr("INTERVAL 1 MONTH")
    )
    minute_bounds = [
        F.expr(f"floor(unix_seconds({agg_func}(event_time)) / 60)")
        for agg_func in ("min", "max")
    ]
    affected_months, first_minute, last_minute = samples.agg(
        months, *minute_bounds
    ).first()
    if not affected_months:
        return recomputed
    existing = warehouse.read_partitions(
        ARCHIVE_KPIS,
        [{"window_month": month} for month in affected_months],
        recomputed.schema,
    )
    start_minute = F.unix_seconds("window_start") / 60
    is_fully_covered = start_minute.between(
        first_minute + 1, last_minute - KPI_WINDOWS.minutes
    )
    overlaps_archive = start_minute.between(
        first_minute - lookback_minutes, last_minute
    )
    recomputed = materialize(recomputed)
    boundary_windows = recomputed.union(existing).filter(
        overlaps_archive & ~is_fully_covered
    )
    deduplicated_windows = latest(
        boundary_windows, ["sector_id", "window_start"], "sample_count", "ingested_at"
    )
    return (
        recomputed.filter(is_fully_covered)
        .union(deduplicated_windows)
        .union(existing.filter(~overlaps_archive))
    )
