"""Write the market grid and the date-partitioned feature snapshots."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.features.grid import build_market_grid
from gapscout.features.radio import EXTRA_PERCENTILES
from gapscout.features.snapshot import (
    LAYERS_IN_CELLS,
    SnapshotInputs,
    assemble_snapshot,
    build_snapshot,
    compute_null_rates,
)
from gapscout.functions.clock import midnight_sql
from gapscout.ingest import inventory
from gapscout.plans import ingestion
from gapscout.quality.gates import completeness_gate
from gapscout.session import run_concurrently
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables
from gapscout.sources.warehouse import Warehouse
from gapscout.streaming.telemetry import catch_up, start_archive, start_dead_letters

MARKET_GRID = "market_grid"
SNAPSHOTS = "feature_snapshots"


def write_market_grid(markets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Publish a new version of the grid. Earlier versions are retained because older snapshots reference them."""
    return warehouse.publish_version(MARKET_GRID, build_market_grid(markets))


def write_snapshot(
    tables: SourceTables, warehouse: Warehouse, feature_date: date
) -> DataFrame:
    """Build and write one date's snapshot, along with its null rate and completeness reports."""
    return _write_snapshot_with_reports(
        build_snapshot(tables, feature_date), warehouse, feature_date
    )


def write_curated_snapshot(
    tables: SourceTables, warehouse: Warehouse, feature_date: date
) -> DataFrame:
    """Ingest the four source domains, then build and write the snapshot from the curated tables.

    Features use customer data only through the stored per-cell aggregates.
    """
    grid = tables.read("grid_cells")
    cutoff = midnight_sql(feature_date)

    def load_active_sectors() -> DataFrame:
        is_before_cutoff = F.col("export_date") < feature_date
        load_result = ingestion.load_inventory(
            tables.read("inventory_lines").filter(is_before_cutoff), warehouse
        )
        history = tables.read("network_inventory").filter(f"ingested_at < {cutoff}")
        merged = inventory.upsert_sector_records(
            inventory.build_initial_sector_table(history),
            load_result.curated.filter(is_before_cutoff),
        )
        return materialize(merged.filter("status = 'active'"))

    def load_customer_totals() -> DataFrame:
        accounts = tables.read("subscriber_records").filter(f"updated_at < {cutoff}")
        curated = ingestion.load_customers(
            accounts, grid, warehouse, feature_date
        ).curated
        totals = curated.filter(F.col("load_date") == feature_date).join(
            grid.select("h3_index", "area_km2"), "h3_index"
        )
        active_count = F.expr("subscribers - churned_subscribers")
        rounded_revenue = F.round("monthly_revenue_usd", 2)
        return totals.withColumns(
            {"billed_subscribers": active_count, "monthly_revenue_usd": rounded_revenue}
        )

    def load_geo_layers() -> DataFrame:
        return ingestion.load_geospatial(
            tables.read("geo_layers"), grid, warehouse
        ).curated

    streams = [
        partial(catch_up, job, tables, warehouse)
        for job in (start_archive, start_dead_letters)
    ]
    active_sectors, totals, layers, *_ = run_concurrently(
        warehouse.spark,
        [load_active_sectors, load_customer_totals, load_geo_layers, *streams],
    )
    cell_layers = layers.filter(
        F.col("layer").isin(*LAYERS_IN_CELLS) & F.isnotnull("h3_index")
    )
    samples = tables.behind(warehouse.root).read("rf_samples")
    snapshot_history = tables.read(SNAPSHOTS)
    inputs = SnapshotInputs(
        grid,
        active_sectors,
        samples,
        layers,
        snapshot_history,
        lambda: cell_layers,
        lambda: totals,
    )
    return _write_snapshot_with_reports(
        assemble_snapshot(inputs, feature_date, EXTRA_PERCENTILES),
        warehouse,
        feature_date,
    )


def _write_snapshot_with_reports(
    df: DataFrame, warehouse: Warehouse, feature_date: date
) -> DataFrame:
    partition = {"feature_date": feature_date}
    snapshot = warehouse.replace(SNAPSHOTS, df, partition, order_by=["h3_index"])
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.write_report(
                "null_shares", compute_null_rates(snapshot), partition
            ),
            lambda: warehouse.write_report(
                "completeness", completeness_gate(snapshot, [feature_date]), partition
            ),
        ],
    )
    return snapshot
