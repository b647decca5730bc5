"""Assemble the feature snapshot for a date from the four data domains, raw or curated."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import FEATURE_NAMES, GAP_LABEL, SYNTHETIC_FEATURES
from gapscout.features import demand, labels, terrain
from gapscout.features.proximity import nearest_distances, sites_within
from gapscout.features.radio import rf_cell_features
from gapscout.features.zones import constraint_overlay
from gapscout.ingest.geospatial import assign_records_to_cells
from gapscout.ingest.inventory import get_live_sectors
from gapscout.operators.quantiles import Quantiles
from gapscout.operators.spatial import CellIndex
from gapscout.operators.versions import latest
from gapscout.session import run_concurrently
from gapscout.sources.schemas import SNAPSHOT_FIELDS
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables

LAYERS_IN_CELLS = (*demand.DENSITY_LAYERS, terrain.LAYER, labels.LAYER)


@dataclass(frozen=True)
class SnapshotInputs:
    """Input data for a feature snapshot.

    ``sectors`` holds only live sectors. ``mapped`` returns the ``LAYERS_IN_CELLS`` records assigned to cells,
    and ``customer_totals`` returns the per-cell totals. Both run concurrently with the other feature families.
    """

    grid: DataFrame
    sectors: DataFrame
    samples: DataFrame
    geo_layers: DataFrame
    earlier_snapshots: DataFrame
    mapped: Callable[[], DataFrame]
    customer_totals: Callable[[], DataFrame]


def build_snapshot(tables: SourceTables, feature_date: date) -> DataFrame:
    """Run :func:`assemble_snapshot` directly on the raw source tables."""
    grid = tables.read("grid_cells")
    geo_layers = tables.read("geo_layers")
    cell_index = CellIndex(grid)
    inputs = SnapshotInputs(
        grid,
        get_live_sectors(tables.read("network_inventory"), feature_date),
        tables.read("rf_samples"),
        geo_layers,
        tables.read("feature_snapshots"),
        lambda: materialize(
            assign_records_to_cells(geo_layers, cell_index, *LAYERS_IN_CELLS)
        ),
        lambda: materialize(
            demand.customer_totals(
                tables.read("subscriber_records"), cell_index, feature_date
            )
        ),
    )
    return assemble_snapshot(inputs, feature_date)


def assemble_snapshot(
    inputs: SnapshotInputs, feature_date: date, further: Quantiles | None = None
) -> DataFrame:
    """Build one row of point-in-time features per grid cell, as of the start of ``feature_date``.

    Only the label uses future data. The feature families are independent, so they are computed
    concurrently, materialized as narrow tables with one row per cell, and then joined. ``further``
    specifies additional percentiles of the RF samples.
    """
    grid = inputs.grid
    family_builders = [
        partial(nearest_distances, grid, inputs.sectors, inputs.geo_layers),
        partial(_compute_point_features, inputs, feature_date),
        partial(sites_within, grid, inputs.sectors, inputs.geo_layers),
        partial(constraint_overlay, grid, inputs.geo_layers),
        partial(rf_cell_features, inputs.samples, feature_date, further=further),
        partial(
            _get_latest_simulation_features, inputs.earlier_snapshots, feature_date
        ),
    ]

    def materialize_family(builder: Callable[[], DataFrame]) -> DataFrame:
        return materialize(builder())

    snapshot = grid.select("h3_index", "market_id", "h3_resolution")
    for features in run_concurrently(
        grid.sparkSession,
        [partial(materialize_family, builder) for builder in family_builders],
    ):
        snapshot = snapshot.join(features, "h3_index", "left")
    constant_columns = {
        "feature_date": F.lit(feature_date),
        "roi_label_usd": F.lit(None).cast("double"),
        "created_at": F.current_timestamp(),
    }
    return snapshot.withColumns(constant_columns).selectExpr(
        *SNAPSHOT_FIELDS, *(further or ())
    )


def _compute_point_features(inputs: SnapshotInputs, feature_date: date) -> DataFrame:
    """Compute density, business and terrain features and the label, assigning each point to a cell only once."""
    geo_records, totals = run_concurrently(
        inputs.grid.sparkSession, [inputs.mapped, inputs.customer_totals]
    )
    return (
        demand.compute_density_features(inputs.grid, geo_records, totals)
        .join(demand.compute_business_features(totals), "h3_index", "left")
        .join(terrain.compute_terrain_features(geo_records), "h3_index", "left")
        .join(
            labels.build_lookahead_labels(geo_records, [feature_date]).select(
                "h3_index", GAP_LABEL
            ),
            "h3_index",
            "left",
        )
    )


def _get_latest_simulation_features(
    stored_snapshots: DataFrame, feature_date: date
) -> DataFrame:
    """Carry forward each cell's latest simulation features, since these are supplied by radio planners."""
    snapshots_to_date = stored_snapshots.filter(F.col("feature_date") <= feature_date)
    return latest(snapshots_to_date, ["h3_index"], "feature_date", "created_at").select(
        "h3_index", *SYNTHETIC_FEATURES
    )


def compute_null_rates(snapshot: DataFrame) -> DataFrame:
    """Compute the fraction of cells in which each feature is null."""
    null_rates_sql = ", ".join(
        f"'{name}', avg(double({name} IS NULL))" for name in FEATURE_NAMES
    )
    return snapshot.selectExpr(f"map({null_rates_sql}) AS shares").selectExpr(
        "explode(shares) AS (feature_name, null_share)"
    )
