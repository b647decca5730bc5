"""Queries for the hexagonal grid, cell feature groups and feature snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gapscout import catalog
from gapscout.features import (
    demand,
    grid,
    labels,
    proximity,
    simulation,
    terrain,
    zones,
)
from gapscout.features.simulation import PropagationModel
from gapscout.ingest.geospatial import assign_records_to_cells
from gapscout.ingest.inventory import get_live_sectors
from gapscout.operators.spatial import CellIndex
from gapscout.plans import snapshots
from gapscout.queries.defaults import (
    REBUILD_DATE,
    RUN_DATE,
    snapshot_dates,
    open_warehouse,
)
from gapscout.sources.scratch import materialize
from gapscout.sources.tables import SourceTables


def market_grid(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Tile each market's bounding box with hexagons sized by density tier, and write the grid.

    Used to onboard a market that has no cells yet. Urban hexagons cover 0.74 sq km and all others 5.16 sq km.
    """
    return snapshots.write_market_grid(
        SourceTables(spark, data_dir).read("markets"), open_warehouse(spark, out)
    )


def cell_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of adjacent grid cells and whether they share a block.

    Every pair is listed in both directions. Cells of different markets or resolutions are never adjacent.
    """
    return grid.build_adjacency_table(SourceTables(spark, data_dir).read("grid_cells"))


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the home location of each customer account version to a cell and block.

    A point is matched to the nearest cell centre within 1.5 km. Unmatched points have status ``off_grid``,
    or ``invalid`` if their coordinates are missing or out of range.
    """
    tables = SourceTables(spark, data_dir)
    version_key = ["subscriber_id", "updated_at"]
    locations_df = (
        tables.read("subscriber_records")
        .select(*version_key, "latitude", "longitude")
        .dropDuplicates(version_key)
    )
    assigned_df = grid.assign_points_to_cells(
        locations_df, version_key, CellIndex(tables.read("grid_cells"))
    )
    return assigned_df.select(
        *version_key, "status", "h3_index", "market_id", "block_id", "distance_km"
    )


def nearest_distances(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = REBUILD_DATE,
    max_km: float = proximity.MAX_DISTANCE_KM,
) -> DataFrame:
    """Compute each cell's distance to the nearest live sector, competitor, road, housing and fiber.

    The search includes points in other markets and off the grid. Distances beyond ``max_km`` are null.
    """
    tables = SourceTables(spark, data_dir)
    sectors_df = get_live_sectors(tables.read("network_inventory"), feature_date)
    return proximity.nearest_distances(
        tables.read("grid_cells"), sectors_df, tables.read("geo_layers"), max_km
    )


def sites_within_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = REBUILD_DATE,
    propagation_km: float = proximity.PROPAGATION_KM,
) -> DataFrame:
    """Count own towers and competitor sites within 5 km of each cell, and flag coverage holes.

    A tower with multiple sectors is counted once. A cell with no live sector within
    ``propagation_km`` is a coverage hole.
    """
    tables = SourceTables(spark, data_dir)
    sectors_df = get_live_sectors(tables.read("network_inventory"), feature_date)
    return proximity.sites_within(
        tables.read("grid_cells"), sectors_df, tables.read("geo_layers"), propagation_km
    )


def area_densities(
    spark: SparkSession, data_dir: str, *, feature_date: date = REBUILD_DATE
) -> DataFrame:
    """Compute residents, subscribers and buildings per sq km for each cell.

    These features measure demand. Churned accounts are excluded, and empty cells have zero densities.
    """
    tables = SourceTables(spark, data_dir)
    cell_index = CellIndex(tables.read("grid_cells"))
    totals_df = demand.customer_totals(
        tables.read("subscriber_records"), cell_index, feature_date
    )
    geo_df = assign_records_to_cells(
        tables.read("geo_layers"), cell_index, *demand.DENSITY_LAYERS
    )
    return demand.compute_density_features(tables.read("grid_cells"), geo_df, totals_df)


def business_features(
    spark: SparkSession, data_dir: str, *, feature_date: date = REBUILD_DATE
) -> DataFrame:
    """Aggregate revenue, churn, complaints and satisfaction per cell as of ``feature_date``.

    These features measure commercial value and customer experience. Revenue covers active accounts
    only; cells without subscribers are omitted.
    """
    tables = SourceTables(spark, data_dir)
    cell_index = CellIndex(tables.read("grid_cells"))
    return demand.compute_business_features(
        demand.customer_totals(
            tables.read("subscriber_records"), cell_index, feature_date
        )
    )


def terrain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elevation, slope and clutter for each cell that has terrain samples.

    Terrain and buildings explain weak signal that distance alone does not.
    """
    tables = SourceTables(spark, data_dir)
    geo_df = assign_records_to_cells(
        tables.read("geo_layers"), CellIndex(tables.read("grid_cells")), terrain.LAYER
    )
    return terrain.compute_terrain_features(
        materialize(geo_df.select("h3_index", "layer", "terrain"))
    )


def constraint_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the zones with building restrictions that intersect each cell.

    Zones are circles or polygons, and each cell is approximated by a disc of equal area. No builds are
    proposed in a cell that intersects any zone.
    """
    tables = SourceTables(spark, data_dir)
    return zones.constraint_overlay(
        tables.read("grid_cells"), tables.read("geo_layers")
    )


def lookahead_labels(
    spark: SparkSession, data_dir: str, *, feature_date: date = REBUILD_DATE
) -> DataFrame:
    """Build gap labels from subsequent drive tests for every stored snapshot date and ``feature_date``.

    A cell is labelled a gap if any test found one in the 180-day window starting on that date. Features
    use past data and labels use future data, so the model learns to predict future gaps.
    """
    tables = SourceTables(spark, data_dir)
    drive_tests_df = assign_records_to_cells(
        tables.read("geo_layers"), CellIndex(tables.read("grid_cells")), labels.LAYER
    )
    return labels.build_lookahead_labels(
        drive_tests_df, [*snapshot_dates(tables), feature_date]
    )


def feature_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = REBUILD_DATE,
    out: str | None = None,
) -> DataFrame:
    """Build and write a feature snapshot for all grid cells from the raw tables.

    Samples, accounts and inventory on or after ``feature_date`` are excluded, so past dates can be
    backfilled without data leakage. Null rate and completeness reports are written with the snapshot.
    """
    snapshot_df = snapshots.write_snapshot(
        SourceTables(spark, data_dir), open_warehouse(spark, out), feature_date
    )
    return snapshot_df.drop("created_at")


def curated_snapshot_job(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = RUN_DATE + timedelta(days=1),
    out: str | None = None,
) -> DataFrame:
    """Ingest new data for all four domains, then build and write a feature snapshot from the curated tables.

    This is the production path. New exports and messages are added to the existing inventory and samples,
    rejected records are dead-lettered, and no feature step reads individual customer records. Ingestion
    is idempotent. The result has three additional signal percentiles and no labels.
    """
    snapshot_df = snapshots.write_curated_snapshot(
        SourceTables(spark, data_dir), open_warehouse(spark, out), feature_date
    )
    return snapshot_df.drop(catalog.GAP_LABEL, "roi_label_usd", "created_at")


def simulation_features(
    spark: SparkSession,
    data_dir: str,
    *,
    feature_date: date = REBUILD_DATE,
    dbm_at_one_km: float = PropagationModel.dbm_at_one_km,
    loss_per_decade_db: float = PropagationModel.loss_per_decade_db,
) -> DataFrame:
    """Estimate the coverage radius, newly covered population and interference of a new tower in each cell.

    This is a rough estimate from distance and density tier alone, for cells that radio planners have not studied.
    """
    tables = SourceTables(spark, data_dir)
    sectors_df = get_live_sectors(tables.read("network_inventory"), feature_date)
    grid_df, markets_df, layers_df = map(
        tables.read, ("grid_cells", "markets", "geo_layers")
    )
    model = PropagationModel(dbm_at_one_km, loss_per_decade_db)
    return simulation.compute_simulation_features(
        grid_df, markets_df, sectors_df, layers_df, model
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, *, feature_date: date = RUN_DATE
) -> DataFrame:
    """Return each cell's ordered feature vector, as used for both training and scoring.

    Booleans are encoded as 0 and 1. Nulls are preserved because the trees treat missing values as informative.
    """
    return catalog.build_feature_matrix(
        SourceTables(spark, data_dir).snapshot(feature_date)
    )


def fill_missing_signal(
    spark: SparkSession, data_dir: str, *, feature_date: date = RUN_DATE
) -> DataFrame:
    """Return signal strength for every cell, iteratively imputing missing values from neighbouring cells.

    This avoids blank areas on maps. ``fill_round`` is the number of hops from the nearest measurement,
    so higher values indicate less reliable estimates.
    """
    tables = SourceTables(spark, data_dir)
    return grid.fill_from_neighbours(
        tables.read("grid_cells"), tables.snapshot(feature_date), "rsrp_median_dbm"
    )
