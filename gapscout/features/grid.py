"""Hexagonal grid generation for markets, and cell adjacency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.cells import block_key
from gapscout.functions.geo import KM_PER_DEGREE, has_valid_coordinates_sql
from gapscout.operators.graphs import propagate_values
from gapscout.operators.skew import LookupTable
from gapscout.operators.spatial import CellIndex, join_within_radius
from gapscout.session import get_shuffle_partitions
from gapscout.sources.scratch import materialize

URBAN_RESOLUTION = 8
COUNTRY_RESOLUTION = 7
# Mean cell area and maximum distance between adjacent cell centres, keyed by resolution.
CELL_AREA_KM2 = {COUNTRY_RESOLUTION: 5.16, URBAN_RESOLUTION: 0.74}
NEIGHBOUR_RADIUS_KM = {COUNTRY_RESOLUTION: 3.2, URBAN_RESOLUTION: 1.2}


def _resolution_case_sql(values: dict[int, float]) -> str:
    branches = " ".join(
        f"WHEN {resolution} THEN {value}D" for resolution, value in values.items()
    )
    return f"CASE h3_resolution {branches} END"


def build_market_grid(markets: DataFrame) -> DataFrame:
    """Generate hexagon centres covering each market's bounding box, row by row from the south-west corner."""
    resolution_sql = (
        f"bigint(if(density_tier = 'urban', {URBAN_RESOLUTION}, {COUNTRY_RESOLUTION}))"
    )
    last_row_sql = (
        f"ceil((max_lat - min_lat) * {KM_PER_DEGREE}D / (spacing_km * sqrt(3) / 2))"
    )
    last_column_sql = "ceil((max_lon - min_lon) * km_per_degree_east / spacing_km)"
    grid_rows = (
        markets.withColumn("h3_resolution", F.expr(resolution_sql))
        .selectExpr(
            "*",
            f"sqrt(2 * {_resolution_case_sql(CELL_AREA_KM2)} / sqrt(3)) AS spacing_km",
            f"{KM_PER_DEGREE}D * cos(radians((min_lat + max_lat) / 2)) AS km_per_degree_east",
        )
        .selectExpr(
            "*", f"explode(sequence(0L, greatest(0L, {last_row_sql}))) AS grid_row"
        )
    )
    # Repartition by grid row before exploding into cells, so a very large market is spread across all tasks.
    return (
        grid_rows.repartition(
            get_shuffle_partitions(markets.sparkSession), "market_id", "grid_row"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, greatest(0L, {last_column_sql}))) AS grid_col"
        )
        .selectExpr(
            "*",
            f"min_lat + grid_row * spacing_km * sqrt(3) / 2 / {KM_PER_DEGREE}D AS latitude",
            "min_lon + (grid_col + 0.5D * (grid_row % 2)) * spacing_km / km_per_degree_east AS longitude",
        )
        .filter("latitude <= max_lat AND longitude <= max_lon")
        .select(
            "market_id",
            "grid_row",
            "grid_col",
            "h3_resolution",
            "latitude",
            "longitude",
        )
    )


def assign_points_to_cells(
    points: DataFrame, key_columns: Sequence[str], cell_index: CellIndex
) -> DataFrame:
    """Add each point's cell, ``block_id`` and ``status`` (``assigned``, ``off_grid`` or ``invalid``)."""
    status_sql = f"CASE WHEN NOT {has_valid_coordinates_sql()} THEN 'invalid' WHEN h3_index IS NULL THEN 'off_grid' ELSE 'assigned' END"
    return cell_index.assign_cells(points, key_columns).withColumns(
        {"status": F.expr(status_sql), "block_id": block_key()}
    )


def find_neighbour_pairs(
    cells: DataFrame, among: DataFrame | None = None, **neighbour_columns: str
) -> DataFrame:
    """Pair each cell with its neighbours (``neighbour_index``) in ``among``, which defaults to ``cells``.

    Neighbours are distinct cells with the same market and resolution whose centres are within
    ``NEIGHBOUR_RADIUS_KM``. Both inputs must have the grid columns. Keyword arguments select extra
    columns from the neighbour, as ``alias=source_column``.
    """
    join_keys = ["market_id", "h3_resolution"]
    neighbour_exprs = [
        f"{source} AS {alias}"
        for alias, source in {
            "neighbour_index": "h3_index",
            **neighbour_columns,
        }.items()
    ]
    candidates = (cells if among is None else among).selectExpr(
        *join_keys, "latitude", "longitude", *neighbour_exprs
    )
    pairs = join_within_radius(
        cells,
        candidates,
        _resolution_case_sql(NEIGHBOUR_RADIUS_KM),
        join_keys,
        points_may_crowd=False,
    )
    return pairs.filter("h3_index != neighbour_index")


def build_adjacency_table(grid: DataFrame) -> DataFrame:
    """Build the grid's adjacency table, with every pair in both directions."""
    grid_with_blocks = grid.withColumn("block_id", block_key())
    return find_neighbour_pairs(
        grid_with_blocks, neighbour_block="block_id"
    ).selectExpr(
        "h3_index",
        "neighbour_index",
        "market_id",
        "distance_km",
        "block_id = neighbour_block AS same_block",
    )


def fill_from_neighbours(
    grid: DataFrame, snapshot: DataFrame, feature: str
) -> DataFrame:
    """Return ``feature`` for every grid cell, imputing missing values from neighbouring cells.

    ``fill_round`` is the number of hops to the nearest measured cell. Both columns stay null for
    cells with no path to a measured cell.
    """
    cells = materialize(
        grid.join(
            snapshot.selectExpr("h3_index", f"double({feature}) AS value"),
            "h3_index",
            "left",
        )
    )
    edges = find_neighbour_pairs(cells.filter("value IS NULL"), among=cells)
    imputed = propagate_values(
        cells, edges, max(NEIGHBOUR_RADIUS_KM.values())
    ).withColumnRenamed("value", "filled")
    return cells.join(imputed, "h3_index", "left").selectExpr(
        "h3_index",
        f"coalesce(value, filled) AS {feature}",
        "if(value IS NULL, ring, 0L) AS fill_round",
    )


def with_density_tier(df: DataFrame, markets: DataFrame) -> DataFrame:
    """Add the ``density_tier`` of each row's market, defaulting to ``unknown`` for unmatched markets."""
    joined = LookupTable(
        markets.select("market_id", "density_tier"), ["market_id"]
    ).attach_to(df)
    return joined.fillna("unknown", "density_tier")
