"""Spatial joins implemented as equi-joins on tile ids: point-to-cell assignment and radius search.

Grid cells do not overlap, so only a fixed number of them can be near any location. The work per point
is therefore bounded regardless of point density.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.geo import (
    EARTH_RADIUS_KM,
    distance_sql,
    explode_nearby_tiles,
    has_valid_coordinates,
    point_to_tile_id,
)
from gapscout.operators.ordering import first_row_per_group
from gapscout.operators.skew import LookupTable, co_partition, join_on, salted_join
from gapscout.session import get_broadcast_threshold_bytes, get_shuffle_partitions
from gapscout.sources.scratch import materialize

MAX_CELL_DISTANCE_KM = 1.5
POINTS_PER_SHARD = 5_000
# About 50 MB after each cell is replicated to roughly four tiles.
MAX_BROADCAST_CELLS = 100_000

_BOX_KM = 1.0
_MAX_SPARSE_TILE_POINTS = 16
_TOLERANCE_KM = 1e-6

_BOX_KEYS = ("layer", "box")
_COORDINATE_COLUMNS = ("latitude", "longitude")
_CELL_COLUMNS = ("h3_index", "market_id", "area_km2")
_DISTANCE_SQL = distance_sql(
    *_COORDINATE_COLUMNS, "_centre_latitude", "_centre_longitude"
)


class CellIndex:
    """Assigns each point to the cell with the nearest centre in range, breaking ties by smallest id.

    A grid with a small enough row count is broadcast to avoid shuffling the points. A larger grid
    uses a shuffle join that splits skewed tiles across tasks.
    """

    def __init__(self, grid: DataFrame, max_distance_km: float = MAX_CELL_DISTANCE_KM):
        cells = grid.select(*_CELL_COLUMNS, *_COORDINATE_COLUMNS)
        self._reach = f"double({max_distance_km})"
        self._is_small = (
            get_broadcast_threshold_bytes(grid.sparkSession) >= 0
            and cells.count() <= MAX_BROADCAST_CELLS
        )
        self._tiles = _explode_to_nearby_tiles(
            cells if self._is_small else _repartition_centres(cells), self._reach
        )

    def assign_cells(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add the cell's ``h3_index``, ``market_id``, ``area_km2`` and ``distance_km`` (null if unmatched).

        ``points`` must have one row per ``key``.
        """
        return self._nearest(points, key, "left")

    def on_grid(self, points: DataFrame, key: Sequence[str]) -> DataFrame:
        """Like :meth:`assign_cells`, but drop points with no matching cell."""
        return self._nearest(points.filter(has_valid_coordinates()), key, "inner")

    def _nearest(self, points: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        tiled_points = _assign_tile(points, self._reach)
        if self._is_small:
            cells = F.broadcast(self._tiles)
            join_keys = ["tile"]
        else:
            tiled_points, cells, join_keys = co_partition(
                tiled_points, self._tiles, ["tile"], POINTS_PER_SHARD
            )
        pairs = join_on(
            tiled_points, cells, join_keys, how, _within_radius_sql(self._reach)
        )
        candidates = pairs.selectExpr(
            *points.columns,
            *join_keys,
            *_CELL_COLUMNS,
            f"{_DISTANCE_SQL} AS distance_km",
        )
        # A point's candidates already share a partition. Including the join keys lets Spark skip a shuffle.
        return first_row_per_group(
            candidates, [*key, *join_keys], ["distance_km", "h3_index"]
        ).drop(*join_keys)


def join_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_km: float | str,
    same: Sequence[str] = (),
    points_may_crowd: bool = True,
) -> DataFrame:
    """Join each centre to all points within ``radius_km``, using ``same`` as additional join keys.

    Both sides need ``latitude`` and ``longitude``, and the centres must be spaced like grid cells. The
    radius is a number or a SQL expression over the ``same`` columns. The result has the centre columns,
    the remaining point columns and ``distance_km``. Skewed tiles are detected and salted; set
    ``points_may_crowd=False`` to skip this when the points are also known to be well spaced.
    """
    radius = f"double({radius_km})"
    join_keys = ["tile", *same]
    tiled_points = _assign_tile(points.filter(has_valid_coordinates()), radius)
    tiled_centres = _explode_to_nearby_tiles(_repartition_centres(centres), radius)
    if points_may_crowd:
        pairs = salted_join(
            tiled_points,
            tiled_centres,
            join_keys,
            "inner",
            _within_radius_sql(radius),
            POINTS_PER_SHARD,
        )
    else:
        pairs = join_on(
            tiled_points,
            tiled_centres.hint("merge"),
            join_keys,
            "inner",
            _within_radius_sql(radius),
        )
    columns = dict.fromkeys(centres.columns + points.columns)
    select_exprs = [
        f"_centre_{column} AS {column}" if column in _COORDINATE_COLUMNS else column
        for column in columns
    ]
    return pairs.selectExpr(*select_exprs, f"{_DISTANCE_SQL} AS distance_km")


def nearest_distance(
    grid: DataFrame,
    points: DataFrame,
    layers: Mapping[str, str],
    radii_km: Sequence[float],
) -> DataFrame:
    """Return each cell's distance to the nearest point per ``layer``, or null beyond the last radius.

    ``layers`` maps each layer to its output distance column. The search expands through the radii,
    retrying only unmatched (cell, layer) pairs. Each dense tile is first reduced to one representative
    point, which gives an upper bound on each distance. The tile's remaining points are then compared
    only with cells whose distance to its bounding box is within that bound.
    """
    cell_columns = ["h3_index", *_COORDINATE_COLUMNS]
    valid_points = points.filter(has_valid_coordinates() & F.col("layer").isin(*layers))
    distinct_points = materialize(
        valid_points.select("layer", *_COORDINATE_COLUMNS)
        .distinct()
        .withColumn("box", point_to_tile_id(_BOX_KM))
    )
    boxes = materialize(_dense_tile_bounding_boxes(distinct_points))
    max_diagonal_km = boxes.agg(F.max("diagonal_km")).first()[0]
    downsampled_points = distinct_points
    if max_diagonal_km is not None:
        dense_tiles = LookupTable(boxes.select(*_BOX_KEYS), _BOX_KEYS)
        downsampled_points = materialize(
            dense_tiles.attach_to(distinct_points, "left_anti").unionByName(
                boxes.select(*distinct_points.columns)
            )
        )

    def update_min_distances(
        current_distances: DataFrame, pairs: DataFrame
    ) -> DataFrame:
        distance_columns = [
            F.when(F.col("layer") == layer, F.col("distance_km")).alias(layers[layer])
            for layer in layers
        ]
        candidates = current_distances.unionByName(
            pairs.select(*cell_columns, *distance_columns), allowMissingColumns=True
        )
        return candidates.groupBy(*cell_columns).agg(
            *[F.min(column).alias(column) for column in layers.values()]
        )

    distances = update_min_distances(
        grid.select(*cell_columns),
        join_within_radius(grid.select(*cell_columns), downsampled_points, radii_km[0]),
    )
    unmatched_layers = F.array(
        *[F.when(F.isnull(column), layer) for layer, column in layers.items()]
    )
    for radius_km in radii_km[1:]:
        distances = materialize(distances)
        unmatched_cells = distances.select(
            *cell_columns, F.explode(unmatched_layers).alias("layer")
        ).filter("layer IS NOT NULL")
        distances = update_min_distances(
            distances,
            join_within_radius(
                unmatched_cells, downsampled_points, radius_km, same=["layer"]
            ),
        )
    if max_diagonal_km is not None:
        distances = materialize(distances)
        upper_bounds = distances.withColumnsRenamed(
            {column: layer for layer, column in layers.items()}
        )
        cell_bounds = upper_bounds.unpivot(
            cell_columns, list(layers), "layer", "bound_km"
        ).fillna(float(radii_km[-1]), ["bound_km"])
        candidate_boxes = _find_candidate_boxes(
            cell_bounds, boxes, radii_km, max_diagonal_km
        )
        pairs = salted_join(
            distinct_points,
            candidate_boxes,
            _BOX_KEYS,
            "inner",
            f"{_DISTANCE_SQL} <= bound_km",
            POINTS_PER_SHARD,
        )
        centre_exprs = [
            f"_centre_{column} AS {column}" for column in _COORDINATE_COLUMNS
        ]
        distances = update_min_distances(
            distances,
            pairs.selectExpr(
                "h3_index", "layer", f"{_DISTANCE_SQL} AS distance_km", *centre_exprs
            ),
        )
    return distances.drop(*_COORDINATE_COLUMNS)


def _dense_tile_bounding_boxes(points: DataFrame) -> DataFrame:
    """Return a representative point and the unit-vector bounding box for each dense tile in each layer."""
    min_max_aggs = [
        F.expr(f"{agg_func}(_point_{axis}) AS {agg_func}_{axis}")
        for agg_func in ("min", "max")
        for axis in "xyz"
    ]
    chord = f"sqrt({' + '.join(f'pow(max_{axis} - min_{axis}, 2)' for axis in 'xyz')})"
    return (
        points.selectExpr("*", *_unit_vector_sql("_point"))
        .groupBy(*_BOX_KEYS)
        .agg(
            F.count("*").alias("points"),
            F.min(F.struct(*_COORDINATE_COLUMNS)).alias("one"),
            *min_max_aggs,
        )
        .filter(F.col("points") > _MAX_SPARSE_TILE_POINTS)
        .selectExpr(
            "* EXCEPT (points, one)",
            "one.*",
            f"{2 * EARTH_RADIUS_KM}D * asin({chord} / 2) AS diagonal_km",
        )
    )


def _find_candidate_boxes(
    cell_bounds: DataFrame,
    boxes: DataFrame,
    radii_km: Sequence[float],
    max_diagonal_km: float,
) -> DataFrame:
    """Join each cell to the bounding boxes within its ``bound_km`` for the same layer.

    Each cell uses the smallest of a few fixed search radii that covers its bound.
    """
    search_radii = F.lit(
        [
            radius + max_diagonal_km
            for radius in sorted({min(_BOX_KM, radii_km[0]), *radii_km})
        ]
    )
    cell_search_radius = F.array_min(
        F.filter(
            search_radii, lambda radius: radius >= F.col("bound_km") + max_diagonal_km
        )
    )
    cells_with_radius = cell_bounds.withColumn("reach", cell_search_radius)
    boxes_per_radius = boxes.withColumn("reach", F.explode(search_radii))
    squared_axis_distances = [
        f"pow(greatest(min_{axis} - _cell_{axis}, _cell_{axis} - max_{axis}, 0), 2)"
        for axis in "xyz"
    ]
    return (
        join_within_radius(
            cells_with_radius,
            boxes_per_radius,
            f"reach + {_TOLERANCE_KM}",
            same=["layer", "reach"],
            points_may_crowd=False,
        )
        .selectExpr("*", *_unit_vector_sql("_cell"))
        .filter(
            f"{EARTH_RADIUS_KM}D * sqrt({' + '.join(squared_axis_distances)}) <= bound_km + {_TOLERANCE_KM}"
        )
        .selectExpr(
            "h3_index",
            *[f"{column} AS _centre_{column}" for column in _COORDINATE_COLUMNS],
            *_BOX_KEYS,
            "bound_km",
        )
    )


def _repartition_centres(centres: DataFrame) -> DataFrame:
    """Distribute centres across all shuffle partitions before they are exploded into tiles."""
    return centres.repartition(
        get_shuffle_partitions(centres.sparkSession), *_COORDINATE_COLUMNS
    )


def _tile_size_km(radius: str) -> str:
    """Size tiles to the search diameter: smaller tiles replicate centres more, larger ones compare more pairs."""
    return f"(2 * {radius})"


def _explode_to_nearby_tiles(centres: DataFrame, radius: str) -> DataFrame:
    valid_centres = centres.filter(has_valid_coordinates()).selectExpr(
        "*", *_unit_vector_sql("_centre")
    )
    tiled_centres = explode_nearby_tiles(valid_centres, _tile_size_km(radius), radius)
    return tiled_centres.withColumnsRenamed(
        {column: f"_centre_{column}" for column in _COORDINATE_COLUMNS}
    )


def _assign_tile(points: DataFrame, radius: str) -> DataFrame:
    tile = F.when(has_valid_coordinates(), point_to_tile_id(_tile_size_km(radius)))
    return points.selectExpr("*", *_unit_vector_sql("_point")).withColumn("tile", tile)


def _unit_vector_sql(name: str) -> list[str]:
    """Return SQL expressions for a position's Earth-centred unit vector, using ``name`` as the column prefix."""
    return [
        f"cos(radians(latitude)) * cos(radians(longitude)) AS {name}_x",
        f"cos(radians(latitude)) * sin(radians(longitude)) AS {name}_y",
        f"sin(radians(latitude)) AS {name}_z",
    ]


def _within_radius_sql(radius: str) -> str:
    """Return a SQL predicate that checks whether a centre and a point are at most ``radius`` apart.

    Comparing the dot product of their unit vectors avoids per-pair trigonometry. The exact distance
    is computed only for pairs within floating-point error of the threshold.
    """
    dot_product = "_centre_x * _point_x + _centre_y * _point_y + _centre_z * _point_z"
    margin = f"{dot_product} - cos({radius} / {EARTH_RADIUS_KM}D)"
    return f"{margin} > -1e-14 AND ({margin} > 1e-14 OR {_DISTANCE_SQL} <= {radius})"
