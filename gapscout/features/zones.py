"""Spatial overlay of circular and polygonal regulatory zones on the grid. Cells are modelled as equal-area circles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.geo import (
    KM_PER_DEGREE,
    distance_sql,
    explode_box_tiles,
    has_valid_coordinates,
    max_longitude_delta_sql,
    point_to_tile_id,
)
from gapscout.ingest.geospatial import HAS_SHAPE, IS_POLYGON, deduplicate_layer_records
from gapscout.operators.skew import salted_join
from gapscout.operators.spatial import POINTS_PER_SHARD
from gapscout.sources.scratch import materialize

_TILE_KM = 8.0
_BANDS_PER_DEGREE = 50


def constraint_overlay(grid: DataFrame, geo_layers: DataFrame) -> DataFrame:
    """Return every grid cell with its count of overlapping ``zones``."""
    cells = grid.selectExpr(
        "h3_index", "latitude", "longitude", "sqrt(area_km2 / pi()) AS cell_radius_km"
    )
    margin_km = cells.agg(F.max("cell_radius_km")).first()[0] or 0.0
    valid_zones = (
        deduplicate_layer_records(geo_layers, "zone")
        .filter(has_valid_coordinates())
        .filter(HAS_SHAPE)
    )
    zones = materialize(
        valid_zones.selectExpr(
            "geo_id",
            "latitude AS zone_latitude",
            "longitude AS zone_longitude",
            "radius_km",
            f"if({IS_POLYGON}, outline, NULL) AS outline",
        )
    )
    candidates = _find_zone_cell_candidates(cells, zones, margin_km)
    centre_distance = distance_sql(
        "latitude", "longitude", "zone_latitude", "zone_longitude"
    )
    circle_overlaps = candidates.filter(
        f"NOT is_polygon AND {centre_distance} <= radius_km + cell_radius_km"
    )
    polygon_overlaps = _filter_polygon_overlaps(
        candidates.filter("is_polygon"), zones.filter("outline IS NOT NULL"), margin_km
    )
    overlap_counts = (
        circle_overlaps.select("h3_index")
        .union(polygon_overlaps.select("h3_index"))
        .groupBy("h3_index")
        .count()
    )
    return cells.join(overlap_counts, "h3_index", "left").selectExpr(
        "h3_index",
        "coalesce(count, 0) AS zones",
        "count IS NOT NULL AS is_regulatory_constrained",
    )


def _find_zone_cell_candidates(
    cells: DataFrame, zones: DataFrame, margin_km: float
) -> DataFrame:
    """Return candidate zone-cell pairs from each zone's buffered bounding box. Outlines are dropped before the join."""
    latitude_delta = f"reach_km / {KM_PER_DEGREE}D"
    max_abs_latitude = (
        "greatest(array_max(corners.latitude), -array_min(corners.latitude))"
    )
    longitude_delta = max_longitude_delta_sql(max_abs_latitude, "reach_km")
    bounding_boxes = zones.selectExpr(
        "*",
        "coalesce(outline, array(struct(zone_latitude AS latitude, zone_longitude AS longitude))) AS corners",
        f"if(outline IS NULL, radius_km, 0) + {margin_km}D AS reach_km",
    ).selectExpr(
        "geo_id",
        "zone_latitude",
        "zone_longitude",
        "radius_km",
        "outline IS NOT NULL AS is_polygon",
        f"array_min(corners.latitude) - {latitude_delta} AS south",
        f"array_max(corners.latitude) + {latitude_delta} AS north",
        f"array_min(corners.longitude) - {longitude_delta} AS west",
        f"array_max(corners.longitude) + {longitude_delta} AS east",
    )
    tiled_zones = explode_box_tiles(
        bounding_boxes, _TILE_KM, "south", "north", "west", "east"
    )
    tiled_cells = cells.withColumn("tile", point_to_tile_id(_TILE_KM))
    return salted_join(
        tiled_zones, tiled_cells, ["tile"], rows_per_shard=POINTS_PER_SHARD
    ).filter(
        "latitude BETWEEN south AND north AND (NOT is_polygon OR longitude BETWEEN west AND east)"
    )


def _filter_polygon_overlaps(
    candidates: DataFrame, polygons: DataFrame, margin_km: float
) -> DataFrame:
    """Keep candidate pairs whose cell centre is inside the polygon or within one cell radius of an edge.

    The point-in-polygon test casts a ray east from the cell centre. Only edges near the cell's latitude can
    cross that ray or intersect the cell, so cells and edges are joined on latitude band regardless of vertex
    count. Bands are about 2 km high, so even a continent-wide zone has only a few thousand cells per band.
    """
    margin_degrees = f"{margin_km / KM_PER_DEGREE}D"
    first_band = f"floor((least(tail.latitude, head.latitude) - {margin_degrees}) * {_BANDS_PER_DEGREE})"
    last_band = f"floor((greatest(tail.latitude, head.latitude) + {margin_degrees}) * {_BANDS_PER_DEGREE})"
    endpoints = "transform(outline, (vertex, i) -> struct(vertex AS tail, outline[(i + 1) % size(outline)] AS head))"
    edges = polygons.selectExpr("geo_id", f"inline({endpoints})").selectExpr(
        "*", f"explode(sequence({first_band}, {last_band})) AS band"
    )
    # Project edges onto a local plane, in km, with the cell centre as the origin.
    km_per_longitude_degree = f"{KM_PER_DEGREE}D * cos(radians(latitude))"
    dot_product = "-(x * (head_x - x) + y * (head_y - y))"
    squared_length = "pow(head_x - x, 2) + pow(head_y - y, 2)"
    return (
        candidates.selectExpr(
            "*",
            f"floor(latitude * {_BANDS_PER_DEGREE}) AS band",
            f"{km_per_longitude_degree} AS east_km",
        )
        .join(edges.hint("merge"), ["geo_id", "band"])
        .selectExpr(
            "*",
            "(tail.longitude - longitude) * east_km AS x",
            f"(tail.latitude - latitude) * {KM_PER_DEGREE}D AS y",
            "(head.longitude - longitude) * east_km AS head_x",
            f"(head.latitude - latitude) * {KM_PER_DEGREE}D AS head_y",
        )
        .selectExpr(
            "*",
            f"least(1D, greatest(0D, try_divide({dot_product}, {squared_length}))) AS closest",
        )
        .groupBy("geo_id", "h3_index")
        .agg(
            F.expr(
                "count_if((y > 0) != (head_y > 0) AND x > try_divide(y * (head_x - x), head_y - y)) AS crossings"
            ),
            F.expr(
                "bool_or(hypot(x + closest * (head_x - x), y + closest * (head_y - y)) <= cell_radius_km) AS near"
            ),
        )
        .filter("near OR crossings % 2 = 1")
    )
