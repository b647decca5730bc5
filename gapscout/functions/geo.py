"""Spherical geometry expressions and a tiling scheme that turns spatial joins into equi-joins.

Tiles are approximately square: the globe is divided into rows of equal height, and each row into as
many columns as fit at its latitude. Columns wrap at the antimeridian and a polar row is a single
tile, so neither needs special handling.

Coordinate arguments are SQL expressions, usually column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEGREE = 111.195

_TILES_PER_ROW_LIMIT = 1 << 32


def has_valid_coordinates_sql(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Return the SQL predicate for :func:`has_valid_coordinates`."""
    return f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180, false)"


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return F.expr(has_valid_coordinates_sql(latitude, longitude))


def distance_sql(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """Return SQL for the great-circle distance in km, using the haversine formula."""
    haversine = (
        f"pow(sin(radians({other_latitude} - {latitude}) / 2), 2)"
        f" + cos(radians({latitude})) * cos(radians({other_latitude}))"
        f" * pow(sin(radians({other_longitude} - {longitude}) / 2), 2)"
    )
    return f"{2 * EARTH_RADIUS_KM}D * asin(sqrt({haversine}))"


def max_longitude_delta_sql(latitude: str, radius_km: str | float) -> str:
    """Return SQL for an upper bound on the longitude offset, in degrees, of ``radius_km`` at ``latitude``."""
    radius_degrees = f"(double({radius_km}) / {KM_PER_DEGREE}D)"
    return f"least(180D, {radius_degrees} / cos(radians(least(90D, abs({latitude}) + {radius_degrees}))))"


def _tile_row(latitude: str, tile_km: str | float) -> str:
    return f"floor(({latitude} + 90) * {KM_PER_DEGREE}D / {tile_km})"


def _tiles_in_row(row: str, tile_km: str | float) -> str:
    centre_latitude = f"({row} + 0.5D) * {tile_km} / {KM_PER_DEGREE}D - 90"
    return f"greatest(1, floor(360 * {KM_PER_DEGREE}D * cos(radians({centre_latitude})) / {tile_km}))"


def _tile_column(longitude: str, tiles_in_row: str) -> str:
    return f"floor(({longitude} + 180) / 360 * {tiles_in_row})"


def _tile_id(row: str, column: str, tiles_in_row: str) -> Column:
    return F.expr(f"{row} * {_TILES_PER_ROW_LIMIT}L + pmod({column}, {tiles_in_row})")


def point_to_tile_id(
    tile_km: str | float, latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return the id of the tile containing a point. Coordinates must be valid."""
    row = _tile_row(latitude, tile_km)
    tiles_in_row = _tiles_in_row(row, tile_km)
    return _tile_id(row, _tile_column(longitude, tiles_in_row), tiles_in_row)


def explode_box_tiles(
    df: DataFrame, tile_km: str | float, south: str, north: str, west: str, east: str
) -> DataFrame:
    """Explode each row into one row per ``tile`` that intersects its bounding box."""
    first_row = _tile_row(f"greatest({south}, -90D)", tile_km)
    last_row = _tile_row(f"least({north}, 90D)", tile_km)
    first_column = _tile_column(f"({west})", "_tiles_in_row")
    last_column = f"least({_tile_column(f'({east})', '_tiles_in_row')}, {first_column} + _tiles_in_row - 1)"
    return (
        df.selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS _tile_row")
        .selectExpr("*", f"{_tiles_in_row('_tile_row', tile_km)} AS _tiles_in_row")
        .selectExpr(
            "*", f"explode(sequence({first_column}, {last_column})) AS _tile_column"
        )
        .withColumn("tile", _tile_id("_tile_row", "_tile_column", "_tiles_in_row"))
        .drop("_tile_row", "_tile_column", "_tiles_in_row")
    )


def explode_nearby_tiles(
    points: DataFrame, tile_km: str | float, radius_km: str | float
) -> DataFrame:
    """Explode each point into one row per ``tile`` that may be within ``radius_km``. Coordinates must be valid."""
    latitude_delta = f"double({radius_km}) / {KM_PER_DEGREE}D"
    longitude_delta = max_longitude_delta_sql("latitude", radius_km)
    return explode_box_tiles(
        points,
        tile_km,
        south=f"latitude - {latitude_delta}",
        north=f"latitude + {latitude_delta}",
        west=f"longitude - {longitude_delta}",
        east=f"longitude + {longitude_delta}",
    )
