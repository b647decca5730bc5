"""Per-cell terrain features, aggregated from terrain sample points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.quantiles import AggregationSpec, median

LAYER = "terrain"

_TERRAIN_SUMMARY = AggregationSpec(
    quantiles={"terrain_elevation_m": median("elevation_m")},
    aggregates={
        "terrain_points": "count(*)",
        "terrain_slope_deg": "avg(slope_deg)",
        "urban_clutter_index": "avg(clutter)",
    },
)


def compute_terrain_features(geo_records: DataFrame) -> DataFrame:
    """Compute median elevation, mean slope and mean clutter for each cell with terrain points.

    ``geo_records`` holds geospatial records assigned to cells. It is scanned more than once, so it
    should be materialized first.
    """
    points = geo_records.filter(F.col("layer") == LAYER).select("h3_index", "terrain.*")
    return _TERRAIN_SUMMARY.by(points, ["h3_index"]).select(
        "h3_index",
        "terrain_points",
        "terrain_elevation_m",
        "terrain_slope_deg",
        "urban_clutter_index",
    )
