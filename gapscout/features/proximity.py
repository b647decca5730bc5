"""Per-cell proximity features: distances to the nearest infrastructure and site counts within a radius."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.ingest.geospatial import deduplicate_layer_records
from gapscout.operators.spatial import nearest_distance, join_within_radius
from gapscout.sources.scratch import materialize

DISTANCE_LAYERS = ("competitor", "road", "residential", "fiber")
MAX_DISTANCE_KM = 25.0
DENSITY_RADIUS_KM = 5.0
PROPAGATION_KM = 3.0


def nearest_distances(
    grid: DataFrame,
    sectors: DataFrame,
    geo_layers: DataFrame,
    max_km: float = MAX_DISTANCE_KM,
) -> DataFrame:
    """Compute each cell's distance to the nearest sector and the nearest point in each geospatial layer.

    A distance is null if there is no point of that type within ``max_km``.
    """
    layer_points = geo_layers.filter(F.col("layer").isin(*DISTANCE_LAYERS)).select(
        "layer", "latitude", "longitude"
    )
    points = sectors.selectExpr(
        "'tower' AS layer", "latitude", "longitude"
    ).unionByName(layer_points)
    distance_columns = {
        layer: f"dist_nearest_{layer}_km" for layer in ("tower", *DISTANCE_LAYERS)
    }
    return nearest_distance(
        grid, points, distance_columns, radii_km=(max_km / 6, max_km)
    )


def sites_within(
    grid: DataFrame,
    sectors: DataFrame,
    geo_layers: DataFrame,
    propagation_km: float = PROPAGATION_KM,
) -> DataFrame:
    """Count the operator's own towers and competitor sites within 5 km of each cell.

    A cell is flagged as a coverage hole if there is no sector within ``propagation_km``.
    """
    own_towers = sectors.select("tower_id", "latitude", "longitude").distinct()
    competitor_sites = (
        deduplicate_layer_records(geo_layers, "competitor")
        .groupBy("latitude", "longitude")
        .agg(F.count("*").alias("rivals"))
    )
    sites = materialize(
        own_towers.unionByName(competitor_sites, allowMissingColumns=True)
    )
    centres = grid.select("h3_index", "latitude", "longitude")
    in_radius_sql = f"distance_km <= {DENSITY_RADIUS_KM}"
    site_counts = (
        join_within_radius(centres, sites, max(DENSITY_RADIUS_KM, propagation_km))
        .groupBy("h3_index")
        .agg(
            F.expr(f"count(DISTINCT if({in_radius_sql}, tower_id, NULL)) AS towers"),
            F.expr(f"sum(if({in_radius_sql}, rivals, NULL)) AS rivals"),
            F.expr(
                f"bool_or(tower_id IS NOT NULL AND distance_km <= {propagation_km}) AS is_served"
            ),
        )
    )
    return centres.join(site_counts, "h3_index", "left").selectExpr(
        "h3_index",
        "double(coalesce(towers, 0)) AS tower_density_5km",
        "double(coalesce(rivals, 0)) AS competitor_density_5km",
        "is_served IS NOT TRUE AS has_coverage_hole",
    )
