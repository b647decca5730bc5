"""Ingestion of third-party map layers and field tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.geo import has_valid_coordinates_sql
from gapscout.ingest.validation import require_fields, validate_coordinates
from gapscout.operators.spatial import CellIndex
from gapscout.operators.versions import latest

DOMAIN = "geospatial_external"
REQUIRED_FIELDS = ("geo_id", "layer", "latitude", "longitude")

_ALL_VERTICES_VALID = f"forall(outline, vertex -> {has_valid_coordinates_sql('vertex.latitude', 'vertex.longitude')})"
IS_POLYGON = f"coalesce(array_size(outline) >= 3 AND {_ALL_VERTICES_VALID}, false)"
HAS_SHAPE = f"(coalesce(radius_km > 0, false) OR {IS_POLYGON})"


def deduplicate_layer_records(geo_layers: DataFrame, *layers: str) -> DataFrame:
    """Return the latest record per ``geo_id`` in the given layers, or in all layers if none are given."""
    filtered = geo_layers.filter(F.col("layer").isin(*layers)) if layers else geo_layers
    return latest(filtered, ["geo_id"], "ingested_at")


def assign_records_to_cells(
    geo_layers: DataFrame, cell_index: CellIndex, *layers: str
) -> DataFrame:
    """Return point measurements from the given layers with their ``h3_index`` and ``market_id``.

    Points outside the grid are dropped.
    """
    measurement_cols = ["layer", "residents", "terrain", "gap_found", "observed_date"]
    points = deduplicate_layer_records(geo_layers, *layers).select(
        "geo_id", "latitude", "longitude", *measurement_cols
    )
    return cell_index.on_grid(points, ["geo_id"]).select(
        "h3_index", "market_id", *measurement_cols
    )


def validate_geospatial(geo_layers: DataFrame) -> DataFrame:
    """Deduplicate and validate layer records. Invalid rows get an ``error`` and a JSON ``record``."""
    geometry_error = F.expr(
        f"if(layer = 'zone' AND NOT {HAS_SHAPE}, 'zone has no usable radius or outline', NULL)"
    )
    return (
        deduplicate_layer_records(geo_layers)
        .withColumn(
            "error",
            F.coalesce(
                require_fields(REQUIRED_FIELDS), validate_coordinates(), geometry_error
            ),
        )
        .withColumn(
            "record",
            F.expr(
                f"if(error IS NULL, NULL, to_json(struct({', '.join(geo_layers.columns)})))"
            ),
        )
    )
