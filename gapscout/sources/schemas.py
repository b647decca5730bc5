"""Explicit schemas for the source tables. Schemas are never inferred from the files."""

from __future__ import annotations

from collections.abc import Mapping

from gapscout.catalog import FEATURES


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


# Inventory attributes of a single tower sector.
SECTOR_FIELDS = {
    "tower_id": "string",
    "sector_id": "string",
    "latitude": "double",
    "longitude": "double",
    "antenna_height_m": "double",
    "spectrum_band": "string",
    "transmit_power_dbm": "double",
    "azimuth_deg": "double",
    "tilt_deg": "double",
    "market_id": "string",
    "site_type": "string",
    "status": "string",
    "commissioned_date": "date",
}

# Unique key and sort order (oldest to newest) for export lines. Exports often share a file name.
EXPORT_LINE_FIELDS = {
    "export_date": "date",
    "file_name": "string",
    "file_path": "string",
    "line_no": "bigint",
}

# Fields that a telemetry message may contain.
TELEMETRY_FIELDS = {
    "sector_id": "string",
    "h3_index": "string",
    "rsrp_dbm": "double",
    "sinr_db": "double",
    "cqi": "double",
    "throughput_mbps": "double",
    "is_peak_hour": "boolean",
    "call_attempts": "bigint",
    "dropped_calls": "bigint",
}

SNAPSHOT_FIELDS = {
    "h3_index": "string",
    "feature_date": "date",
    "market_id": "string",
    "h3_resolution": "bigint",
    **{feature.name: feature.data_type for feature in FEATURES},
    "coverage_gap_label": "bigint",
    "roi_label_usd": "double",
    "created_at": "timestamp",
}

TREE_NODES_TYPE = (
    "array<struct<feature_name string, threshold double, left_child int, right_child int,"
    " missing_left boolean, leaf_value double, cover double>>"
)

TABLE_SCHEMAS = {
    "rf_samples": f"{to_ddl(TELEMETRY_FIELDS)}, event_time timestamp, ingested_at timestamp",
    "rf_messages": "message_id bigint, publish_time timestamp, arrived_at timestamp, payload binary",
    "inventory_lines": "file_name string, line_no bigint, export_date date, line_text string",
    "network_inventory": f"{to_ddl(SECTOR_FIELDS)}, ingested_at timestamp",
    "subscriber_records": (
        "subscriber_id bigint, updated_at timestamp, holder_name string, latitude double, longitude double,"
        " monthly_revenue_usd double, churned boolean, complaints bigint, nps bigint, care_note string,"
        " ingested_at timestamp"
    ),
    "geo_layers": (
        "geo_id bigint, layer string, latitude double, longitude double, residents double,"
        " terrain struct<elevation_m double, slope_deg double, clutter double>, radius_km double,"
        " outline array<struct<latitude double, longitude double>>, gap_found boolean, observed_date date,"
        " ingested_at timestamp"
    ),
    "markets": (
        "market_id string, market_name string, density_tier string, h3_resolution bigint,"
        " min_lat double, max_lat double, min_lon double, max_lon double"
    ),
    "grid_cells": (
        "h3_index string, market_id string, h3_resolution bigint, latitude double, longitude double,"
        " area_km2 double"
    ),
    "feature_snapshots": to_ddl(SNAPSHOT_FIELDS),
    "scenario_predictions": (
        "h3_index string, market_id string, scenario_date date, intervention_type bigint, capex_usd double,"
        " predicted_gap_score double, scored_at timestamp"
    ),
    "scenario_requests": (
        "request_id bigint, requested_at timestamp, latitude double, longitude double, market_id string,"
        " h3_resolution bigint, intervention_types array<bigint>"
    ),
    "model_trees": f"model_name string, tree_no bigint, nodes {TREE_NODES_TYPE}",
}
