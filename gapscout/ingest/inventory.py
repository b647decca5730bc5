"""Tower inventory ingestion: CSV export parsing and views over the loaded table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.clock import midnight_sql
from gapscout.functions.text import (
    parse_csv_fields,
    decimal_numeral,
    iso_date,
    extract_single_word,
)
from gapscout.ingest.validation import require_fields, validate_coordinates
from gapscout.operators.ordering import first_row_per_group
from gapscout.operators.skew import LookupTable
from gapscout.operators.versions import latest, build_validity_periods
from gapscout.sources.schemas import EXPORT_LINE_FIELDS, SECTOR_FIELDS

DOMAIN = "network_inventory"
LINE_KEY = tuple(EXPORT_LINE_FIELDS)
REQUIRED_FIELDS = ("tower_id", "sector_id", "latitude", "longitude")
SECTOR_ATTRIBUTES = tuple(field for field in SECTOR_FIELDS if field != "sector_id")
# Licensed bands: frequencies in MHz, plus millimetre wave.
SPECTRUM_BANDS = ("700", "850", "1700", "1900", "2100", "2500", "3500", "mmWave")

_FIELD_PARSERS = {"double": decimal_numeral, "date": iso_date}


def parse_export_records(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line into string sector fields using its file's header.

    Empty fields become null. ``is_malformed`` flags lines with a missing header or a field count mismatch.
    If there is no ``file_path`` column, ``file_name`` identifies the source file.
    """
    if "file_path" not in lines.columns:
        lines = lines.withColumn("file_path", F.col("file_name"))
    position_exprs = [
        f"int(array_position(names, '{field}')) - 1 AS {field}_at"
        for field in SECTOR_FIELDS
    ]
    headers = (
        lines.filter("line_no = 1 AND line_text != ''")
        .select(
            "file_path",
            parse_csv_fields("trim(LEADING '\ufeff' FROM line_text)").alias("names"),
        )
        .selectExpr("file_path", "size(names) AS field_count", *position_exprs)
    )
    records = LookupTable(headers, ["file_path"]).attach_to(
        lines.filter("line_no > 1 AND line_text != ''")
    )
    # Wrap the parser in explode() so it runs once per line and predicate pushdown cannot duplicate it.
    return records.withColumn(
        "fields", F.explode(F.array(parse_csv_fields("line_text")))
    ).selectExpr(
        *LINE_KEY,
        "line_text AS record",
        "NOT coalesce(array_size(fields) = field_count, false) AS is_malformed",
        *[f"nullif(get(fields, {field}_at), '') AS {field}" for field in SECTOR_FIELDS],
    )


def normalize_band(band_col: str = "spectrum_band") -> Column:
    """Return the trimmed band name if it is in ``SPECTRUM_BANDS``, otherwise null."""
    trimmed_band = extract_single_word(band_col)
    return F.when(trimmed_band.isin(*SPECTRUM_BANDS), trimmed_band)


def validate_inventory(lines: DataFrame) -> DataFrame:
    """Parse and validate export lines, returning typed fields, the raw ``record`` and the first ``error``."""
    parsers = {
        field: _FIELD_PARSERS[data_type]
        for field, data_type in SECTOR_FIELDS.items()
        if data_type in _FIELD_PARSERS
    }
    parsed = F.struct(
        *[parse(field).alias(f"{field}_read") for field, parse in parsers.items()]
    )
    parse_failed = " OR ".join(
        f"({field} IS NOT NULL AND {field}_read IS NULL)" for field in parsers
    )
    error = F.coalesce(
        F.expr("if(is_malformed, 'malformed line', NULL)"),
        require_fields(REQUIRED_FIELDS),
        validate_coordinates("latitude_read", "longitude_read"),
        F.expr(f"if({parse_failed}, 'invalid value', NULL)"),
    )
    typed_fields = [
        f"{field}_read AS {field}" if field in parsers else field
        for field in SECTOR_FIELDS
    ]
    return (
        parse_export_records(lines)
        .select("*", F.inline(F.array(parsed)))
        .withColumns({"error": error, "spectrum_band": normalize_band()})
        .selectExpr(*LINE_KEY, *typed_fields, "record", "error")
    )


def get_latest_sectors(inventory: DataFrame, before: date | None = None) -> DataFrame:
    """Return each sector's latest record, optionally before a cutoff date."""
    filtered = (
        inventory
        if before is None
        else inventory.filter(f"ingested_at < {midnight_sql(before)}")
    )
    return latest(filtered, ["sector_id"], "ingested_at")


def get_live_sectors(inventory: DataFrame, as_of: date) -> DataFrame:
    """Return the sectors that were active at the start of ``as_of``."""
    return get_latest_sectors(inventory, as_of).filter("status = 'active'")


def get_tower_sites(inventory: DataFrame) -> DataFrame:
    """Return each tower's latest location, status and commissioning date, breaking ties by lowest ``sector_id``."""
    latest_per_tower = first_row_per_group(
        inventory, ["tower_id"], [F.desc("ingested_at"), "sector_id"]
    )
    return latest_per_tower.select(
        "tower_id", "latitude", "longitude", "status", "commissioned_date"
    )


def build_sector_history(inventory: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per sector and period of unchanged attributes."""
    return build_validity_periods(
        inventory, "sector_id", "ingested_at", SECTOR_ATTRIBUTES
    )


def build_initial_sector_table(inventory: DataFrame) -> DataFrame:
    """Build the initial snapshot, with one row per sector, before any exports are applied."""
    null_export_cols = [
        f"{data_type}(NULL) AS {column}"
        for column, data_type in EXPORT_LINE_FIELDS.items()
    ]
    return get_latest_sectors(inventory).selectExpr(*SECTOR_FIELDS, *null_export_cols)


def upsert_sector_records(sectors: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert validated records into the sector table.

    Each row tracks its source export line and the latest line takes precedence, so the upsert is
    idempotent and independent of the order in which exports are applied.
    """
    return latest(
        sectors.unionByName(updates.select(*sectors.columns)), ["sector_id"], *LINE_KEY
    )


def detect_sector_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows of ``current`` with ``last_export_date`` and their ``change_kind`` relative to ``previous``."""
    attributes_struct = f"struct({', '.join(SECTOR_ATTRIBUTES)})"
    return current.join(
        previous.selectExpr("sector_id", f"{attributes_struct} AS earlier"),
        "sector_id",
        "left",
    ).selectExpr(
        "sector_id",
        *SECTOR_ATTRIBUTES,
        "export_date AS last_export_date",
        f"""CASE WHEN earlier IS NULL THEN 'inserted'
                 WHEN earlier <=> {attributes_struct} THEN 'unchanged'
                 ELSE 'updated' END AS change_kind""",
    )
