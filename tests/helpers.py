"""Helpers for building small test tables and comparing results. All rows built by tests are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapscout.queries.statements import render_expected_sql
from gapscout.sources.literals import create_literal_df
from gapscout.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2025, 3, 9, 12, tzinfo=UTC)
# Force large-data query plans on small inputs: no partition coalescing and no automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def time_from_noon(**offset: float) -> datetime:
    return NOON + timedelta(**offset)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling omitted columns with null."""
    return create_literal_df(spark, rows, TABLE_SCHEMAS[table])


def append_source_file(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a source table as a new Parquet file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


def read_source_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column_by_key(df: DataFrame, key: str, column: str) -> dict:
    return {row[key]: row[column] for row in collect_records(df)}


def run_expected_sql(query_name: str, data_dir: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return (
            connection.sql(render_expected_sql(query_name)).to_arrow_table().to_pylist()
        )


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values()), tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    exact_values = [
        str(value)
        for value in row.values()
        if not isinstance(value, float | list | None)
    ]
    return (
        exact_values,
        [f"{value + 0.0:.6g}" for value in row.values() if isinstance(value, float)],
        str(row),
    )


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows. Column order must match; row order is ignored."""
    actual_rows, expected_rows = (
        sorted(collect_records(r) if isinstance(r, DataFrame) else r, key=_sort_key)
        for r in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def distance_km(point_a: Mapping, point_b: Mapping) -> float:
    lat_a = math.radians(point_a["latitude"])
    lat_b = math.radians(point_b["latitude"])
    delta_lon = math.radians(point_b["longitude"] - point_a["longitude"])
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(math.sqrt(min(haversine, 1)))


def cell_id(number: int) -> str:
    """Return a resolution-8 H3 index. Each group of 343 consecutive numbers maps to the same block."""
    digits = sum(
        (number // 7**position % 7) << (21 + 3 * position) for position in range(8)
    )
    return f"{(1 << 59) | (8 << 52) | (20 << 45) | digits | ((1 << 21) - 1):015x}"


def make_grid_cell(
    number: int, latitude: float, longitude: float, market_id: str = "north"
) -> dict:
    coords = {
        "latitude": latitude,
        "longitude": (
            (longitude + 180) % 360 - 180 if abs(longitude) > 180 else longitude
        ),
    }
    return {
        "h3_index": cell_id(number),
        "market_id": market_id,
        "h3_resolution": 8,
        **coords,
        "area_km2": 0.74,
    }


def make_hex_grid(
    num_rows: int, num_columns: int, south: float, west: float, first_number: int = 0
) -> list[dict]:
    """Return a grid of adjacent urban cells in row-major order."""
    spacing = 0.924 / 111.195
    lat_step = spacing * 0.866
    lon_step = spacing / math.cos(math.radians(south))
    return [
        make_grid_cell(
            first_number + row * num_columns + column,
            south + row * lat_step,
            west + (column + row % 2 / 2) * lon_step,
        )
        for row in range(num_rows)
        for column in range(num_columns)
    ]


def roc_auc(rows: Iterable[Mapping], score_column: str) -> float:
    """Compute ROC AUC by comparing the score of every gap cell with that of every non-gap cell."""
    scored_rows = [row for row in rows if row[score_column] is not None]
    positives = [
        row[score_column] for row in scored_rows if row["coverage_gap_label"] == 1
    ]
    negatives = [
        row[score_column] for row in scored_rows if row["coverage_gap_label"] == 0
    ]
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
