"""Validation shared by all source domains. Each check returns an error message column that is null for valid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import format_plain_decimal


def missing_fields(required_fields: Sequence[str], separator: str = ",") -> Column:
    """Return a delimited list of required fields that are null, or null if none are. Empty strings count as present."""
    missing_names = ", ".join(
        f"if({field} IS NULL, '{field}', NULL)" for field in required_fields
    )
    any_missing = " OR ".join(f"{field} IS NULL" for field in required_fields)
    return F.expr(
        f"""if({any_missing}, concat_ws("{separator}", {missing_names}), NULL)"""
    )


def require_fields(required_fields: Sequence[str]) -> Column:
    """Check that all required fields are non-null. The error message lists the missing fields."""
    return F.concat(
        F.lit("Missing required fields: ['"),
        missing_fields(required_fields, "', '"),
        F.lit("']"),
    )


def validate_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Range-check two coordinate columns of type double, treating null as a parse failure."""

    def check_range(name: str, column: str, limit: int) -> Column:
        message = F.format_string(
            f"{name} %s out of range", format_plain_decimal(column)
        )
        return F.when(F.expr(f"abs({column}) > {limit}"), message)

    range_errors = F.concat_ws(
        "; ",
        check_range("latitude", latitude, 90),
        check_range("longitude", longitude, 180),
    )
    is_missing = F.expr(f"{latitude} IS NULL OR {longitude} IS NULL")
    is_out_of_range = F.expr(f"abs({latitude}) > 90 OR abs({longitude}) > 180")
    return F.when(is_missing, "invalid lat/lon").when(is_out_of_range, range_errors)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Keep rows that passed validation and drop the ``record`` and ``error`` columns."""
    return validated_df.filter("error IS NULL").drop("record", "error")


def dead_letters(
    validated_df: DataFrame, domain: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return rows that failed validation, with ``passthrough_cols``, ``domain``, ``record`` and ``error``."""
    return validated_df.filter("error IS NOT NULL").select(
        *passthrough_cols, F.lit(domain).alias("domain"), "record", "error"
    )


def add_ingestion_timestamp(df: DataFrame) -> DataFrame:
    """Set ``ingested_at`` to the write time, or to the micro-batch timestamp when streaming."""
    return df.withColumn("ingested_at", F.current_timestamp())
