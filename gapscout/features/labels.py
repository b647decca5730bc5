"""Ground-truth labels for the gap model, derived from the drive tests that follow a feature date."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.catalog import GAP_LABEL
from gapscout.functions.clock import date_array_sql

LAYER = "drive_test"
LOOKAHEAD_DAYS = 180


def filter_valid_drive_tests(geo_records: DataFrame) -> DataFrame:
    """Filter geospatial records to drive tests with non-null ``observed_date`` and ``gap_found``."""
    return geo_records.filter(F.col("layer") == LAYER).filter(
        "gap_found IS NOT NULL AND observed_date IS NOT NULL"
    )


def build_lookahead_labels(
    geo_records: DataFrame,
    feature_dates: Iterable[date],
    lookahead_days: int = LOOKAHEAD_DAYS,
) -> DataFrame:
    """Build one label per tested cell and feature date.

    The label is positive if any test from that date to ``lookahead_days`` later found a gap.
    ``geo_records`` holds geospatial records assigned to cells.
    """
    labelled_dates = F.filter(
        F.expr(date_array_sql(feature_dates)),
        lambda day: F.datediff("observed_date", day).between(0, lookahead_days),
    )
    return (
        filter_valid_drive_tests(geo_records)
        .withColumn("feature_date", F.explode(labelled_dates))
        .groupBy("h3_index", "feature_date")
        .agg(
            F.count("*").alias("tests"),
            F.count_if("gap_found").alias("gap_tests"),
            F.bool_or("gap_found").cast("bigint").alias(GAP_LABEL),
            F.min("observed_date").alias("first_observed"),
        )
    )
