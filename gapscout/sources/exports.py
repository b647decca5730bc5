"""Read text exports as numbered lines so that each file can be parsed using its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapscout.functions.clock import utc_date
from gapscout.sources.scratch import materialize

_LAST_DATE_PATTERN = r".*([0-9]{4}-[0-9]{2}-[0-9]{2})"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files under ``path`` as ``file_path``, ``file_name``, ``line_no``, ``export_date`` and ``line_text``.

    The export date is the last date in the file path, falling back to the file's modification date.
    Large files are read in parallel splits, so a line's number is its position within its split plus
    the line count of all preceding splits.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            "_metadata.file_path",
            "_metadata.file_name",
            F.col("_metadata.file_block_start").alias("split_start"),
            utc_date("_metadata.file_modification_time").alias("changed_on"),
            F.monotonically_increasing_id().alias("scan_no"),
            F.col("value").alias("line_text"),
        )
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = (
        lines_df.groupBy("file_path", "split_start")
        .agg(F.count("*").alias("lines"), F.min("scan_no").alias("first_scan_no"))
        .withColumn("lines_before", F.sum("lines").over(preceding_window))
    )
    return lines_df.join(split_offsets_df, ["file_path", "split_start"]).selectExpr(
        "file_path",
        "file_name",
        "coalesce(lines_before, 0) + scan_no - first_scan_no + 1 AS line_no",
        f"coalesce(try_cast(regexp_extract(file_path, '{_LAST_DATE_PATTERN}') AS date), changed_on) AS export_date",
        "line_text",
    )
