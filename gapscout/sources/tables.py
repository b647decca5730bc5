"""Access to the source tables, each a Parquet file or directory named ``<table>.parquet`` or ``<table>``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapscout.functions.clock import utc_date
from gapscout.operators.versions import latest
from gapscout.sources import files
from gapscout.sources.schemas import EXPORT_LINE_FIELDS, TABLE_SCHEMAS, to_ddl

SNAPSHOT_KEY = ("h3_index", "feature_date")
PREDICTION_KEY = ("h3_index", "scenario_date", "intervention_type")
# Append-only tables, and tables that jobs overwrite one date partition at a time.
_APPEND_ONLY_TABLES = (
    "network_inventory",
    "rf_samples",
    "subscriber_records",
    "geo_layers",
)
_DATE_COLUMN_BY_TABLE = {
    "feature_snapshots": "feature_date",
    "scenario_predictions": "scenario_date",
}


def filter_by_market(df: DataFrame, market_id: str | None) -> DataFrame:
    """Filter to one market, or return all rows if ``market_id`` is ``None``."""
    return df if market_id is None else df.filter(F.col("market_id") == market_id)


@dataclass(frozen=True)
class SourceTables:
    """Reader for the tables under ``root``, a directory or comma-separated list of directories.

    Listing a warehouse first lets a job read the output of earlier jobs along with the source history.
    Append-only tables are unioned across all directories. For date-partitioned tables, each date is read
    from the first directory that has it. Other tables are read entirely from the first matching directory.
    """

    spark: SparkSession
    root: str

    @property
    def folders(self) -> list[str]:
        """The distinct source directories, in order of precedence."""
        return list(
            dict.fromkeys(
                directory.rstrip("/") for directory in str(self.root).split(",")
            )
        )

    def behind(self, directory: str) -> SourceTables:
        """Return a copy with ``directory`` prepended to the search path."""
        return SourceTables(self.spark, f"{directory},{self.root}")

    def paths(self, table: str) -> list[str]:
        """Return all existing paths for a table, or raise ``FileNotFoundError`` if there are none."""
        candidates = [
            f"{directory}/{name}"
            for directory in self.folders
            for name in (f"{table}.parquet", table)
        ]
        if existing_paths := [
            path for path in candidates if files.exists(self.spark, path)
        ]:
            return existing_paths
        raise FileNotFoundError(f"there is no table {table} in {self.root}")

    def path(self, table: str) -> str:
        """Return the first existing path for a table."""
        return self.paths(table)[0]

    def read(self, table: str) -> DataFrame:
        """Read all stored rows of a table using its declared schema."""
        first_df, *other_dfs = [
            self._read_part(table, path) for path in self.paths(table)
        ]
        if table in _APPEND_ONLY_TABLES:
            return reduce(_union_parts, other_dfs, first_df)
        if table in _DATE_COLUMN_BY_TABLE:
            return reduce(
                partial(_union_missing_dates, _DATE_COLUMN_BY_TABLE[table]),
                other_dfs,
                first_df,
            )
        return first_df

    def _read_part(self, table: str, path: str) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
        if table != "network_inventory" or "export_date" not in df.columns:
            return df
        # A sector's export lines from one load share the same ingested_at, so deduplicate to the latest line.
        lines_df = self.spark.read.schema(
            f"{TABLE_SCHEMAS[table]}, {to_ddl(EXPORT_LINE_FIELDS)}"
        ).parquet(path)
        return latest(lines_df, ["sector_id", "ingested_at"], *EXPORT_LINE_FIELDS).drop(
            *EXPORT_LINE_FIELDS
        )

    def stored_schema(self, table: str) -> StructType:
        """Return the schema of the Parquet files, which may differ from the declared schema."""
        return self.spark.read.parquet(self.path(table)).schema

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as an unbounded stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches one file.
        directory, name = self.path(table).rsplit("/", 1)
        return reader.parquet(f"{directory}/{{{name}}}")

    def snapshot(self, *dates: date, market_id: str | None = None) -> DataFrame:
        """Return the latest feature row per cell for each given date (default: all dates).

        Corrections are written as new rows, so deduplication runs before the market filter.
        """
        snapshots_df = self.read("feature_snapshots")
        if dates:
            snapshots_df = snapshots_df.filter(F.col("feature_date").isin(*dates))
        return filter_by_market(
            latest(snapshots_df, SNAPSHOT_KEY, "created_at"), market_id
        )

    def predictions(self, *dates: date) -> DataFrame:
        """Return the latest prediction per cell and intervention for each given date (default: all dates)."""
        predictions_df = self.read("scenario_predictions")
        if dates:
            predictions_df = predictions_df.filter(F.col("scenario_date").isin(*dates))
        return latest(predictions_df, PREDICTION_KEY, "scored_at")


def _union_parts(*parts: DataFrame) -> DataFrame:
    """Union two parts. If one is partitioned by ``event_date``, derive it for the other so filters apply to both."""
    if any("event_date" in df.columns for df in parts):
        event_date = utc_date("event_time")
        parts = [
            (
                df
                if "event_date" in df.columns
                else df.withColumn("event_date", event_date)
            )
            for df in parts
        ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def _union_missing_dates(
    date_column: str, first: DataFrame, other: DataFrame
) -> DataFrame:
    existing_dates = first.agg(F.collect_set(date_column)).first()[0]
    return first.unionByName(other.filter(~F.col(date_column).isin(existing_dates)))
