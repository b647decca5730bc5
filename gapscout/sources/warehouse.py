"""Job output tables, stored as Parquet directories under one root and written so that reruns are safe."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapscout.sources import files
from gapscout.sources.literals import create_literal_df
from gapscout.sources.scratch import materialize, new_scratch_path

Partition = Mapping[str, object]

_COMPLETION_MARKER = "_COMPLETE"
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": "false"},
    "csv": {"header": "true", "escape": '"'},
}

# Characters that Spark escapes as %XX in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _format_partition_dir(column: str, value: object) -> str:
    if value is None or value == "":
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", str(value)
    )
    return f"{column}={escaped}"


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes tables under ``root``, which may be on any file system that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in shared storage, scoped to the application's lifetime."""
        return cls(spark, new_scratch_path(spark))

    def path(self, table: str, partition: Partition | None = None) -> str:
        """Return the directory path of a table or partition."""
        partition_dirs = [
            _format_partition_dir(column, value)
            for column, value in (partition or {}).items()
        ]
        return "/".join([str(self.root).rstrip("/"), table, *partition_dirs])

    def exists(self, table: str, partition: Partition | None = None) -> bool:
        """Return whether a table or partition exists."""
        return files.exists(self.spark, self.path(table, partition))

    def partition_values(
        self, table: str, column: str, within: Partition | None = None
    ) -> list[str]:
        """List the partition values directly under a table or parent partition, sorted lexicographically."""
        names = files.list_directory(self.spark, self.path(table, within))
        return [
            unquote(name.removeprefix(f"{column}="))
            for name in names
            if name.startswith(f"{column}=")
        ]

    def read(
        self,
        table: str,
        partition: Partition | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read a table or a single partition.

        If ``schema`` is given, exactly those columns are returned, and a missing table is read as empty.
        """
        if schema is None:
            return self.spark.read.option("basePath", self.path(table)).parquet(
                self.path(table, partition)
            )
        return self.read_partitions(table, [partition or {}], schema)

    def read_partitions(
        self, table: str, partitions: Sequence[Partition], schema: StructType | str
    ) -> DataFrame:
        """Read the given partitions with ``schema``, skipping missing ones. Other directories are not listed."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [
            self.path(table, partition)
            for partition in partitions
            if self.exists(table, partition)
        ]
        if not paths:
            return create_literal_df(self.spark, [], read_schema)
        reader = self.spark.read.option("basePath", self.path(table)).schema(
            read_schema
        )
        return reader.parquet(*paths).selectExpr(*read_schema.names)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.write.partitionBy(*partition_by).parquet(self.path(table), mode="append")

    def append_new(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append only the rows whose keys are not already in the table, so that retries are idempotent.

        Each key belongs to one partition, so only the partitions present in ``df`` are scanned.
        Returns the full table.
        """
        new_df = df
        if self.exists(table):
            incoming_df = materialize(df)
            affected_partitions = (
                [
                    row.asDict()
                    for row in incoming_df.select(*partition_by).distinct().collect()
                ]
                if partition_by
                else [{}]
            )
            existing_keys = self.read_partitions(
                table, affected_partitions, df.schema
            ).select(*keys)
            new_df = incoming_df.join(existing_keys, list(keys), "left_anti").select(
                *df.columns
            )
        self.append(table, new_df, partition_by)
        return self.read(table, schema=df.schema)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str] = (),
        file_format: str = "parquet",
        even_if_empty: Sequence[Partition] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and those listed in ``even_if_empty``.

        Spark stages the new files and commits them once all are written, so an interrupted
        write leaves the existing rows in place.
        """
        if order_by:
            df = df.sortWithinPartitions(*partition_by, *order_by)
        paths = [self.path(table, partition) for partition in even_if_empty]
        old_files = [files.find_data_file(self.spark, path) for path in paths]
        options = {
            "format": file_format,
            "mode": "overwrite",
            **_FORMAT_OPTIONS[file_format],
        }
        df.write.partitionBy(*partition_by).save(
            self.path(table), partitionOverwriteMode="dynamic", **options
        )
        for path, old_file in zip(paths, old_files):
            # Dynamic partition overwrite skips partitions with no new rows, so write empty results explicitly.
            if (
                files.exists(self.spark, old_file)
                if old_file
                else not files.exists(self.spark, path)
            ):
                df.drop(*partition_by).limit(0).write.save(path, **options)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Partition,
        order_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a single partition with ``df`` and return the rows read back from storage."""
        path = self.path(table, partition)
        output_df = df.withColumns(
            {column: F.lit(value) for column, value in partition.items()}
        )
        self.replace_partitions(
            table, output_df, list(partition), order_by, file_format, [partition]
        )
        reader = self.spark.read.options(
            basePath=self.path(table), **_FORMAT_OPTIONS[file_format]
        )
        return reader.load(
            path, format=file_format, schema=output_df.schema
        ).selectExpr(*df.columns)

    def other_markets(
        self, table: str, partition: Partition, market_id: str, schema: StructType | str
    ) -> DataFrame:
        """Read the rows of all markets except ``market_id``, which a single-market run must preserve."""
        return self.read(table, partition, schema).filter(
            F.col("market_id") != market_id
        )

    def replace_market(
        self,
        table: str,
        df: DataFrame,
        partition: Partition,
        market_id: str | None,
        order_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite one market's rows in a partition (all rows if ``None``) and return the new rows."""
        if market_id is None:
            return self.replace(table, df, partition, order_by)
        merged_df = df.unionByName(
            self.other_markets(table, partition, market_id, df.schema)
        )
        return self.replace(table, merged_df, partition, order_by).filter(
            F.col("market_id") == market_id
        )

    def write_report(
        self, name: str, report: DataFrame, partition: Partition
    ) -> DataFrame:
        """Write a report as JSON Lines under ``reports/`` and return the rows read back from storage."""
        return self.replace(f"reports/{name}", report, partition, file_format="json")

    def mark_complete(self, table: str, partition: Partition) -> None:
        """Write a completion marker for a partition. Overwriting the partition removes the marker.

        Renames are not atomic on object stores, so an existing directory does not imply a complete write.
        """
        files.ensure_directory(
            self.spark, f"{self.path(table, partition)}/{_COMPLETION_MARKER}"
        )

    def is_complete(self, table: str, partition: Partition) -> bool:
        """Return whether a partition has the completion marker written by :meth:`mark_complete`."""
        return files.exists(
            self.spark, f"{self.path(table, partition)}/{_COMPLETION_MARKER}"
        )

    def complete_dates(self, table: str, column: str) -> list[date]:
        """List the dates marked complete in a date-partitioned table, in ascending order."""
        partition_dates = self.partition_values(table, column)
        return [
            date.fromisoformat(day)
            for day in partition_dates
            if self.is_complete(table, {column: day})
        ]

    def current_version(self, table: str) -> DataFrame | None:
        """Read the latest complete version of a versioned table, or return ``None`` if there is none."""
        for version in reversed(self._versions(table)):
            if self.is_complete(table, {"version": version}):
                return self.spark.read.parquet(self.path(table, {"version": version}))
        return None

    def publish_version(self, table: str, df: DataFrame) -> DataFrame:
        """Write the next version of a table that is updated by merging with its previous version.

        The version being read is never modified, so a failure at any point causes no data loss.
        """
        version = {"version": max(self._versions(table), default=0) + 1}
        df.write.parquet(self.path(table, version))
        self.mark_complete(table, version)
        return self.spark.read.schema(df.schema).parquet(self.path(table, version))

    def _versions(self, table: str) -> list[int]:
        return sorted(map(int, self.partition_values(table, "version")))
