"""Skewed key detection, and salted joins that distribute those keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.session import get_broadcast_threshold_bytes, get_shuffle_partitions
from gapscout.sources.files import get_size_bytes
from gapscout.sources.scratch import materialize, new_scratch_path

ROWS_PER_SHARD = 100_000
# Shards are hash-partitioned, so a key needs several per task to balance the load.
_MAX_SHARDS_PER_TASK = 8


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
    equals: str = "=",
) -> DataFrame:
    """Equi-join on ``keys`` with an extra SQL ``condition``. As with ``USING``, the keys appear first and only once."""
    other_keys = {key: f"_other_{key}" for key in keys}
    predicates = [
        *(f"{key} {equals} {other_key}" for key, other_key in other_keys.items()),
        f"({condition})",
    ]
    joined_df = rows.join(
        other.withColumnsRenamed(other_keys), F.expr(" AND ".join(predicates)), how
    )
    key_columns = {*keys, *other_keys.values()}
    return joined_df.selectExpr(
        *keys, *[column for column in joined_df.columns if column not in key_columns]
    )


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` compares them."""
    return join_on(rows, other, keys, how, equals="<=>")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows and their counts (``_rows``), or ``None`` if there are none."""
    skewed_keys_df = materialize(
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > max_rows)
    )
    return None if skewed_keys_df.isEmpty() else skewed_keys_df


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``max_rows`` rows and larger groups (``None`` if there are none)."""
    skewed_keys_df = find_skewed_keys(rows, keys, max_rows)
    if skewed_keys_df is None:
        return rows, None
    return null_safe_join(rows, skewed_keys_df, keys, "left_anti"), null_safe_join(
        rows, skewed_keys_df, keys, "left_semi"
    )


def co_partition(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
    strategy: str = "merge",
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Co-partition both sides of a join, salting the keys that are skewed in ``rows``.

    A skewed key's rows are assigned to shards by a content hash, which is deterministic across task
    retries. Matching rows in ``other`` are replicated to each shard. Other keys are not replicated.
    Returns both sides and the join keys, which include ``_shard`` if any key is skewed.
    ``strategy`` is the join hint applied to ``other``.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    join_keys = list(keys)
    skewed_keys_df = find_skewed_keys(rows, keys, rows_per_shard)
    if skewed_keys_df is not None:
        num_shards = F.expr(
            f"int(least(ceil(coalesce(_rows, 1) / {rows_per_shard}), {_MAX_SHARDS_PER_TASK * num_partitions}))"
        )
        salt = F.pmod(F.hash(*rows.columns), num_shards)
        all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))
        rows = (
            null_safe_join(rows, skewed_keys_df, keys, "left")
            .withColumn("_shard", salt)
            .drop("_rows")
        )
        other = (
            null_safe_join(other, skewed_keys_df, keys, "left")
            .withColumn("_shard", all_salts)
            .drop("_rows")
        )
        join_keys.append("_shard")
    return (
        rows.repartition(num_partitions, *join_keys),
        other.repartition(num_partitions, *join_keys).hint(strategy),
        join_keys,
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
    rows_per_shard: int = ROWS_PER_SHARD,
    strategy: str = "merge",
) -> DataFrame:
    """Run an inner, left or semi shuffle join, salting the skewed keys of ``rows``; see :func:`co_partition`."""
    return join_on(
        *co_partition(rows, other, keys, rows_per_shard, strategy), how, condition
    ).drop("_shard")


class LookupTable:
    """A table with few rows per key, materialized once and reused in joins with larger tables.

    If its measured size is within the session's broadcast threshold, it is broadcast and the large
    side is not shuffled. Otherwise the join falls back to :func:`salted_join`.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        spark = df.sparkSession
        path = new_scratch_path(spark)
        self.keys = list(keys)
        self.table = materialize(df, path)
        # Parquet can compress regular data to almost nothing, so also estimate the size at one byte per value.
        threshold = get_broadcast_threshold_bytes(spark)
        self.fits_broadcast = (
            get_size_bytes(spark, path) <= threshold
            and self.table.count() * len(df.columns) <= threshold
        )

    def attach_to(
        self,
        rows: DataFrame,
        how: str = "left",
        condition: str = "true",
        rows_per_shard: int = ROWS_PER_SHARD,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table on its keys and an extra SQL ``condition``."""
        if self.fits_broadcast:
            return join_on(rows, F.broadcast(self.table), self.keys, how, condition)
        return salted_join(rows, self.table, self.keys, how, condition, rows_per_shard)
