"""Salted aggregation for adding group-level aggregates to rows with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.session import get_shuffle_partitions

# Maps an output column name to (aggregate, input). The aggregate must merge its own partial results (sum, min, max).
AggregateSpecs = Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    aggregates: AggregateSpecs,
    having: str = "true",
) -> DataFrame:
    """Add group-level ``aggregates`` to each row and keep the groups that satisfy ``having``. Keys must not be null.

    Each group is salted into as many shards as there are shuffle partitions. The salt is a hash of
    ``salt_by``, so it is deterministic across task retries. Shards are aggregated separately, so only one
    partial aggregate per shard, rather than the whole group, is shuffled to a single task.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*salt_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    salted_keys = [*keys, "_salt"]
    partial_aggs = salted.groupBy(*salted_keys).agg(
        *[agg_fn(col).alias(name) for name, (agg_fn, col) in aggregates.items()]
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs.filter(having), salted_keys).drop("_salt")
