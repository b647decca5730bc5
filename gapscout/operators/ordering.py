"""Exact ranks, running totals and lag/lead values without sorting a whole group in one task.

A standard window sends each group to a single task, or the whole dataset if it is unpartitioned.
These operators range-partition the rows, apply the window within each partition, and adjust the
results using a summary with one row per partition and group.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapscout.operators.skew import null_safe_join
from gapscout.session import get_shuffle_partitions
from gapscout.sources.scratch import materialize

# Maps each output column name to the SQL expression for its per-row input value.
SqlExpressions = Mapping[str, str]


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    position_col: str = "list_position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` up to 1,000 Spark also applies the limit on the map side (``WindowGroupLimit``), so each
    task shuffles at most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_df = df.withColumn(position_col, row_number).filter(F.col(position_col) <= n)
    return top_df.withColumn(position_col, F.col(position_col).cast("bigint"))


def first_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group; see :func:`top_n_per_group`."""
    return top_n_per_group(df, group_by, order_by, 1, "_position").drop("_position")


def rank_descending(
    df: DataFrame, value_col: str, rank_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``RANK() OVER (PARTITION BY group ORDER BY value_col DESC NULLS LAST)`` for several groupings.

    ``rank_groups`` maps each output column to its grouping columns. A single shuffle leaves the
    partitions in descending value order, so sorting within partitions gives a global sort. Each range's
    rank offset is included in the same shuffle as a marker row, which avoids a join.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucketed_df = _assign_range_partitions(materialize(df), value_col, num_partitions)
    with_markers = bucketed_df.withColumn("_is_marker", F.lit(False))
    range_counts = bucketed_df.groupBy(
        "_piece", "_range", *dict.fromkeys(chain(*rank_groups.values()))
    ).count()
    for name, group_cols in rank_groups.items():
        higher_ranges_window = (
            Window.partitionBy(*group_cols)
            .orderBy(F.desc("_range"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        rank_offset = F.zeroifnull(F.sum("count").over(higher_ranges_window)).alias(
            f"_above_{name}"
        )
        group_counts = range_counts.groupBy("_piece", "_range", *group_cols).agg(
            F.sum("count").alias("count")
        )
        markers = group_counts.select(
            "_piece",
            "_range",
            *group_cols,
            rank_offset,
            F.lit(True).alias("_is_marker"),
        )
        with_markers = with_markers.unionByName(markers, allowMissingColumns=True)

    def build_rank_column(name: str) -> Column:
        range_window = Window.partitionBy(
            "_piece", "_range", *rank_groups[name]
        ).orderBy("_is_marker", F.desc(value_col))
        unbounded_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.max(f"_above_{name}").over(unbounded_window) + F.rank().over(
            range_window
        )

    ranked_df = with_markers.repartitionById(num_partitions, "_piece").withColumns(
        {name: build_rank_column(name) for name in rank_groups}
    )
    return ranked_df.filter("NOT _is_marker").select(*df.columns, *rank_groups)


def _assign_range_partitions(
    df: DataFrame, value_col: str, num_partitions: int
) -> DataFrame:
    """Add ``_range``, a bucket ID that increases with the value, and ``_piece``, a partition ID that decreases.

    Partition boundaries are quantiles of the value. Each boundary value gets its own range, as does
    null. A heavily skewed value spans several quantiles, and because all rows in its range are tied,
    they can be spread across those partitions without affecting ranks.
    """
    # Adding zero normalises -0.0 to 0.0. SQL treats them as equal, but Bucketizer's search does not.
    values_df = df.withColumn(
        "_value", F.coalesce(F.col(value_col).cast("double") + 0.0, F.lit(-math.inf))
    )
    quantiles = values_df.approxQuantile(
        "_value",
        [i / num_partitions for i in range(1, num_partitions)],
        0.1 / num_partitions,
    )
    lower_bounds = [-math.inf]
    for boundary in sorted(filter(math.isfinite, {0.0, *quantiles})):
        if boundary > lower_bounds[-1]:
            lower_bounds += [boundary, math.nextafter(boundary, math.inf)]
    # With null prepended as range 0, single-value ranges have even IDs.
    first_partition_ids, partition_counts = [], []
    for range_id, lower_bound in enumerate([-math.inf, *lower_bounds]):
        first_partition_ids.append(
            len(quantiles) - bisect_right(quantiles, lower_bound)
        )
        partition_counts.append(
            1
            if range_id % 2
            else 1
            + bisect_right(quantiles, lower_bound)
            - bisect_left(quantiles, lower_bound)
        )

    def lookup_by_range(values: Sequence[int]) -> Column:
        return F.expr(f"array({', '.join(map(str, values))})[_range]")

    splits = sorted({*lower_bounds, math.inf})
    return (
        Bucketizer(
            splits=splits, inputCol="_value", outputCol="_bucket", handleInvalid="keep"
        )
        .transform(values_df)
        .withColumn(
            "_range",
            F.expr(
                f"if({value_col} IS NULL, 0, least(int(_bucket) + 1, {len(lower_bounds)}))"
            ),
        )
        .withColumn(
            "_piece",
            lookup_by_range(first_partition_ids)
            + F.pmod(F.hash(*df.columns), lookup_by_range(partition_counts)),
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window computations over groups sorted ascending by ``order_by``, which must have no ties.

    A scan adds three kinds of columns. ``sums`` gives the running total including the current row,
    and the group total as ``<name>_total``. ``previous`` and ``following`` give the nearest non-null
    value strictly before and after the current row.
    """

    group_by: Sequence[str]
    order_by: Sequence[str]

    def scan_small_groups(
        self,
        df: DataFrame,
        sums: SqlExpressions | None = None,
        previous: SqlExpressions | None = None,
        following: SqlExpressions | None = None,
    ) -> DataFrame:
        """Scan using standard windows. The caller must ensure that each group fits in one task."""
        return df.withColumns(
            self._along(self.group_by, sums or {}, previous or {}, following or {})
        )

    def slice(self, df: DataFrame) -> DataFrame:
        """Range-partition by the group and sort keys, adding the partition ID as ``_slice``.

        The result is materialized so that recomputation cannot change the partition boundaries.
        """
        partitioned_df = df.repartitionByRange(*self.group_by, *self.order_by)
        return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))

    def scan(
        self,
        sliced_df: DataFrame,
        sums: SqlExpressions | None = None,
        previous: SqlExpressions | None = None,
        following: SqlExpressions | None = None,
    ) -> DataFrame:
        """Scan groups of any size. ``sliced_df`` must be the output of :meth:`slice`, optionally filtered."""
        sums = sums or {}
        previous = previous or {}
        following = following or {}
        slice_keys = [*self.group_by, "_slice"]
        local_columns = self._along(slice_keys, sums, previous, following)
        results = {}
        for name in sums:
            results[name] = local_columns[name] + F.zeroifnull(f"_{name}")
            results[f"{name}_total"] = F.coalesce(
                f"_{name}_total", local_columns[f"{name}_total"]
            )
        for name in [*previous, *following]:
            results[name] = F.coalesce(local_columns[name], f"_{name}")
        # Safe to broadcast: only a slice's first and last groups can span other slices, so there are
        # at most two rows per shuffle partition.
        carryover_df = F.broadcast(
            self._from_other_slices(sliced_df, sums, previous, following)
        )
        return (
            null_safe_join(sliced_df, carryover_df, slice_keys, "left")
            .withColumns(results)
            .select(*sliced_df.columns, *results)
        )

    def _along(
        self,
        partition: Sequence[str],
        sums: SqlExpressions,
        previous: SqlExpressions,
        following: SqlExpressions,
    ) -> dict[str, Column]:
        partition_window = Window.partitionBy(*partition)
        ordered_window = partition_window.orderBy(*self.order_by)
        columns = {}
        for name, expr in sums.items():
            columns[name] = F.zeroifnull(
                F.sum(F.expr(expr)).over(
                    _cumulative_window(ordered_window, Window.currentRow)
                )
            )
            columns[f"{name}_total"] = F.zeroifnull(
                F.sum(F.expr(expr)).over(partition_window)
            )
        for exprs, window_func in ((previous, "lag"), (following, "lead")):
            columns |= {
                name: _nearest_non_null(window_func, expr, partition, self.order_by)
                for name, expr in exprs.items()
            }
        return columns

    def _from_other_slices(
        self,
        sliced_df: DataFrame,
        sums: SqlExpressions,
        previous: SqlExpressions,
        following: SqlExpressions,
    ) -> DataFrame:
        """For each slice of a multi-slice group, compute the carryover from its other slices as ``_<name>``."""
        group_window = Window.partitionBy(*self.group_by)
        aggregations, carryover_columns = [], {}
        for name, expr in sums.items():
            aggregations.append(F.expr(f"sum({expr}) AS {name}"))
            carryover_columns[f"_{name}"] = F.sum(name).over(
                _cumulative_window(group_window.orderBy("_slice"), -1)
            )
            carryover_columns[f"_{name}_total"] = F.sum(name).over(group_window)
        sort_key = f"struct({', '.join(self.order_by)})"
        for exprs, window_func, agg_func in (
            (previous, "lag", "max_by"),
            (following, "lead", "min_by"),
        ):
            for name, expr in exprs.items():
                aggregations.append(
                    F.expr(
                        f"{agg_func}({expr}, {sort_key}) FILTER (WHERE {expr} IS NOT NULL) AS {name}"
                    )
                )
                carryover_columns[f"_{name}"] = _nearest_non_null(
                    window_func, name, self.group_by, ["_slice"]
                )
        return (
            sliced_df.groupBy(*self.group_by, "_slice")
            .agg(*aggregations)
            .withColumns(
                {**carryover_columns, "_slices": F.count("*").over(group_window)}
            )
            .filter("_slices > 1")
            .select(*self.group_by, "_slice", *carryover_columns)
        )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: SqlExpressions,
) -> DataFrame:
    """Add running and whole-group totals for groups of any size; see :class:`OrderedGroups`."""
    groups = OrderedGroups(group_by, order_by)
    return groups.scan(groups.slice(df), sums).drop("_slice")


def _cumulative_window(ordered_window: WindowSpec, frame_end: int) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, frame_end)


def _nearest_non_null(
    window_func: str, expr: str, partition: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a ``lag`` or ``lead`` expression with ``IGNORE NULLS``, which is only available in SQL."""
    partition_clause = f"PARTITION BY {', '.join(partition)}" if partition else ""
    return F.expr(
        f"{window_func}({expr}) IGNORE NULLS OVER ({partition_clause} ORDER BY {', '.join(order_by)})"
    )
