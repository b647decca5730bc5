"""Exact quantiles and sums over sliding windows that start every whole minute.

Grouping by ``window(...)`` would shuffle every row once for each window that contains it. Instead,
rows are shuffled by key and *span*, the time range covered by a run of consecutive windows, and are
exploded into their windows only after the shuffle. Spans within a row count threshold are
aggregated in batches with NumPy, because most windows contain only a few rows and Spark's list
aggregates cost far more per group than per row. Dense spans are reduced to counts per minute and
value, so no task holds a whole span.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.quantiles import (
    MAX_COLLECTED_ROWS,
    Quantiles,
    quantile_input_columns,
    quantiles_from_counts,
    value_counts,
)
from gapscout.operators.skew import split_skewed_groups
from gapscout.session import get_shuffle_partitions
from gapscout.sources.scratch import materialize

# The first and last window that a row contributes to. Windows are identified by their start minute.
_WINDOW_RANGE_COLUMNS = ("_first_window", "_last_window")


@dataclass(frozen=True)
class WindowAggregationSpec:
    """The aggregates to compute per key and window.

    ``sums`` maps output columns to SQL expressions, which are summed as doubles with null as zero. The
    ``latest`` columns come from the window's latest row, with ties broken by the largest values.
    """

    quantiles: Quantiles
    sums: Mapping[str, str]
    latest: Sequence[str] = ()


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows on ``event_time`` with a duration of ``minutes`` and an exclusive end."""

    minutes: int

    def span(self, num_windows: int) -> Column:
        """Return a ``span`` column covering ``num_windows`` consecutive windows. Each window is in exactly one span."""
        return F.window(
            "event_time",
            f"{num_windows + self.minutes - 1} minutes",
            f"{num_windows} minutes",
        ).alias("span")

    def explode(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per window that contains it, adding ``window_start``."""
        window = F.window("event_time", f"{self.minutes} minutes", "1 minute")
        return df.withColumn("window_start", window["start"])

    def summarize(
        self,
        df: DataFrame,
        key: str,
        spec: WindowAggregationSpec,
        starting_after: Column | None = None,
        max_gathered_rows: int = MAX_COLLECTED_ROWS,
    ) -> DataFrame:
        """Aggregate to one row per ``key`` and ``window_start``.

        ``df`` must have a :meth:`span` column and a non-null ``key``. If ``starting_after`` is given, a
        row contributes only to windows that start after that time.
        """
        minutes_df = df.withColumns(
            {
                "_minute": _epoch_minute("event_time"),
                "_span": _epoch_minute("span.start"),
                "_span_end": _epoch_minute("span.end"),
            }
        )
        first_window = F.greatest(F.col("_minute") - (self.minutes - 1), "_span")
        last_window = F.least("_minute", F.col("_span_end") - self.minutes)
        if starting_after is not None:
            first_window = F.greatest(first_window, _epoch_minute(starting_after) + 1)
            minutes_df = minutes_df.filter(first_window <= last_window)
        projected_df = minutes_df.select(
            key,
            "event_time",
            "_span",
            first_window.alias("_first_window"),
            last_window.alias("_last_window"),
            *spec.latest,
            *[
                F.col(column).cast("double")
                for column in quantile_input_columns(spec.quantiles)
            ],
            *[
                F.zeroifnull(F.expr(expr).cast("double")).alias(name)
                for name, expr in spec.sums.items()
            ],
        )
        sparse_df, dense_df = split_skewed_groups(
            projected_df, ["_span", key], max_gathered_rows
        )
        windows_df = _aggregate_sparse_spans(sparse_df, key, spec)
        if dense_df is not None:
            windows_df = windows_df.unionByName(
                _aggregate_dense_spans(materialize(dense_df), key, spec)
            )
        return windows_df.withColumn(
            "window_start", F.timestamp_seconds(F.col("_window") * 60)
        ).drop("_window")


def _epoch_minute(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 60)


def _aggregate_dense_spans(
    df: DataFrame, key: str, spec: WindowAggregationSpec
) -> DataFrame:
    """Pre-aggregate rows with the same window range, then explode the partial aggregates and merge them per window."""
    exploded_window = F.explode(F.sequence(*_WINDOW_RANGE_COLUMNS)).alias("_window")
    keys = [key, "_window"]
    agg_exprs = [
        F.max("_latest").alias("_latest"),
        *[F.sum(name).alias(name) for name in spec.sums],
    ]
    totals_df = (
        df.withColumn("_latest", F.struct("event_time", *spec.latest))
        .groupBy(key, *_WINDOW_RANGE_COLUMNS)
        .agg(*agg_exprs)
        .select("*", exploded_window)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .select(*keys, *[f"_latest.{column}" for column in spec.latest], *spec.sums)
    )
    counts_df = (
        value_counts(df, [key, *_WINDOW_RANGE_COLUMNS], spec.quantiles)
        .select("*", exploded_window)
        .groupBy(*keys, "_column", "_value")
        .agg(F.sum("_rows").alias("_rows"))
    )
    return totals_df.join(
        quantiles_from_counts(counts_df, keys, spec.quantiles), keys, "left"
    )


def _aggregate_sparse_spans(
    df: DataFrame, key: str, spec: WindowAggregationSpec
) -> DataFrame:
    # Sort by time first: Spark compares a prefix of the first sort column, and ids often share a prefix.
    group_keys = ["_span", key]
    sorted_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *group_keys
    ).sortWithinPartitions(*group_keys, "event_time", *spec.latest)
    dtypes = dict(df.dtypes)
    fields = [f"{column} {dtypes[column]}" for column in (key, *spec.latest)]
    fields += [
        "_window bigint",
        *(f"{name} double" for name in (*spec.sums, *spec.quantiles)),
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, group_ids in _rebatch_by_group(batches, group_keys):
            yield _aggregate_batch(batch, group_ids, key, spec)

    return sorted_df.drop("event_time").mapInArrow(
        aggregate_partition, ", ".join(fields)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries, yielding each batch with its zero-based group ids."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        is_group_start = np.zeros(len(rows), dtype=bool)
        for column in group_keys:
            is_group_start[1:] |= pc.not_equal(
                rows[column][1:], rows[column][:-1]
            ).to_numpy(zero_copy_only=False)
        group_ids = is_group_start.cumsum()
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield rows[:last_group_start], group_ids[:last_group_start]
        carryover = [rows[last_group_start:]]
    for rows in carryover:
        yield rows, np.zeros(len(rows), dtype=np.int64)


def _aggregate_batch(
    batch: pa.RecordBatch, group_ids: np.ndarray, key: str, spec: WindowAggregationSpec
) -> pa.RecordBatch:
    first_window, last_window = (
        batch[column].to_numpy() for column in _WINDOW_RANGE_COLUMNS
    )
    # Expand to one (row, window) pair for each window that a row contributes to.
    row_indices, window_offsets = np.nonzero(
        np.arange((last_window - first_window).max() + 1)
        <= (last_window - first_window)[:, None]
    )
    start_minutes = first_window[row_indices] + window_offsets
    window_ids, window_indices = np.unique(
        group_ids[row_indices] * (np.ptp(start_minutes) + 1) + start_minutes,
        return_inverse=True,
    )
    latest_pair_indices = np.zeros(len(window_ids), dtype=np.int64)
    np.maximum.at(latest_pair_indices, window_indices, np.arange(len(row_indices)))

    columns = {
        column: batch[column].take(row_indices[latest_pair_indices])
        for column in (key, *spec.latest)
    }
    columns["_window"] = start_minutes[latest_pair_indices]
    for name in spec.sums:
        columns[name] = np.bincount(window_indices, batch[name].to_numpy()[row_indices])
    sorted_by_window = {
        column: _sort_by_window(
            batch[column], row_indices, window_indices, len(window_ids)
        )
        for column in quantile_input_columns(spec.quantiles)
    }
    for name, quantile in spec.quantiles.items():
        values, counts = sorted_by_window[quantile.column]
        start_indices = counts.cumsum() - counts
        selected_values = [
            values[start_indices + (counts - shift) * quantile.percent // 100]
            for shift in quantile.shifts
        ]
        columns[name] = pa.array(
            sum(selected_values) / len(selected_values), mask=counts == 0
        )
    return pa.record_batch(columns)


def _sort_by_window(
    column: pa.Array,
    row_indices: np.ndarray,
    window_indices: np.ndarray,
    num_windows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-null values sorted by window and then by value, and the count per window.

    One padding value is appended so that indexing an empty window stays in bounds.
    """
    unique_values, value_indices = np.unique(
        column.to_numpy(zero_copy_only=False), return_inverse=True
    )
    not_null = column.is_valid().to_numpy(zero_copy_only=False)[row_indices]
    sorted_keys = np.sort(
        (window_indices[not_null] << 32) | value_indices[row_indices[not_null]]
    )
    return np.append(unique_values[sorted_keys & 0xFFFFFFFF], 0.0), np.bincount(
        sorted_keys >> 32, minlength=num_windows
    )
