"""Exact medians and percentiles per group, for groups of any size.

Spark's exact ``percentile`` keeps a whole group in one task's memory. Here only groups within a row
count threshold are collected into arrays. Large groups are reduced to counts per distinct value,
and their quantiles are computed from distributed cumulative sums of those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.ordering import running_totals
from gapscout.operators.skew import null_safe_join, split_skewed_groups

MAX_COLLECTED_ROWS = 100_000


@dataclass(frozen=True)
class Quantile:
    """The mean of a column's ``n`` sorted non-null values at one or two zero-based positions.

    Each value in ``shifts`` selects the position ``(n - shift) * percent // 100``.
    """

    column: str
    percent: int
    shifts: tuple[int, ...]

    def sql(self, value_template: str, count_sql: str) -> str:
        """Build the quantile's SQL from a template for the value at ``{position}`` and SQL for ``n``."""
        positions = [
            f"({count_sql} - {shift}) * {self.percent}L DIV 100"
            for shift in self.shifts
        ]
        return f"({' + '.join(value_template.format(position=position) for position in positions)}) / {len(positions)}"


Quantiles = Mapping[str, Quantile]


def median(column: str) -> Quantile:
    """Define the median: the middle value, or the mean of the middle two."""
    return Quantile(column, 50, (1, 0))


def lower_median(column: str) -> Quantile:
    """Define the lower median: the middle value, or the lower of the middle two."""
    return Quantile(column, 50, (1,))


def percentile(column: str, percent: int) -> Quantile:
    """Define the percentile at position ``floor(n * percent / 100)``, which can be one past ``percentile_disc``."""
    if not 0 <= percent < 100:
        raise ValueError(f"percent must be 0 to 99, got {percent}")
    return Quantile(column, percent, (0,))


def quantile_input_columns(quantiles: Quantiles) -> list[str]:
    """Return the distinct input columns of ``quantiles``."""
    return list(dict.fromkeys(quantile.column for quantile in quantiles.values()))


def value_counts(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, weight: str = "1"
) -> DataFrame:
    """Count rows (``_rows``) per group, input column index (``_column``) and non-null value (``_value``)."""
    values = F.array(
        *[F.col(column).cast("double") for column in quantile_input_columns(quantiles)]
    )
    return (
        df.select("*", F.posexplode(values).alias("_column", "_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*keys, "_column", "_value")
        .agg(F.sum(F.expr(weight)).alias("_rows"))
    )


def quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Quantiles
) -> DataFrame:
    """Compute the quantiles of each group from the output of :func:`value_counts`."""
    quantile_exprs = []
    for name, quantile in quantiles.items():
        column_index = quantile_input_columns(quantiles).index(quantile.column)
        value_template = f"min(_value) FILTER (WHERE _column = {column_index} AND seen > {{position}})"
        quantile_exprs.append(
            F.expr(quantile.sql(value_template, "seen_total")).alias(name)
        )
    return (
        running_totals(counts_df, [*keys, "_column"], ["_value"], {"seen": "_rows"})
        .groupBy(*keys)
        .agg(*quantile_exprs)
    )


@dataclass(frozen=True)
class AggregationSpec:
    """The exact quantiles and standard SQL aggregates to compute per group."""

    quantiles: Quantiles
    aggregates: Mapping[str, str] = field(default_factory=dict)

    def by(
        self,
        df: DataFrame,
        keys: Sequence[str],
        max_collected_rows: int = MAX_COLLECTED_ROWS,
    ) -> DataFrame:
        """Aggregate to one row per group, choosing the strategy by group size.

        ``df`` is scanned more than once, so it should be cheap to read.
        """
        small_df, large_df = split_skewed_groups(df, keys, max_collected_rows)
        result_df = self.of_small_groups(small_df, keys)
        return (
            result_df
            if large_df is None
            else result_df.unionByName(self.of_large_groups(large_df, keys))
        )

    def of_small_groups(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Aggregate in one pass, sorting each group in memory. The caller must check the group sizes."""
        columns = quantile_input_columns(self.quantiles)
        sorted_arrays = [
            F.sort_array(F.collect_list(column)).alias(f"_sorted_{column}")
            for column in columns
        ]
        quantile_exprs = []
        for name, quantile in self.quantiles.items():
            values = f"_sorted_{quantile.column}"
            quantile_exprs.append(
                F.expr(
                    quantile.sql(f"get({values}, int({{position}}))", f"size({values})")
                ).alias(name)
            )
        # Repartition first: a map-side collect_list would add work without reducing the shuffle size.
        grouped = df.repartition(*keys).groupBy(*keys)
        return grouped.agg(*sorted_arrays, *self._aggregates()).select(
            *keys, *quantile_exprs, *self.aggregates
        )

    def of_large_groups(
        self, df: DataFrame, keys: Sequence[str], weight: str = "1"
    ) -> DataFrame:
        """Aggregate using value counts, so that no task holds a whole group.

        For pre-aggregated input, ``weight`` gives each row's frequency. It applies only to the quantiles.
        """
        quantiles_df = quantiles_from_counts(
            value_counts(df, keys, self.quantiles, weight), keys, self.quantiles
        )
        aggregates_df = df.groupBy(*keys).agg(
            F.count("*").alias("_rows"), *self._aggregates()
        )
        return null_safe_join(aggregates_df, quantiles_df, keys, "left").select(
            *keys, *self.quantiles, *self.aggregates
        )

    def _aggregates(self) -> list[Column]:
        return [
            F.expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        ]
