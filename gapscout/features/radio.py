"""Signal KPIs from RF samples, per sector and sliding window, and per cell over the lookback period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.clock import midnight_sql
from gapscout.ingest.telemetry import (
    filter_attributable_samples,
    in_range_sql,
    nullify_out_of_range,
)
from gapscout.operators.quantiles import (
    MAX_COLLECTED_ROWS,
    Quantiles,
    AggregationSpec,
    median,
    percentile,
)
from gapscout.operators.skew import split_skewed_groups
from gapscout.operators.windows import SlidingWindows, WindowAggregationSpec
from gapscout.session import get_shuffle_partitions

LOOKBACK_DAYS = 90
WEAK_RSRP_DBM = -110
POOR_SINR_DB = -3
KPI_WINDOWS = SlidingWindows(minutes=5)

KPI_COLUMNS = (
    "rsrp_median_dbm",
    "rsrp_p10_dbm",
    "rsrp_p90_dbm",
    "sinr_median_db",
    "sinr_p10_db",
    "cqi_median",
    "weak_signal_pct",
    "dropped_call_rate",
    "throughput_degradation_ratio",
    "sample_count",
)

# Expressions summed over range-checked samples to compute the ratios below.
RSRP_SUMS = {
    "sample_count": "int(rsrp_dbm IS NOT NULL)",
    "weak_samples": f"if(rsrp_dbm < {WEAK_RSRP_DBM}, 1, 0)",
}
SINR_SUMS = {
    "sinr_samples": "int(sinr_db IS NOT NULL)",
    "poor_samples": f"if(sinr_db < {POOR_SINR_DB}, 1, 0)",
}
# Sum call counts as doubles so an extreme value in one message cannot overflow and fail the job.
CALL_SUMS = {
    "attempts": "coalesce(double(call_attempts), 0)",
    "drops": "coalesce(double(dropped_calls), 0)",
}

# Numerator and denominator columns for each ratio.
_RATIOS = {
    "weak_signal_pct": ("weak_samples", "sample_count"),
    "poor_sinr_pct": ("poor_samples", "sinr_samples"),
    "dropped_call_rate": ("drops", "attempts"),
}
_KPI_SUMS = {**RSRP_SUMS, **CALL_SUMS}
_KPI_QUANTILES = {
    "rsrp_median_dbm": median("rsrp_dbm"),
    "rsrp_p10_dbm": percentile("rsrp_dbm", 10),
    "rsrp_p90_dbm": percentile("rsrp_dbm", 90),
    "sinr_median_db": median("sinr_db"),
    "sinr_p10_db": percentile("sinr_db", 10),
    "cqi_median": median("cqi"),
    "peak_median_mbps": median("peak_mbps"),
    "off_peak_median_mbps": median("off_peak_mbps"),
}
# Additional SINR and CQI tail percentiles that are not model features.
EXTRA_PERCENTILES = {
    "sinr_p90_db": percentile("sinr_db", 90),
    "cqi_p10": percentile("cqi", 10),
    "cqi_p90": percentile("cqi", 90),
}


def with_signal_ratios(sums: DataFrame) -> DataFrame:
    """Add each ratio whose input columns are present. A ratio is null unless its denominator is positive."""
    ratios = {
        name: F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))
        for name, (numerator, denominator) in _RATIOS.items()
        if denominator in sums.columns
    }
    return sums.withColumns(ratios)


def _split_throughput(samples: DataFrame) -> DataFrame:
    """Split throughput into peak and off-peak columns.

    Zero throughput is treated as missing, and samples not flagged as peak count as off-peak.
    """
    return samples.selectExpr(
        "*",
        "if(is_peak_hour AND throughput_mbps != 0, throughput_mbps, NULL) AS peak_mbps",
        "if(is_peak_hour IS NOT TRUE AND throughput_mbps != 0, throughput_mbps, NULL) AS off_peak_mbps",
    )


def _select_kpi_columns(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    derived_columns = {
        "throughput_degradation_ratio": F.try_divide(
            "peak_median_mbps", "off_peak_median_mbps"
        ),
        "sample_count": F.col("sample_count").cast("bigint"),
    }
    return (
        with_signal_ratios(aggregates)
        .withColumns(derived_columns)
        .select(*keys, *KPI_COLUMNS)
    )


def _in_lookback_sql(feature_date: date, lookback_days: int) -> str:
    start_date = feature_date - timedelta(days=lookback_days)
    return f"event_time >= {midnight_sql(start_date)} AND event_time < {midnight_sql(feature_date)}"


def filter_lookback_samples(
    archive: DataFrame, feature_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter to attributable samples from the ``lookback_days`` before ``feature_date`` (exclusive).

    Uses partition pruning if the archive is partitioned by ``event_date``, as the streaming job writes it.
    """
    if "event_date" in archive.columns:
        archive = archive.filter(
            F.datediff(F.lit(feature_date), "event_date").between(1, lookback_days)
        )
    return filter_attributable_samples(archive).filter(
        _in_lookback_sql(feature_date, lookback_days)
    )


def rf_cell_features(
    archive: DataFrame,
    feature_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    further: Quantiles | None = None,
) -> DataFrame:
    """Compute each cell's RF features. Uses raw samples because per-window medians cannot be merged."""
    samples = nullify_out_of_range(
        filter_lookback_samples(archive, feature_date, lookback_days)
    )
    further = further or {}
    agg_spec = AggregationSpec(
        {**_KPI_QUANTILES, **further},
        {name: f"sum({expr})" for name, expr in _KPI_SUMS.items()},
    )
    return _select_kpi_columns(
        agg_spec.by(_split_throughput(samples), ["h3_index"]), ["h3_index", *further]
    )


def rf_window_kpis(
    spanned: DataFrame, max_gathered_rows: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Compute KPIs per sector and sliding window, taking the cell from the window's latest sample.

    ``spanned`` must hold range-checked samples with a span column from :data:`KPI_WINDOWS`.
    """
    agg_spec = WindowAggregationSpec(_KPI_QUANTILES, _KPI_SUMS, latest=["h3_index"])
    samples = _split_throughput(spanned)
    window_aggregates = KPI_WINDOWS.summarize(
        samples, "sector_id", agg_spec, max_gathered_rows=max_gathered_rows
    )
    return _select_kpi_columns(
        window_aggregates, ["sector_id", "window_start", "h3_index"]
    )


def recompute_window_kpis(
    archive: DataFrame, max_gathered_rows: int = MAX_COLLECTED_ROWS
) -> DataFrame:
    """Recompute the streaming job's window KPIs in batch from the unvalidated sample archive."""
    samples = nullify_out_of_range(filter_attributable_samples(archive))
    return rf_window_kpis(samples.select("*", KPI_WINDOWS.span(60)), max_gathered_rows)


def compute_rolling_percentiles(
    archive: DataFrame,
    feature_dates: Sequence[date],
    lookback_days: int = LOOKBACK_DAYS,
    accuracy: int = 200,
    max_gathered_rows: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Approximate per-cell RSRP percentiles for multiple feature dates, with a rank error of 1 / ``accuracy``.

    Each cell keeps one fixed-size quantile sketch per date, so samples are not duplicated across dates.
    When a task has few samples for a cell, its sketches are larger than the input rows, so only cells
    identified as skewed by row count are partially aggregated before the shuffle.
    """

    def build_stats_struct(day: date) -> Column:
        rsrp = F.when(F.expr(_in_lookback_sql(day, lookback_days)), F.col("rsrp_dbm"))
        return F.struct(
            F.lit(day).alias("feature_date"),
            F.count(rsrp).alias("sample_count"),
            F.count_if(rsrp < WEAK_RSRP_DBM).alias("weak_samples"),
            F.percentile_approx(rsrp, [0.1, 0.5, 0.9], accuracy).alias("percentiles"),
        )

    def aggregate_by_cell(samples: DataFrame) -> DataFrame:
        return samples.groupBy("h3_index").agg(
            F.array(*map(build_stats_struct, sorted(set(feature_dates)))).alias(
                "by_date"
            )
        )

    total_lookback_days = lookback_days + (max(feature_dates) - min(feature_dates)).days
    readings = filter_lookback_samples(
        archive, max(feature_dates), total_lookback_days
    ).filter(in_range_sql("rsrp_dbm"))
    non_skewed, skewed = split_skewed_groups(readings, ["h3_index"], max_gathered_rows)
    cell_stats = aggregate_by_cell(
        non_skewed.repartition(get_shuffle_partitions(archive.sparkSession), "h3_index")
    )
    if skewed is not None:
        cell_stats = cell_stats.unionByName(aggregate_by_cell(skewed))
    return (
        cell_stats.select("h3_index", F.inline("by_date"))
        .filter("sample_count > 0")
        .transform(with_signal_ratios)
        .selectExpr(
            "feature_date",
            "h3_index",
            "sample_count",
            "weak_signal_pct",
            "percentiles[0] AS rsrp_p10_dbm",
            "percentiles[1] AS rsrp_median_dbm",
            "percentiles[2] AS rsrp_p90_dbm",
        )
    )
