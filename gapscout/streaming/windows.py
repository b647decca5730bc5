"""Streaming sliding-window KPIs per sector, computed from all telemetry or from on-time messages only.

Exact percentiles require every sample in a window. Samples are buffered in an on-disk log and aggregated
one period of windows at a time by the batch operator, which splits high-volume sectors to handle skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapscout.features.radio import (
    KPI_COLUMNS,
    KPI_WINDOWS,
    RSRP_SUMS,
    rf_window_kpis,
    with_signal_ratios,
)
from gapscout.ingest.telemetry import DOMAIN, extract_valid_samples
from gapscout.ingest.validation import add_ingestion_timestamp
from gapscout.operators.quantiles import median
from gapscout.operators.windows import WindowAggregationSpec
from gapscout.sources.schemas import TELEMETRY_FIELDS
from gapscout.sources.warehouse import Warehouse
from gapscout.streaming.log import (
    HOURLY_PARTITIONING,
    PERIOD_COLUMNS,
    MessageLog,
    TimePartitioning,
    PublishProgress,
    start_incremental_refresh,
)
from gapscout.streaming.runner import StreamRunner, format_interval
from gapscout.streaming.telemetry import QUEUE_RETENTION, start_dead_letters

ALLOWED_DELAY = timedelta(minutes=2)

WINDOW_KPIS = DOMAIN
WINDOW_KPI_SCHEMA = (
    "sector_id string, window_start timestamp, h3_index string, "
    + ", ".join(
        f"{name} {'bigint' if name == 'sample_count' else 'double'}"
        for name in KPI_COLUMNS
    )
)
ON_TIME_WINDOWS = "rf_on_time_windows"
LATE_MESSAGES = "rf_late_messages"

_WINDOW_LENGTH = timedelta(minutes=KPI_WINDOWS.minutes)
# Every batch rewrites the open period, so on-time windows use short periods to limit write amplification.
_ON_TIME_PARTITIONING = TimePartitioning(10)
_ON_TIME_SUMMARY = WindowAggregationSpec(
    {"rsrp_median_dbm": median("rsrp_dbm")}, {"on_time_messages": "1", **RSRP_SUMS}
)


def start_window_kpis(
    messages: DataFrame, runner: StreamRunner, lateness: timedelta = QUEUE_RETENTION
) -> list[StreamingQuery]:
    """Write each finalized window once to the KPI table, and invalid messages to the dead-letter table.

    An hour of windows is finalized once event time has advanced ``lateness`` past it; by default none of its
    messages can still be in flight. A shorter ``lateness`` loses no data, but a late message's hour is recomputed.
    """
    samples = extract_valid_samples(messages).select(
        "message_id", "event_time", *TELEMETRY_FIELDS
    )
    kpi_query = _start_window_stream(
        runner,
        WINDOW_KPIS,
        samples,
        rf_window_kpis,
        lateness,
        HOURLY_PARTITIONING,
        one_by_one=False,
    )
    return [kpi_query, *start_dead_letters(messages, runner)]


def start_on_time_windows(
    messages: DataFrame, runner: StreamRunner, allowed_delay: timedelta = ALLOWED_DELAY
) -> list[StreamingQuery]:
    """Publish each window ``allowed_delay`` after it ends, and log late messages.

    Lateness is determined by ``arrived_at``, not by processing time. Late messages never update a
    published window, but on-time messages that are read out of order do.
    """
    # A message is late for windows that start at or before this cutoff.
    late_cutoff = F.expr(
        f"arrived_at - INTERVAL {format_interval(_WINDOW_LENGTH + allowed_delay)}"
    ).alias("missed_up_to")
    columns = ["message_id", "event_time", late_cutoff, "sector_id", "rsrp_dbm"]
    last_window_start = F.timestamp_seconds(
        TimePartitioning(1).number("event_time") * 60
    )

    def aggregate_windows(samples_with_span: DataFrame) -> DataFrame:
        aggregated_df = KPI_WINDOWS.summarize(
            samples_with_span,
            "sector_id",
            _ON_TIME_SUMMARY,
            starting_after=F.col("missed_up_to"),
        )
        return with_signal_ratios(
            aggregated_df.withColumns(
                {name: F.col(name).cast("long") for name in _ON_TIME_SUMMARY.sums}
            )
        )

    on_time_samples = (
        extract_valid_samples(messages)
        .select(*columns)
        .filter(F.col("missed_up_to") < last_window_start)
    )
    # Only messages delayed by at least the allowed delay can be late; filter first so that few are parsed twice.
    delayed_messages = messages.filter(
        f"arrived_at >= publish_time + INTERVAL {format_interval(allowed_delay)}"
    )
    late_samples = extract_valid_samples(delayed_messages).select(*columns)
    return [
        _start_window_stream(
            runner,
            ON_TIME_WINDOWS,
            on_time_samples,
            aggregate_windows,
            allowed_delay,
            _ON_TIME_PARTITIONING,
            one_by_one=True,
        ),
        runner.for_each_batch(
            LATE_MESSAGES,
            late_samples,
            MessageLog(runner.warehouse, LATE_MESSAGES, late_samples.schema).add,
        ),
    ]


def read_windows_with_late_counts(warehouse: Warehouse) -> DataFrame:
    """Read the published windows joined with their current late message counts."""
    metrics_ddl = "on_time_messages bigint, sample_count bigint, rsrp_median_dbm double, weak_signal_pct double"
    published_windows = warehouse.read(
        ON_TIME_WINDOWS,
        schema=f"sector_id string, window_start timestamp, {metrics_ddl}",
    )
    late_messages = warehouse.read(
        LATE_MESSAGES,
        schema="sector_id string, event_time timestamp, missed_up_to timestamp",
    )
    window_keys = ["sector_id", "window_start"]
    late_counts = (
        KPI_WINDOWS.explode(late_messages)
        .filter("window_start <= missed_up_to")
        .groupBy(*window_keys)
        .count()
    )
    return published_windows.join(late_counts, window_keys, "full").selectExpr(
        *window_keys,
        "coalesce(on_time_messages, 0) AS on_time_messages",
        "coalesce(count, 0) AS late_messages",
        "coalesce(sample_count, 0) AS sample_count",
        "rsrp_median_dbm",
        "weak_signal_pct",
    )


def _start_window_stream(
    runner: StreamRunner,
    table: str,
    samples: DataFrame,
    aggregate_windows: Callable[[DataFrame], DataFrame],
    lateness: timedelta,
    partitioning: TimePartitioning,
    one_by_one: bool,
) -> StreamingQuery:
    """Publish windows ``lateness`` after they end: individually if ``one_by_one``, otherwise per closed period."""

    def publish(
        log: MessageLog, progress: PublishProgress, max_event_seconds: float
    ) -> None:
        last_closed_start = (
            max_event_seconds - (_WINDOW_LENGTH + lateness).total_seconds()
        )
        started_periods = [
            period
            for period in progress.stale
            if period * partitioning.seconds <= last_closed_start
        ]
        closed_periods = [
            period
            for period in started_periods
            if (period + 1) * partitioning.seconds - 60 <= last_closed_start
        ]
        if due_periods := started_periods if one_by_one else closed_periods:
            samples_with_span = log.read(
                [*due_periods, *(period + 1 for period in due_periods)]
            ).select("*", KPI_WINDOWS.span(partitioning.minutes))
            windows = aggregate_windows(
                samples_with_span.filter(
                    partitioning.number("span.start").isin(due_periods)
                )
            )
            if math.isfinite(max_event_seconds):
                windows = windows.filter(
                    F.unix_seconds("window_start") <= last_closed_start
                )
            output_df = add_ingestion_timestamp(windows).withColumns(
                partitioning.columns("window_start")
            )
            runner.warehouse.replace_partitions(table, output_df, PERIOD_COLUMNS)
            progress.stale = progress.stale[len(closed_periods) :]

    return start_incremental_refresh(
        runner,
        table,
        samples,
        publish,
        timedelta(minutes=1) - _WINDOW_LENGTH,
        partitioning,
    )
