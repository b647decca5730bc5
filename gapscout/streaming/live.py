"""Run streaming jobs continuously as new files arrive in the source directories."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gapscout.sources.tables import SourceTables
from gapscout.sources.warehouse import Warehouse
from gapscout.streaming import health, telemetry, windows
from gapscout.streaming.requests import start_request_status
from gapscout.streaming.runner import StreamRunner, await_termination


class StreamType(StrEnum):
    """The streams that can be run continuously."""

    WINDOW_KPIS = "window_kpis"
    ARCHIVE = "archive"
    ON_TIME_WINDOWS = "on_time_windows"
    MARKET_HEALTH = "market_health"
    WEAK_EPISODES = "weak_episodes"
    REQUEST_STATUS = "request_status"


def start_stream(
    stream: StreamType,
    tables: SourceTables,
    runner: StreamRunner,
    lateness: timedelta = telemetry.QUEUE_RETENTION,
    allowed_delay: timedelta = windows.ALLOWED_DELAY,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Start one stream's queries. Requests are validated against the latest snapshot at startup."""
    if stream == StreamType.REQUEST_STATUS:
        latest_feature_date = (
            tables.read("feature_snapshots").selectExpr("max(feature_date)").first()[0]
        )
        requests = tables.stream("scenario_requests", files_per_batch)
        return start_request_status(
            requests,
            runner,
            tables.read("grid_cells"),
            tables.snapshot(latest_feature_date),
        )
    messages = tables.stream("rf_messages", files_per_batch)
    match StreamType(stream):
        case StreamType.WINDOW_KPIS:
            return windows.start_window_kpis(messages, runner, lateness)
        case StreamType.ARCHIVE:
            return telemetry.start_archive(messages, runner)
        case StreamType.ON_TIME_WINDOWS:
            return windows.start_on_time_windows(messages, runner, allowed_delay)
        case StreamType.MARKET_HEALTH:
            return health.start_market_health(
                messages, runner, tables.read("grid_cells")
            )
        case StreamType.WEAK_EPISODES:
            return health.start_weak_episodes(messages, runner, lateness=lateness)


def run_streams(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str,
    streams: Sequence[StreamType] = (StreamType.WINDOW_KPIS, StreamType.ARCHIVE),
    trigger_interval: timedelta = timedelta(minutes=1),
    lateness: timedelta = telemetry.QUEUE_RETENTION,
    allowed_delay: timedelta = windows.ALLOWED_DELAY,
    files_per_batch: int | None = None,
) -> None:
    """Run streams until they are stopped or one fails. On restart, they resume from their checkpoints."""
    tables = SourceTables(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, out), trigger_interval)
    queries_per_stream = [
        start_stream(stream, tables, runner, lateness, allowed_delay, files_per_batch)
        for stream in streams
    ]
    await_termination([query for queries in queries_per_stream for query in queries])
