"""Streaming jobs for the telemetry queue: sample archiving, dead-letter handling and backlog processing.

``messages`` is any streaming DataFrame with ``message_id``, ``publish_time``, ``arrived_at`` and a
binary ``payload``. The queue provides at-least-once delivery; every job counts each message exactly once,
even if it is read late or out of order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapscout.ingest.telemetry import (
    DOMAIN,
    extract_valid_samples,
    extract_dead_letters,
)
from gapscout.ingest.validation import add_ingestion_timestamp
from gapscout.session import run_concurrently
from gapscout.sources.schemas import TELEMETRY_FIELDS, to_ddl
from gapscout.sources.tables import SourceTables
from gapscout.sources.warehouse import Warehouse
from gapscout.streaming.log import MessageLog
from gapscout.streaming.runner import StreamRunner, await_termination

# The queue's retention period. With this allowed lateness, a stream read in order never revises a result.
QUEUE_RETENTION = timedelta(hours=24)

ARCHIVE = "rf_samples"
ARCHIVE_SCHEMA = f"message_id bigint, event_time timestamp, {to_ddl(TELEMETRY_FIELDS)}, rsrp_clipped boolean"
DEAD_LETTER_TABLE = f"dead_letter_{DOMAIN}"
DEAD_LETTER_SCHEMA = "message_id bigint, domain string, reason string, missing_fields string, error string, record string"

StreamJob = Callable[[DataFrame, StreamRunner], list[StreamingQuery]]


def start_archive(messages: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
    """Append valid messages, typed and range-checked, to the archive partitioned by event date."""
    samples = add_ingestion_timestamp(extract_valid_samples(messages))
    return [
        runner.for_each_batch(
            ARCHIVE, samples, MessageLog(runner.warehouse, ARCHIVE, samples.schema).add
        )
    ]


def start_dead_letters(
    messages: DataFrame, runner: StreamRunner
) -> list[StreamingQuery]:
    """Append invalid messages and their rejection reasons to the dead-letter table."""
    dead_letters = add_ingestion_timestamp(extract_dead_letters(messages))
    log = MessageLog(
        runner.warehouse, DEAD_LETTER_TABLE, dead_letters.schema, time="arrived_at"
    )
    return [runner.for_each_batch(DEAD_LETTER_TABLE, dead_letters, log.add)]


def catch_up(
    job: StreamJob,
    tables: SourceTables,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
) -> None:
    """Run a job over its unprocessed message files without finalizing open windows."""
    await_termination(
        job(tables.stream("rf_messages", files_per_batch), StreamRunner(warehouse))
    )


def run_to_completion(
    job: StreamJob,
    tables: SourceTables,
    warehouse: Warehouse,
    files_per_batch: int | None = None,
) -> None:
    """Run a job over all message files, in any order, and then flush all pending results.

    If more files arrive later, another run recomputes the affected periods.
    """
    runner = StreamRunner(warehouse, input_is_complete=True)
    await_termination(job(tables.stream("rf_messages", files_per_batch), runner))
    run_concurrently(warehouse.spark, runner.at_end_of_input)
