"""A time-partitioned message log and incremental refresh of the tables derived from it.

Watermarked stateful operators drop late data, and backlog files can be read in any order.
The telemetry streams therefore keep no state in Spark. Each batch adds its new messages to a log, and
a period's results are computed from the log once the period closes. If a message arrives for an
already published period, that period is recomputed, so no message is lost.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gapscout.functions.clock import utc_date
from gapscout.operators.versions import get_earliest_records
from gapscout.sources import files
from gapscout.sources.warehouse import Partition, Warehouse
from gapscout.streaming.runner import StreamRunner, format_interval

PERIOD_COLUMNS = ("event_date", "start_minute")
_MINUTES_PER_DAY = 24 * 60
_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class TimePartitioning:
    """Fixed-length periods, numbered from the Unix epoch and partitioned by UTC date and start minute."""

    minutes: int

    @property
    def seconds(self) -> int:
        """The period length in seconds."""
        return 60 * self.minutes

    def number(self, time_expr: str) -> Column:
        """Return the period number for a SQL timestamp expression."""
        return F.expr(f"floor(unix_seconds({time_expr}) / {self.seconds})")

    def columns(self, time_expr: str) -> dict[str, Column]:
        """Derive the ``PERIOD_COLUMNS`` from a SQL timestamp expression."""
        start_minute = F.pmod(
            self.number(time_expr) * self.minutes, F.lit(_MINUTES_PER_DAY)
        ).cast("int")
        return dict(zip(PERIOD_COLUMNS, (utc_date(time_expr), start_minute)))

    def partitions(self, periods: Iterable[int]) -> list[Partition]:
        """Return the partition specs for the given period numbers."""
        offsets = (
            divmod(period * self.minutes, _MINUTES_PER_DAY)
            for period in sorted(set(periods))
        )
        return [
            dict(zip(PERIOD_COLUMNS, (_EPOCH + timedelta(days=day), minute)))
            for day, minute in offsets
        ]

    def stored(
        self, warehouse: Warehouse, table: str, start: float, end: float
    ) -> list[int]:
        """Return a table's existing periods in ``[start, end)``, listing only the date partitions in that range."""
        periods_per_day, periods = _MINUTES_PER_DAY // self.minutes, []
        for day in warehouse.partition_values(table, "event_date"):
            day_start = (date.fromisoformat(day) - _EPOCH).days * periods_per_day
            if start < day_start + periods_per_day and day_start < end:
                minutes = warehouse.partition_values(
                    table, "start_minute", within={"event_date": day}
                )
                periods += [
                    day_start + int(minute) // self.minutes for minute in minutes
                ]
        return [period for period in periods if start <= period < end]


HOURLY_PARTITIONING = TimePartitioning(60)


@dataclass(frozen=True)
class MessageLog:
    """A table deduplicated on ``message_id``, partitioned by the period of its ``time`` column and by batch ID."""

    warehouse: Warehouse
    table: str
    schema: StructType
    periods: TimePartitioning = HOURLY_PARTITIONING
    time: str = "event_time"

    def add(self, batch_df: DataFrame, batch_id: int) -> list[int]:
        """Deduplicate a batch against the log, write the new messages and return the periods in the batch.

        A redelivered message has the original's timestamp and ID, so only the batch's periods and ID range
        are scanned. A batch replayed after a restart overwrites its own partitions.
        """
        periods_agg = F.collect_set(self.periods.number(self.time))
        affected_periods, min_id, max_id = batch_df.agg(
            periods_agg, F.min("message_id"), F.max("message_id")
        ).first()
        new_df = get_earliest_records(batch_df, ["message_id"], self.time)
        if self.warehouse.exists(self.table):
            existing_df = self.read(affected_periods).filter(
                F.col("message_id").between(min_id, max_id)
            )
            new_df = new_df.join(
                existing_df.filter(F.col("batch_id") != batch_id),
                "message_id",
                "left_anti",
            )
        output_df = new_df.withColumns(
            {**self.periods.columns(self.time), "batch_id": F.lit(batch_id)}
        )
        self.warehouse.replace_partitions(
            self.table, output_df, [*PERIOD_COLUMNS, "batch_id"]
        )
        return affected_periods

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the messages in the given periods, including their ``batch_id``."""
        schema = StructType([*self.schema]).add("batch_id", "long")
        return self.warehouse.read_partitions(
            self.table, self.periods.partitions(periods), schema
        )


@dataclass
class PublishProgress:
    """The persisted refresh state of an output table.

    ``stale`` lists the output periods that are out of date with the log. For outputs that carry state
    across periods, ``restarts`` lists the periods from which recomputation can start.
    """

    revision: int = 0
    newest_second: float = -inf
    stale: list[int] = field(default_factory=list)
    restarts: list[int] = field(default_factory=list)

    @classmethod
    def load(cls, warehouse: Warehouse, table: str) -> PublishProgress:
        """Load the latest fully written revision, or the initial state if there is none."""
        candidates = [cls()]
        for path in (
            _get_progress_path(warehouse, table, revision) for revision in (0, 1)
        ):
            with suppress(json.JSONDecodeError):
                candidates.append(
                    cls(**json.loads(files.read_text(warehouse.spark, path)))
                )
        return max(candidates, key=lambda progress: progress.revision)

    def save(self, warehouse: Warehouse, table: str) -> None:
        """Save the next revision, alternating between two files so that an interrupted write leaves one intact."""
        self.revision += 1
        files.write_text(
            warehouse.spark,
            _get_progress_path(warehouse, table, self.revision),
            json.dumps(asdict(self)),
        )


def _get_progress_path(warehouse: Warehouse, table: str, revision: int) -> str:
    return warehouse.path(f"_streams/progress/{table}.{revision % 2}.json")


def start_incremental_refresh(
    runner: StreamRunner,
    table: str,
    samples: DataFrame,
    publish: Callable[[MessageLog, PublishProgress, float], None],
    reach: timedelta,
    partitioning: TimePartitioning = HOURLY_PARTITIONING,
) -> StreamingQuery:
    """Write streaming samples to a message log and call ``publish`` to refresh ``table`` from it.

    Each sample marks its own period as stale, along with the period of its event time plus ``reach``.
    ``publish`` receives the maximum event time in epoch seconds, or infinity at the end of the input. It
    overwrites the stale periods that are due and removes them from the progress, which is saved only afterwards.
    """
    warehouse = runner.warehouse
    log = MessageLog(warehouse, f"{table}_inputs", samples.schema, partitioning)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        offset_periods_agg = F.collect_set(
            partitioning.number(f"event_time + INTERVAL {format_interval(reach)}")
        )
        offset_periods, max_event_seconds = batch_df.agg(
            offset_periods_agg, F.max(F.unix_seconds("event_time"))
        ).first()
        progress = PublishProgress.load(warehouse, table)
        progress.stale = sorted(
            {*progress.stale, *log.add(batch_df, batch_id), *offset_periods}
        )
        progress.newest_second = max(progress.newest_second, max_event_seconds)
        if not runner.input_is_complete:
            publish(log, progress, progress.newest_second)
        progress.save(warehouse, table)

    def flush_stale_periods() -> None:
        progress = PublishProgress.load(warehouse, table)
        publish(log, progress, inf)
        progress.save(warehouse, table)

    runner.at_end_of_input.append(flush_stale_periods)
    return runner.for_each_batch(table, samples, process_batch)
