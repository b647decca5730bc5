"""Start streaming queries that write to warehouse tables, and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gapscout.sources.scratch import new_scratch_path, scratch_scope
from gapscout.sources.warehouse import Warehouse


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and SQL expressions."""
    return f"{int(duration.total_seconds())} seconds"


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with checkpoints in the warehouse, so they resume after a restart.

    With a ``trigger_interval``, queries run until stopped; otherwise they process the available data and
    exit. If ``input_is_complete`` is set, results are not finalized while the input is being read.
    Finalization is deferred to the ``at_end_of_input`` callbacks.
    """

    warehouse: Warehouse
    trigger_interval: timedelta | None = None
    input_is_complete: bool = False
    at_end_of_input: list[Callable[[], None]] = field(default_factory=list)

    def for_each_batch(
        self,
        table: str,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each non-empty micro-batch and its ID. A restart may replay a batch."""
        spark = self.warehouse.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # Materialize the batch so that the source is read and parsed only once, even if the batch is reused.
                path = new_scratch_path(spark)
                batch_df.write.parquet(path)
                materialized_df = spark.read.schema(batch_df.schema).parquet(path)
                if not materialized_df.isEmpty():
                    batch_handler(materialized_df, batch_id)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        if self.trigger_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=format_interval(self.trigger_interval)
            )
        return writer.option(
            "checkpointLocation", self.warehouse.path(f"_streams/{table}")
        ).start()


def await_termination(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
