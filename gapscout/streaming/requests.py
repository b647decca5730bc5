"""Validate streaming what-if requests and write a status that clients can poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapscout.operators.spatial import CellIndex
from gapscout.planning.requests import buildable_cells, resolve_requests
from gapscout.streaming.runner import StreamRunner

REQUEST_STATUS = "request_status"
REQUEST_STATUS_SCHEMA = "request_id bigint, status string, h3_index string, intervention_types array<bigint>"


def start_request_status(
    requests: DataFrame, runner: StreamRunner, grid: DataFrame, snapshot: DataFrame
) -> list[StreamingQuery]:
    """Validate each request against the grid and snapshot provided at startup, and append its status."""
    cell_index = CellIndex(grid)
    buildable = buildable_cells(snapshot)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        resolved_df = resolve_requests(batch_df, cell_index, buildable).withColumn(
            "checked_at", F.current_timestamp()
        )
        runner.warehouse.replace(REQUEST_STATUS, resolved_df, {"batch_id": batch_id})

    return [runner.for_each_batch(REQUEST_STATUS, requests, process_batch)]
