"""Streaming signal health metrics: hourly aggregates per market and weak-signal episodes per sector."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapscout.features.radio import (
    CALL_SUMS,
    RSRP_SUMS,
    SINR_SUMS,
    WEAK_RSRP_DBM,
    with_signal_ratios,
)
from gapscout.ingest.telemetry import extract_valid_samples
from gapscout.ingest.validation import add_ingestion_timestamp
from gapscout.operators.skew import LookupTable
from gapscout.sources.scratch import materialize
from gapscout.streaming.log import (
    HOURLY_PARTITIONING,
    PERIOD_COLUMNS,
    MessageLog,
    PublishProgress,
    start_incremental_refresh,
)
from gapscout.streaming.runner import StreamRunner, format_interval
from gapscout.streaming.telemetry import QUEUE_RETENTION

EPISODE_GAP = timedelta(minutes=5)
MIN_EPISODE_SAMPLES = 3

MARKET_HEALTH = "rf_market_health"
MARKET_HEALTH_SCHEMA = (
    "market_id string, hour_start timestamp, messages bigint, weak_signal_pct double, poor_sinr_pct double,"
    " dropped_call_rate double, reporting_sectors bigint"
)
HEALTH_PARTIAL_AGGREGATES = "rf_market_health_tallies"
WEAK_EPISODES = "rf_weak_episodes"
WEAK_EPISODE_SCHEMA = (
    "sector_id string, first_seen timestamp, last_seen timestamp, weak_samples bigint, min_rsrp_dbm double,"
    " cells bigint"
)
OPEN_EPISODES = "rf_weak_open_runs"

_EPISODE_STATE_SCHEMA = (
    "sector_id string, h3_index string, first_seen timestamp, last_seen timestamp, weak_samples bigint,"
    " min_rsrp_dbm double"
)
_MAX_RESTART_POINTS = 7 * 24
_HEALTH_SUMS = {"messages": "1", **RSRP_SUMS, **SINR_SUMS, **CALL_SUMS}
# Log2 of the number of HyperLogLog registers, giving a standard error of about 1%.
_SKETCH_BITS = 13


def start_market_health(
    messages: DataFrame, runner: StreamRunner, grid: DataFrame
) -> list[StreamingQuery]:
    """Maintain one row of health metrics per market and hour, including arbitrarily late messages.

    Each batch writes its own partial aggregates, and the affected hours are then re-aggregated. A batch
    replayed after a restart overwrites its partial aggregates, which prevents double counting.
    ``reporting_sectors`` is estimated from a fixed-size HyperLogLog sketch; all other metrics are exact.
    """
    warehouse = runner.warehouse
    market_lookup = LookupTable(grid.select("h3_index", "market_id"), ["h3_index"])
    sample_columns = [
        "sector_id",
        "h3_index",
        "rsrp_dbm",
        "sinr_db",
        "call_attempts",
        "dropped_calls",
    ]
    samples = extract_valid_samples(messages).select(
        "message_id", "event_time", *sample_columns
    )
    log = MessageLog(warehouse, f"{MARKET_HEALTH}_inputs", samples.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = log.add(batch_df, batch_id)
        new_samples = log.read(affected_hours).filter(F.col("batch_id") == batch_id)
        batch_partials = _compute_partial_aggregates(
            market_lookup.attach_to(new_samples)
        ).withColumn("batch_id", F.lit(batch_id))
        warehouse.replace_partitions(
            HEALTH_PARTIAL_AGGREGATES, batch_partials, [*PERIOD_COLUMNS, "batch_id"]
        )
        hourly_partials = warehouse.read_partitions(
            HEALTH_PARTIAL_AGGREGATES,
            HOURLY_PARTITIONING.partitions(affected_hours),
            batch_partials.schema,
        )
        warehouse.replace_partitions(
            MARKET_HEALTH, _aggregate_hourly_health(hourly_partials), PERIOD_COLUMNS
        )

    return [runner.for_each_batch(MARKET_HEALTH, samples, process_batch)]


def _compute_partial_aggregates(samples: DataFrame) -> DataFrame:
    """Compute sums and a HyperLogLog sketch of sector IDs per market and hour, mergeable across batches."""
    hour_start = F.timestamp_seconds(
        HOURLY_PARTITIONING.number("event_time") * HOURLY_PARTITIONING.seconds
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sector_sketch = F.hll_sketch_agg(F.xxhash64("sector_id"), _SKETCH_BITS)
    return (
        samples.fillna("unmapped", "market_id")
        .groupBy("market_id", hour_start.alias("hour_start"))
        .agg(
            sector_sketch.alias("sectors"),
            *[F.sum(F.expr(expr)).alias(name) for name, expr in _HEALTH_SUMS.items()],
        )
        .withColumns(HOURLY_PARTITIONING.columns("hour_start"))
    )


def _aggregate_hourly_health(partials: DataFrame) -> DataFrame:
    sector_count = F.hll_sketch_estimate(F.hll_union_agg("sectors")).alias(
        "reporting_sectors"
    )
    sums = [F.sum(name).alias(name) for name in _HEALTH_SUMS]
    return with_signal_ratios(
        partials.groupBy(*PERIOD_COLUMNS, "market_id", "hour_start").agg(
            sector_count, *sums
        )
    )


def start_weak_episodes(
    messages: DataFrame,
    runner: StreamRunner,
    gap: timedelta = EPISODE_GAP,
    min_samples: int = MIN_EPISODE_SAMPLES,
    lateness: timedelta = QUEUE_RETENTION,
) -> list[StreamingQuery]:
    """Sessionize each sector's weak samples, at most ``gap`` apart, and write the closed episodes.

    Each hour is processed ``lateness`` after it ends, and open episodes carry over to the next hour.
    A sample arriving after that may extend an episode or merge two, so its hour and all later hours
    are recomputed. Episodes are partitioned by the hour in which their inactivity gap expires.
    """
    if (
        not timedelta(seconds=1)
        <= gap
        <= timedelta(seconds=HOURLY_PARTITIONING.seconds)
    ):
        raise ValueError("the gap must be from one second to one hour")
    warehouse = runner.warehouse
    episode_end_expr = f"last_seen + INTERVAL {format_interval(gap)}"

    def publish(
        log: MessageLog, progress: PublishProgress, max_event_seconds: float
    ) -> None:
        if not progress.stale:
            return
        end_hour = (
            progress.stale[-1] + 1
            if math.isinf(max_event_seconds)
            else int(max_event_seconds - lateness.total_seconds())
            // HOURLY_PARTITIONING.seconds
        )
        end_hour = max([end_hour, *progress.restarts])
        if progress.stale[0] >= end_hour:
            return
        restart_points = [
            hour for hour in progress.restarts if hour <= progress.stale[0]
        ]
        logged_samples = log.read(
            HOURLY_PARTITIONING.stored(
                warehouse, log.table, max(restart_points, default=-math.inf), end_hour
            )
        )
        previous_state = warehouse.read_partitions(
            OPEN_EPISODES,
            HOURLY_PARTITIONING.partitions(restart_points[-1:]),
            _EPISODE_STATE_SCHEMA,
        )
        single_sample_episodes = logged_samples.selectExpr(
            "sector_id", "h3_index", "event_time", "event_time", "1L", "rsrp_dbm"
        )
        merged_episodes = materialize(
            _merge_partial_episodes(previous_state.union(single_sample_episodes), gap)
        )

        closed_episodes = merged_episodes.filter(
            HOURLY_PARTITIONING.number(episode_end_expr).between(
                progress.stale[0], end_hour - 1
            )
        )
        output_df = add_ingestion_timestamp(
            _summarize_episodes(closed_episodes, min_samples)
        ).withColumns(HOURLY_PARTITIONING.columns(episode_end_expr))
        published_hours = HOURLY_PARTITIONING.stored(
            warehouse, WEAK_EPISODES, progress.stale[0], end_hour
        )
        warehouse.replace_partitions(
            WEAK_EPISODES,
            output_df,
            PERIOD_COLUMNS,
            even_if_empty=HOURLY_PARTITIONING.partitions(published_hours),
        )
        warehouse.replace(
            OPEN_EPISODES,
            merged_episodes.filter(
                HOURLY_PARTITIONING.number(episode_end_expr) >= end_hour
            ),
            *HOURLY_PARTITIONING.partitions([end_hour]),
        )
        progress.restarts = [*restart_points[-_MAX_RESTART_POINTS:], end_hour]
        progress.stale = [hour for hour in progress.stale if hour >= end_hour]

    samples = extract_valid_samples(messages).select(
        "message_id", "event_time", "sector_id", "h3_index", "rsrp_dbm"
    )
    weak_samples = samples.filter(F.col("rsrp_dbm") < WEAK_RSRP_DBM)
    return [
        start_incremental_refresh(
            runner, WEAK_EPISODES, weak_samples, publish, reach=gap
        )
    ]


def _merge_partial_episodes(partial_episodes: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial episodes into one row per episode and cell, with the full episode's start and end times.

    Partial episodes ending in the same ``gap``-sized time bucket belong to one episode, so they are
    pre-aggregated. Only one row per bucket is then sorted, regardless of a sector's sample count.
    """
    time_bucket = F.floor(F.unix_seconds("last_seen") / int(gap.total_seconds())).alias(
        "stretch"
    )
    time_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    metric_aggs = [
        F.sum("weak_samples").alias("weak_samples"),
        F.min("min_rsrp_dbm").alias("min_rsrp_dbm"),
    ]
    cell_partials = materialize(
        partial_episodes.groupBy("sector_id", time_bucket, "h3_index").agg(
            *time_aggs, *metric_aggs
        )
    )

    sector_window = Window.partitionBy("sector_id").orderBy("stretch")
    episode_window = Window.partitionBy("sector_id", "run")
    is_new_episode = F.expr(f"first_seen - INTERVAL {format_interval(gap)}") > F.lag(
        "last_seen"
    ).over(sector_window)
    sessionized_buckets = (
        cell_partials.groupBy("sector_id", "stretch")
        .agg(*time_aggs)
        .withColumn("after_pause", is_new_episode)
        .withColumn("run", F.count_if("after_pause").over(sector_window))
        .withColumns(
            {
                "first_seen": F.min("first_seen").over(episode_window),
                "last_seen": F.max("last_seen").over(episode_window),
            }
        )
    )
    episode_cells = cell_partials.drop("first_seen", "last_seen").join(
        sessionized_buckets, ["sector_id", "stretch"]
    )
    return episode_cells.groupBy(
        "sector_id", "h3_index", "first_seen", "last_seen"
    ).agg(*metric_aggs)


def _summarize_episodes(episode_cells: DataFrame, min_samples: int) -> DataFrame:
    metric_aggs = [
        "sum(weak_samples) AS weak_samples",
        "min(min_rsrp_dbm) AS min_rsrp_dbm",
        "count(*) AS cells",
    ]
    episodes = episode_cells.groupBy("sector_id", "first_seen", "last_seen").agg(
        *map(F.expr, metric_aggs)
    )
    return episodes.filter(F.col("weak_samples") >= min_samples)
