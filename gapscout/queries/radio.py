"""Radio telemetry queries: streaming jobs over all stored messages and batch queries over the sample archive.

Queries that finalize windows or episodes treat the stored messages as complete. For an unbounded
queue, use :func:`gapscout.streaming.live.run_streams`.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapscout.features import radio
from gapscout.plans.ingestion import backfill_window_kpis
from gapscout.quality import network_health
from gapscout.queries.defaults import REBUILD_DATE, RUN_DATE, open_warehouse
from gapscout.sources.tables import SourceTables
from gapscout.streaming import health, telemetry, windows
from gapscout.streaming.telemetry import catch_up, run_to_completion


def rf_stream_job(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Stream messages into five-minute sliding-window KPIs per sector, excluding invalid messages.

    Windows slide by one minute and are emitted once, when no more messages can arrive for them or the
    input ends. Redelivered messages are deduplicated, and percentiles are exact.
    """
    warehouse = open_warehouse(spark, out)
    run_to_completion(
        windows.start_window_kpis,
        SourceTables(spark, data_dir),
        warehouse,
        files_per_batch,
    )
    return warehouse.read(windows.WINDOW_KPIS, schema=windows.WINDOW_KPI_SCHEMA)


def rf_archive_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Stream valid messages into the typed sample archive.

    Cell features need raw samples because window medians cannot be re-aggregated. Out-of-range readings
    are set to null, but the sample is kept.
    """
    warehouse = open_warehouse(spark, out)
    catch_up(
        telemetry.start_archive,
        SourceTables(spark, data_dir),
        warehouse,
        files_per_batch,
    )
    return warehouse.read(telemetry.ARCHIVE, schema=telemetry.ARCHIVE_SCHEMA)


def rf_dead_letters_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Stream invalid messages into the dead-letter table with their rejection reason.

    The reason is ``encoding``, ``malformed`` or ``missing_fields``. The full payload is kept so that
    it can be replayed once the producer is fixed.
    """
    warehouse = open_warehouse(spark, out)
    catch_up(
        telemetry.start_dead_letters,
        SourceTables(spark, data_dir),
        warehouse,
        files_per_batch,
    )
    return warehouse.read(
        telemetry.DEAD_LETTER_TABLE, schema=telemetry.DEAD_LETTER_SCHEMA
    )


def rf_late_data_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed_delay: timedelta = windows.ALLOWED_DELAY,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Return each sector window as of its deadline, with a count of late-arriving messages.

    Intended for consumers that favor low latency over completeness. The late counts show how much data
    a given ``allowed_delay`` excludes.
    """
    warehouse = open_warehouse(spark, out)
    start_stream = partial(windows.start_on_time_windows, allowed_delay=allowed_delay)
    run_to_completion(
        start_stream, SourceTables(spark, data_dir), warehouse, files_per_batch
    )
    return windows.read_windows_with_late_counts(warehouse)


def rf_market_health_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Stream messages into a table of hourly signal health per market.

    This is the live view for operations: rows are updated as late messages arrive. Messages with no
    matching grid cell are assigned to the ``unmapped`` market.
    """
    tables = SourceTables(spark, data_dir)
    warehouse = open_warehouse(spark, out)
    catch_up(
        partial(health.start_market_health, grid=tables.read("grid_cells")),
        tables,
        warehouse,
        files_per_batch,
    )
    return warehouse.read(health.MARKET_HEALTH, schema=health.MARKET_HEALTH_SCHEMA)


def rf_weak_episodes_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Sessionize the message stream into weak-signal episodes per sector.

    An episode is at least three weak readings with no gap longer than five minutes. Isolated weak
    readings are normal; episodes indicate faults.
    """
    warehouse = open_warehouse(spark, out)
    run_to_completion(
        health.start_weak_episodes,
        SourceTables(spark, data_dir),
        warehouse,
        files_per_batch,
    )
    return warehouse.read(health.WEAK_EPISODES, schema=health.WEAK_EPISODE_SCHEMA)


def rf_window_backfill(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Backfill the stream's sliding-window KPIs from the full sample archive.

    Use this for history that predates the stream, or after a KPI definition changes.
    """
    return backfill_window_kpis(
        SourceTables(spark, data_dir).read("rf_samples"), open_warehouse(spark, out)
    )


def rf_cell_features(
    spark: SparkSession, data_dir: str, *, feature_date: date = REBUILD_DATE
) -> DataFrame:
    """Compute each cell's radio features from samples in the 90 days before ``feature_date``.

    The date itself is excluded so that the features are point-in-time correct as of the start of that day.
    """
    return radio.rf_cell_features(
        SourceTables(spark, data_dir).read("rf_samples"), feature_date
    )


def rf_rolling_percentiles(
    spark: SparkSession, data_dir: str, *, last_date: date = RUN_DATE, weeks: int = 7
) -> DataFrame:
    """Compute each cell's approximate rolling 90-day signal percentiles at weekly intervals.

    All dates share one shuffle. Counts and the weak-signal share are exact; percentiles have a rank
    error of at most 0.5%.
    """
    feature_dates = [
        last_date - timedelta(weeks=week_offset) for week_offset in range(weeks)
    ]
    return radio.compute_rolling_percentiles(
        SourceTables(spark, data_dir).read("rf_samples"), feature_dates
    )


def rf_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate signal metrics by market and spectrum band, using each sector's band as of the sample time.

    Sectors are occasionally retuned, so the current inventory would attribute old samples to the wrong band.
    Samples with no inventory record at that time are reported as ``unknown``.
    """
    tables = SourceTables(spark, data_dir)
    return network_health.band_performance(
        tables.read("rf_samples"), tables.read("network_inventory")
    )


def rf_worst_sectors(
    spark: SparkSession, data_dir: str, *, as_of: date = RUN_DATE, top_n: int = 10
) -> DataFrame:
    """Return the sectors with the highest rate of poor signal quality in each market.

    Provides a work list for radio engineers, covering the 90 days before ``as_of``. Sectors with fewer
    than 20 samples are excluded as too noisy.
    """
    tables = SourceTables(spark, data_dir)
    return network_health.worst_sectors(
        tables.read("rf_samples"), tables.read("grid_cells"), as_of, top_n
    )
