"""Helpers for building a Spark session and reading or temporarily overriding its configuration."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("gapscout").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all executors share this machine and its disks."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose one."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured_partitions:
        return int(configured_partitions)
    default_parallelism = spark.sparkContext.defaultParallelism
    return (
        default_parallelism if is_local_mode(spark) else max(default_parallelism, 200)
    )


def get_broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", threshold).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
