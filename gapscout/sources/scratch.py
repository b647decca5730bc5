"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are reused or need their lineage truncated are written there as Parquet. They then
survive executor loss, and the optimizer has accurate size statistics for them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from gapscout.session import is_local_mode
from gapscout.sources.files import resolve_hadoop_path

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scratch_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class _ManagedPath(str):
    """A scratch path generated by this application. Only these paths are eligible for deletion."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which is optional only in local mode."""
    spark_context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="gapscout-"))
    return spark_context.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the SparkContext checkpoint directory so that MLlib can truncate lineage during long fits.

    MLlib ignores ``spark.checkpoint.dir`` if it is set after the session starts.
    """
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _app_scratch_dirs:
        scratch_dir = f"{checkpoint_dir}/gapscout-{uuid.uuid4().hex}"
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _app_scratch_dirs[cache_key] = scratch_dir
    return _app_scratch_dirs[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on shared storage."""
    return _ManagedPath(
        f"{_scope_dir.get() or _get_app_scratch_dir(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write a ``with`` block's intermediate tables to a temporary directory that is deleted on exit.

    Use this for work that repeats indefinitely, such as streaming micro-batches. DataFrames derived
    from the block's intermediate tables cannot be read after it exits.
    """
    scratch_dir = new_scratch_path(spark)
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    token = _scope_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    if isinstance(path, _ManagedPath):
        _scratch_table_paths[materialized_df] = path
    return materialized_df


def drop_scratch_table(df: DataFrame) -> None:
    """Delete a scratch table returned by :func:`materialize`. This is a no-op for any other DataFrame."""
    if path := _scratch_table_paths.pop(df, None):
        file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        file_system.delete(hadoop_path, True)
