"""Shared helpers for text operators: table reads, document keys, training data sampling and text batching."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.sources.tables import SourceTables

# Intermediate arrays use tens of bytes per byte of text, so tasks process each batch in slices of this size.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet with all of its columns."""
    return spark.read.parquet(SourceTables(spark, data_dir).path(table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 sequences replaced. Spark accepts them, but Arrow does not."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return a document key that sorts by ``doc_id``, nulls last. A text hash distinguishes texts that share an id."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents whose binary labels in ``label_col`` all agree."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return label_bounds.filter("label = highest").select(
        "doc_id", F.col("label").cast("int")
    )


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``labels`` by ``doc_id`` hash and join each to its document's ``text``.

    The ids are sampled first and broadcast to avoid shuffling text outside the sample.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy(*labels.columns).agg(F.max("text").alias("text"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default batch size assumes short rows, and both the JVM and Python hold batches off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def slice_texts_by_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of whole texts. A slice may exceed ``slice_bytes`` by less than its last text's size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    )
    return [
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    ]


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``batch_fn`` to ``text`` in an Arrow UDF. It takes slices of non-null texts and returns one value per text."""

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[text_slice]) for text_slice in slice_texts_by_size(texts)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return apply_in_slices(valid_utf8_text())
