"""Pack tokenized documents into fixed-length training sequences with almost no padding.

Text is tokenized once. Chunks that fill the context window are already complete sequences and are never
shuffled. Shorter chunks are assigned to sequences by a packing plan built from their length histogram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapscout.llm.corpus import (
    valid_utf8_text,
    limit_arrow_batch_size,
    slice_texts_by_size,
)
from gapscout.llm.packing_plan import Slot, plan_slots
from gapscout.llm.tokens import ID_TYPE, BatchEncoder, read_tokenizer_json
from gapscout.session import get_shuffle_partitions
from gapscout.sources.literals import create_literal_df
from gapscout.sources.scratch import materialize

WINDOW = 1024
_ID_BYTES = ID_TYPE.itemsize
_CHUNK_FIELDS = "start bigint, length bigint, doc_tokens bigint, ids binary"
_SLICE_BYTES = 3 << 20
_SHARDS_PER_TASK = 4


def tokenize_and_chunk(
    docs: DataFrame,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into full windows and at most one shorter chunk."""
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer_json(tokenizer_path)}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Workers reuse the broadcast value across tasks, so storing the encoder there preserves its word cache.
            if "encoder" not in tokenizer_broadcast.value:
                tokenizer_broadcast.value["encoder"] = BatchEncoder(
                    tokenizer_broadcast.value["definition"]
                )
            for row_slice in slice_texts_by_size(batch["text"], _SLICE_BYTES):
                token_ids, offsets = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    np.insert(token_ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    window,
                )
                pa.default_memory_pool().release_unused()

    texts_df = docs.select("doc_id", valid_utf8_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize_batches,
        StructType([texts_df.schema["doc_id"], *StructType.fromDDL(_CHUNK_FIELDS)]),
    )


def pack_documents(
    docs: DataFrame,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    depth: int = 3,
    cut_leftovers: bool = True,
) -> DataFrame:
    """Assign every token of every document to exactly one sequence of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, but not consecutive), ``offset`` within the sequence, and the binary ``ids``.
    ``depth`` and ``cut_leftovers`` are passed to :func:`plan_slots`. With ``cut_leftovers=False``, a document
    shorter than the window is never split, at the cost of some padding.

    A null or empty text becomes the single token ``eos_id``, and long texts are not truncated. Every row is
    packed, including duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be at least 1")
    tokenized_df = tokenize_and_chunk(docs, window, tokenizer_path, eos_id)
    # Materialize the generated ids so they stay stable across task retries and recomputation.
    chunks_df = materialize(
        tokenized_df.withColumn("piece", F.monotonically_increasing_id())
    )
    short_chunks_df = chunks_df.filter(F.col("length") < window)
    histogram = np.zeros(window, np.int64)
    for length, count in short_chunks_df.groupBy("length").count().collect():
        histogram[length] = count
    slots, num_packed_sequences = plan_slots(histogram, depth, cut_leftovers)

    output_cols = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    full_chunk_cols = {
        "sequence_id": F.col("piece") + num_packed_sequences,
        "offset": F.lit(0).cast("bigint"),
    }
    packed_df = _split_at_window_boundaries(
        _assign_global_offsets(
            _index_chunks_by_length(short_chunks_df, histogram), slots
        ),
        window,
    )
    return (
        chunks_df.filter(F.col("length") == window)
        .withColumns(full_chunk_cols)
        .select(output_cols)
        .union(packed_df.select(output_cols))
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per sequence.

    ``ids`` is padded to the window size unless ``n_tokens`` is a power of two, which can be batched as is.
    ``doc_ids``, ``starts`` and ``lengths`` describe the chunks in order, for building attention masks.
    """
    chunk = F.struct("offset", "doc_id", "start", "length", "ids")
    full_chunks_df = packed_df.filter(F.col("length") == window).select(
        "sequence_id", F.array(chunk).alias("pieces")
    )
    grouped_short_chunks = (
        packed_df.filter(F.col("length") < window)
        .repartition("sequence_id")
        .groupBy("sequence_id")
    )
    padding = np.full(window, pad_id, ID_TYPE).tobytes()
    num_pad_tokens = F.expr(f"int(if(bit_count(n_tokens) = 1, 0, {window} - n_tokens))")
    return (
        full_chunks_df.union(
            grouped_short_chunks.agg(F.sort_array(F.collect_list(chunk)))
        )
        .withColumn(
            "n_tokens",
            F.expr("aggregate(pieces.length, 0L, (total, length) -> total + length)"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            *[
                F.col(f"pieces.{field}").alias(f"{field}s")
                for field in ("doc_id", "start", "length")
            ],
            F.concat(
                F.expr(
                    "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids))"
                ),
                F.substring(F.lit(padding), F.lit(1), num_pad_tokens * _ID_BYTES),
            ).alias("ids"),
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_tokens // window)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * window
    lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
    byte_offsets = np.append(0, np.cumsum(lengths)) * _ID_BYTES
    packed_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
    }
    return pa.record_batch({**columns, "ids": packed_ids.cast(pa.binary())})


def _index_chunks_by_length(chunks_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add ``number``, a zero-based index among chunks of the same length. Common lengths are sharded to limit skew."""
    rows_per_shard = (
        histogram.sum()
        // (_SHARDS_PER_TASK * get_shuffle_partitions(chunks_df.sparkSession))
        + 1
    )
    shard_counts_sql = ", ".join(map(str, histogram // rows_per_shard + 1))
    sharded_df = chunks_df.withColumn(
        "shard",
        F.expr(f"pmod(xxhash64(piece), array({shard_counts_sql})[int(length)])"),
    )
    preceding_shards = (
        Window.partitionBy("length")
        .orderBy("shard")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Small enough to broadcast: one row per length, plus a few per shuffle partition.
    offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .withColumn("before", F.zeroifnull(F.sum("count").over(preceding_shards)))
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("piece")
    )
    return sharded_df.join(F.broadcast(offsets_df), ["length", "shard"]).withColumn(
        "number", F.col("before") + shard_row_number - 1
    )


def _assign_global_offsets(indexed_df: DataFrame, slots: list[Slot]) -> DataFrame:
    """Add ``position``, the global token offset. There are only a few slots per length, regardless of corpus size."""
    schema = ", ".join(f"{field} bigint" for field in Slot._fields)
    slots_df = create_literal_df(
        indexed_df.sparkSession, map(Slot._asdict, slots), schema
    )
    matched_df = indexed_df.join(F.broadcast(slots_df), "length").filter(
        "number >= first AND number < end"
    )
    return matched_df.withColumn(
        "position", F.expr("position + (number - first) * stride")
    )


def _split_at_window_boundaries(positioned_df: DataFrame, window: int) -> DataFrame:
    head_length_sql = f"least(length, {window} - position % {window})"
    split_df = positioned_df.selectExpr(
        "*",
        f"stack(2, 0L, {head_length_sql}, {head_length_sql}, length - {head_length_sql}) AS (skipped, taken)",
    )
    return split_df.filter("taken > 0").selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        f"(position + skipped) DIV {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
        f"substring(ids, int(skipped * {_ID_BYTES} + 1), int(taken * {_ID_BYTES})) AS ids",
    )
