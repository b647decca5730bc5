"""Near-duplicate detection using SimHash over word shingles and vantage-point tree search.

Clustering reads the text once and never shuffles it. Documents with the same fingerprint collapse to a
single search point, so any number of duplicates costs no more to search than one document.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.components import find_connected_components
from gapscout.llm.corpus import document_key, map_text_batches
from gapscout.llm.exact_dedup import apply_dedup_decisions
from gapscout.llm.grouping import with_group_aggregates
from gapscout.llm.vantage import find_spanning_edges
from gapscout.operators.skew import ROWS_PER_SHARD, LookupTable
from gapscout.session import get_shuffle_partitions
from gapscout.sources.scratch import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def shingle_simhash(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. Repeated shingles count once per occurrence.
    A text with too few words forms a single shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed_hashes = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed_hashes, np.int64))

    return map_text_batches(compute_fingerprints, "bigint")


def mark_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    component's smallest id, null only if all its ids are null) and ``component_size``. Null, empty and
    blank texts have fingerprint zero and are linked like any other. Long texts are not truncated.
    SimHash ties resolve to a 0 bit. Repeated rows count as duplicates. Other columns are ignored regardless
    of name. Empty input returns an empty DataFrame.
    """
    return _compute_dedup_decisions(docs, shingle_words, max_distance).selectExpr(
        "doc.doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "group_size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`mark_near_duplicates` component, preserving all columns."""
    return apply_dedup_decisions(
        docs, _compute_dedup_decisions(docs, shingle_words, max_distance)
    )


def _compute_dedup_decisions(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 63"
        )
    hashed_df = materialize(
        docs.select(
            document_key().alias("doc"), shingle_simhash(shingle_words).alias("bits")
        )
    )
    fingerprints_df = materialize(
        hashed_df.groupBy("bits").agg(
            F.min("doc").alias("first"), F.count("*").alias("copies")
        )
    )
    components_df = find_connected_components(
        find_spanning_edges(fingerprints_df, max_distance)
    ).toDF("bits", "root")
    duplicates_df = fingerprints_df.join(components_df, "bits", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    aggregates = {"keeper": (F.min, "first"), "group_size": (F.sum, "copies")}
    groups_df = with_group_aggregates(
        duplicates_df.withColumn("root", F.coalesce("root", "bits")),
        ["root"],
        ["bits"],
        aggregates,
    )
    rows_per_partition = (
        hashed_df.count() // get_shuffle_partitions(docs.sparkSession) + 1
    )
    return (
        LookupTable(groups_df.select("bits", *aggregates), ["bits"])
        .attach_to(hashed_df, rows_per_shard=min(rows_per_partition, ROWS_PER_SHARD))
        .selectExpr(
            "doc",
            "bits",
            "coalesce(keeper, doc) AS keeper",
            "coalesce(group_size, 1L) AS group_size",
        )
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_scores = np.zeros(64, np.int64)
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        set_bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_scores += 2 * set_bit_counts.astype(np.int64) - len(hash_batch)
    return np.packbits(bit_scores > 0).tobytes()
