"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass hashes every text and builds a Bloom filter of potentially duplicated hashes. In the
second, rows that miss the filter skip the shuffle, and the rest are grouped by their SHA-256.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscout.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from gapscout.llm.corpus import document_key, text_or_empty
from gapscout.llm.grouping import with_group_aggregates
from gapscout.operators.ordering import first_row_per_group
from gapscout.sources.scratch import materialize

ASCII_WHITESPACE = " \t\n\v\f\r"

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size,
    doc_id = keep_id AS kept,
    text_sha256
FROM hashed
"""


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and mark one row per group to keep.

    The kept row has the most code points, with ties broken by smallest ``doc_id``, nulls last. Returns one
    row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Null, empty and blank texts form one group, and texts are hashed without truncation. Identical rows count
    as duplicates, and only one of them is ``kept``. Other columns are ignored regardless of name. Empty input
    gives empty output. ``max_filter_bytes`` caps the size of the broadcast Bloom filter; it affects how many
    rows are shuffled, never the result.
    """
    return _compute_dedup_decisions(docs, max_filter_bytes).selectExpr(
        "doc.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all their columns."""
    return apply_dedup_decisions(
        docs, _compute_dedup_decisions(docs, max_filter_bytes), max_filter_bytes
    )


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate ``docs`` using ``decisions``, which has ``doc``, ``keeper`` and ``group_size`` for each row.

    Two Bloom filters limit how much text is shuffled. The first holds the ids with a row to drop; rows that
    miss it are kept. The second holds the ids that match the first but have a row to keep; remaining rows that
    miss it are dropped. Duplicates are therefore dropped map-side, however many there are, and only rows that
    match both filters are joined to their decisions.
    """
    flagged = materialize(
        decisions.selectExpr(
            "doc", "doc = keeper AS stays", "group_size > 1 AS has_copy"
        )
    )
    duplicates = materialize(
        flagged.filter("has_copy")
        .groupBy("doc", "stays")
        .count()
        .filter("NOT stays OR count > 1")
    )
    might_drop = BloomFilter.of_keys(
        duplicates, "doc.doc_id", max_filter_bytes
    ).might_contain
    retained_candidates = materialize(
        flagged.filter(F.col("stays") & might_drop("doc.doc_id"))
    )
    passthrough = docs.filter(~might_drop("doc_id"))
    if retained_candidates.isEmpty():
        return passthrough
    might_keep = BloomFilter.of_keys(
        retained_candidates, "doc.doc_id", max_filter_bytes
    ).might_contain
    ambiguous = docs.filter(might_drop("doc_id") & might_keep("doc_id"))
    keyed = ambiguous.select(document_key().alias("doc"), F.struct("*").alias("row"))
    retained = keyed.join(duplicates.filter("NOT stays"), "doc", "left_anti")
    return passthrough.union(
        first_row_per_group(retained, ["doc"], [F.xxhash64(F.to_json("row"))]).select(
            "row.*"
        )
    )


def _compute_dedup_decisions(docs: DataFrame, max_filter_bytes: int) -> DataFrame:
    normalized_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        ASCII_WHITESPACE,
        text_or_empty(),
    )
    hashed = materialize(
        docs.select(
            document_key().alias("doc"),
            F.length(text_or_empty()).alias("code_points"),
            F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
        )
    )
    is_candidate = BloomFilter.of_repeated_keys(
        hashed, "digest", max_filter_bytes
    ).might_contain("digest")
    unique_docs = hashed.filter(~is_candidate)
    singletons = unique_docs.selectExpr(
        "doc", "digest", "doc AS keeper", "1L AS group_size", "true AS kept"
    )

    aggregates = {
        "best": (F.min, F.struct(-F.col("code_points"), "doc")),
        "group_size": (F.sum, F.lit(1)),
    }
    grouped = with_group_aggregates(
        hashed.filter(is_candidate), ["digest"], ["doc"], aggregates
    )
    is_first_occurrence = (
        F.row_number().over(Window.partitionBy("doc").orderBy("digest")) == 1
    )
    is_kept = (F.col("doc") == F.col("best.doc")) & is_first_occurrence
    return singletons.union(
        grouped.select("doc", "digest", "best.doc", "group_size", is_kept)
    )
