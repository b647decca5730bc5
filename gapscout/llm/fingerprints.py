"""SimHash fingerprints of documents, and the search for close ones. Built-in functions only.

The search follows Manku, Jain and Das Sarma (2007). The bits are cut into blocks. Fingerprints within
radius ``r`` agree on all but ``r`` blocks, so they share a key in the table that leads with those
blocks. Masking out the other blocks gives the same buckets as permuting the leading ones to the front.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.corpus import text_or_empty
from gapscout.operators.skew import LookupTable, split_skewed_groups
from gapscout.sources.scratch import materialize

BITS = 64
MAX_RADIUS = 8
MAX_TERM_WEIGHT = 16
MAX_BUCKET_ROWS = 512
_MAX_TABLES = 64
_BUCKET_KEYS = ["table", "mask", "key"]


def compute_simhash_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), term_words: int = 2
) -> DataFrame:
    """The ``keys`` and 64-bit ``fingerprint`` of each document.

    A term is ``term_words`` consecutive lower-cased words, or fewer at the end of the text. Each
    occurrence votes for the bits that its hash has and against the others. Its weight is its length in
    bytes up to ``MAX_TERM_WEIGHT``: short terms are the common ones, and unlike corpus frequencies this
    keeps a text's fingerprint the same in every corpus. A bit is set if the votes for it outweigh
    those against, so a tie gives 0.

    Null, empty and blank texts get fingerprint 0, and long texts are read whole. Rows with equal keys,
    null ones too, vote as one document, so repeating a row changes nothing. Other columns are ignored,
    whatever their names. No rows give no rows. Only the sums of the votes are shuffled.
    """
    numbered = [f"_key{number}" for number in range(len(keys))]
    words = F.array_remove(F.split(F.lower(text_or_empty()), r"\s"), "")
    parts = [f"word{number}" for number in range(term_words)]
    shifted = ", ".join(
        [
            "words",
            *(
                f"slice(words, {number + 1}, size(words))"
                for number in range(1, term_words)
            ),
        ]
    )
    weight = F.least(
        sum(F.zeroifnull(F.octet_length(part)) for part in parts),
        F.lit(MAX_TERM_WEIGHT),
    )
    terms = (
        docs.select(
            *[F.col(key).alias(name) for key, name in zip(keys, numbered)],
            words.alias("words"),
        )
        .selectExpr(
            *numbered, f"inline_outer(arrays_zip({shifted})) AS ({', '.join(parts)})"
        )
        .select(*numbered, F.xxhash64(*parts).alias("hash"), weight.alias("weight"))
    )
    # Each sum holds the votes for two bits, 32 apart, in its two halves.
    tallies = [
        F.expr(f"sum((shiftright(hash, {bit}) & {1 << 32 | 1}L) * weight) AS for{bit}")
        for bit in range(32)
    ]
    votes = terms.groupBy(*numbered).agg(F.sum("weight").alias("total"), *tallies)
    low_won = f"if(2 * (tally & {(1 << 32) - 1}L) > total, 1L, 0L)"
    high_won = f"if(2 * shiftright(tally, 32) > total, {1 << 32}L, 0L)"
    all_tallies = ", ".join(f"for{bit}" for bit in range(32))
    won = f"transform(array({all_tallies}), (tally, bit) -> shiftleft({low_won} | {high_won}, bit))"
    return votes.selectExpr(
        *numbered, f"aggregate({won}, 0L, (bits, more) -> bits | more)"
    ).toDF(*keys, "fingerprint")


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def hamming_similarity(one: str, other: str) -> Column:
    """The share of bits on which two fingerprints agree: 1 for equal texts, about a half for unrelated ones."""
    return 1 - F.bit_count(F.col(one).bitwiseXOR(F.col(other))) / BITS


def find_similar_fingerprints(
    printed: DataFrame, radius: int = 3, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Every pair of different ``fingerprint`` values within ``radius`` bits: ``one`` < ``other``, ``distance``.

    Equal fingerprints are searched once, and null ones not at all. A bucket of more than
    ``max_bucket_rows`` is neither compared as it is nor cut short. Its remaining bits are divided into
    blocks again, until all buckets are small, so the comparisons stay proportional to the entries.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket_rows < 2**radius:
        raise ValueError(
            f"radius must be from 0 to {MAX_RADIUS}, and max_bucket_rows at least 2 ** radius"
        )
    distinct = materialize(printed.select("fingerprint").dropna().distinct())
    masks = F.array(
        *[
            F.lit(mask).cast("bigint")
            for mask in build_table_masks(radius, distinct.count())
        ]
    )
    entries = distinct.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
    levels = []
    while entries is not None:
        small, crowded = split_skewed_groups(
            entries.withColumn("key", F.expr("fingerprint & mask")),
            _BUCKET_KEYS,
            max_bucket_rows,
        )
        levels.append(small)
        entries = (
            None if crowded is None else materialize(_split_buckets(crowded, radius))
        )
    buckets = reduce(DataFrame.unionByName, levels)

    differing = F.expr("one ^ other")
    first_shared_table = (
        F.array_position(
            F.transform(masks, lambda mask: differing.bitwiseAND(mask) == 0), True
        )
        - 1
    )
    return (
        buckets.withColumnRenamed("fingerprint", "one")
        .join(
            buckets.withColumnRenamed("fingerprint", "other").hint("merge"),
            _BUCKET_KEYS,
        )
        .filter(
            F.expr("one < other")
            & F.when(
                F.bit_count(differing) <= radius, F.col("table") == first_shared_table
            )
        )
        .select("one", "other", F.bit_count(differing).alias("distance"))
        .distinct()
    )


def count_similar_documents(printed: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``close_documents``: how many other rows have a ``fingerprint`` within ``radius`` bits, or the same.

    ``printed`` is read twice. A row with a null fingerprint is close to none.
    """
    copies = materialize(
        printed.groupBy("fingerprint").agg(F.count("*").alias("documents"))
    )
    both_ways = find_similar_fingerprints(copies, radius).selectExpr(
        "stack(2, one, other, other, one) AS (own, fingerprint)"
    )
    nearby = both_ways.join(copies, "fingerprint").selectExpr(
        "own AS fingerprint", "documents"
    )
    same = copies.filter("documents > 1").selectExpr("fingerprint", "documents - 1")
    totals = (
        nearby.union(same)
        .groupBy("fingerprint")
        .agg(F.sum("documents").alias("documents"))
    )
    rows = printed.drop("close_documents").select(
        "fingerprint", F.struct("*").alias("row")
    )
    counted = LookupTable(totals, ["fingerprint"]).attach_to(rows)
    return counted.selectExpr("row.*", "coalesce(documents, 0L) AS close_documents")


def build_table_masks(radius: int, fingerprints: int) -> list[int]:
    """The leading bits of each table. More blocks mean more tables, but keys long enough for short buckets."""
    blocks = radius + 1
    while (
        2 ** (BITS * (blocks - radius) / blocks + 3) < fingerprints
        and math.comb(blocks + 1, radius) <= _MAX_TABLES
    ):
        blocks += 1
    block_masks = [
        (1 << BITS * (block + 1) // blocks) - (1 << BITS * block // blocks)
        for block in range(blocks)
    ]
    unsigned = map(sum, combinations(block_masks, blocks - radius))
    return [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in unsigned]


def _split_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Deal the bits outside ``mask`` into ``radius + 1`` blocks, of which a close pair agrees on at least one."""
    free_bits = f"filter(transform(sequence(0, {BITS - 1}), bit -> shiftleft(1L, bit)), bit -> (bit & mask) = 0)"
    finer = f"""transform(sequence(0, {radius}), block -> aggregate(
        filter({free_bits}, (bit, place) -> place % {radius + 1} = block), mask, (bits, bit) -> bits | bit))"""
    return entries.selectExpr(
        "fingerprint", "table", f"explode({finer}) AS mask"
    ).distinct()
