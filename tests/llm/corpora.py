"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sho", "bel", "é", "dor", "an", "ßi", "que"]
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "doc",
        "row",
        "origin",
        "bits",
        "digest",
        "keeper",
        "kept",
        "group_size",
        "score",
        "label",
        "ballot",
    ),
    *(
        "fingerprint",
        "words",
        "hash",
        "weight",
        "tokens",
        "block",
        "epoch",
        "length",
        "start",
        "ids",
        "matches",
    ),
    *("lines", "runs", "count", "col", "_salt", "_shard", "_key0", "a.b"),
)


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def random_text(rng: random.Random, num_lines: int = 5) -> str:
    return "\n".join(random_sentence(rng, rng.randint(8, 30)) for _ in range(num_lines))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null and extreme IDs, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_text = random_text(rng)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "😀 日本語 ÄÖ İ\x00",
        random_text(rng, 1500),
        "y" * 30_000,
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 10, random_text(rng)),
        (None, duplicate_text),
        (None, random_text(rng)),
        (-(2**63), random_text(rng)),
        (2**63 - 1, random_text(rng)),
    ]


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = create_df(spark, schema, rows).coalesce(3)
    return df.select("*", *[F.lit("own").alias(name) for name in CLASHING_COLUMNS])


def nulls_last_key(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
