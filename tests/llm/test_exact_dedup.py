import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from gapscout.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from gapscout.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from gapscout.llm.queries import exact_copies
from gapscout.sources.scratch import materialize
from tests.helpers import assert_same_rows, collect_records
from tests.llm.corpora import (
    create_documents_df,
    nulls_last_key,
    make_edge_case_rows,
    random_text,
)

ROWS = [
    *[(doc_id, random_text(random.Random(doc_id))) for doc_id in range(100)],
    *[(doc_id, "one third of all rows") for doc_id in range(100, 160)],
    *[
        (203, "a b"),
        (202, "ab "),
        (201, "ab"),
        (204, "a b"),
        (205, "A b"),
        (206, "é\t😀"),
        (207, "é😀  "),
    ],
    *make_edge_case_rows(),
]


def group_by_digest(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), nulls_last_key(row[0]))
    ):
        groups[
            hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        ].append((doc_id, text))
    return groups


@pytest.mark.parametrize("max_filter_bytes", [8, MAX_FILTER_BYTES])
def test_matches_brute_force_regardless_of_bloom_filter_size(
    spark, like_large_data, max_filter_bytes
):
    expected = [
        {
            "doc_id": doc_id,
            "keep_id": group[0][0],
            "group_size": len(group),
            "kept": rank == 0,
            "text_sha256": digest,
        }
        for digest, group in group_by_digest(ROWS).items()
        for rank, (doc_id, _) in enumerate(group)
    ]
    assert_same_rows(
        mark_exact_duplicates(create_documents_df(spark, ROWS), max_filter_bytes),
        expected,
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 32, MAX_FILTER_BYTES])
def test_dedup_keeps_one_complete_row_per_group(spark, max_filter_bytes):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, max_filter_bytes)
    assert deduped_df.columns == docs_df.columns
    expected = Counter((*group[0], "own") for group in group_by_digest(ROWS).values())
    assert (
        Counter(
            (row["doc_id"], row["text"], row["doc"])
            for row in collect_records(deduped_df)
        )
        == expected
    )


def test_drops_duplicates_without_shuffling_text(spark, like_large_data):
    deduped_df = drop_exact_duplicates(
        materialize(create_documents_df(spark, ROWS[:160]))
    )
    assert sorted(row["doc_id"] for row in collect_records(deduped_df)) == list(
        range(101)
    )
    assert "Exchange" not in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_bloom_filter_contains_all_duplicate_keys_with_few_false_positives(spark):
    keys_df = spark.range(200_000).union(spark.range(0, 200_000, 100))
    candidates_df = keys_df.filter(
        BloomFilter.of_repeated_keys(keys_df, "id").might_contain("id")
    )
    true_positives, false_positives = candidates_df.select(
        F.count_if(F.col("id") % 100 == 0), F.count_if(F.col("id") % 100 > 0)
    ).first()
    assert true_positives == 4_000
    assert false_positives < 400


def test_bloom_filter_respects_max_bytes(spark):
    assert (
        BloomFilter.of_keys(
            spark.range(50_000), "id", max_bytes=1000
        ).words.value.nbytes
        == 512
    )


def test_sample_corpus_matches_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL).to_arrow_table().to_pylist()
    assert_same_rows(exact_copies(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_documents_df(spark, [])).collect() == []
