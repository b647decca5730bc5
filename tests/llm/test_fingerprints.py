import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from gapscout.llm.fingerprints import (
    find_similar_fingerprints,
    count_similar_documents,
    compute_simhash_fingerprints,
    build_table_masks,
)
from tests.helpers import collect_column_by_key, create_df, collect_records
from tests.llm.corpora import create_documents_df, make_edge_case_rows, random_text
from tests.llm.test_near_dedup import make_edge_case_points, hamming_adjacency_matrix


def reference_fingerprint(texts):
    bit_sums = [0] * 64
    for text in texts:
        words = (text or "").lower().encode().split()
        for start in range(len(words)):
            shingle, shingle_hash = words[start : start + 2], 42
            for word in shingle:
                shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
            weight = min(sum(map(len, shingle)), 16)
            bit_sums = [
                total + (weight if shingle_hash >> bit & 1 else -weight)
                for bit, total in enumerate(bit_sums)
            ]
    return int(
        np.uint64(
            sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
        ).astype(np.int64)
    )


def test_simhash_matches_reference_implementation(spark):
    rows = [
        (doc_id, random_text(random.Random(doc_id))) for doc_id in range(20)
    ] + make_edge_case_rows()
    texts_by_id = defaultdict(list)
    for doc_id, text in rows:
        texts_by_id[doc_id].append(text)
    actual = collect_column_by_key(
        compute_simhash_fingerprints(create_documents_df(spark, rows)),
        "doc_id",
        "fingerprint",
    )
    assert actual == {
        doc_id: reference_fingerprint(texts) for doc_id, texts in texts_by_id.items()
    }
    assert actual[9000] == actual[9001] == actual[9002] == 0


@pytest.mark.parametrize(("radius", "max_bucket_rows"), [(3, 512), (2, 60)])
def test_similar_pairs_match_brute_force_with_skewed_buckets(
    spark, radius, max_bucket_rows
):
    points = make_edge_case_points()
    df = create_df(
        spark,
        "fingerprint bigint",
        zip([*points.tolist(), *points[:50].tolist(), None]),
    )
    actual = sorted(
        (row["one"], row["other"])
        for row in collect_records(
            find_similar_fingerprints(df, radius, max_bucket_rows)
        )
    )
    assert actual == [
        tuple(points[pair].tolist())
        for pair in np.argwhere(np.triu(hamming_adjacency_matrix(points, radius), 1))
    ]


@pytest.mark.parametrize(
    ("fingerprints", "tables"), [(10, 4), (10**7, 10), (10**10, 20), (10**11, 35)]
)
def test_table_masks_scale_with_corpus_size_without_losing_recall(fingerprints, tables):
    masks = build_table_masks(3, fingerprints)
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_similar_document_counts_include_identical_fingerprints(spark):
    rows = [
        (1, 0, 7),
        (2, 0, 7),
        (3, 0b111, 7),
        (4, 0b1111, 7),
        (5, -1, 7),
        (6, None, 7),
        (7, None, 7),
    ]
    counts_df = count_similar_documents(
        create_df(spark, "doc_id bigint, fingerprint bigint, documents int", rows)
    )
    assert collect_column_by_key(counts_df, "doc_id", "close_documents") == {
        1: 2,
        2: 2,
        3: 3,
        4: 1,
        5: 0,
        6: 0,
        7: 0,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        count_similar_documents(
            compute_simhash_fingerprints(create_documents_df(spark, []))
        ).collect()
        == []
    )
