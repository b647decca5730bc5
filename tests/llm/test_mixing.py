import random
from collections import Counter

import numpy as np
import pytest

from gapscout.llm.mixing import (
    MixTarget,
    mix_documents,
    build_mixing_schedule,
    compute_source_weights,
)
from tests.helpers import create_df, collect_records
from tests.llm.corpora import create_documents_df, make_edge_case_rows, random_sentence

SCHEMA = "doc_id bigint, text string, source string"
SIZES = np.array([900_000, 90_000, 9_000, 1_000])


def compute_weights(spark, target):
    sizes_df = create_df(spark, "source_tokens bigint", zip(SIZES.tolist()))
    rows = sorted(
        collect_records(compute_source_weights(sizes_df, target)),
        key=lambda row: -row["source_tokens"],
    )
    return np.array([row["weight"] for row in rows]), rows[0]["exponent"]


def test_exponent_achieves_target_entropy(spark):
    weights, exponent = compute_weights(
        spark, MixTarget(entropy_bits=1.5, max_epochs=1000)
    )
    assert -weights @ np.log2(weights) == pytest.approx(1.5, abs=1e-6)
    assert weights == pytest.approx(SIZES**exponent / (SIZES**exponent).sum())


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights, _ = compute_weights(spark, MixTarget(entropy_bits=1.9, max_epochs=4))
    assert (weights * SIZES.sum() / SIZES).max() == pytest.approx(4, abs=1e-4)


@pytest.mark.parametrize(("entropy_bits", "exponent"), [(0.1, 1), (5, 0)])
def test_exponent_is_clamped_when_target_entropy_is_unreachable(
    spark, entropy_bits, exponent
):
    assert (
        compute_weights(spark, MixTarget(entropy_bits, max_epochs=1000))[1] == exponent
    )


def test_rejects_infeasible_token_budget(spark):
    with pytest.raises(ValueError, match="cannot supply"):
        compute_weights(spark, MixTarget(budget_tokens=5_000_000))


def test_schedule_fills_token_budgets_by_epoch_in_shuffled_blocks(
    spark, like_large_data
):
    rng = random.Random(0)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 50
    rows = [
        (doc_id, random_sentence(rng, rng.randint(5, 20)), source)
        for doc_id, source in enumerate(sources)
    ]
    schedule = collect_records(
        build_mixing_schedule(
            create_documents_df(spark, rows, SCHEMA), MixTarget(block_documents=8)
        )
    )
    schedule.sort(key=lambda row: row["position"])
    total_tokens = sum(len(text.split()) + 1 for _, text, _ in rows)
    for source, num_docs in Counter(sources).items():
        source_rows = [row for row in schedule if row["source"] == source]
        assert source_rows[0]["budget_tokens"] == round(
            source_rows[0]["weight"] * total_tokens
        )
        assert (
            0
            <= source_rows[0]["budget_tokens"]
            - sum(row["tokens"] for row in source_rows)
            < 21
        )
        assert [row["epoch"] for row in source_rows] == [
            index // num_docs for index in range(len(source_rows))
        ]
        assert len({(row["doc_id"], row["epoch"]) for row in source_rows}) == len(
            source_rows
        )
        first_quarter_tokens = sum(
            row["tokens"] for row in source_rows if row["position"] < 0.25
        )
        assert first_quarter_tokens == pytest.approx(
            source_rows[0]["budget_tokens"] / 4, abs=21
        )
    epoch_blocks = [
        (row["epoch"], row["block"]) for row in schedule if row["source"] is None
    ]
    assert epoch_blocks == sorted(epoch_blocks, key=epoch_blocks.index)
    first_order, second_order = (
        [
            block
            for block_epoch, block in dict.fromkeys(epoch_blocks)
            if block_epoch == epoch
        ]
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_mixed_rows_match_schedule_regardless_of_partitioning(spark):
    rows = [
        (doc_id, random_sentence(random.Random(doc_id), 200), "web")
        for doc_id in range(600)
    ]
    rows += [
        (*row, source) for source in ("odd", None) for row in make_edge_case_rows()
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)
    target = MixTarget(block_documents=4)
    mixed_df = mix_documents(docs_df.repartition(5), target)
    assert mixed_df.columns == docs_df.columns
    sample_counts = Counter(mixed_df.select("doc_id", "source").collect())
    assert sample_counts == Counter(
        build_mixing_schedule(docs_df, target).select("doc_id", "source").collect()
    )
    assert all(sample_counts[doc_id, None] for doc_id, _ in make_edge_case_rows())
    assert 300 < sum(source == "web" for _, source in sample_counts) < 550


def test_empty_input_returns_no_rows(spark):
    assert build_mixing_schedule(create_documents_df(spark, [], SCHEMA)).collect() == []
