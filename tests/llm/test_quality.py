import itertools
import random
import zlib

import numpy as np
import pytest

from gapscout.llm.corpus import (
    get_consistent_labels,
    read_table,
    sample_training_documents,
)
from gapscout.llm.crf import LinearChainCRF
from gapscout.llm.quality import fit_quality_model, score_quality
from gapscout.llm.queries import quality_scores
from tests.helpers import (
    collect_column_by_key,
    create_df,
    collect_records,
    read_source_rows,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows, random_text

LENGTHS = np.array([3, 1, 5, 2])


@pytest.fixture(scope="module")
def chains():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    return model, rng.normal(size=(LENGTHS.sum(), 3)), rng.integers(0, 2, LENGTHS.sum())


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return fit_quality_model(
        read_table(spark, small_dir, "documents"),
        read_table(spark, small_dir, "labels"),
    )


def test_marginals_and_likelihood_match_brute_force(chains):
    model, features, labels = chains
    marginals, loss = [], 0
    for indices in np.split(np.arange(len(labels)), np.cumsum(LENGTHS)[:-1]):
        paths = np.array(list(itertools.product((0, 1), repeat=len(indices))))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        potentials = np.exp(
            paths @ features[indices] @ model.weights + transition_scores
        )
        marginals += list(potentials @ paths / potentials.sum())
        loss -= np.log(
            potentials[(paths == labels[indices]).all(axis=1)][0] / potentials.sum()
        )
    assert model.marginals(features, LENGTHS) == pytest.approx(marginals)
    assert model.loss(features, LENGTHS, labels)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences(chains):
    model, features, labels = chains
    loss, gradient = model.loss(features, LENGTHS, labels)
    for delta, derivative in zip(np.eye(7) * 1e-6, gradient):
        perturbed_model = LinearChainCRF(
            model.weights + delta[:3], model.transitions + delta[3:].reshape(2, 2)
        )
        assert (
            perturbed_model.loss(features, LENGTHS, labels)[0] - loss
        ) / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_classifies_held_out_documents_accurately(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_source_rows(small_dir, "labels")
    }
    scored_rows = collect_records(quality_scores(spark, small_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored_rows)
    for label in (0, 1):
        held_out = [
            row
            for row in scored_rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out]) > 0.9


def test_bad_lines_lower_score_in_proportion_to_length(spark, small_dir, model):
    good_line = next(
        row["text"]
        for row in read_source_rows(small_dir, "documents")
        if row["doc_id"] == 1
    ).split("\n")[0]
    # Synthetic lines, deliberately corrupted for this test.
    bad_lines = [
        line.replace(" ", "### ")
        for line in random_text(random.Random(0), 6).split("\n")
    ]
    lines = [
        good_line,
        good_line[5:],
        good_line[9:],
        "",
        *bad_lines,
        good_line[14:],
        good_line[20:],
    ]
    (row,) = collect_records(
        score_quality(create_documents_df(spark, [(1, "\n".join(lines))]), model)
    )
    assert row["n_lines"] == 11 and row["bad_lines"] == [4, 5, 6, 7, 8, 9]
    assert row["score"] == pytest.approx(
        1 - len("".join(bad_lines)) / len("".join(lines)), abs=0.05
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = make_edge_case_rows()
    scored_rows = collect_records(
        score_quality(create_documents_df(spark, rows), model)
    )
    assert [row["doc_id"] for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert scored_rows[0]["score"] == scored_rows[1]["score"] == scored_rows[2]["score"]
    assert (
        scored_rows[7]["score"] == scored_rows[8]["score"] == scored_rows[10]["score"]
    )
    assert scored_rows[5]["n_lines"] == 1500


def test_training_sample_respects_limit_and_ignores_invalid_labels(spark):
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (5, 7),
        (6, 1),
        (99, 1),
    ]
    labels_df = get_consistent_labels(
        create_df(spark, "doc_id bigint, quality int", label_rows), "quality"
    )
    docs_df = create_documents_df(
        spark, [(doc_id, None) for doc_id in (1, 1, 2, 3, 4, 5, 6)]
    )
    assert collect_column_by_key(
        sample_training_documents(docs_df, labels_df, 10), "doc_id", "label"
    ) == {1: 1, 4: 0, 6: 1}
    assert sample_training_documents(docs_df, labels_df, 2).count() == 2


def test_handles_empty_documents_and_labels(spark):
    empty_df = create_documents_df(spark, [])
    untrained_model = fit_quality_model(
        empty_df, create_df(spark, "doc_id bigint, quality int", [])
    )
    assert score_quality(empty_df, untrained_model).collect() == []
    assert (
        score_quality(create_documents_df(spark, [(1, "text")]), untrained_model)
        .first()
        .score
        == 0.5
    )
