"""Tests for toxicity model training and scoring. All abusive sentences are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from gapscout.llm.label_model import UNKNOWN, LabelModel
from gapscout.llm.queries import toxicity_scores
from gapscout.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from gapscout.llm.voters import (
    ENGLISH_PATTERNS,
    Lexicon,
    compute_vote_bitmasks,
    mine_terms,
)
from gapscout.llm.words import TokenizedBatch
from tests.helpers import (
    collect_column_by_key,
    create_df,
    collect_records,
    read_source_rows,
)
from tests.llm.corpora import create_documents_df, make_edge_case_rows, random_sentence

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_corpus(toxic_words, count=400):
    """Generate (doc_id, text) rows, appending three toxic words to every fifth document."""
    rng = random.Random(0)
    return [
        (
            n,
            " ".join(
                [random_sentence(rng, 40), *rng.sample(toxic_words, 3 * (n % 5 == 0))]
            ),
        )
        for n in range(count)
    ]


def test_tokenizer_lowercases_and_splits_on_punctuation_and_document_boundaries():
    tokens = TokenizedBatch.of(
        pa.array(["skipped", "“Ça”—va? x2", "", "END", "next one"])[1:]
    )
    assert tokens.vocabulary.take(tokens.code).to_pylist() == [
        "ça",
        "va",
        "x2",
        "end",
        "next",
        "one",
    ]
    assert tokens.per_text.tolist() == [3, 0, 1, 2]


def test_labeling_functions_match_words_stems_and_patterns():
    lexicons = [Lexicon("word", ("fool",)), Lexicon("stem", ("idiot*",), min_hits=2)]
    texts = [
        "FOOL!",
        "foolish idiots",
        "idiots, idiotic",
        "Just shut up",
        "fool" + " fine" * 2000,
        "",
    ]
    assert compute_vote_bitmasks(
        pa.array(texts), lexicons, ENGLISH_PATTERNS
    ).tolist() == [1, 0, 2, 16, 0, 0]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.15], [0.7, 0.6, 0.4, 0.8, 0.5]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    bitmasks, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = LabelModel.fit(bitmasks, counts, np.full(len(bitmasks), UNKNOWN), voters=6)
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.02
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.02
    base_posterior, correlated_posterior = model.posterior(
        np.array([0b010001, 0b110001])
    )
    assert correlated_posterior == pytest.approx(base_posterior, abs=0.1)


def test_classifier_learns_out_of_lexicon_term_from_unlabeled_documents(spark):
    docs_df = create_documents_df(
        spark, make_toxic_corpus(["idiot", "loser", "pathetic", "trash", "blorp"])
    )
    model = fit_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, []))
    assert "blorp" in model.terms
    scores = collect_column_by_key(score_toxicity(docs_df, model), "doc_id", "score")
    assert all((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores.items())


def test_learns_new_language_from_labels_and_keeps_edge_case_rows(spark):
    rows = (
        make_toxic_corpus(["zorgan", "zorgel", "zorgim", "vrak", "gnuff"])
        + make_edge_case_rows()
    )
    labels = [(n, int(n % 5 == 0)) for n in range(150)] + [
        (None, 1),
        (9000, None),
        (9001, 0),
        (9010, 0),
        (9010, 1),
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_toxic(
        docs_df, fit_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    )
    assert filtered_df.columns == docs_df.columns
    assert [(row["doc_id"], row["text"]) for row in collect_records(filtered_df)] == [
        r for r in rows[:400] if r[0] % 5
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    "labelled, english", [(150, ["idiot", "loser", "pathetic"]), (3000, [])]
)
def test_learns_rare_labeled_language_when_corpus_is_downsampled(
    spark, labelled, english
):
    rng = random.Random(0)
    rare_ids = range(1, 40, 5)
    unlabeled_id = 5001
    toxic_words_by_id = {n: english for n in range(0, 3000, 10)} | {
        n: ["zorgan", "vrak", "gnuff"] for n in [*rare_ids, unlabeled_id]
    }
    docs_df = create_documents_df(
        spark,
        [
            (n, " ".join([random_sentence(rng, 40), *toxic_words_by_id.get(n, [])]))
            for n in [*range(3000), unlabeled_id]
        ],
    )
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(bool(toxic_words_by_id.get(n)))) for n in range(labelled)],
    )
    model = fit_toxicity_model(docs_df, labels_df, max_documents=200)
    assert {"zorgan", "vrak", "gnuff"} <= set(model.terms)
    scores = collect_column_by_key(score_toxicity(docs_df, model), "doc_id", "score")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        n for n, words in toxic_words_by_id.items() if words
    }


def test_mine_terms_excludes_terms_in_heavily_weighted_non_toxic_documents(spark):
    rows = [("ug ok", 1, 1.0)] * 20 + [("ok", 0, 50.0)] + [("so", 0, 50.0)] * 39
    assert mine_terms(
        create_df(spark, "text string, label int, weight double", rows), max_terms=10
    ) == ["ug"]


def test_mine_terms_finds_inflected_stems_but_not_repeated_words_in_two_documents(
    spark,
):
    toxic_rows = [
        ("zorgan zorgel zorgim vrakel vrakel vrakel", 1),
        ("zorgos zorgut zorgyr vrakel vrakel vrakel", 1),
    ]
    sample_df = create_df(
        spark,
        "text string, label int",
        toxic_rows + [(random_sentence(random.Random(n)), 0) for n in range(18)],
    )
    assert mine_terms(sample_df, max_terms=10) == ["zor*", "zorg*"]


def test_does_not_learn_benign_words_from_near_duplicate_toxic_documents(spark):
    rng = random.Random(1)
    original = f"{random_sentence(rng, 200)} idiot loser pathetic"
    near_duplicates = [
        (1000 + n, f"{original} {random_sentence(rng, 2)}") for n in range(200)
    ]
    docs_df = create_documents_df(
        spark,
        make_toxic_corpus(["idiot", "loser", "pathetic", "blorp"]) + near_duplicates,
    )
    terms = set(fit_toxicity_model(docs_df, create_df(spark, LABEL_SCHEMA, [])).terms)
    assert (
        terms & set(original.split()) == {"idiot", "loser", "pathetic"}
        and "blorp" in terms
    )


def test_classifies_held_out_documents_accurately(spark, small_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_source_rows(small_dir, "labels")
    }
    scored = collect_records(toxicity_scores(spark, small_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored
    )
    held_out = [
        row for row in scored if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.96
    )
    assert not any(row["predicted"] > true_labels[row["doc_id"]] for row in held_out)


def test_model_trained_on_empty_corpus_scores_text_as_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity_model(empty_df, create_df(spark, LABEL_SCHEMA, []))
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, "text")]), model).first().score
        < 0.1
    )
