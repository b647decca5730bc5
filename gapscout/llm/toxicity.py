"""Score toxicity using weak supervision.

1. Built-in lexicons and patterns are combined with lexicons mined from any available labels.
2. These labeling functions vote on every document, and a label model estimates their accuracy from the votes.
3. A logistic regression is trained on the label model's posteriors. Its vocabulary extends the lexicons with
   terms mined from the posteriors, so it learns words that no labeling function covers. Scoring needs only
   this classifier.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.corpus import (
    get_consistent_labels,
    map_text_batches,
    sample_training_documents,
)
from gapscout.llm.label_model import MAX_LABELING_FUNCTIONS, UNKNOWN, LabelModel
from gapscout.llm.optimize import minimize, sigmoid
from gapscout.llm.voters import (
    ENGLISH_LEXICONS,
    ENGLISH_PATTERNS,
    Lexicon,
    Pattern,
    TermMatches,
    compute_vote_bitmasks,
    mine_terms,
)
from gapscout.llm.words import TokenizedBatch
from gapscout.sources.scratch import materialize, scratch_scope

MAX_TRAINING_DOCUMENTS = 12_000
MAX_TERMS = 2_000
THRESHOLD = 0.5
_MINED_WORD_LISTS, _MINED_STEM_LISTS = 4, 3
# Besides per-term features, the classifier uses word match counts and ratios, which saturate at these levels.
_COUNT_LEVELS = np.array([1, 2, 3])
_SHARE_LEVELS = np.array([0.003, 0.01, 0.02])
_POOLED_FEATURES = 2 * (2 * len(_COUNT_LEVELS) + len(_SHARE_LEVELS))
_REGULARIZATION_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the labeling functions (``voters``) and ``label_model`` used to train it."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float
    voters: tuple[Lexicon | Pattern, ...]
    label_model: LabelModel

    def score(self) -> Column:
        """Return a column with the probability that ``text`` is toxic."""
        terms = self.terms
        weights = self.weights
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            row_idx, feature_idx, values = _extract_features(texts, terms)
            return pa.array(
                sigmoid(
                    bias
                    + np.bincount(row_idx, weights[feature_idx] * values, len(texts))
                )
            )

        return map_text_batches(predict_proba, "double")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Sequence[Lexicon] = ENGLISH_LEXICONS,
    patterns: Sequence[Pattern] = ENGLISH_PATTERNS,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``. ``labels`` gives ``toxic`` (1 or 0) for a possibly empty subset.

    The label model is fitted on the votes for all documents. Term mining and classifier training each read
    a sample of at most ``max_documents`` full texts, with near-duplicates removed, and each add at most
    ``max_terms`` terms. The samples are stratified by label and posterior, and weighted, so they include
    toxic texts however rare those are. Null and conflicting labels are ignored. Without any training
    signal, every text scores low.
    """
    if (
        len(lexicons) + len(patterns) + _MINED_WORD_LISTS + _MINED_STEM_LISTS
        > MAX_LABELING_FUNCTIONS
    ):
        raise ValueError(
            f"with the mined word lists, there may be at most {MAX_LABELING_FUNCTIONS} voters"
        )
    with scratch_scope(docs.sparkSession):
        labeled_df = materialize(
            get_consistent_labels(labels, "toxic").join(
                docs.select("doc_id"), "doc_id", "left_semi"
            )
        )
        label_strata = labeled_df.withColumn("stratum", F.col("label"))
        mined_terms = mine_terms(
            _deduplicate_sample(_stratified_sample(docs, label_strata, max_documents)),
            max_terms,
        )
        all_lexicons = [*lexicons, *_split_into_lexicons(mined_terms)]

        vote_mask = map_text_batches(
            lambda texts: pa.array(
                compute_vote_bitmasks(texts, all_lexicons, patterns)
            ),
            "bigint",
        )
        votes_df = materialize(
            docs.select("doc_id", vote_mask.alias("ballot")).join(
                labeled_df, "doc_id", "left"
            )
        )
        votes_df = votes_df.fillna(UNKNOWN, ["label"])
        # Collects at most three rows for each of the 2 ** MAX_LABELING_FUNCTIONS vote bitmasks.
        counts = np.array(
            sorted(votes_df.groupBy("ballot", "label").count().collect()), np.int64
        ).reshape(-1, 3)
        label_model = LabelModel.fit(
            counts[:, 0], counts[:, 2], counts[:, 1], len(all_lexicons) + len(patterns)
        )

        @F.arrow_udf("double")
        def posterior(vote_masks: pa.Array, observed_labels: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(vote_masks.to_numpy(), observed_labels.to_numpy())
            )

        posteriors_df = votes_df.filter("doc_id IS NOT NULL").withColumn(
            "belief", posterior("ballot", "label")
        )
        # Non-toxic texts with a vote define the decision boundary. Sampled as sparsely as the rest, each would
        # get too large a weight.
        stratum = f"int(belief >= {THRESHOLD}) + 2 * int(label = {UNKNOWN}) + 4 * int(ballot > 0) AS stratum"
        posterior_strata = materialize(
            posteriors_df.selectExpr("doc_id", "belief AS label", stratum)
        )
        train_df = _deduplicate_sample(
            _stratified_sample(docs, posterior_strata, max_documents)
        )
        terms = tuple(
            sorted(
                {
                    *mine_terms(train_df, max_terms),
                    *(term for lexicon in all_lexicons for term in lexicon.terms),
                }
            )
        )
        return ToxicityModel(
            terms,
            *_fit_classifier(train_df, terms),
            (*all_lexicons, *patterns),
            label_model,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, without a shuffle.

    The score depends only on the text, so duplicate rows and null ids are scored like any other. Null
    and empty texts score like a text with no toxic terms, and long texts are not truncated. Other
    columns are ignored, regardless of name. Empty input produces empty output.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns; see :func:`score_toxicity`."""
    return docs.filter(model.score() < threshold)


def _stratified_sample(
    docs: DataFrame, strata_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` from the materialized ``strata_df``, evenly by ``stratum``, and add their ``text``.

    A small stratum is included in full, and its unused quota goes to the others. ``weight`` restores
    the original stratum proportions, and is 1 for the stratum with the highest sampling rate.
    """
    sizes = sorted(
        (size, stratum)
        for stratum, size in strata_df.groupBy("stratum").count().collect()
    )
    allocations, remaining = [], max_rows
    for index, (size, stratum) in enumerate(sizes):
        if quota := min(size, math.ceil(remaining / (len(sizes) - index))):
            allocations.append((stratum, quota, size / quota))
            remaining -= quota
    sample_df = strata_df.limit(0).withColumn("weight", F.lit(1.0))
    for stratum, quota, weight in allocations:
        stratum_sample = (
            strata_df.filter(F.col("stratum") == stratum)
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
            .limit(quota)
        )
        sample_df = sample_df.unionByName(
            stratum_sample.withColumn(
                "weight", F.lit(weight / min(w for *_, w in allocations))
            )
        )
    return sample_training_documents(docs, materialize(sample_df), max_rows)


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Materialize a bounded sample and drop texts sharing at least two of four MinHash values with earlier ones.

    Otherwise every ordinary word in a heavily duplicated toxic text would look predictive of toxicity.
    """
    materialized_df = materialize(sample_df)
    shingles = "transform(words, (word, start) -> xxhash64(slice(words, start + 1, 5)))"
    minhashes = "array(array_min(hashes), array_max(hashes), array_min(rehashed), array_max(rehashed))"
    signatures_df = (
        materialized_df.select("doc_id", F.split("text", r"\s+").alias("words"))
        .selectExpr("doc_id", f"{shingles} AS hashes")
        .selectExpr("*", "transform(hashes, hash -> xxhash64(hash)) AS rehashed")
        .selectExpr("doc_id", f"explode({minhashes}) AS signature")
        .selectExpr(
            "doc_id",
            "doc_id > min(doc_id) OVER (PARTITION BY signature) AS seen_before",
        )
    )
    duplicates_df = (
        signatures_df.filter("seen_before")
        .groupBy("doc_id")
        .count()
        .filter("count >= 2")
    )
    return materialized_df.join(
        F.broadcast(materialize(duplicates_df.select("doc_id"))), "doc_id", "left_anti"
    )


def _split_into_lexicons(mined_terms: Sequence[str]) -> list[Lexicon]:
    """Split terms round-robin into lexicons, so the label model can estimate accuracy from their agreement."""
    words, stems = (
        [term for term in mined_terms if term.endswith("*") == is_stem]
        for is_stem in (False, True)
    )
    return [
        *(
            Lexicon(f"mined_words_{n}", tuple(words[n::_MINED_WORD_LISTS]), 1, 0.002)
            for n in range(_MINED_WORD_LISTS)
        ),
        *(
            Lexicon(f"mined_stems_{n}", tuple(stems[n::_MINED_STEM_LISTS]), 2, 0.005)
            for n in range(_MINED_STEM_LISTS)
        ),
    ]


def _extract_features(
    texts: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as COO arrays (row, feature, value): pooled features first, then one per term."""
    matches = TermMatches(TokenizedBatch.of(texts), terms)
    is_word = np.array([not term.endswith("*") for term in terms], bool)
    blocks = []
    for term_mask in (is_word, np.ones_like(is_word)):
        hits, n_distinct = matches.hits(term_mask)
        ratio = hits / matches.words.per_text.clip(1)
        blocks += [
            hits[:, None] / _COUNT_LEVELS,
            n_distinct[:, None] / _COUNT_LEVELS,
            ratio[:, None] / _SHARE_LEVELS,
        ]
    pooled = np.hstack(blocks).clip(max=1)
    row_idx, term_idx, presence = matches.presence()
    parts = zip(
        (*np.nonzero(pooled), pooled[pooled > 0]),
        (row_idx, term_idx + _POOLED_FEATURES, presence),
    )
    return tuple(np.concatenate(part) for part in parts)


def _fit_classifier(
    train_df: DataFrame, terms: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Minimize weighted cross-entropy against the posteriors. Only the sample's sparse features are collected."""

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        row_idx, feature_idx, values = _extract_features(texts, terms)
        order = np.argsort(row_idx, kind="stable")
        offsets = np.searchsorted(row_idx[order], np.arange(len(texts) + 1)).astype(
            np.int32
        )
        entries = pa.record_batch(
            {"at": feature_idx[order], "value": values[order]}
        ).to_struct_array()
        return pa.ListArray.from_arrays(offsets, entries)

    features = map_text_batches(
        to_sparse_rows, "array<struct<at: bigint, value: double>>"
    ).alias("features")
    collected = train_df.select("doc_id", "label", "weight", features).toArrow()
    sample = collected.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    vectors = sample["features"].combine_chunks()
    row_idx, (feature_idx, values) = pc.list_parent_indices(vectors).to_numpy(), map(
        np.asarray, vectors.flatten().flatten()
    )
    # One synthetic non-toxic example with no features keeps the bias finite, and low when the sample is empty.
    posteriors = np.append(sample["label"].to_numpy(), 0.01)
    sample_weights = np.append(sample["weight"].to_numpy(), 1)
    n_features = _POOLED_FEATURES + len(terms)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        log_odds = bias + np.bincount(
            row_idx, weights[feature_idx] * values, len(posteriors)
        )
        error = sample_weights * (sigmoid(log_odds) - posteriors)
        loss = (
            sample_weights * (np.logaddexp(0, log_odds) - posteriors * log_odds)
        ).sum() + _REGULARIZATION_STRENGTH / 2 * weights @ weights
        return loss, np.append(
            np.bincount(feature_idx, error[row_idx] * values, n_features)
            + _REGULARIZATION_STRENGTH * weights,
            error.sum(),
        )

    fitted_params = minimize(loss_and_gradient, n_features + 1, steps=300)
    return fitted_params[:-1], float(fitted_params[-1])
