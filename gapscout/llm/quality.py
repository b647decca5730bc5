"""Score document quality line by line with a conditional random field (CRF).

Each line's features describe its length, character classes and repetition. The CRF also uses the
features of the previous and next lines, and favours the same label for adjacent lines. No feature
depends on a vocabulary, so one model works for all languages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.corpus import (
    get_consistent_labels,
    map_text_batches,
    sample_training_documents,
)
from gapscout.llm.crf import LinearChainCRF
from gapscout.llm.words import to_utf8_buffer

MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 48
_DOCUMENTS_PER_CHAIN = 4
_HIGH_QUALITY_THRESHOLD = 0.9
# Adjacent lines have correlated features. Scaling them down regularizes them more, so a line's own features dominate.
_NEIGHBOUR_SCALE = 0.5
# Character classes. All other bytes, including every non-ASCII byte, count as lowercase letters.
CHAR_CLASSES = {
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".,;:?",
    "exclamation": "!",
    "separator": "|/\\>_=",
    "symbol": "#$%&*+<@^`{}~[]",
}
NUM_LINE_FEATURES = len(CHAR_CLASSES) + 10
_CHAR_TO_CLASS = {
    char: class_id
    for class_id, chars in enumerate(CHAR_CLASSES.values(), 1)
    for char in chars
}
_BYTE_TO_CLASS = np.array(
    [_CHAR_TO_CLASS.get(chr(byte), 0) for byte in range(256)], np.uint8
)
_RESULT_TYPE = "struct<score: double, n_lines: bigint, bad_lines: array<bigint>>"


@dataclass(frozen=True)
class LineBatch:
    """Features of the non-blank lines in a batch of texts. A blank text is represented by one empty line."""

    shapes: np.ndarray
    numbers: np.ndarray
    characters: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineBatch:
        """Extract line features from ``texts``, which must not contain nulls."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = pc.ascii_trim_whitespace(line_lists.flatten())
        text_indices = pc.list_parent_indices(line_lists).to_numpy()
        line_numbers = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        char_counts = pc.utf8_length(lines).to_numpy()
        keep_mask = (char_counts > 0) | (line_numbers == 0) & (
            np.bincount(text_indices, char_counts) == 0
        )[text_indices]
        lines_per_text = np.bincount(text_indices[keep_mask], minlength=len(texts))
        return cls(
            _extract_line_features(lines.filter(keep_mask), text_indices[keep_mask]),
            line_numbers[keep_mask],
            char_counts[keep_mask].clip(1),
            lines_per_text,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Fit the CRF on documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Training uses line features from at most ``max_documents`` documents, with at most ``max_lines``
    evenly spaced lines from each. Lines inherit their document's label, but bad documents also contain normal
    lines, so those that an initial model without context scores as clearly good are relabelled as good. Each
    chain concatenates a few documents so the CRF sees transitions between good and bad text. Null and
    conflicting labels are ignored; with no labels, every score is 0.5.
    """

    def sample_line_features(texts: pa.Array) -> pa.Array:
        lines = LineBatch.of(texts)
        features_by_text = np.split(lines.shapes, np.cumsum(lines.per_text))[:-1]
        return pa.array(
            [
                features[:: -(-len(features) // max_lines)].tobytes()
                for features in features_by_text
            ],
            pa.binary(),
        )

    sample_df = sample_training_documents(
        docs, get_consistent_labels(labels, "quality"), max_documents
    )
    features_df = sample_df.select(
        F.xxhash64("doc_id"),
        "label",
        map_text_batches(sample_line_features, "binary").alias("shapes"),
    )
    rows = sorted(features_df.collect())
    features = np.frombuffer(b"".join(row.shapes for row in rows), np.float32).reshape(
        -1, NUM_LINE_FEATURES
    )
    lines_per_doc = np.array(
        [len(row.shapes) // (NUM_LINE_FEATURES * features.itemsize) for row in rows],
        np.int64,
    )
    line_labels = np.repeat(
        np.array([row.label for row in rows], np.int64), lines_per_doc
    )
    ones = np.ones_like(line_labels)
    features_with_bias = np.column_stack([ones, features])
    line_labels |= (
        LinearChainCRF.fit(features_with_bias, ones, line_labels).marginals(
            features_with_bias, ones
        )
        > _HIGH_QUALITY_THRESHOLD
    )
    chain_lengths = np.bincount(
        np.repeat(np.arange(len(rows)) // _DOCUMENTS_PER_CHAIN, lines_per_doc)
    )
    return LinearChainCRF.fit(
        _add_context_features(features, chain_lengths), chain_lengths, line_labels
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Classify each line and score each document by its mean probability of "good", weighted by character count.

    Returns one row per input row, without a shuffle: ``doc_id``, ``score`` from 0 to 1, ``n_lines``
    scored, and the zero-based line numbers in ``bad_lines``. The score depends only on the text, so duplicate
    rows and null ids are scored like any other. A null, empty or blank text is scored as one empty
    line, and long texts are not truncated. A line with probability 0.5 counts as good. Other columns are
    ignored regardless of name. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = LineBatch.of(texts)
        good_probs = model.marginals(
            _add_context_features(lines.shapes, lines.per_text), lines.per_text
        )
        text_indices = np.repeat(np.arange(len(texts)), lines.per_text)
        scores = np.bincount(text_indices, good_probs * lines.characters) / np.bincount(
            text_indices, lines.characters
        )
        offsets = np.searchsorted(
            text_indices[good_probs < 0.5], np.arange(len(texts) + 1)
        ).astype(np.int32)
        bad_lines = pa.ListArray.from_arrays(offsets, lines.numbers[good_probs < 0.5])
        columns = {
            "score": scores.round(12),
            "n_lines": lines.per_text,
            "bad_lines": bad_lines,
        }
        return pa.record_batch(columns).to_struct_array()

    return docs.select(
        "doc_id", map_text_batches(score_batch, _RESULT_TYPE).alias("judged")
    ).select("doc_id", "judged.*")


def _extract_line_features(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Return ``NUM_LINE_FEATURES`` features per line, roughly in [0, 1]. ``text_indices`` maps lines to texts."""
    data, offsets = to_utf8_buffer(lines)
    byte_counts = np.diff(offsets)
    num_classes = len(CHAR_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(lines)) * num_classes, byte_counts)
        + _BYTE_TO_CLASS[data]
    )
    class_counts = np.bincount(bin_indices, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]
    word_lists = pc.ascii_split_whitespace(lines)
    line_indices = pc.list_parent_indices(word_lists).to_numpy()
    word_counts = np.bincount(line_indices, minlength=len(lines)).clip(1)
    word_ids = word_lists.flatten().dictionary_encode().indices.to_numpy()
    line_word_keys = line_indices << 32 | word_ids
    consecutive_repeats = np.bincount(
        line_indices[1:][line_word_keys[1:] == line_word_keys[:-1]],
        minlength=len(lines),
    )
    line_word_keys.sort()
    word_repeats = np.bincount(
        line_indices[1:][line_word_keys[1:] == line_word_keys[:-1]],
        minlength=len(lines),
    )
    is_duplicate_line = np.ones(len(lines))
    is_duplicate_line[
        np.unique(
            text_indices << 32 | lines.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]
    ] = 0
    padded = np.append(data, np.uint8(0))
    # Smooth ratios towards zero for short lines, which carry little signal.
    columns = [
        np.sqrt(class_counts / (byte_counts[:, None] + 20)),
        np.log1p(byte_counts) / 8,
        1 / word_counts,
        np.minimum(byte_counts / (word_counts + 2), 20) / 10,
        np.minimum((byte_counts - class_counts.sum(axis=1)) / (word_counts + 2), 20)
        / 10,
        word_repeats / (word_counts + 2),
        np.square(word_repeats / (word_counts + 2)),
        consecutive_repeats / (word_counts + 2),
        is_duplicate_line,
        (byte_counts > 0)
        & (_BYTE_TO_CLASS[padded[offsets[:-1]]] == _CHAR_TO_CLASS["A"]),
        (byte_counts > 0) & np.isin(padded[offsets[1:] - 1], list(b'.?"')),
    ]
    return np.column_stack(columns).astype(np.float32)


def _add_context_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Add a bias term and the previous and next lines' features, reusing a line's own at chain boundaries."""
    line_indices = np.arange(len(features))
    last_indices = np.repeat(np.cumsum(chain_lengths) - 1, chain_lengths)
    first_indices = last_indices + 1 - np.repeat(chain_lengths, chain_lengths)
    neighbour_features = np.hstack(
        [
            features[np.maximum(line_indices - 1, first_indices)],
            features[np.minimum(line_indices + 1, last_indices)],
        ]
    )
    return np.column_stack(
        [np.ones(len(features)), features, _NEIGHBOUR_SCALE * neighbour_features]
    )
