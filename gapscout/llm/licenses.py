"""Fuzzy detection of licence notices, including reworded, rewrapped and truncated ones.

The templates' word trigrams are winnowed into an inverted index. Every trigram of a text is looked up
in it, and each hit gives a candidate template and position. Alignment runs only in a narrow band
around those positions. The index size depends only on the templates, and no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gapscout.llm.corpus import map_text_batches
from gapscout.llm.license_templates import CATEGORIES, COMMON_TEMPLATES, LicenseTemplate
from gapscout.llm.words import TokenizedBatch, to_utf8_buffer

NGRAM_SIZE = 3
MAX_WINDOW = 4
MATCH, MISMATCH, GAP = 2, -1, -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_TYPE = "array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>"


class Alignment(NamedTuple):
    """A local alignment: its score and the (template, text) positions of the matching words."""

    score: int
    pairs: list[tuple[int, int]]


class _TemplateMatch(NamedTuple):
    score: int
    coverage: float
    template: int
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_coverage: float = 0.7,
    band: int = 16,
) -> DataFrame:
    """Find the spans of each text that contain at least ``min_coverage`` of a template's words, in order.

    A match may shift by up to ``band`` inserted or deleted words, regardless of template length. Its essential
    words must fall within one local alignment, so that an unrelated name or number nearby does not complete a
    notice. Overlaps are resolved by choosing the disjoint matches with the highest total alignment score, with
    ties broken by higher coverage and then template order. Returns one row per input row: ``doc_id``, the
    sorted ``licenses``, the most restrictive ``category`` (null without a match), and the ``matches`` in
    text order with ``license``, ``category``, ``coverage``, and ``start`` and ``end`` offsets in code points.

    Null and empty texts have no matches, and long texts are not truncated. Duplicate rows and rows with null ids
    are scanned as usual. Other columns are ignored regardless of name. Empty input gives empty output.
    """
    index = TemplateIndex(templates)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))
    matches = map_text_batches(
        lambda texts: pa.array(index.scan(texts, min_coverage, band), arrow_type),
        _MATCHES_TYPE,
    )
    matched_categories = F.filter(
        F.lit(list(CATEGORIES)),
        lambda category: F.array_contains("matches.category", category),
    )
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.try_element_at(matched_categories, F.lit(-1)).alias("category"),
        "matches",
    )


class TemplateIndex:
    """Inverted index from winnowed trigram hashes to the templates and positions where they occur.

    A hit is guaranteed if a text and a template share ``NGRAM_SIZE + MAX_WINDOW - 1`` consecutive words.
    Short templates use smaller winnowing windows, so that a single changed word cannot prevent a hit.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]):
        tokens = TokenizedBatch.of(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or tokens.per_text.min() < NGRAM_SIZE:
            raise ValueError(
                f"there must be templates, each of at least {NGRAM_SIZE} words"
            )
        self.templates = tuple(templates)
        self.vocabulary = tokens.vocabulary
        self.codes = np.split(tokens.code, np.cumsum(tokens.per_text)[:-1])
        word_to_code = {
            word: code for code, word in enumerate(self.vocabulary.to_pylist())
        }
        self.essential = [
            {word_to_code[word] for word in template.essential.split()}
            for template in templates
        ]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for template_id, codes in enumerate(self.codes):
            hashes = _hash_ngrams(codes, np.arange(len(codes) - NGRAM_SIZE + 1))
            for pos in winnow(hashes, min(MAX_WINDOW, 1 + len(hashes) // 12)).tolist():
                self.postings.setdefault(int(hashes[pos]), []).append(
                    (template_id, pos)
                )
        self.fingerprints = np.array(list(self.postings), np.uint64)

    def scan(
        self, texts: pa.Array, min_coverage: float, band: int
    ) -> list[list[tuple]]:
        """Return the licence matches for each text."""
        tokens = TokenizedBatch.of(texts)
        codes = (
            pc.index_in(tokens.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[tokens.code]
        )
        word_offsets = np.append(0, np.cumsum(tokens.per_text))
        candidates = []
        for (text_id, template_id), diagonals in self._hits(codes, tokens.text).items():
            template, offset = self.codes[template_id], int(word_offsets[text_id])
            text_codes = codes[offset : word_offsets[text_id + 1]]
            for low, high in _iter_diagonal_bands(
                [diagonal - offset for diagonal in diagonals], band
            ):
                for score, pairs in self._matches_in_band(
                    template_id, text_codes, low, high, min_coverage, band
                ):
                    first = offset + pairs[0][1]
                    last = offset + pairs[-1][1]
                    candidates.append(
                        _TemplateMatch(
                            score, len(pairs) / len(template), template_id, first, last
                        )
                    )
        return self._best_of_overlapping(candidates, texts, tokens)

    def _matches_in_band(
        self,
        template_id: int,
        text: np.ndarray,
        low: int,
        high: int,
        min_coverage: float,
        band: int,
    ) -> Iterator[Alignment]:
        """Yield the matches in a band. It may hold several notices, so both sides of each alignment are searched again."""
        template = self.codes[template_id].tolist()
        start, stop = max(low, 0), max(high + len(template), 0)
        band_codes = set(text[start:stop].tolist())
        if not self._suffices(
            template_id, [code for code in template if code in band_codes], min_coverage
        ):
            return
        pending_spans = [(start, stop)]
        while pending_spans:
            start, stop = pending_spans.pop()
            score, pairs = align_banded(
                template, text[start:stop], low - start, high - start
            )
            # Any span that contains a template trigram reaches this score.
            if score < NGRAM_SIZE * MATCH:
                continue
            pairs = [
                (template_pos, start + text_pos) for template_pos, text_pos in pairs
            ]
            pending_spans += [(start, pairs[0][1]), (pairs[-1][1] + 1, stop)]
            matched_codes = [template[template_pos] for template_pos, _ in pairs]
            if self.essential[template_id] <= set(matched_codes) and not self._suffices(
                template_id, matched_codes, min_coverage
            ):
                pairs = _extend_across_gaps(template, text, pairs, band)
            if self._suffices(
                template_id,
                [template[template_pos] for template_pos, _ in pairs],
                min_coverage,
            ):
                yield Alignment(score, pairs)

    def _hits(
        self, codes: np.ndarray, text_ids: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, template) pair to the template start positions implied by its fingerprint hits."""
        positions = np.flatnonzero(codes[: max(len(codes) - NGRAM_SIZE + 1, 0)] >= 0)
        for offset in range(1, NGRAM_SIZE):
            positions = positions[
                (codes[positions + offset] >= 0)
                & (text_ids[positions + offset] == text_ids[positions])
            ]
        hashes = _hash_ngrams(codes, positions)
        is_indexed = np.isin(hashes, self.fingerprints)
        hits = defaultdict(set)
        for pos, fingerprint in zip(
            positions[is_indexed].tolist(), hashes[is_indexed].tolist()
        ):
            for template_id, template_pos in self.postings[fingerprint]:
                hits[int(text_ids[pos]), template_id].add(pos - template_pos)
        return hits

    def _suffices(
        self, template_id: int, matched_codes: list[int], min_coverage: float
    ) -> bool:
        return len(matched_codes) >= max(
            min_coverage * len(self.codes[template_id]), 1
        ) and self.essential[template_id] <= set(matched_codes)

    def _best_of_overlapping(
        self, candidates: list[_TemplateMatch], texts: pa.Array, tokens: TokenizedBatch
    ) -> list[list[tuple]]:
        data, text_offsets = to_utf8_buffer(texts)
        continuation_bytes = np.flatnonzero(data >> 6 == 2) if candidates else None
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for _, coverage, template_id, first, last in _select_non_overlapping_matches(
            candidates
        ):
            text_id = tokens.text[first]
            template = self.templates[template_id]
            byte_offsets = np.array(
                [text_offsets[text_id], tokens.start[first], tokens.end[last]]
            )
            text_start, start, end = (
                byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            ).tolist()
            matches[text_id].append(
                (
                    template.license,
                    template.category,
                    coverage,
                    start - text_start,
                    end - text_start,
                )
            )
        return matches


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, window_size)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align_banded(
    template: Sequence[int], text: np.ndarray, low: int, high: int, gap: int = GAP
) -> Alignment:
    """Run banded Smith-Waterman, where template word ``i`` may align with text words ``i + low`` to ``i + high``."""
    width = high - low + 1
    # Row i + 1 is template word i, and column c + 1 is diagonal low + c. Border cells stay zero.
    scores = [[0] * (width + 2) for _ in range(len(template) + 1)]
    best = (0, -1, 0)
    for pos, template_word in enumerate(template):
        prev_row, row = scores[pos], scores[pos + 1]
        start = max(pos + low, 0)
        for column, text_word in enumerate(
            text[start : max(pos + high + 1, 0)].tolist(), start - pos - low + 1
        ):
            diagonal_score = prev_row[column] + (
                MATCH if template_word == text_word else MISMATCH
            )
            row[column] = score = max(
                diagonal_score, prev_row[column + 1] + gap, row[column - 1] + gap, 0
            )
            if score > best[0]:
                best = (score, pos, column)
    best_score, pos, column = best
    pairs = []
    while score := scores[pos + 1][column]:
        is_match = template[pos] == text[pos + low + column - 1]
        if score == scores[pos][column] + (MATCH if is_match else MISMATCH):
            pairs += [(pos, pos + low + column - 1)] if is_match else []
            pos -= 1
        elif score == scores[pos][column + 1] + gap:
            pos, column = pos - 1, column + 1
        else:
            column -= 1
    return Alignment(best_score, pairs[::-1])


def _extend_across_gaps(
    template: Sequence[int], text: np.ndarray, pairs: list[tuple[int, int]], band: int
) -> list[tuple[int, int]]:
    """Extend ``pairs`` in both directions with matching template words, allowing a shift of up to ``band`` words.

    A local alignment stops at a gap whose penalty exceeds what the remaining words of a short template can score.
    """
    (template_first, text_first), (template_last, text_last) = pairs[0], pairs[-1]
    prefix_pairs = align_banded(
        template[:template_first][::-1], text[:text_first][::-1], -band, band, gap=0
    ).pairs
    suffix_pairs = align_banded(
        template[template_last + 1 :], text[text_last + 1 :], -band, band, gap=0
    ).pairs
    return [
        *(
            (template_first - 1 - template_pos, text_first - 1 - text_pos)
            for template_pos, text_pos in reversed(prefix_pairs)
        ),
        *pairs,
        *(
            (template_last + 1 + template_pos, text_last + 1 + text_pos)
            for template_pos, text_pos in suffix_pairs
        ),
    ]


def _select_non_overlapping_matches(
    candidates: list[_TemplateMatch],
) -> list[_TemplateMatch]:
    """Return the non-overlapping matches with the highest total score, in text order.

    Uses weighted interval scheduling, since greedy selection would let a match spanning halves of two
    notices displace both.
    """
    sorted_matches = sorted(
        candidates, key=lambda match: (match.last_word, match.first_word)
    )
    end_positions = [match.last_word for match in sorted_matches]
    # best[i] holds the optimal totals for the first i matches. Integers keep tie comparisons exact.
    best = [(0, 0, 0)]
    for match in sorted_matches:
        score, coverage, rank = best[bisect_left(end_positions, match.first_word)]
        best.append(
            max(
                best[-1],
                (
                    score + match.score,
                    coverage + round(match.coverage * 1e9),
                    rank - match.template,
                ),
            )
        )
    selected, remaining = [], len(sorted_matches)
    while remaining:
        if best[remaining] == best[remaining - 1]:
            remaining -= 1
        else:
            selected.append(sorted_matches[remaining - 1])
            remaining = bisect_left(end_positions, selected[-1].first_word)
    return selected[::-1]


def _iter_diagonal_bands(
    diagonals: Sequence[int], margin: int
) -> Iterator[tuple[int, int]]:
    """Yield bounded-width ranges of diagonals that cover each hit with ``margin`` on both sides."""
    first, *rest = sorted(diagonals)
    last = first
    for diagonal in rest:
        if diagonal > first + margin:
            yield first - margin, last + margin
            first = diagonal
        last = diagonal
    yield first - margin, last + margin


def _hash_ngrams(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(positions), np.uint64)
    for offset in range(NGRAM_SIZE):
        hashes = (
            hashes + codes[positions + offset].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return hashes
