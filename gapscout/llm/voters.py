"""Weak supervision for toxicity: lexicon and regex labeling functions (voters), and term mining for new lexicons.

A term is a lower-case word, or a stem such as ``idiot*`` that matches all longer words with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.corpus import slice_texts_by_size
from gapscout.llm.words import TokenizedBatch

STEM_LENGTHS = range(3, 8)
# A term's weight in a text grows linearly with its relative frequency and saturates at this value.
SATURATION_FREQUENCY = 0.005
# A single word may match an abusive stem by chance, so each distinct match adds weight, up to this cap.
_MAX_WORDS_PER_STEM = 3
# Weights are summed as fixed-point integers so that the totals do not depend on row order.
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class Lexicon:
    """Votes "toxic" if its terms match at least ``min_hits`` words and a ``min_share`` fraction of a text's words."""

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_share: float = 0.001


@dataclass(frozen=True)
class Pattern:
    """Votes "toxic" if its RE2 expression matches anywhere in a text."""

    name: str
    expression: str


# Common abusive English terms by category. Voters can be noisy: the label model learns the accuracy of each.
ENGLISH_LEXICONS = (
    Lexicon(
        "stupidity",
        (
            "cretin",
            "dumb",
            "fool",
            "idiot",
            "idiot*",
            "imbecil*",
            "moron",
            "moron*",
            "stupid",
        ),
    ),
    Lexicon(
        "name_calling",
        (
            "clown",
            "clowns",
            "coward",
            "creep",
            "freak",
            "jerk",
            "liar",
            "loser",
            "losers",
        ),
    ),
    Lexicon(
        "contempt",
        (
            "disgusting",
            "hideous",
            "pathetic",
            "repulsive",
            "ugly",
            "useless",
            "vile",
            "worthless",
        ),
    ),
    Lexicon(
        "dehumanizing",
        (
            "filth",
            "garbage",
            "parasites",
            "scum",
            "scumbag",
            "subhuman",
            "trash",
            "vermin",
        ),
    ),
    Lexicon(
        "profanity",
        (
            "asshole",
            "bastard",
            "bitch",
            "bitch*",
            "bullshit",
            "fuck",
            "fuck*",
            "shit",
            "shitty",
        ),
    ),
)
ENGLISH_PATTERNS = (
    Pattern(
        "personal_attack",
        r"(?i)\byou(?:'re| are)? (?:such an?|nothing but|a (?:complete|total|piece of))\b",
    ),
    Pattern("threat", r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b"),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|drop dead|get lost|nobody likes you|i hate you)\b",
    ),
    Pattern(
        "masked_profanity", r"(?i)\b(?:f[*#]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)"
    ),
)


class TermMatches:
    """Matches of ``terms`` in a tokenized batch, as index pairs: word ``word[i]`` matches term ``term[i]``."""

    def __init__(self, words: TokenizedBatch, terms: Sequence[str]):
        self.words = words
        # Few words share a prefix with any term, so prefilter to avoid stemming the whole vocabulary.
        prefixes = pa.array(
            [term[: STEM_LENGTHS[0]] for term in terms], pa.large_string()
        )
        has_prefix = pc.is_in(
            pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LENGTHS[0]), prefixes
        )
        candidates = np.flatnonzero(has_prefix.to_numpy(zero_copy_only=False))
        term_lookup = np.full(
            (len(words.vocabulary), 1 + len(STEM_LENGTHS)), -1, np.int32
        )
        for form_idx, (codes, forms) in enumerate(
            _iter_words_and_stems(words.vocabulary.take(candidates))
        ):
            term_lookup[candidates[codes], form_idx] = pc.index_in(
                forms, pa.array(terms, forms.type)
            ).fill_null(-1)
        matched_words = np.flatnonzero((term_lookup >= 0).any(axis=1)[words.code])
        term_ids = term_lookup[words.code[matched_words]]
        self.word = matched_words[np.nonzero(term_ids >= 0)[0]]
        self.term = term_ids[term_ids >= 0]

    def hits(self, term_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the total and distinct words in each text that match a term selected by ``term_mask``."""
        words = self.words
        num_texts = len(self.words.per_text)
        matched_words = np.unique(self.word[term_mask[self.term]])
        distinct_hit_text_ids = (
            np.unique(words.text[matched_words] << 32 | words.code[matched_words]) >> 32
        )
        return np.bincount(words.text[matched_words], minlength=num_texts), np.bincount(
            distinct_hit_text_ids, minlength=num_texts
        )

    def presence(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, term indices and nonzero saturated term frequencies (at most 1), ordered by text."""
        pairs, counts = np.unique(
            self.words.text[self.word] << 32 | self.term, return_counts=True
        )
        return (
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            _saturated_term_frequency(counts, self.words.per_text[pairs >> 32]),
        )


def compute_vote_bitmasks(
    texts: pa.Array, lexicons: Sequence[Lexicon], patterns: Sequence[Pattern]
) -> np.ndarray:
    """Return a bitmask of "toxic" votes for each text, with one bit per voter: lexicons first, then patterns."""
    terms = sorted({term for lexicon in lexicons for term in lexicon.terms})
    matches = TermMatches(TokenizedBatch.of(texts), terms)
    votes = np.zeros(len(texts), np.int64)
    for bit, lexicon in enumerate(lexicons):
        lexicon_terms = set(lexicon.terms)
        hits, _ = matches.hits(
            np.array([term in lexicon_terms for term in terms], bool)
        )
        votes[
            hits
            >= np.maximum(lexicon.min_hits, lexicon.min_share * matches.words.per_text)
        ] |= (1 << bit)
    if patterns:
        any_pattern = "|".join(f"(?:{pattern.expression})" for pattern in patterns)
        candidates = np.flatnonzero(
            pc.match_substring_regex(texts, any_pattern).to_numpy(zero_copy_only=False)
        )
        for bit, pattern in enumerate(patterns, len(lexicons)):
            is_match = pc.match_substring_regex(
                texts.take(candidates), pattern.expression
            )
            votes[candidates[is_match.to_numpy(zero_copy_only=False)]] |= 1 << bit
    return votes


def mine_terms(
    sample: DataFrame, max_terms: int, min_precision: float = 0.8, min_llr: float = 7.0
) -> list[str]:
    """Return the terms most associated with toxic texts, by descending log-likelihood ratio (LLR).

    ``sample`` is a materialized table of ``text`` and ``label``, the probability that the text is toxic. A term
    qualifies if at least ``min_precision`` of its saturated frequency comes from toxic texts, and the LLR of
    that precision against the sample's base rate is at least ``min_llr``. A stem gets more weight in a text where
    it matches several distinct words, so inflected words can be learned from few texts. This is language-agnostic.

    In a stratified sample, ``weight`` is each text's sampling weight, and the weighted precision must also
    meet the threshold. The LLR is unweighted, since each text is only one observation.
    """
    base_rate = sample.selectExpr(
        f"avg(bigint(label * {_FIXED_POINT_SCALE})) / {_FIXED_POINT_SCALE}"
    ).first()[0]
    if not base_rate or base_rate >= min_precision:
        return []
    kl_divergence = f"share * ln(share / {base_rate}D) + (1 - share) * ln((1 - share) / {1 - base_rate}D)"
    weight = F.col("weight") if "weight" in sample.columns else F.lit(1)
    ranked_terms = (
        sample.select(
            "text", F.col("label").cast("double"), weight.cast("double").alias("weight")
        )
        .mapInArrow(
            _compute_term_weights,
            "term string, toxic bigint, total bigint, weighted_toxic bigint, weighted_total bigint",
        )
        .groupBy("term")
        .agg(
            F.expr("least(sum(toxic) / sum(total), 0.999D) AS share"),
            F.expr("sum(weighted_toxic) / sum(weighted_total) AS weighted_share"),
            F.expr(f"sum(total) / {_FIXED_POINT_SCALE} AS texts"),
        )
        .filter(F.least("share", "weighted_share") >= min_precision)
        .withColumn("surprise", F.expr(f"texts * ({kl_divergence})"))
        .filter(F.col("surprise") >= min_llr)
        .orderBy(F.desc("surprise"), "term")
    )
    return [row.term for row in ranked_terms.limit(max_terms).collect()]


def _compute_term_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts_by_size(batch["text"]):
            words = TokenizedBatch.of(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            sample_weights = batch["weight"][chunk].to_numpy()
            text_word_keys, counts = np.unique(
                words.text << 32 | words.code, return_counts=True
            )
            for codes, forms in _iter_words_and_stems(words.vocabulary):
                terms = forms.dictionary_encode()
                term_id_by_code = np.full(len(words.vocabulary), -1)
                term_id_by_code[codes] = terms.indices
                term_ids = term_id_by_code[text_word_keys & 0xFFFFFFFF]
                text_term_keys, inverse = np.unique(
                    (text_word_keys >> 32 << 32 | term_ids)[term_ids >= 0],
                    return_inverse=True,
                )
                term_weights = np.ceil(
                    _FIXED_POINT_SCALE
                    * _saturated_term_frequency(
                        np.bincount(inverse, counts[term_ids >= 0]),
                        words.per_text[text_term_keys >> 32],
                    )
                )
                term_weights *= np.minimum(np.bincount(inverse), _MAX_WORDS_PER_STEM)
                stats = {
                    "toxic": np.floor(term_weights * labels[text_term_keys >> 32]),
                    "total": term_weights,
                }
                stats |= {
                    f"weighted_{name}": np.ceil(
                        values * sample_weights[text_term_keys >> 32]
                    )
                    for name, values in stats.items()
                }
                totals = {
                    name: np.bincount(text_term_keys & 0xFFFFFFFF, values).astype(
                        np.int64
                    )
                    for name, values in stats.items()
                }
                yield pa.record_batch(
                    {"term": terms.dictionary.cast(pa.string()), **totals}
                )


def _saturated_term_frequency(
    counts: np.ndarray, words_per_text: np.ndarray
) -> np.ndarray:
    return np.minimum(counts / (SATURATION_FREQUENCY * words_per_text), 1)


def _iter_words_and_stems(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (vocabulary indices, word forms) for the full words, then for their stems of each length."""
    yield np.arange(len(vocabulary)), vocabulary
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    for stem_length in STEM_LENGTHS:
        codes = np.flatnonzero(word_lengths > stem_length)
        yield codes, pc.utf8_replace_slice(
            vocabulary.take(codes), stem_length, 2**31, "*"
        )
