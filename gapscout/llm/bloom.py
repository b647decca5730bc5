"""Blocked Bloom filters that are built on the executors and broadcast with a size limit.

The low bits of a key's hash select one 64-bit word, and one bit is set in each byte of that word. Sizes
are powers of two, so a filter can be folded to a smaller size without introducing false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.sources.scratch import materialize

MAX_FILTER_BYTES = 128 << 20
_KEYS_PER_FOLDED_WORD = 3
_WORDS_PER_SHARD = 1 << 16
_SHARD_SCHEMA = "shard bigint, words array<bigint>, masks array<bigint>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter for approximate membership tests.

    Uses three to six bytes per key, up to ``max_bytes``. Beyond that limit the size stays fixed and
    the false positive rate increases, but there are never false negatives.
    """

    words: Broadcast

    @classmethod
    def of_keys(
        cls, df: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter of all values in ``key_col``. Scans ``df`` twice."""
        num_words = _folded_size(df.count(), max_bytes)
        return cls._assemble(_build_partial_filters(df, key_col, num_words), num_words)

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, key_col: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter of the duplicate values in ``key_col``. Scans ``df`` twice.

        All keys are inserted into an intermediate filter that scales with the table and stays sharded. Bits
        set at least twice are then folded into the final filter, which is sized for the duplicates only.
        """
        partial_filters = _build_partial_filters(
            df, key_col, _next_power_of_two(df.count())
        )
        repeated_bits = materialize(
            partial_filters.groupBy("shard").applyInArrow(
                _find_repeated_bits, "word bigint, mask bigint"
            )
        )
        num_words = _folded_size(repeated_bits.count(), max_bytes)
        folded = _shard_entries(
            repeated_bits,
            lambda batch: (
                batch["word"].to_numpy() & (num_words - 1),
                batch["mask"].to_numpy(),
            ),
        )
        return cls._assemble(folded, num_words)

    @classmethod
    def _assemble(cls, shards: DataFrame, num_words: int) -> BloomFilter:
        shard_size = min(num_words, _WORDS_PER_SHARD)

        def merge_shard(parts: pa.Table) -> pa.Table:
            word_indices, masks = _flatten_entries(parts)
            bits = np.zeros(shard_size, np.int64)
            np.bitwise_or.at(bits, word_indices % shard_size, masks)
            return pa.table({"shard": parts["shard"][:1], "bits": [bits.tobytes()]})

        bitset = np.zeros((num_words // shard_size, shard_size), np.int64)
        for shard, bits in (
            shards.groupBy("shard")
            .applyInArrow(merge_shard, "shard bigint, bits binary")
            .collect()
        ):
            bitset[shard] = np.frombuffer(bits, np.int64)
        return cls(shards.sparkSession.sparkContext.broadcast(bitset.ravel()))

    def might_contain(self, key_col: str) -> Column:
        """Test membership, with possible false positives but no false negatives. Only key hashes are sent to Python."""
        broadcast_words = self.words

        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            word_indices, masks = _hashes_to_word_masks(
                hashes.to_numpy(), len(broadcast_words.value)
            )
            return pa.array(broadcast_words.value[word_indices] & masks == masks)

        return probe(F.xxhash64(key_col))


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _folded_size(num_keys: int, max_bytes: int) -> int:
    return min(
        _next_power_of_two(num_keys // _KEYS_PER_FOLDED_WORD),
        _next_power_of_two(max_bytes // 16 + 1),
    )


def _hashes_to_word_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed_hashes = hashes.view(np.uint64) * _HASH_MULTIPLIER
    bit_offsets = (
        mixed_hashes[:, None] >> np.arange(40, 64, 3, dtype=np.uint64)
    ).astype(np.uint8) & 7
    return hashes & (num_words - 1), (np.uint8(1) << bit_offsets).view(np.int64).ravel()


def _merge_word_masks(
    word_indices: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word indices, with masks of the bits set at least once and at least twice in each word."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    seen_bits = masks[order]
    repeated_bits = np.zeros_like(masks)
    stride = 1
    while (same_word := word_indices[stride:] == word_indices[:-stride]).any():
        previous_bits = seen_bits[:-stride] * same_word
        repeated_bits[stride:] |= (
            repeated_bits[:-stride] * same_word | previous_bits & seen_bits[stride:]
        )
        seen_bits[stride:] |= previous_bits
        stride *= 2
    is_group_end = np.diff(word_indices, append=-1) != 0
    return (
        word_indices[is_group_end],
        seen_bits[is_group_end],
        repeated_bits[is_group_end],
    )


def _build_partial_filters(df: DataFrame, key_col: str, num_words: int) -> DataFrame:
    hashes = df.select(F.xxhash64(key_col).alias("hash"))
    return _shard_entries(
        hashes, lambda batch: _hashes_to_word_masks(batch["hash"].to_numpy(), num_words)
    )


def _shard_entries(
    df: DataFrame,
    get_entries: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Build a sparse partial filter for each batch, grouped by shard. Each word is emitted at most twice per batch."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_indices, seen_bits, repeated_bits = _merge_word_masks(
                *get_entries(batch)
            )
            masks = np.column_stack([seen_bits, repeated_bits]).ravel()
            word_indices = np.repeat(distinct_indices, 2)[masks != 0]
            shard_ids, starts = np.unique(
                word_indices // _WORDS_PER_SHARD, return_index=True
            )
            offsets = pa.array(np.append(starts, len(word_indices)), pa.int32())
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (word_indices, masks[masks != 0])
            ]
            yield pa.record_batch(
                [pa.array(shard_ids), *list_arrays], ["shard", "words", "masks"]
            )

    return df.mapInArrow(pack_batches, _SHARD_SCHEMA)


def _flatten_entries(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(parts["words"]).to_numpy(),
        pc.list_flatten(parts["masks"]).to_numpy(),
    )


def _find_repeated_bits(parts: pa.Table) -> pa.Table:
    word_indices, _, repeated_bits = _merge_word_masks(*_flatten_entries(parts))
    can_match = repeated_bits.view(np.uint8).reshape(-1, 8).all(axis=1)
    return pa.table({"word": word_indices[can_match], "mask": repeated_bits[can_match]})
