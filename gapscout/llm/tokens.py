"""Encode texts as token ids using a pretrained ``tokenizers`` file.

Ids are stored as binary values of little-endian unsigned 32-bit integers. Spark can slice and concatenate
these without decoding each id, and a training job can map them directly into an array.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from gapscout.llm.words import from_utf8_buffer, to_utf8_buffer

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 32 << 20
_CHUNKS_PER_CALL = 4096
# A space followed by Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏα-ωА-я]+$"
_BYTE_LEVEL_SPACE = "Ġ"


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a local tokenizer file, defaulting to the byte-level BPE in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


class BatchEncoder:
    """Encode batches of texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE token never spans a word and the space or punctuation after it. Texts are split at
    those boundaries, and each distinct chunk is encoded once and cached, which is many times faster
    than encoding every occurrence. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(definition))
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their ``len(texts) + 1`` offsets."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_words
            else np.zeros(len(data) + 1, dtype=bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_utf8_buffer(data, chunk_offsets).dictionary_encode()
        encoded = self._ids_of(chunks.dictionary).take(chunks.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        # Hashing the batch's chunks and probing with the cached ones keeps the hash table small.
        batch_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_word = (
            pc.match_substring_regex(chunks.take(misses), _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._by_words
        )
        all_chunks, all_ids = [self._chunks], [self._ids]
        for indices, encode in (
            (misses[is_word], self._encode_words),
            (misses[~is_word], self._encode_anything),
        ):
            cache_indices[indices] = sum(map(len, all_chunks)) + np.arange(len(indices))
            for start in range(0, len(indices), _CHUNKS_PER_CALL):
                all_chunks.append(
                    chunks.take(indices[start : start + _CHUNKS_PER_CALL])
                )
                all_ids.append(_to_list_array(encode(all_chunks[-1].to_pylist())))
        ids = pa.concat_arrays(all_ids)
        if ids.nbytes + sum(array.nbytes for array in all_chunks) <= _MAX_CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays(all_chunks), ids
        return ids.take(cache_indices)

    def _encode_anything(self, chunks: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks
        ]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode plain words directly with the tokenizer's model, since they need no pre-tokenizer splitting."""
        tokenize = self._tokenizer.model.tokenize
        byte_level_words = (
            normalizers.ByteLevel()
            .normalize_str("".join(words))
            .split(_BYTE_LEVEL_SPACE)[1:]
        )
        return [
            [token.id for token in tokenize(_BYTE_LEVEL_SPACE + word)]
            for word in byte_level_words
        ]


def _to_list_array(ids: list[list[int]]) -> pa.Array:
    offsets = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64)))
    return pa.LargeListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(ids), ID_TYPE)
    )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"[<\[][^\s.,]+", token["content"]) and not token["rstrip"]
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and line feeds after non-whitespace, and of periods and commas after a-z.

    In UTF-8, all non-ASCII whitespace has a leading byte of C2, E1, E2 or E3.
    """
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    spaces = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    prev1 = data[spaces - 1]
    prev2 = data[spaces - 2]
    prev3 = data[spaces - 3]
    maybe_unicode_space = (prev1 > 0x7F) & (
        (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    is_boundary[spaces[(prev1 > ord(" ")) & ~maybe_unicode_space]] = True
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[
        punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
    ] = True
    return is_boundary
