"""Vectorized word tokenization on Arrow buffers, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class TokenizedBatch:
    """The words (runs of letters and digits) in a batch of texts, in order of appearance.

    For each word, ``text`` is the index of its text, ``code`` its index in the lower-case
    ``vocabulary``, and ``start`` and ``end`` its byte range within the batch.
    """

    vocabulary: pa.Array
    code: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        """Tokenize ``texts``, which must not contain nulls."""
        data, offsets = to_utf8_buffer(texts)
        in_word = _word_byte_mask(data)
        continues_word = np.zeros(len(data) + 1, dtype=bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        start = np.flatnonzero(in_word & ~continues_word[:-1])
        end = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        raw_words = from_utf8_buffer(
            data[in_word], np.append(0, np.cumsum(end - start))
        ).dictionary_encode()
        lowercased = pc.utf8_lower(raw_words.dictionary).dictionary_encode()
        code = lowercased.indices.to_numpy()[raw_words.indices.to_numpy()]
        words_per_text = np.diff(np.searchsorted(start, offsets))
        return cls(
            lowercased.dictionary,
            code,
            np.repeat(np.arange(len(texts)), words_per_text),
            start,
            end,
            words_per_text,
        )


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag word bytes: all but non-alphanumeric ASCII and the symbols U+0080-00BF, U+2000-2BFF and U+3000-303F."""
    in_word = _IS_WORD_BYTE[data]
    lead_offsets = np.flatnonzero(data[:-1] >= 0xC2)
    first_byte = data[lead_offsets]
    second_byte = data[lead_offsets + 1]
    is_three_byte_symbol = (first_byte == 0xE2) & (second_byte < 0xB0) | (
        first_byte == 0xE3
    ) & (second_byte == 0x80)
    for symbol_offsets, width in (
        (lead_offsets[first_byte == 0xC2], 2),
        (lead_offsets[is_three_byte_symbol], 3),
    ):
        in_word.put(symbol_offsets[:, None] + np.arange(width), False, mode="clip")
    return in_word
