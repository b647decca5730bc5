"""Plan sequence packing using only the histogram of chunk lengths (Krell et al., 2021).

The histogram has one entry per length, so planning cost depends on the window size, not the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gapscout.llm.optimize import nonnegative_least_squares

MAX_COMBINATIONS = 6_000_000
# A combination that could pack fewer than this many chunks would be lost to rounding.
_NEGLIGIBLE_CHUNK_COUNT = 1.0


class Slot(NamedTuple):
    """Placement of the chunks of one length with indices from ``first`` (inclusive) to ``end`` (exclusive).

    With all sequences concatenated, chunk ``n`` starts at token offset ``position + (n - first) * stride``.
    """

    length: int
    first: int
    end: int
    position: int
    stride: int


def find_exact_fit_combinations(
    lengths: np.ndarray, window: int, depth: int
) -> np.ndarray:
    """Return all zero-padded combinations of up to ``depth`` of the ascending ``lengths`` that sum to ``window``."""
    choices = np.append(0, lengths)
    prefixes = np.zeros((1, 1), np.int64)
    for remaining_depth in range(depth, 1, -1):
        start_indices = np.searchsorted(choices, prefixes[:, -1])
        counts = (
            np.searchsorted(
                choices, (window - prefixes.sum(axis=1)) // remaining_depth, "right"
            )
            - start_indices
        ).clip(0)
        if counts.sum() > MAX_COMBINATIONS:
            raise ValueError(
                f"a window of {window} has too many combinations of depth {depth}; lower the depth"
            )
        choice_indices = np.arange(counts.sum()) + np.repeat(
            start_indices - (np.cumsum(counts) - counts), counts
        )
        prefixes = np.column_stack(
            [np.repeat(prefixes, counts, axis=0), choices[choice_indices]]
        )
    last_lengths = window - prefixes.sum(axis=1)
    return np.column_stack([prefixes[:, 1:], last_lengths])[
        np.isin(last_lengths, lengths)
    ]


def plan_slots(
    histogram: np.ndarray, depth: int = 3, cut_leftovers: bool = True
) -> tuple[list[Slot], int]:
    """Return slots for all chunks in ``histogram``, whose length is the window size, and the sequence count.

    Non-negative least squares determines the repeat count of each exact-fit combination. Counts are rounded,
    and the remaining chunks are packed greedily, longest first. With ``cut_leftovers``, chunks that still
    do not fill a window are concatenated instead, so only the final sequence can be short.
    """
    window = len(histogram)
    remaining_counts = histogram.astype(np.int64)
    slots: list[Slot] = []
    assigned_counts = np.zeros(window, np.int64)
    global_offset = 0

    def add_slot(length: int, count: int, position: int, stride: int) -> None:
        slots.append(
            Slot(
                length,
                int(assigned_counts[length]),
                int(assigned_counts[length]) + count,
                position,
                stride,
            )
        )
        assigned_counts[length] += count

    leftovers = []
    for pattern, repeats in [
        *_iter_nnls_patterns(remaining_counts, depth),
        *_iter_greedy_patterns(remaining_counts, cut_leftovers),
    ]:
        if cut_leftovers and sum(pattern) < window:
            leftovers.append((pattern[0], repeats))
            continue
        for length, end in zip(pattern, np.cumsum(pattern).tolist()):
            add_slot(length, repeats, global_offset + end - length, window)
        global_offset += repeats * window
    for length, count in leftovers:
        add_slot(length, count, global_offset, length)
        global_offset += count * length
    return slots, -(-global_offset // window)


def _consume_pattern(
    remaining_counts: np.ndarray, pattern: list[int], max_repeats: float = np.inf
) -> int:
    """Subtract ``pattern`` from ``remaining_counts`` in place up to ``max_repeats`` times; return the repeat count."""
    lengths, required_counts = np.unique(pattern, return_counts=True)
    repeats = int(
        min(max_repeats, (remaining_counts[lengths] // required_counts).min())
    )
    remaining_counts[lengths] -= required_counts * repeats
    return repeats


def _iter_nnls_patterns(
    remaining_counts: np.ndarray, depth: int
) -> Iterator[tuple[list[int], int]]:
    lengths = np.flatnonzero(remaining_counts)
    combinations = find_exact_fit_combinations(lengths, len(remaining_counts), depth)
    if not len(combinations):
        return
    length_to_row = np.full(len(remaining_counts), len(lengths))
    length_to_row[lengths] = np.arange(len(lengths))
    tolerance = max(
        _NEGLIGIBLE_CHUNK_COUNT, 1e-3 * np.median(remaining_counts[lengths])
    )
    target_repeats = nonnegative_least_squares(
        np.ascontiguousarray(length_to_row[combinations].T),
        remaining_counts[lengths],
        tolerance,
    )
    selected_indices = np.flatnonzero(target_repeats > 0.5)
    for index in selected_indices[
        np.argsort(-target_repeats[selected_indices], kind="stable")
    ]:
        pattern = [length for length in combinations[index, ::-1].tolist() if length]
        if repeats := _consume_pattern(
            remaining_counts, pattern, round(target_repeats[index])
        ):
            yield pattern, repeats


def _iter_greedy_patterns(
    remaining_counts: np.ndarray, cut_leftovers: bool
) -> Iterator[tuple[list[int], int]]:
    """Yield longest-first greedy patterns, preferring a pair of chunks that exactly fills the remaining capacity."""
    while remaining_counts.any():
        available_counts = remaining_counts.copy()
        pattern = []
        capacity = len(remaining_counts)
        while (candidates := np.flatnonzero(available_counts[: capacity + 1])).size:
            exact_fits = candidates[
                (candidates == capacity)
                | (
                    available_counts[capacity - candidates]
                    > (2 * candidates == capacity)
                )
            ]
            pattern.append(
                int((exact_fits if pattern and exact_fits.size else candidates)[-1])
            )
            available_counts[pattern[-1]] -= 1
            capacity -= pattern[-1]
        if capacity and cut_leftovers:
            pattern = pattern[:1]
        yield pattern, _consume_pattern(remaining_counts, pattern)
