"""Bitwise operations on cell ids, which are 15 hex digits in the H3 layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_RESOLUTION = 5

_FINEST_RESOLUTION = 15
_RESOLUTION_SHIFT = 52
_BITS_PER_LEVEL = 3


def parent_cell(resolution: int, cell_col: str = "h3_index") -> Column:
    """Return the parent cell id at ``resolution``, or null if the input id is malformed."""
    if not 0 <= resolution <= _FINEST_RESOLUTION:
        raise ValueError(
            f"resolution must be 0 to {_FINEST_RESOLUTION}, got {resolution}"
        )
    clear_resolution_mask = (1 << 60) - 1 - (0xF << _RESOLUTION_SHIFT)
    unused_digits_mask = (1 << _BITS_PER_LEVEL * (_FINEST_RESOLUTION - resolution)) - 1
    bits_to_set = (resolution << _RESOLUTION_SHIFT) | unused_digits_mask
    parent_sql = f"(bigint(conv({cell_col}, 16, 10)) & {clear_resolution_mask}L) | {bits_to_set}L"
    return F.expr(
        f"if({cell_col} RLIKE '^[0-9a-fA-F]{{15}}$', lpad(lower(hex({parent_sql})), 15, '0'), NULL)"
    )


def block_key(cell_col: str = "h3_index", prefix_length: int | None = None) -> Column:
    """Return a key that groups adjacent cells into spatial blocks.

    Defaults to the parent cell at resolution 5. For grids whose ids start with a region code, set
    ``prefix_length`` to use that many leading characters instead.
    """
    if prefix_length is not None:
        return F.substring(cell_col, 1, prefix_length)
    return parent_cell(BLOCK_RESOLUTION, cell_col)
