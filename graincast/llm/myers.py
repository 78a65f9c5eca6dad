"""Myers' bit-parallel edit distance (1999) between a pattern and its best match within a text.

Each column of the dynamic programming (DP) matrix is stored as two bit vectors, marking the rows
with positive and negative vertical deltas. The same code handles a single pattern of any length,
using Python integers, and a NumPy array of short patterns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)

WORD_BITS = 64


def position_masks(pattern: str) -> dict[str, int]:
    """Map each character in the pattern to a bitmask of its positions."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    return masks


def myers_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from non-empty ``pattern`` to any substring of ``text``."""
    if pattern in text:
        return 0
    masks = position_masks(pattern)
    return min(_last_row((masks.get(character, 0) for character in text), len(pattern)))


def myers_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Compute :func:`myers_distance` for corresponding rows of two byte matrices.

    ``patterns`` has ``WORD_BITS`` columns, and ``lengths`` gives each row's actual pattern length.
    """
    match_masks = (
        np.packbits(patterns == column[:, None], bitorder="little")
        for column in texts.T
    )
    distances = _last_row(
        (mask.view("<u8") for mask in match_masks), lengths.astype(np.uint64)
    )
    return reduce(np.minimum, distances).astype(np.int64)


def _last_row(match_masks: Iterable[Bits], pattern_length: Bits) -> Iterator[Bits]:
    """Yield the last row of the DP matrix, given the pattern match mask of each text character."""
    last_bit = pattern_length - 1
    full_mask = ((1 << last_bit) - 1) * 2 + 1
    vert_pos = full_mask
    vert_neg = 0
    distance = pattern_length
    yield distance
    for match_mask in match_masks:
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        yield distance
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
