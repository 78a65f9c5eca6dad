"""Approximate matching of benchmark items within a task: exact piece lookup, then edit distance.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so by the pigeonhole principle any
match contains one piece exactly. The same argument applies to consecutive pieces (Navarro and
Baeza-Yates 1999): some group of about four has fewer edits than pieces, and within it some exact
piece is paired with a piece that has at most one edit. Most hits are false positives, which these
two vectorised filters reject with no false negatives. Before the edit distance of a group or item
is computed, enough of its short blocks must match within the allowed shifts.

The arrays store one byte per character. Byte collisions can let false positives through, but the
final verification against the original item and text rejects them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product
from typing import Any

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from graincast.llm.myers import WORD_BITS, myers_distance, myers_distances

# Maximum length of the piece prefix used as the lookup key.
KEY_CHARS = 16
GROUP_PIECES = 4

_PLACES_AT_ONCE = 2**18
_HITS_AT_ONCE = 2**17
_BYTES_AT_ONCE = 2**19
_SPANS_PER_BATCH = 2**12
_PADDING = 2 * WORD_BITS
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


class _EncodedTexts:
    """Concatenated texts, one byte per character, zero-padded for short reads past either end."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.edges = np.cumsum([_PADDING, *map(len, texts)])
        self.codes = np.zeros(self.edges[-1] + _PADDING, np.uint8)
        utf32_bytes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint8)
        self.codes[_PADDING:-_PADDING] = utf32_bytes[0::4] + 131 * utf32_bytes[1::4]
        # View the eight bytes starting at each position as one uint64.
        self.words = np.ndarray(len(self.codes) - 7, "<u8", self.codes, strides=(1,))

    def keys(
        self, positions: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Hash up to ``KEY_CHARS`` characters starting at each position."""
        head = self.words[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        tail = self.words[8:][positions] & _LOW_BYTE_MASKS[np.maximum(lengths - 8, 0)]
        return head * _HASH_MULTIPLIERS[0] + tail * _HASH_MULTIPLIERS[1]

    def outwards(self, positions: np.ndarray, is_backwards: np.ndarray) -> np.ndarray:
        """Read the eight characters from or before each position, nearest in the lowest byte."""
        words = self.words[positions - 8 * is_backwards]
        return np.where(is_backwards, words.byteswap(), words)

    def rows(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a window of ``width`` characters starting at each position."""
        windows = sliding_window_view(self.codes, width)
        return windows[np.clip(positions, 0, len(windows) - 1)]


class PieceMatcher:
    """Searches texts for one batch of items, given as (id, non-empty text) pairs."""

    def __init__(self, items: Sequence[tuple[Any, str]], error_rate: float) -> None:
        self._items = items
        self._coded = _EncodedTexts([text for _, text in items])
        lengths = np.diff(self._coded.edges)
        self._budgets = (lengths * error_rate).astype(np.int64)
        self._item, piece_idx = _expand_counts(self._budgets + 1)
        n_pieces = self._budgets[self._item] + 1

        def get_start(piece_indices: np.ndarray) -> np.ndarray:
            offsets = (
                lengths[self._item] * np.minimum(piece_indices, n_pieces) // n_pieces
            )
            return self._coded.edges[self._item] + offsets

        # The arrays below have one entry per piece. Positions refer to the encoded items.
        self._start = get_start(piece_idx)
        self._is_second = piece_idx % 2 == 1
        self._seam = get_start(piece_idx | 1)
        self._partner = self._coded.outwards(self._seam, self._is_second)
        self._partner_mask = _LOW_BYTE_MASKS[
            np.minimum(get_start((piece_idx ^ 1) + 1) - get_start(piece_idx ^ 1), 7)
        ]

        last_group = np.maximum(n_pieces // GROUP_PIECES - 1, 0) * GROUP_PIECES
        first_piece = np.minimum(piece_idx - piece_idx % GROUP_PIECES, last_group)
        end_piece = np.where(
            first_piece == last_group, n_pieces, first_piece + GROUP_PIECES
        )
        self._group_start = get_start(first_piece)
        self._group_slack = end_piece - first_piece - 1
        self._group_length = np.minimum(
            get_start(end_piece) - get_start(first_piece), WORD_BITS
        )

        key_lengths = np.minimum(get_start(piece_idx + 1) - self._start, KEY_CHARS)
        self._key_lengths = np.unique(key_lengths).tolist()
        self._table = _KeyHashTable(self._coded.keys(self._start, key_lengths))

    def leaks(self, texts: Sequence[str]) -> list[list[tuple[Any, int]]]:
        """Return the id and minimum edit distance of every item matched in each text."""
        encoded = _EncodedTexts(texts)
        min_distances = [{} for _ in texts]
        for hits in self._hits(encoded):
            for row, item, start in self._sift(encoded, hits):
                pattern = self._items[item][1]
                max_edits = int(self._budgets[item])
                best = min_distances[row].get(item, max_edits + 1)
                window = texts[row][
                    max(start - max_edits, 0) : start + len(pattern) + 2 * max_edits
                ]
                if best and (distance := myers_distance(pattern, window)) < best:
                    min_distances[row][item] = distance
        return [
            [(self._items[item][0], matches[item]) for item in matches]
            for matches in min_distances
        ]

    def _hits(self, encoded: _EncodedTexts) -> Iterator[np.ndarray]:
        """Yield bounded batches of (position, piece) hits that pass the paired-piece filter."""
        buffer, n_buffered, end = [], 0, encoded.edges[-1]
        for start, length in product(
            range(_PADDING, end, _PLACES_AT_ONCE), self._key_lengths
        ):
            keys = encoded.keys(slice(start, min(start + _PLACES_AT_ONCE, end)), length)
            for positions, pieces in self._table.find(keys):
                positions += start
                valid_idx = np.flatnonzero(
                    self._partner_fits(encoded, positions, pieces)
                )
                buffer.append([positions[valid_idx], pieces[valid_idx]])
                if (n_buffered := n_buffered + len(valid_idx)) > _HITS_AT_ONCE:
                    yield np.hstack(buffer)
                    buffer, n_buffered = [], 0
        if n_buffered:
            yield np.hstack(buffer)

    def _partner_fits(
        self, encoded: _EncodedTexts, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Check whether the text next to each hit could be within one edit of the paired piece."""
        boundaries = positions + self._seam[pieces] - self._start[pieces]
        actual = encoded.outwards(boundaries, self._is_second[pieces])
        expected = self._partner[pieces]
        diff = actual ^ expected
        # After the first mismatch, the remaining characters must match in place or shifted by one.
        suffix_mask = -(diff & -diff) << 8 & self._partner_mask[pieces]
        insert_diff = (actual >> 8 ^ expected) & suffix_mask
        delete_diff = (actual << 8 ^ expected) & suffix_mask
        return (diff & suffix_mask == 0) | (insert_diff == 0) | (delete_diff == 0)

    def _sift(self, encoded: _EncodedTexts, hits: np.ndarray) -> list[list[int]]:
        """Filter hits and return distinct candidates as [text index, item index, match start].

        The match start is rounded down by at most the item's edit budget.
        """
        positions, pieces = hits
        shifts = positions - self._start[pieces]
        max_group_edits = self._group_slack[pieces]
        groups = self._group_start[pieces], self._group_length[pieces]
        groups = np.array([*groups, shifts - max_group_edits, 2 * max_group_edits])
        valid_idx = np.flatnonzero(
            self._lost_blocks(encoded, groups, size=2) <= max_group_edits
        )
        valid_idx = valid_idx[
            self._distances(encoded, *groups[:, valid_idx])
            <= max_group_edits[valid_idx]
        ]

        rows = np.searchsorted(encoded.edges, positions[valid_idx], "right") - 1
        items = self._item[pieces[valid_idx]]
        match_starts = (
            shifts[valid_idx] + self._coded.edges[items] - encoded.edges[rows]
        )
        candidates = np.array(
            [rows, items, match_starts - match_starts % (self._budgets[items] + 1)]
        )
        candidates = candidates[:, np.lexsort(candidates)]
        rows, items, match_starts = candidates = candidates[
            :, np.diff(candidates, prepend=-1).any(axis=0)
        ]

        # The sum of an item's per-span edit distances is a lower bound on its full edit distance.
        item_starts = self._coded.edges[items]
        item_ends = self._coded.edges[items + 1]
        max_edits = self._budgets[items]
        candidate_idx, span_idx = _expand_counts(
            -((item_starts - item_ends) // WORD_BITS)
        )
        starts = item_starts[candidate_idx] + span_idx * WORD_BITS
        lengths = np.minimum(item_ends[candidate_idx] - starts, WORD_BITS)
        shifts = encoded.edges[rows] + match_starts - item_starts - max_edits
        spans = np.array(
            [starts, lengths, shifts[candidate_idx], 3 * max_edits[candidate_idx]]
        )
        edits = self._lost_blocks(encoded, spans, size=4)
        within_budget = (np.bincount(candidate_idx, edits, len(items)) <= max_edits)[
            candidate_idx
        ]
        edits[within_budget] = self._distances(encoded, *spans[:, within_budget])
        return candidates[
            :, np.bincount(candidate_idx, edits, len(items)) <= max_edits
        ].T.tolist()

    def _lost_blocks(
        self, encoded: _EncodedTexts, spans: np.ndarray, size: int
    ) -> np.ndarray:
        """Count blocks that match at no allowed shift, a cheap lower bound on :meth:`_distances`.

        Blocks are ``size`` characters long and disjoint, so each unmatched one needs its own edit.
        """
        unmatched_counts = np.empty(spans.shape[1], np.int64)
        block_dtype = f"<u{size}"
        by_shift_range = np.argsort(spans[3], kind="stable")
        for batch in np.array_split(
            by_shift_range, len(unmatched_counts) // _SPANS_PER_BATCH + 1
        ):
            starts, lengths, shifts, shift_ranges = spans[:, batch]
            width = max(lengths.max(initial=0) // size, 1) * size
            blocks = self._coded.rows(starts, width).view(block_dtype)
            is_unmatched = np.arange(size, width + 1, size) <= lengths[:, None]
            for shift in range(shift_ranges.max(initial=0) + 1):
                is_unmatched &= blocks != encoded.rows(
                    starts + shifts + shift, width
                ).view(block_dtype)
            unmatched_counts[batch] = is_unmatched.sum(axis=1)
        return unmatched_counts

    def _distances(self, encoded: _EncodedTexts, *spans: np.ndarray) -> np.ndarray:
        """Return the minimum edit distance of each item span within its candidate text window.

        A span is defined by its start, its length, its minimum shift in the text and the
        additional shift allowed.
        """
        starts, lengths, shifts, shift_ranges = spans
        widths = np.minimum(lengths + shift_ranges, len(encoded.codes))
        distances = np.empty_like(starts)
        by_width = np.argsort(widths)
        for batch in (
            by_width[bounds]
            for bounds in _slice_by_size(widths[by_width] + WORD_BITS, _BYTES_AT_ONCE)
        ):
            patterns = self._coded.rows(starts[batch], WORD_BITS)
            windows = encoded.rows(
                starts[batch] + shifts[batch], widths[batch].max(initial=1)
            )
            distances[batch] = myers_distances(patterns, lengths[batch], windows)
        return distances


class _KeyHashTable:
    """Hash table for vectorised lookups of well-mixed 64-bit keys. Allows duplicate keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        slot_bits = max(len(keys).bit_length() + 1, 14)
        self._shift = 64 - slot_bits
        slot_sizes = np.bincount(self._slots(keys), minlength=2**slot_bits)
        self._firsts = np.r_[0, np.cumsum(slot_sizes)].astype(np.int32)
        # A finer-grained occupancy table rejects most missing keys early.
        self._is_used = np.zeros(2 ** (slot_bits + 3), bool)
        self._is_used[self._slots(keys, finer=3)] = True

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matching query keys and stored keys, in bounded batches."""
        candidates = np.flatnonzero(self._is_used[self._slots(keys, finer=3)])
        slots = self._slots(keys[candidates])
        slot_starts = self._firsts[slots]
        slot_sizes = self._firsts[slots + 1] - slot_starts
        for batch in _slice_by_size(slot_sizes, _HITS_AT_ONCE):
            candidate_idx, offsets = _expand_counts(slot_sizes[batch])
            query_idx = candidates[batch][candidate_idx]
            entry_idx = slot_starts[batch][candidate_idx] + offsets
            matches = np.flatnonzero(keys[query_idx] == self._keys[entry_idx])
            yield query_idx[matches], self._order[entry_idx[matches]]

    def _slots(self, keys: np.ndarray, finer: int = 0) -> np.ndarray:
        return (keys >> self._shift - finer).view(np.int64)


def _slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices whose ``sizes`` each sum to roughly ``target_size``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return map(slice, [0, *boundaries], [*boundaries, None])


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based offset."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
