"""Winnowing texts into seeds, and extending the seeds that match. Both run inside tasks.

Of all short runs of words in a window, the one with the least hash is its *seed*, and that hash is
its *anchor* (Schleimer et al. 2003). Nothing outside the window has a say, so equal windows have
the same seed at the same place. Neighbouring windows mostly share their seed, and together they
are its *context*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from graincast.llm.batches import iter_word_chunks

# A longer word is compared by its SHA-256, which bounds the bytes of a context.
MAX_WORD_BYTES = 64


class Seeds(NamedTuple):
    """The seeds among some ``words`` of a text, the first of which is its word number ``first``.

    Seed ``i`` starts at ``words[places[i]]``, and its context is ``words[starts[i]:stops[i]]``.
    """

    first: int
    words: list[bytes]
    anchors: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class Winnower:
    """Chooses a seed of ``seed_words`` in every window of ``window_words``."""

    window_words: int
    seed_words: int

    @property
    def reach(self) -> int:
        """How many words a window has beside its seed."""
        return self.window_words - self.seed_words

    def with_longer_seeds(self) -> Winnower:
        """The winnower with a quarter of the reach. At last a seed is its whole window."""
        return replace(self, seed_words=self.window_words - self.reach // 4)

    def seeds(self, text: bytes) -> Iterator[Seeds]:
        """The seeds of a text, a bounded number of words at a time. A short text has none."""
        for first, _, words in iter_word_chunks(text, overlap=self.window_words - 1):
            if len(words) < self.window_words:
                continue
            if max(map(len, words)) > MAX_WORD_BYTES:
                words = [_hash_long_word(word) for word in words]
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, words), np.uint64, len(words)
            )
            grams = (
                sliding_window_view(hashes.view(np.int64), self.seed_words)
                @ self._factors
            )
            chosen = sliding_window_view(grams, self.reach + 1).argmin(axis=1)
            chosen += np.arange(len(chosen))
            places, starts, windows = np.unique(
                chosen, return_index=True, return_counts=True
            )
            stops = starts + windows + self.window_words - 1
            yield Seeds(first, words, grams[places], places, starts, stops)

    def extend(
        self,
        cells: np.ndarray,
        owners: np.ndarray,
        leads: np.ndarray,
        contexts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The windows of each context that a smaller owner in its cell has too, and the others.

        Context ``i`` has ``leads[i]`` words before its seed. In both results, column ``j`` is the
        window that starts ``reach - j`` words before the seed, if the context has it.

        The contexts that match so far form a class, and each further word to the left or the right
        splits the classes. So all matches are extended at once, and no pair is ever formed.
        """
        words = pc.split_pattern(contexts, " ")
        edges = words.offsets.to_numpy()
        codes = words.flatten().dictionary_encode().indices.to_numpy()

        def take_in(classes: np.ndarray, step: int) -> np.ndarray:
            at = edges[:-1] + leads + step
            is_inside = (edges[:-1] <= at) & (at < edges[1:])
            return _refine_classes(
                classes, np.where(is_inside, codes.take(at, mode="clip") + 1, 0)
            )

        seeded = reduce(
            take_in, range(self.seed_words), np.unique_inverse(cells).inverse_indices
        )
        leftwards = list(
            accumulate(range(-1, -self.reach - 1, -1), take_in, initial=seeded)
        )
        rightwards = accumulate(
            range(self.seed_words, self.window_words), take_in, initial=seeded
        )

        is_later = np.zeros((len(cells), self.reach + 1), bool)
        for column, (left, right) in enumerate(
            zip(leftwards[::-1], rightwards, strict=True)
        ):
            classes, earliest = _refine_classes(left, right), np.full(
                len(cells), owners.max()
            )
            np.minimum.at(earliest, classes, owners)
            is_later[:, column] = owners > earliest[classes]
        starts = (leads - self.reach)[:, None] + np.arange(self.reach + 1)
        exists = (starts >= 0) & (starts + self.window_words <= np.diff(edges)[:, None])
        return exists & is_later, exists & ~is_later

    @cached_property
    def _factors(self) -> np.ndarray:
        factors = (
            xxhash.xxh64_intdigest(b"", place) | 1 for place in range(self.seed_words)
        )
        return np.fromiter(factors, np.uint64).view(np.int64)


def _hash_long_word(word: bytes) -> bytes:
    return (
        word
        if len(word) <= MAX_WORD_BYTES
        else b"#" + sha256(word).hexdigest().encode()
    )


def _refine_classes(classes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of class and code."""
    return np.unique_inverse(classes * (int(codes.max()) + 1) + codes).inverse_indices
