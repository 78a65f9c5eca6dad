"""A vectorised cuckoo filter (Fan et al. 2014) that operates on arrays of 64-bit keys.

Each key is stored as a 16-bit tag in one of two buckets. The filter never undercounts a key
(insertions minus deletions), and overcounts by one for about one key in 10,000.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
# Load factor limits for a new filter and for inserts. Above MAX_LOAD, evictions rarely terminate.
INITIAL_LOAD, MAX_LOAD = 0.75, 0.93
_MAX_EVICTION_ROUNDS = 500


class CuckooFilter:
    """Filter with a power-of-two bucket count and ``SLOTS`` tags each. 0 marks an empty slot."""

    def __init__(self, table: bytes) -> None:
        self._slots = np.frombuffer(table, "<u2").copy()
        self._bucket_mask = len(self._slots) // SLOTS - 1

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from ``keys`` with spare capacity, doubling its size until they fit."""
        num_buckets = 2
        while True:
            if len(keys) <= num_buckets * SLOTS * INITIAL_LOAD:
                cuckoo_filter = cls(bytes(num_buckets * SLOTS * 2))
                if cuckoo_filter.insert(keys):
                    return cuckoo_filter
            num_buckets *= 2

    def to_bytes(self) -> bytes:
        """Serialize the table in the format the constructor accepts."""
        return self._slots.tobytes()

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Count the stored tags that match each key."""
        buckets, tags = self._locate(keys)
        return (self._slots[self._places(buckets, tags)] == tags[:, None]).sum(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add one tag per key. Return False on overflow; tags may be lost, so rebuild the filter."""
        if np.count_nonzero(self._slots) + len(keys) > MAX_LOAD * len(self._slots):
            return False
        buckets, tags = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS):
            if not len(tags):
                break
            candidates = self._places(buckets, tags)
            scores = (self._slots[candidates] == 0) + rng.random(
                candidates.shape, np.float32
            ) / 2
            claimed_slots, winners = _resolve_slot_conflicts(candidates, scores)
            self._slots[claimed_slots], tags[winners] = (
                tags[winners],
                self._slots[claimed_slots],
            )
            buckets[winners] = claimed_slots // SLOTS
            buckets = buckets[tags != 0]
            tags = tags[tags != 0]
        return not len(tags)

    def delete(self, keys: np.ndarray) -> None:
        """Remove one tag per key. Each key must be present, or another key's tag may be removed."""
        buckets, tags = self._locate(keys)
        while len(tags):
            candidates = self._places(buckets, tags)
            matches = self._slots[candidates] == tags[:, None]
            if not matches.any(axis=1).all():
                raise KeyError("A key to delete is not in the filter.")
            claimed_slots, winners = _resolve_slot_conflicts(candidates, matches)
            self._slots[claimed_slots] = 0
            buckets = np.delete(buckets, winners)
            tags = np.delete(tags, winners)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> 16 & self._bucket_mask, np.maximum(keys & 0xFFFF, 1).astype(
            "<u2"
        )

    def _places(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """Return the slots in each tag's two buckets. A bucket and the tag determine the other."""
        alt_buckets = (
            buckets ^ (tags.astype(np.int64) * 0x5BD1E995 >> 8 | 1) & self._bucket_mask
        )
        return np.hstack(
            [b[:, None] * SLOTS + np.arange(SLOTS) for b in (buckets, alt_buckets)]
        )


def _resolve_slot_conflicts(
    candidates: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pick each row's top-scoring slot. Return the distinct slots and the first row to pick each."""
    return np.unique(
        candidates[np.arange(len(candidates)), scores.argmax(axis=1)], return_index=True
    )
