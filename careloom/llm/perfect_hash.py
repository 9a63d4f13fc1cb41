"""Minimal perfect hashing: map ``n`` known keys to slots 0 to ``n - 1`` without collisions.

Uses the hash-and-displace algorithm of Belazzougui, Botelho and Dietzfelbinger (2009). Keys are
hashed into buckets, and each bucket stores a displacement that maps its keys to free slots.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from careloom.llm.arrays import hash_strings, lengths_to_offsets, mix_hashes

TRIAL_BATCH_SIZE = 32


class PerfectHash:
    """Map distinct byte-string keys to unique slots. Unknown strings map to arbitrary slots."""

    def __init__(self, keys: pa.Array) -> None:
        if len(keys) == 0 or len(keys.unique()) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and none twice")
        self._size = len(keys)
        for self._seed in count():
            hashes = hash_strings(keys, self._seed)
            if len(np.unique(hashes)) == self._size:
                break

        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=self._size)
        offsets = lengths_to_offsets(bucket_sizes)
        hashes = hashes[np.argsort(buckets)]
        self._displacements = np.zeros(self._size, np.int32)
        is_free = np.ones(self._size, bool)
        for bucket in np.argsort(-bucket_sizes)[: np.count_nonzero(bucket_sizes > 1)]:
            bucket_hashes = hashes[offsets[bucket] : offsets[bucket + 1]]
            self._displacements[bucket], assigned_slots = self._place(
                bucket_hashes, is_free
            )
            is_free[assigned_slots] = False
        # Single-key buckets need no search: store a free slot directly, encoded as a negative number.
        self._displacements[bucket_sizes == 1] = ~np.flatnonzero(is_free)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return each string's slot. The caller must verify that the key in that slot matches."""
        hashes = hash_strings(strings, self._seed)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def _place(
        self, bucket_hashes: np.ndarray, is_free: np.ndarray
    ) -> tuple[int, np.ndarray]:
        """Return the first displacement mapping a bucket to distinct free slots, and those slots."""
        for start in count(0, TRIAL_BATCH_SIZE):
            candidates = np.arange(start, start + TRIAL_BATCH_SIZE)
            slots = np.sort(self._displaced(bucket_hashes, candidates[:, None]))
            is_valid = is_free[slots].all(axis=1) & np.diff(slots).all(axis=1)
            if is_valid.any():
                return candidates[is_valid.argmax()], slots[is_valid.argmax()]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return self._buckets(mix_hashes(hashes + displacements.astype(np.uint64)))
