"""A minimal perfect hash over byte strings, with vectorized construction and lookup.

Keys are hashed into small buckets, and each bucket stores the displacement that maps its keys to free slots
(Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", ESA 2009).
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paygauge.llm.batches import RaggedArray, ranges

_KEYS_PER_BUCKET = 2
# The multipliers of the SplitMix64 generator.
_STEP, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class PerfectHash:
    """Maps n distinct, non-empty ``keys`` to unique slots from 0 to n - 1, so a lookup takes a single probe."""

    def __init__(self, keys: pa.BinaryArray) -> None:
        key_bytes = RaggedArray.from_binary(keys)
        if (
            not len(keys)
            or len(keys.unique()) < len(keys)
            or not key_bytes.lengths.all()
        ):
            raise ValueError(
                "expected at least one key, and none that is empty or repeated"
            )
        self.size = len(keys)
        for seed in count():
            self._factors = np.random.default_rng(seed).integers(
                2**64, size=key_bytes.lengths.max(), dtype=np.uint64
            )
            hashes = self._hash(key_bytes)
            if len(np.unique(hashes)) == self.size:
                break
        self._displacements = np.zeros(-(-self.size // _KEYS_PER_BUCKET), np.int64)
        self._place(hashes)
        self._positions = np.argsort(self.slots(keys))
        self._keys = keys.take(self._positions)

    def slots(self, values: pa.BinaryArray) -> np.ndarray:
        """Return each key's slot. A non-key value no longer than the longest key maps to an arbitrary slot."""
        hashes = self._hash(RaggedArray.from_binary(values))
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def find(self, values: pa.BinaryArray) -> np.ndarray:
        """Return each value's index in the keys, or -1 if absent. Bytes are compared to rule out false positives."""
        candidate_indices = np.flatnonzero(
            pc.binary_length(values).to_numpy() <= len(self._factors)
        )
        candidates = values.take(candidate_indices)
        slots = self.slots(candidates)
        is_match = pc.equal(self._keys.take(slots), candidates).to_numpy(
            zero_copy_only=False
        )
        positions = np.full(len(values), -1)
        positions[candidate_indices[is_match]] = self._positions[slots[is_match]]
        return positions

    def _place(self, hashes: np.ndarray) -> None:
        """Assign displacements, largest buckets first. A single-key bucket stores a free slot's bitwise complement."""
        buckets = self._buckets(hashes)
        occupied = np.zeros(self.size, bool)
        order = np.argsort(buckets)
        bucket_sizes = np.bincount(buckets)[buckets[order]]
        for size in range(bucket_sizes.max(), 1, -1):
            pending = order[bucket_sizes == size].reshape(-1, size)
            while len(pending):
                slots = self._displaced(
                    hashes[pending], self._displacements[buckets[pending]]
                )
                is_first_occurrence = np.zeros(slots.shape, bool)
                is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
                collision_free = (is_first_occurrence & ~occupied[slots]).all(axis=1)
                occupied[slots[collision_free]] = True
                pending = pending[~collision_free]
                self._displacements[buckets[pending[:, 0]]] += 1
        self._displacements[buckets[order[bucket_sizes == 1]]] = ~np.flatnonzero(
            ~occupied
        )

    def _hash(self, key_bytes: RaggedArray) -> np.ndarray:
        byte_positions = ranges(np.zeros(len(key_bytes), np.int64), key_bytes.lengths)
        sums = np.append(
            np.uint64(0),
            np.cumsum(
                (key_bytes.values + np.uint64(1)) * self._factors[byte_positions]
            ),
        )
        return _mix_bits(np.diff(sums[key_bytes.offsets]))

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._displacements))).astype(np.intp)

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        return (
            _mix_bits(hashes + displacements.astype(np.uint64) * _STEP)
            % np.uint64(self.size)
        ).astype(np.intp)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31
