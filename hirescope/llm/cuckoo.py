"""A vectorized cuckoo filter for 64-bit hashes.

It has no false negatives, has a false-positive rate of about 1 in 10,000, and supports deletion.
"""

from dataclasses import dataclass

import numpy as np

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD = 0.75
_MAX_EVICTIONS = 500


@dataclass(frozen=True)
class CuckooFilter:
    """A table of 16-bit fingerprints with a power-of-two bucket count. 0 marks an empty slot."""

    slots: np.ndarray

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct hashes, leaving spare capacity."""
        num_buckets = (
            1 << int(len(hashes) / _SLOTS_PER_BUCKET / _INITIAL_LOAD).bit_length()
        )
        while not (
            cuckoo_filter := cls(np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2"))
        ).add(hashes):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of `to_bytes`."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialize the slots in bucket order."""
        return self.slots.tobytes()

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each hash's fingerprint is in either of its two candidate buckets."""
        buckets, fingerprints = self._places(hashes)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert hashes not yet present. Return False if the filter is full and must be rebuilt."""
        buckets, fingerprints = self._places(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket and retry evicted ones in their alternate bucket.
            target_buckets, insert_indices = np.unique(buckets, return_index=True)
            is_empty = self.slots[target_buckets] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets))
            slot = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            evicted = self.slots[target_buckets, slot].astype(np.int64)
            self.slots[target_buckets, slot] = fingerprints[insert_indices]
            buckets[insert_indices], fingerprints[insert_indices] = (
                self._other(target_buckets, evicted),
                evicted,
            )
            buckets = buckets[fingerprints > 0]
            fingerprints = fingerprints[fingerprints > 0]
        return not len(fingerprints)

    def remove(self, hashes: np.ndarray) -> None:
        """Delete hashes from the filter. Deleting a non-member can cause false negatives."""
        buckets, fingerprints = self._places(hashes)
        for _ in range(2):
            for slot in range(_SLOTS_PER_BUCKET):
                matches = np.flatnonzero(self.slots[buckets, slot] == fingerprints)
                # Colliding members occupy separate slots, so each deletion must clear only one.
                target_buckets, first_indices = np.unique(
                    buckets[matches], return_index=True
                )
                self.slots[target_buckets, slot] = 0
                buckets = np.delete(buckets, matches[first_indices])
                fingerprints = np.delete(fingerprints, matches[first_indices])
            buckets = self._other(buckets, fingerprints)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & (len(self.slots) - 1), (hashes >> 32) % 0xFFFF + 1

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints * 0x5BD1E9955BD1 >> 16)) & (len(self.slots) - 1)
