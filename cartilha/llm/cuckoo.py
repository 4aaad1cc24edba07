"""One shard of the digest index: a cuckoo filter (Fan et al., 2014) and the keys inserted into it."""

from __future__ import annotations

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_LOAD_FACTOR = 0.95
_MAX_EVICTIONS = 500


class FilterOverflow(Exception):
    """Raised when a fingerprint cannot be inserted. The filter is then incomplete and must be rebuilt."""


def _first_index_per_bucket(buckets: np.ndarray) -> np.ndarray:
    return np.unique(buckets, return_index=True)[1]


class CuckooFilter:
    """Stores 16-bit fingerprints of 64-bit keys, each in one of two buckets. False positive rate: about 1 in 8,000."""

    def __init__(self, slots: bytes) -> None:
        self._slots = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def with_room_for(cls, keys: int) -> CuckooFilter:
        n_buckets = 1 << int(keys / _MAX_LOAD_FACTOR / _SLOTS_PER_BUCKET).bit_length()
        return cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))

    @property
    def capacity(self) -> int:
        return self._slots.size

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def home(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 16) & (len(self._slots) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets = self.home(keys)
        fingerprints = self._fingerprints(keys)
        return (
            self._holding(buckets, fingerprints)
            | self._holding(self._other(buckets, fingerprints), fingerprints)
        ).any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Insert distinct new keys. Each pass inserts one fingerprint per bucket, evicting another if it is full."""
        if np.count_nonzero(self._slots) + len(keys) > _MAX_LOAD_FACTOR * self.capacity:
            raise FilterOverflow
        buckets = self.home(keys)
        fingerprints = self._fingerprints(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                return
            selected = _first_index_per_bucket(buckets)
            is_free = self._slots[buckets[selected]] == 0
            eviction_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(selected))
            target_slots = buckets[selected], np.where(
                is_free.any(axis=1), is_free.argmax(axis=1), eviction_slots
            )
            fingerprints[selected], self._slots[target_slots] = (
                self._slots[target_slots],
                fingerprints[selected],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints > 0]
            fingerprints = fingerprints[fingerprints > 0]
        raise FilterOverflow

    def remove(self, keys: np.ndarray) -> None:
        """Delete distinct, previously inserted keys. Keys that share a fingerprint each remove one copy of it."""
        buckets = self.home(keys)
        fingerprints = self._fingerprints(keys)
        for _ in range(2):
            for slot in range(_SLOTS_PER_BUCKET):
                matches = np.flatnonzero(self._slots[buckets, slot] == fingerprints)
                matches = matches[_first_index_per_bucket(buckets[matches])]
                self._slots[buckets[matches], slot] = 0
                buckets = np.delete(buckets, matches)
                fingerprints = np.delete(fingerprints, matches)
            buckets = self._other(buckets, fingerprints)

    @staticmethod
    def _fingerprints(keys: np.ndarray) -> np.ndarray:
        # Zero marks a free slot.
        return np.maximum(keys & 0xFFFF, 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints * 0x9E3779B1 >> 13)) & (len(self._slots) - 1)

    def _holding(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return self._slots[buckets] == fingerprints[:, None]


class Shard:
    """A cuckoo filter, the live ``keys`` used to rebuild it on overflow, and the candidate duplicates (``hits``)."""

    def __init__(
        self, cuckoo: CuckooFilter, keys: np.ndarray, hits: np.ndarray
    ) -> None:
        self.cuckoo = cuckoo
        self.keys = keys
        self.hits = hits

    def admit(self, incoming_keys: np.ndarray) -> None:
        """Probe each key, inserting misses as new keys and recording hits for a later text comparison."""
        while len(incoming_keys):
            is_hit = self.cuckoo.contains(incoming_keys)
            self.hits, incoming_keys = (
                np.union1d(self.hits, incoming_keys[is_hit]),
                incoming_keys[~is_hit],
            )
            # Duplicate keys share a bucket, so they are handled in separate passes and the later one is a hit.
            selected = _first_index_per_bucket(self.cuckoo.home(incoming_keys))
            self._store(incoming_keys[selected])
            incoming_keys = np.delete(incoming_keys, selected)
        # A false positive needs its own fingerprint, or deleting the colliding key would remove it too.
        self._store(np.setdiff1d(self.hits, self.keys, assume_unique=True))

    def retire(self, keys: np.ndarray) -> None:
        delete_mask = np.isin(self.keys, keys)
        self.cuckoo.remove(self.keys[delete_mask])
        self.keys, self.hits = self.keys[~delete_mask], np.setdiff1d(self.hits, keys)

    def _store(self, new_keys: np.ndarray) -> None:
        self.keys = np.concatenate([self.keys, new_keys])
        while True:
            try:
                return self.cuckoo.add(new_keys)
            except FilterOverflow:
                self.cuckoo = CuckooFilter.with_room_for(
                    max(self.cuckoo.capacity, len(self.keys))
                )
                new_keys = self.keys
