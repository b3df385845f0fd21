"""Cuckoo filters: compact sets of 64-bit keys that also support deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 500


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class CuckooFilter:
    """A table of 16-bit fingerprints, each in one of two buckets of four slots.

    `contains` never misses a key that was inserted; about one absent key in
    10,000 is reported as present.  Delete only keys that were inserted.
    """

    def __init__(self, buckets: int = 1024, content: bytes | None = None):
        """``buckets`` must be a power of two."""
        self.slots = np.frombuffer(content, "<u2").reshape(-1, SLOTS).copy() if content is not None \
            else np.zeros((buckets, SLOTS), "<u2")
        self.mask = np.uint64(len(self.slots) - 1)

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        return cls(1 << max(4, int(np.ceil(np.log2(max(keys, 1) / (SLOTS * 0.8))))))

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket of each key."""
        mixed = _mix(keys.astype("i8").view("u8"))
        mark = (mixed >> np.uint64(48)) | np.uint64(1)
        first = (mixed >> np.uint64(8)) & self.mask
        return mark.astype("u2"), first, first ^ (_mix(mark) & self.mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self.places(keys)
        return ((self.slots[first] == mark[:, None]) | (self.slots[second] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False when the table is too full, after which it must be built anew."""
        for mark, first, second in zip(*self.places(keys)):
            for bucket in (first, second):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if free.size:
                    self.slots[bucket, free[0]] = mark
                    break
            else:
                if not self._make_room(mark, second):
                    return False
        return True

    def _make_room(self, mark: np.uint16, bucket: np.uint64) -> bool:
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            mark, self.slots[bucket, slot] = self.slots[bucket, slot], mark
            bucket = bucket ^ (_mix(np.array([mark], "u8"))[0] & self.mask)
            free = np.flatnonzero(self.slots[bucket] == 0)
            if free.size:
                self.slots[bucket, free[0]] = mark
                return True
        return False

    def delete(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*self.places(keys)):
            for bucket in (first, second):
                held = np.flatnonzero(self.slots[bucket] == mark)
                if held.size:
                    self.slots[bucket, held[0]] = 0
                    break

    def tobytes(self) -> bytes:
        return self.slots.tobytes()


def build(keys: np.ndarray) -> CuckooFilter:
    """A filter that holds all keys, doubled in size until they fit."""
    made = CuckooFilter.sized_for(len(keys))
    while not made.insert(keys):
        made = CuckooFilter(2 * len(made.slots))
    return made
