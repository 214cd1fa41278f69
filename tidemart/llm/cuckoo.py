"""A cuckoo filter over arrays of 64-bit keys: a compact set that can also forget keys."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_KICKS = 500


class CuckooFilter:
    """Marks of 16 bits in buckets of four slots; 0 is a free slot.

    A key may lie in either of two buckets, each found from the other and the mark.
    Keys that were inserted are always found; about one in 10,000 others is too.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots

    @classmethod
    def of_bytes(cls, data: bytes | None, buckets: int) -> CuckooFilter:
        """The filter that ``to_bytes`` gave, or an empty one with ``buckets`` (a power of two)."""
        if data is None:
            return cls(np.zeros((buckets, SLOTS), np.uint16))
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 & (len(self.slots) - 1))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        mark = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return mark, (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been inserted."""
        mark, bucket = self._places(keys)
        found = (self.slots[bucket] == mark[:, None]).any(axis=1)
        return found | (self.slots[self._other(bucket, mark)] == mark[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        """Add different keys; a mark without a free slot pushes another one to its other bucket."""
        mark, bucket = self._places(keys)
        rng = np.random.default_rng(7)
        for _ in range(_KICKS):
            if not len(mark):
                return
            at, first = np.unique(bucket, return_index=True)
            free = self.slots[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), rng.integers(0, SLOTS, len(at)))
            pushed = self.slots[at, slot]
            self.slots[at, slot] = mark[first]
            out = pushed > 0
            mark = np.concatenate((np.delete(mark, first), pushed[out]))
            bucket = np.concatenate((np.delete(bucket, first), self._other(at[out], pushed[out])))
        raise ValueError("the filter is full")

    def remove(self, keys: np.ndarray) -> None:
        """Forget different keys that were inserted before."""
        mark, bucket = self._places(keys)
        while len(mark):
            here = (self.slots[bucket] == mark[:, None]).any(axis=1)
            at = np.where(here, bucket, self._other(bucket, mark))
            match = self.slots[at] == mark[:, None]
            if not match.any(axis=1).all():
                raise ValueError("a key that was never inserted can't be removed")
            _, first = np.unique(at * SLOTS + match.argmax(axis=1), return_index=True)
            self.slots[at[first], match.argmax(axis=1)[first]] = 0
            mark, bucket = np.delete(mark, first), np.delete(bucket, first)
