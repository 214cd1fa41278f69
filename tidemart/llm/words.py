"""Words of a text: the longest runs of bytes other than blanks (space, tab to carriage return)."""

from __future__ import annotations

import numpy as np

BLANK = r"\x20\x09-\x0D"


def split_words(text: bytes | None) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words joined by one space, and where each starts and ends in that."""
    joined = b" ".join((text or b"").split())
    if not joined:
        return b"", np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return joined, np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(joined)]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order; sorting beats hashing on arrays this short."""
    ordered = np.sort(values)
    return ordered[np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))] if len(ordered) else ordered
