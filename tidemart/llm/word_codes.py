"""Hashes of words and of word sequences, for a whole text at once.

A sequence's hash is a polynomial of its parts' codes modulo 2**64. Running sums
of the terms give the hash of every sequence of a given length by one subtraction.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tidemart.llm.words import split_words

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def sequence_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per sequence ``codes[start:end]``, wherever it lies."""
    bits = max(12, len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, bits)[: len(codes)], out=sums[1:])
    x = (sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts]
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_codes(text: bytes | None) -> np.ndarray:
    """A 64-bit code for every word of ``text``."""
    joined, starts, ends = split_words(text)
    return sequence_hashes(np.frombuffer(joined, np.uint8).astype(np.uint64) + np.uint64(1), starts, ends)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive codes."""
    starts = np.arange(max(0, len(codes) - length + 1))
    return sequence_hashes(codes, starts, starts + length)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:])
