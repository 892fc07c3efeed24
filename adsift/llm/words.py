"""Hashes of words and of runs of words, computed for a whole text at once.

A word is a run of digits, letters A-Z in either case, and characters outside ASCII.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np

# Digits, letters and everything outside ASCII, once A-Z are in lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# The same words in a text whose letters keep their case, for Spark.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15  # an odd number, so that it has an inverse modulo 2^64
_BLOCK = 1 << 16  # bytes after which the powers begin again


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.array([1] + [base] * (_BLOCK - 1), np.uint64))
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of ``text``, which is UTF-8 with A-Z in lower case."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[raw], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers()
    # Powers repeat every block; a word that crosses into the next block is hashed byte by byte.
    sums = np.zeros(len(raw) + 1, np.uint64)
    for at in range(0, len(raw), _BLOCK):
        part = raw[at:at + _BLOCK]
        sums[at + 1:at + 1 + len(part)] = (part + np.uint64(1)) * powers[:len(part)]
    np.cumsum(sums, out=sums)
    hashes = (sums[ends] - sums[starts]) * inverse[starts % _BLOCK]
    for i in np.flatnonzero(starts // _BLOCK != (ends - 1) // _BLOCK):
        value = 0
        for byte in reversed(text[starts[i]:ends[i]]):
            value = (value * _BASE + byte + 1) % (1 << 64)
        hashes[i] = value
    return _mixed(hashes)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    count = max(0, len(words) - size + 1)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + count]
    return _mixed(total)
