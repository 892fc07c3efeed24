"""Fuzzy keys for 64-bit fingerprints, from the binary Golay code of length 23.

Every 23-bit word lies within three bits of exactly one Golay codeword.  Decoding a
word therefore names it by a 12-bit index that most small errors leave unchanged.  Two
words one bit apart can still decode differently, but then the index of one is among the
indices found by decoding the other and its 23 one-bit neighbours; there are one or six
such indices.  So "equal to within one bit" becomes an equality join.

A fingerprint is cut into three segments of 23, 23 and 18 bits.  If two fingerprints
differ in at most three bits, then either

* one segment is equal and another differs in at most one bit, or
* each segment differs in exactly one bit, so one half of the last segment is equal.

:func:`fuzzy_keys` turns each case into keys, one list per side of the join.  Sharing a key
is necessary, not sufficient: candidates still need their bits counted.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23  # bits of a codeword
CHECK_BITS = 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator polynomial of the code.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 23), (23, 23), (46, 18))  # first bit and width
HALF = 9  # bits of one half of the last segment


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and per remainder the error patterns that lead to a nearby codeword.

    The second table has six columns; a remainder with one pattern has -1 in the other five.
    """
    single = np.zeros(LENGTH, np.int64)
    r = 1
    for i in range(LENGTH):
        single[i] = r
        r <<= 1
        if r >> CHECK_BITS:
            r ^= GENERATOR
    error = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(4):
        for bits in combinations(range(LENGTH), weight):
            error[np.bitwise_xor.reduce(single[list(bits)]) if bits else 0] = sum(1 << b for b in bits)
    near = np.full((1 << CHECK_BITS, 6), -1, np.int64)
    for s in range(1 << CHECK_BITS):
        others = {int(error[s ^ single[i]]) ^ (1 << i) for i in range(LENGTH)} - {int(error[s])}
        near[s, :1 + len(others)] = [int(error[s]), *sorted(others)]
    return single, near


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Indices of the codewords reached from each 23-bit word with at most one bit flipped.

    Returns six columns; the first is the word's own index and -1 fills unused places.
    """
    single, near = _tables()
    words = words.astype(np.int64)
    remainder = np.zeros(len(words), np.int64)
    for i in range(LENGTH):
        remainder ^= ((words >> i) & 1) * single[i]
    patterns = near[remainder]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> CHECK_BITS)


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two key matrices (one row per fingerprint, -1 where unused), for the two sides of a join.

    Any two fingerprints at most three bits apart share a key between the first
    matrix of either one and the second matrix of the other.
    """
    fp = fingerprints.astype(np.uint64)
    parts = [((fp >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [nearby_indices(p) for p in parts]
    left, right = [], []

    def add(tag: int, exact: np.ndarray, wide_left: np.ndarray, wide_right: np.ndarray) -> None:
        for out, index in ((left, wide_left), (right, wide_right)):
            out.append(np.where(index < 0, -1, (tag << 40) | (exact[:, None] << 12) | index))

    pairs = [(x, y) for x in range(3) for y in range(3) if x != y]
    for tag, (x, y) in enumerate(pairs):
        add(tag, parts[x], near[y], near[y][:, :1])
    for half in range(2):
        same = (parts[2] >> (HALF * half)) & ((1 << HALF) - 1)
        tag = len(pairs) + half
        # One bit off in both long segments: each side widens one of them.
        one, two = near[0], near[1]
        left.append(np.where(one < 0, -1, (tag << 40) | (same[:, None] << 24) | (two[:, :1] << 12) | one))
        right.append(np.where(two < 0, -1, (tag << 40) | (same[:, None] << 24) | (two << 12) | one[:, :1]))
    return np.hstack(left), np.hstack(right)
