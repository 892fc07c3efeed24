"""Suffix arrays by two-stage sorting, and the windows that occur more than once."""

from __future__ import annotations

import numpy as np


def _before_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is greater than the one that starts a byte later."""
    change = np.zeros(len(text), np.int8)
    change[:-1] = np.sign(text[:-1].astype(np.int16) - text[1:])
    change[-1] = 1  # the empty suffix is the smallest
    # Equal bytes take the answer of the next change, found by a running minimum from the right.
    at = np.where(change != 0, np.arange(len(text)), len(text) - 1)
    return change[np.minimum.accumulate(at[::-1])[::-1]] > 0


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Positions of all suffixes, sorted by their first ``depth`` bytes at least.

    Only suffixes smaller than their successors are sorted directly.  The others are put in place
    by a scan over the buckets of equal first bytes: when a suffix is met in order, the
    one that starts a byte earlier is next in its own bucket.
    """
    text = np.frombuffer(data, np.uint8)
    if not len(text):
        return np.arange(0)
    greater = _before_smaller(text)
    direct = np.flatnonzero(~greater)
    # Sorting by the first eight bytes leaves the full comparison little to do.
    first = np.ndarray(text.shape, ">u8", data + bytes(7), strides=(1,))[direct].astype(np.uint64)
    string = data.decode("latin-1")  # compares as its bytes do, only faster
    direct = np.array(sorted(direct[np.argsort(first)].tolist(), key=lambda i: string[i:i + depth]), np.int64)
    limits = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(found: np.ndarray) -> None:
        earlier = found[found > 0] - 1
        earlier = earlier[greater[earlier]]
        first = text[earlier]
        order = np.argsort(first, kind="stable")
        earlier, first = earlier[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(earlier, cuts):
            if len(part):
                induced[text[part[0]]].append(part)

    induce(np.array([len(text)]))
    out = []
    for byte in range(256):
        at = 0
        while at < len(induced[byte]):  # a run of one byte adds to its own bucket
            induce(induced[byte][at])
            at += 1
        own = direct[limits[byte]:limits[byte + 1]]
        induce(own)
        out += [*induced[byte], own]
    return np.concatenate(out)


def repeated_windows(pieces: list[bytes], size: int) -> list[np.ndarray]:
    """For each piece, whether the window of ``size`` bytes at each position also starts anywhere else.

    Windows lie within a piece.
    """
    data = b"".join(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths)
    room = np.repeat(ends, lengths) - np.arange(len(data))
    order = suffix_array(data, size)
    order = order[room[order] >= size]
    # Common prefixes of neighbours, eight bytes at a time, as long as they agree.
    words = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    same = np.arange(max(0, len(order) - 1))
    for at in [*range(0, size - 7, 8), size - 8]:
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    repeated = np.zeros(len(data), bool)
    repeated[order[same]] = repeated[order[same + 1]] = True
    return [repeated[end - length:end - size + 1] if length >= size else repeated[:0]
            for end, length in zip(ends.tolist(), lengths.tolist())]
