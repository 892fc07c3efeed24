"""Content fingerprints as column expressions.

A fingerprint is the set of 64-bit block features of a payload: the bytes
are cut into consecutive fixed-size blocks from offset 0 (a shorter tail is
ignored) and each block contributes the first 8 bytes of its MD5, read as a
big-endian signed integer.  Copies share every feature; a payload that keeps
a fraction of another's blocks at the same alignment shares that fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adsift import settings as S


def block_features(content: str = "content", block: int = S.BLOCK_BYTES) -> Column:
    """Sorted distinct block features of a binary column; empty when there is no full block."""
    n = f"cast(floor(octet_length({content}) / {block}) as int)"
    feats = (f"transform(sequence(0, {n} - 1), i -> "
             f"cast(conv(substr(md5(substring({content}, i * {block} + 1, {block})), 1, 16), 16, -10) as bigint))")
    return F.when(F.expr(n) > 0, F.sort_array(F.array_distinct(F.expr(feats)))) \
        .otherwise(F.array().cast("array<bigint>"))


def min_overlap(n: Column, percent: int) -> Column:
    """Smallest shared count that is at least ``percent``% of ``n``, in integers."""
    return F.floor((n * F.lit(int(percent)) + F.lit(99)) / F.lit(100)).cast("int")


def enough(shared: Column, n: Column, percent: int) -> Column:
    """``shared`` is at least ``percent``% of ``n``, compared in integers."""
    return shared * F.lit(100) >= n * F.lit(int(percent))
