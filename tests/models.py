"""Small sequential models of order-dependent rules, written straight from their definitions."""

import hashlib
import struct


def block_features(b: bytes, block: int = 32) -> set:
    return {struct.unpack(">q", hashlib.md5(b[i * block:(i + 1) * block]).digest()[:8])[0]
            for i in range(len(b) // block)}


def matches(a: set, b: set, pa: int = 22, pb: int = 22) -> bool:
    s = len(a & b)
    return bool(a) and bool(b) and s * 100 >= pa * len(a) and s * 100 >= pb * len(b)


def digest_id(m: str) -> str:
    return f"{m[:8]}-{m[8:12]}-{m[12:16]}-{m[16:20]}-{m[20:]}"


def match_or_register(items: list, entries: list) -> dict:
    """items: [(key, features)] in order; entries: [(seq, meta_id, features)]."""
    entries = sorted(entries)
    top = max([s for s, _, _ in entries], default=0)
    base = top
    out = {}
    for key, f in items:
        hit = next(((s, m) for s, m, e in entries if matches(f, e)), None)
        if hit:
            out[key] = (hit[1], "matched_index" if hit[0] <= base else "matched_item")
        else:
            top += 1
            entries.append((top, digest_id(key), f))
            out[key] = (digest_id(key), "registered")
    return out


def anchor_roles(rows: list, window: int = 60) -> dict:
    """rows: [(id, key, day, ok)]; returns id -> (role, root_id)."""
    out = {}
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, rs in by_key.items():
        root = None
        for rid, _k, day, ok in sorted(rs, key=lambda r: (r[2], r[0])):
            if root is not None and (day - root[1]).days <= window:
                out[rid] = ("borrower", root[0])
            elif ok:
                root = (rid, day)
                out[rid] = ("root", rid)
            else:
                out[rid] = ("failed", None)
    return out
