"""Line, exact, near-duplicate and passage deduplication against plain Python versions, on made-up texts."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adsift.llm import exact_dedup, golay, line_dedup, repeats, simhash, suffixes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SENTENCES = ["The café closed early on Monday.", "Nothing in this line is new to anyone!", "short", "",
             "\t  The CAFÉ closed early on Monday. \x0b", "  the cafÉ closed early on monday.", "Ünïcode ÄÖ stays as it is here",
             "A line of exactly 20", "x" * 19]


def documents(n=60, seed=1):
    """Made-up texts with copies, near copies, nulls, empty texts, a long text and a null id."""
    r = random.Random(seed)
    rows = [(i, "\n".join(r.choices(SENTENCES, k=r.randint(1, 6)))) for i in range(n)]
    rows += [(n, None), (n + 1, ""), (n + 2, ""), (n + 3, " \n\t"), (None, "no id here at all, is there?")]
    rows += [(n + 4 + i, rows[i][1]) for i in range(10)]
    return rows + [(n + 20, "Long text. " * 3000), (n + 21, "Long text. " * 3000), (n + 22, "word " * 5000 + "end"), (n + 23, "y" * 9000)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts beside columns whose names the operators use themselves."""
    clash = ["key", "lines", "keys", "text_hash", "recipe", "n", "piece", "fingerprint"]
    return spark.createDataFrame(documents(), "doc_id long, text string").select("*", *[F.lit(1).alias(c) for c in clash])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    for i, text in documents():
        groups[text or ""].append(i)
    want = sorted(((i, max(groups[t or ""], key=lambda x: -1 if x is None else x), len(groups[t or ""]),
                    hashlib.sha256((t or "").encode()).hexdigest()) for i, t in documents()), key=str)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.exact_duplicates(empty).isEmpty()


def test_chunks_give_the_text_back(docs):
    wrong = docs.where(F.array_join(exact_dedup.chunks(F.col("text")), "") != F.col("text"))
    assert wrong.isEmpty()


def test_chunks_with_one_identifier_are_told_apart(docs, monkeypatch):
    """The first seed is made to give every chunk the same identifier."""
    real, seeds = exact_dedup.chunk_id, set()

    def weak(chunk, half, seed):
        seeds.add(seed)
        return F.lit(0).cast("long") + F.length(chunk) * 0 if seed == 0 else real(chunk, half, seed)

    want = exact_dedup.exact_duplicates(docs).collect()
    monkeypatch.setattr(exact_dedup, "chunk_id", weak)
    assert sorted(exact_dedup.exact_duplicates(docs).collect(), key=str) == sorted(want, key=str)
    assert seeds == {0, 1}


def test_shared_lines_stay_in_the_last_document(docs, empty):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    rows, holders = documents(), defaultdict(list)
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= 20:
                holders[k].append(-1 if i is None else i)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or max(holders[key(x)]) == (-1 if i is None else i)]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [tuple(r) for r in line_dedup.drop_shared_lines(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and sum(r[3] for r in got) > 50
    assert line_dedup.drop_shared_lines(empty).isEmpty()


def plain_fingerprint(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable over links of at most three bits, by repeated merging."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_near_duplicates(spark, empty):
    r = random.Random(7)
    words = [f"Wörd{i}" for i in range(50)]
    base = [r.choice(words) for _ in range(400)]
    rows = [(0, None), (1, "one"), (2, "one two"), (3, "ONE\ttwo")]
    for i in range(4, 40):
        copy = list(base)
        for _ in range(r.randint(0, 6)):
            copy[r.randrange(400)] = r.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(i, " ".join(r.choices(words, k=200))) for i in range(40, 60)]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    assert len(set(groups.values())) < 50
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert simhash.near_duplicates(empty).isEmpty()


def test_chains_of_links_are_one_group(spark):
    """A made-up chain in which only neighbours are linked."""
    from adsift.llm.components import connected_components
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 202), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 101)} | {201: 200, 202: 200}


def test_fingerprints_three_bits_apart_share_a_key():
    r = np.random.default_rng(3)
    one = r.integers(0, 1 << 63, 20_000, dtype=np.uint64) * 2 + r.integers(0, 2, 20_000, dtype=np.uint64)
    for flips in range(4):
        two = one.copy()
        for _ in range(flips):
            two ^= np.uint64(1) << r.integers(0, 64, len(one)).astype(np.uint64)
        left, right = golay.fuzzy_keys(one)[0], golay.fuzzy_keys(two)[1]
        shared = np.zeros(len(one), bool)
        for column in right.T:
            shared |= ((left == column[:, None]) & (left >= 0)).any(axis=1)
        assert shared.all()


def test_suffix_arrays():
    r = random.Random(5)
    for _ in range(500):
        data = bytes(r.choices(b"ab c"[:r.randint(1, 4)], k=r.randint(0, 60)))
        assert suffixes.suffix_array(data, len(data)).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("many_pieces", [1000, 3])
def test_repeated_passages(spark, empty, many_pieces):
    """With few pieces allowed per anchor, most anchors are cut up."""
    r, size = random.Random(2), 48
    words = ["".join(r.choices("abcdeé ", k=r.randint(2, 9))) for _ in range(40)]
    base = "".join(r.choices(words, k=100))
    rows = [(i, "".join(r.choices(words, k=r.randint(0, 40))) + base[r.randint(0, 100):r.randint(100, 400)]) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a" * 3000), (203, "ab" * 700), (204, base), (205, base), (206, "abcdefghijklmnop" * 12)]
    seen = Counter(b[s:s + size] for _, t in rows for b in [(t or "").encode()] for s in range(len(b) - size + 1))
    want = {}
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for s in range(len(data) - size + 1):
            if seen[data[s:s + size]] > 1:
                gone.update(range(s, s + size))
        want[i] = bytes(b for at, b in enumerate(data) if at not in gone), sum(at - 1 not in gone for at in gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("anchor", F.lit(1))
    got = repeats.drop_repeats(docs, window=size, many_pieces=many_pieces).collect()
    assert {x.doc_id: (bytes(x.kept), len(x.spans)) for x in got} == want
    assert all(x.n_bytes - sum(s.stop - s.start for s in x.spans) == len(x.kept) for x in got)
    assert repeats.drop_repeats(empty).isEmpty()


def test_a_passage_of_many_documents_and_a_text_that_repeats_itself(spark):
    r, size = random.Random(8), 400
    notice = "".join(r.choices("abcdefgh ", k=520))
    rows = [(i, "".join(r.choices("abcdefgh ", k=r.randint(0, 200))) + notice[r.choice([0, 0, 0, 40]):]
             + "".join(r.choices("abcdefgh ", k=r.randint(0, 200)))) for i in range(1500)]
    seen = Counter(hash(t[s:s + size]) for _, t in rows for s in range(len(t) - size + 1))
    want = {}
    for i, text in rows:
        gone = set()
        for s in range(len(text) - size + 1):
            if seen[hash(text[s:s + size])] > 1:
                gone.update(range(s, s + size))
        want[i] = len(gone)
    assert min(want.values()) >= 480
    rows += [(2000, "It goes on and on. " * 1_000_000), (2001, "x" * 1_000_000 + "the end")]
    got = repeats.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {x.doc_id: len(x.kept) for x in got}
    assert left.pop(2000) == 0 and left.pop(2001) == 7
    assert left == {i: len(text) - want[i] for i, text in rows[:1500]}
