"""Divergence of sources against a plain count, on made-up documents."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from adsift.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(seed=5):
    """Made-up documents in several languages, with nulls, empty texts, repeated rows and a long text."""
    r = random.Random(seed)
    words = ["the", "The", "café", "CAFÉ", "Über", "x1y", "tail-end", "naïve", "日本", "a\x00b", "rare"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(r.choices(words, k=r.randint(0, 25))), r.choice(["en", "fr"]), r.choice(["s1", "s2", "é", None])) for i in range(80)]
    rows += [(100, None, None, None), (101, "", "en", "silent"), (102, "12 34", "en", "s1"), (103, "once", "de", "s1"), (104, "twice", "de", "s2")]
    return rows + rows[:3] + [(105, "long text the " * 4000, "fr", "s1")]


def plain(rows, top):
    """The same figures with dictionaries and whole numbers of any size."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang or ""].add(source or "")
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        of = {s: share(counts[lang, s]) for s in sources}
        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((of[s][t] - of[o][t]) ** 2 // of[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((of[s][t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect())


def test_divergence(spark, monkeypatch):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit(1).alias(c) for c in ("term", "count", "docs", "shard", "total")])
    want = plain(rows, 200)
    assert rows_of(divergence.source_divergence(docs)) == want
    # Many small shards and short reports give the same figures.
    monkeypatch.setattr(divergence, "SHARD_ROWS", 10)
    assert rows_of(divergence.source_divergence(docs.repartition(5), top_terms=4)) == plain(rows, 4)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_shares_of_large_totals():
    counts, total = np.array([0, 5, 3 * 10**12, 9 * 10**14]), 9 * 10**14 + 7
    assert divergence.shares(counts, np.array([total])).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_long_texts_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(divergence, "SLICE_BYTES", 10)
    texts = ["a" * 30, "", "bb", "c" * 9, "d"]
    slices = [s["text"].to_pylist() for s in divergence._slices(pa.RecordBatch.from_pydict({"text": texts}))]
    assert sum(slices, []) == texts
    assert all(len(s) == 1 or len("".join(s)) <= 10 for s in slices)
