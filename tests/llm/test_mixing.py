"""Mixing sources to weights, on made-up documents."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adsift.llm import mixing

SCHEMA = "doc_id long, text string, source string"


def documents(seed=3):
    """Made-up documents: one source with a third of them, tiny ones, null and empty values, a long text."""
    r = random.Random(seed)
    names = ["a"] * 40 + ["b", "c", "d", "é", "", None] * 10 + ["tiny"]
    rows = [(i, "w \t\x0b" * r.randint(0, 30), name) for i, name in enumerate(names)]
    return rows + [(500, None, "a"), (501, "", "b"), (502, None, None), (503, "only empty", "x"), (504, "", "empty"),
                   (505, "long word " * 900, "c"), (None, "no id", "b"), (1, rows[1][1], "a")]


def targets(sizes, weights, most=3):
    """Share all words by weight, and the excess over a source's most again by weight, until none is left."""
    total, full = sum(sizes.values()), set()
    while True:
        rate_of = sum(weights[s] for s in sizes if s not in full)
        left = total - sum(most * sizes[s] for s in full)
        out = {s: most * sizes[s] if s in full else left * weights[s] / rate_of for s in sizes}
        over = {s for s in sizes if s not in full and out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def test_mix_reaches_its_targets(spark):
    rows = documents()
    clash = ["size", "total", "number", "weight", "part", "sent"]
    docs = spark.createDataFrame(rows, SCHEMA).select("*", *[F.lit(1).alias(c) for c in clash])
    weights = mixing.weights_in_turn(docs)
    names = sorted({s for _, _, s in rows}, key=lambda s: (s is None, (s or "").encode()))
    want_weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    assert {r.source: r.weight for r in weights.collect()} == want_weights

    sizes, longest = defaultdict(int), defaultdict(int)
    for _, text, source in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += size
        longest[source] = max(longest[source], size)
    mix = mixing.mix_sources(docs, weights)
    got = mix.collect()
    assert len(got) == len(rows)
    want, taken = targets(sizes, want_weights), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken in {r.size * times for times in range(4)}
        taken[r.source] += r.taken
    assert sum(taken.values()) <= sum(sizes.values())
    assert all(abs(taken[s] - want[s]) <= longest[s] for s in sizes)
    again = mixing.mix_sources(docs.repartition(7, "text"), weights).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_budget_weights_and_repeats(spark):
    docs = spark.createDataFrame([(i, "one two", "ab"[i % 2]) for i in range(100)], SCHEMA)
    only_a = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    taken = {r.source: r.words for r in mixing.mix_sources(docs, only_a, budget=50).groupBy("source").agg(F.sum("taken").alias("words")).collect()}
    assert taken == {"a": 50, "b": 0}
    everything = mixing.mix_sources(docs, only_a, budget=10_000, max_repeats=2).where("source = 'a'")
    assert {r.taken for r in everything.collect()} == {4}


def test_nothing_to_mix(spark):
    for rows in ([], [(1, None, "a"), (2, " ", None)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert [r.taken for r in mixing.mix_sources(docs, mixing.weights_in_turn(docs)).collect()] == [0] * len(rows)
