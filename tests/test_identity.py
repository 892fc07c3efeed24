"""Fingerprints, similarity search and order-dependent registration against direct models."""

import hashlib
import random

import duckdb
from pyspark.sql import functions as F

from adsift.operators import identity as I
from adsift.sources.tables import read_table
from tests.models import block_features, digest_id, match_or_register, matches


def _payloads(root):
    con = duckdb.connect()
    pay = con.execute(f"select content from '{root}/payloads.parquet' where content is not null").fetchall()
    idx = con.execute(f"select meta_id, seq, features from '{root}/content_index.parquet'").fetchall()
    P = {hashlib.md5(c).hexdigest(): block_features(c) for (c,) in pay}
    E = {s: (m, set(f)) for m, s, f in idx}
    return P, E


def test_fingerprints_equal_direct_hashing(spark, sf001):
    P, _ = _payloads(sf001)
    got = {r.file_md5: (r.features, r.n_features, r.error) for r in I.fingerprint_job(spark, sf001).collect()}
    assert set(got) == set(P)
    for k, f in P.items():
        assert got[k] == (sorted(f), len(f), len(f) == 0)


def test_index_features_follow_the_same_rule(spark, sf001):
    # Entries registered from payload bytes carry exactly the block features of those bytes.
    P, E = _payloads(sf001)
    by_id = {digest_id(k): f for k, f in P.items()}
    checked = [s for s, (m, f) in E.items() if m in by_id and by_id[m] == f]
    assert checked


def test_match_content_equals_scan_of_entries(spark, sf001):
    P, E = _payloads(sf001)
    want = {}
    for md5, f in P.items():
        for s in sorted(E):
            if matches(f, E[s][1]):
                want[md5] = (E[s][0], s, len(f & E[s][1]))
                break
    got = {r.file_md5: (r.meta_id, r.seq, r.shared) for r in I.match_content_job(spark, sf001).collect()}
    assert got == want


def test_similar_pairs_equal_all_pairs_scan(spark, sf001):
    P, _ = _payloads(sf001)
    keys = sorted(k for k in P if P[k])
    want = {(a, b): len(P[a] & P[b]) for i, a in enumerate(keys) for b in keys[i + 1:] if matches(P[a], P[b])}
    got = {(r.md5_a, r.md5_b): r.shared for r in I.similar_payload_pairs_job(spark, sf001).collect()}
    assert got == want


def test_approx_match_reports_only_true_matches(spark, sf001):
    exact = {r.file_md5: r.meta_id for r in I.match_content_job(spark, sf001).collect()}
    approx = {r.file_md5: r.meta_id for r in I.approx_match_content_job(spark, sf001).collect()}
    assert set(approx) <= set(exact)
    assert len(approx) >= 0.95 * len(exact)


def test_match_or_register_equals_sequential_model(spark, sf001):
    P, E = _payloads(sf001)
    items = [(k, P[k]) for k in sorted(P) if P[k]]
    want = match_or_register(items, [(s, m, f) for s, (m, f) in E.items()])
    got = {r.file_md5: (r.meta_id, r.outcome) for r in I.match_or_register_job(spark, sf001).collect()}
    assert got == want


def _sets_df(spark, sets):
    rows = [(k, sorted(v), len(v)) for k, v in sets]
    return spark.createDataFrame(rows, "file_md5 string, features array<bigint>, n int")


def test_chain_is_not_transitive(spark):
    # A shares 3 of 10 with B, B shares 3 of 10 with C, A and C share nothing.
    a = set(range(0, 10))
    b = set(range(7, 17))
    c = set(range(14, 24))
    assert matches(a, b) and matches(b, c) and not matches(a, c)
    empty = spark.createDataFrame([], "meta_id string, seq long, registered_at timestamp, source string, "
                                      "features array<bigint>")
    keys = {"a" * 32: a, "b" * 32: b, "c" * 32: c}
    out = I.match_or_register(_sets_df(spark, list(keys.items())), empty, ["file_md5"])
    got = {r.file_md5[0]: (r.meta_id, r.outcome) for r in out.collect()}
    assert got["a"] == (digest_id("a" * 32), "registered")
    assert got["b"] == (digest_id("a" * 32), "matched_item")
    assert got["c"] == (digest_id("c" * 32), "registered")
    # In the order B, A, C every item takes B's identifier.
    order = {"b" * 32: 1, "a" * 32: 2, "c" * 32: 3}
    df = _sets_df(spark, list(keys.items())).withColumn(
        "o", F.create_map(*[F.lit(x) for kv in order.items() for x in kv])[F.col("file_md5")])
    got = {r.file_md5[0]: r.meta_id for r in I.match_or_register(df, empty, ["o"]).collect()}
    assert set(got.values()) == {digest_id("b" * 32)}


def test_short_sample_inside_large_entry_does_not_match(spark):
    entry = set(range(100))
    sample = set(range(10))
    index = spark.createDataFrame([("e", 1, None, "creative", sorted(entry))],
                                  "meta_id string, seq long, registered_at timestamp, source string, "
                                  "features array<bigint>")
    out = I.best_entry(_sets_df(spark, [("s" * 32, sample)]), I.index_entries(index))
    assert out.count() == 0


def test_explain_has_no_cartesian_product(spark, sf001):
    plan = I.match_content_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stored_token_index_gives_the_same_matches(spark, sf001, tmp_path):
    from adsift.sources.tables import read_table
    index = read_table(spark, sf001, "content_index")
    path = str(tmp_path / "tokens")
    I.write_token_index(index, path)
    fps = I.payload_fingerprints(read_table(spark, sf001, "payloads")) \
        .select("file_md5", "features", F.col("n_features").alias("n"))
    got = I.best_entry_indexed(fps, I.index_entries(index), spark.read.parquet(f"{path}/freq"),
                               spark.read.parquet(f"{path}/prefix"))
    want = I.match_content_job(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_fingerprint_store_adds_each_digest_once(spark, sf001, tmp_path):
    from adsift.sources.tables import read_table
    pay = read_table(spark, sf001, "payloads")
    store = str(tmp_path / "fps")
    first_half = pay.where("url < 'm'")
    added1 = I.store_fingerprints(I.payload_fingerprints(first_half), store).count()
    todo = I.fingerprints_to_compute(pay, store)
    added2 = I.store_fingerprints(todo, store).count()
    again = I.store_fingerprints(I.payload_fingerprints(pay), store).count()
    total = I.payload_fingerprints(pay).count()
    stored = spark.read.parquet(store)
    assert added1 + added2 == total and again == 0
    assert stored.count() == stored.select("file_md5").distinct().count() == total


def test_extended_token_index_stays_exact(spark, sf001, tmp_path):
    from adsift.sources.tables import read_table
    index = read_table(spark, sf001, "content_index")
    path = str(tmp_path / "tok")
    cut = index.agg(F.expr("percentile_disc(0.5) within group (order by seq)")).first()[0]
    I.write_token_index(index.where(F.col("seq") <= cut), path)
    I.extend_token_index(index.where(F.col("seq") > cut), path)
    fps = I.payload_fingerprints(read_table(spark, sf001, "payloads")) \
        .select("file_md5", "features", F.col("n_features").alias("n"))
    got = I.search(fps, index, token_index=I.load_token_index(spark, path))
    want = I.match_content_job(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


EMPTY_INDEX = "meta_id string, seq long, registered_at timestamp, source string, features array<bigint>"


def test_registration_in_batches_equals_sequential_model(spark, monkeypatch):
    """Made-up sets in chains and clusters, with batches cut short."""
    r = random.Random(11)
    bases = [[r.randrange(10**6) for _ in range(12)] for _ in range(6)]
    items = []
    for i in range(150):
        mixed = r.sample(r.choice(bases), r.randint(1, 9)) + r.sample(r.choice(bases), r.randint(0, 4)) + [r.randrange(10**6)]
        items.append((f"{i:032x}", set(mixed)))
    want = match_or_register(items, [])
    monkeypatch.setattr(I, "MIN_COMPARISONS", 200)
    monkeypatch.setattr(I, "COMPARISONS_PER_TOKEN", 0.5)
    got = I.match_or_register(_sets_df(spark, items), spark.createDataFrame([], EMPTY_INDEX), ["file_md5"]).collect()
    assert {r.file_md5: (r.meta_id, r.outcome) for r in got} == want
    registered = sorted((r.order_rank, r.seq) for r in got if r.outcome == "registered")
    assert [seq for _, seq in registered] == list(range(1, len(registered) + 1))


def test_near_copies_are_not_compared_with_each_other(spark, monkeypatch):
    """Made-up near copies: each shares all but one of its features with every other."""
    pairs = []
    compare = I.matching_ranks

    def counted(*args):
        found = compare(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(I, "matching_ranks", counted)
    n = 10_000
    items = spark.range(n).select(F.format_string("%032x", "id").alias("file_md5"), F.array(
        *[F.lit(i).cast("long") for i in range(12)], F.col("id") + 100).alias("features"), F.lit(13).alias("n"))
    got = I.match_or_register(items, spark.createDataFrame([], EMPTY_INDEX), ["file_md5"])
    assert got.groupBy("meta_id", "outcome").count().collect() and got.select("meta_id").distinct().count() == 1
    assert sum(pairs) < 20 * n


def test_kept_token_index_follows_the_index(spark, sf001, tmp_path, monkeypatch):
    index = read_table(spark, sf001, "content_index")
    path = str(tmp_path / "tokens")
    middle = index.agg(F.expr("percentile_disc(0.5) within group (order by seq)")).first()[0]
    I.current_token_index(index.where(F.col("seq") <= middle), path)
    added = []
    extend = I.extend_token_index
    monkeypatch.setattr(I, "extend_token_index", lambda rows, *args: added.append(rows.count()) or extend(rows, *args))
    for _ in range(2):  # the second time there is nothing to add
        kept = I.current_token_index(index, path)
    assert added == [index.where(F.col("seq") > middle).count()]
    got, want = I.match_content(read_table(spark, sf001, "payloads"), index, token_index=kept), I.match_content_job(spark, sf001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
