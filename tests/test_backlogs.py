"""Backlogs, gates and claims at their thresholds."""

import datetime as dt

from pyspark.sql import functions as F

from adsift.operators import requests as RQ
from adsift.operators.common import global_rank
from tests.test_reuse import REQ_SCHEMA, req


def _df(spark, rows):
    return spark.createDataFrame(rows, REQ_SCHEMA)


def with_size(r, size, status="download_failed", count=1):
    r = list(r)
    r[10], r[14], r[15] = status, count, size
    return tuple(r)


def test_partial_size_limit(spark):
    rows = [with_size(req(1, "a", 0), 52_428_800), with_size(req(2, "a", 0), 52_428_801)]
    got = [r.id for r in RQ.fetch_retry_backlog(_df(spark, rows)).collect()]
    assert got == [1]


def test_in_flight_gate(spark):
    flying = [with_size(req(i, "a", 0), 10, status="downloading") for i in range(10, 13)]
    cand = [with_size(req(1, "a", 0), 10)]
    assert RQ.retries_in_flight(_df(spark, flying), limit=3).first().open is True
    assert RQ.retries_in_flight(_df(spark, flying), limit=2).first().open is False
    assert RQ.fetch_retry_backlog(_df(spark, flying + cand), limit=2).count() == 0
    assert RQ.fetch_retry_backlog(_df(spark, flying + cand), limit=3).count() == 1


def test_retry_order_and_horizon(spark):
    rows = [with_size(req(1, "a", 100), 10, count=2), with_size(req(2, "a", 95), 10, count=1),
            with_size(req(3, "a", 89), 10, count=1), with_size(req(4, "a", 100), 10, count=1)]
    got = [(r.id, r.rank) for r in RQ.fetch_retry_backlog(_df(spark, rows)).orderBy("rank").collect()]
    assert got == [(2, 1), (4, 2), (1, 3)]


def test_match_retry_age(spark):
    as_of = dt.datetime(2016, 10, 29, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i, age in ((1, 5_183_999), (2, 5_184_000)):
        r = list(req(i, "a", 0, status="query_failed"))
        r[20] = (as_of - dt.timedelta(seconds=age)).replace(tzinfo=None)
        rows.append(tuple(r))
    got = [r.id for r in RQ.match_retry_backlog(_df(spark, rows), as_of=as_of).collect()]
    assert got == [1]


def test_new_backlog_domain_list(spark):
    rows = [req(1, "a", 1, domain="A.example"), req(2, "a", 0, domain="a.example"), req(3, "a", 0, domain=None)]
    df = _df(spark, rows)
    assert [r.id for r in RQ.new_backlog(df).orderBy("rank").collect()] == [2, 3, 1]
    assert [r.id for r in RQ.new_backlog(df, domains=["a.example"]).collect()] == [2]


def test_claims_apply_guards(spark):
    rows = [req(1, "a", 0, status="new"), req(2, "a", 0, status="downloading")]
    df = _df(spark, rows)
    sel = spark.createDataFrame([(1,), (2,)], "id long")
    got = {r.id: (r.new_status, r.claimed) for r in RQ.claim(df, sel, "first").collect()}
    assert got == {1: ("downloading", True), 2: ("downloading", False)}
    after = RQ.apply_claims(df, RQ.claim(df, sel, "first"))
    assert {r.id: r.status for r in after.collect()} == {1: "downloading", 2: "downloading"}


def test_task_bodies_keep_nulls(spark):
    import json
    rows = [req(1, None, 0, status="new")]
    body = json.loads(RQ.task_records(_df(spark, rows)).first().body)
    assert body["filename"] is None and body["download_count"] == 0 and body["date"] == "20160601"


def test_validate_tasks_reports_missing_keys(spark):
    msgs = spark.createDataFrame([
        ("fetch", 1, dt.datetime(2016, 1, 1), '{"id": 1, "url": "u", "domain": null, "filename": "f", "date": "d",'
                                              ' "csv_file": "c", "csv_file_number": 1, "extra": 2}'),
        ("fetch", 2, dt.datetime(2016, 1, 1), '{"id": "2", "url": "u"}'),
        ("fetch", 3, dt.datetime(2016, 1, 1), '{"id": 3, "url": '),
        ("fetch", 3, dt.datetime(2016, 1, 1), '{"id": 3, "url": ')],
        "queue string, msg_offset long, published_at timestamp, body string")
    got = {r.msg_offset: (r.valid, r.missing) for r in RQ.validate_tasks(msgs).collect()}
    assert got == {1: (True, []), 2: (False, ["csv_file", "csv_file_number", "date", "domain", "filename"]),
                   3: (False, None)}


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"), F.col("id")).repartition(7)
    ranked = global_rank(df, ["k", "id"], "rank")
    got = sorted((r.k, r.rank) for r in ranked.collect())
    assert got == [(k, k + 1) for k in range(5000)]


def test_global_rank_consistent_under_adaptive_coalescing(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        df = spark.range(0, 3000).select(((F.col("id") * 7919) % 3000).alias("k")).repartition(5).cache()
        ranked = global_rank(df, ["k"], "rank").cache()
        assert ranked.count() == 3000
        assert sorted(r.rank for r in ranked.collect()) == list(range(1, 3001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
