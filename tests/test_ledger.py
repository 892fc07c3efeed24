"""Ledger operators and the batch gate."""

import datetime as dt

from adsift.operators import ledger as L

CRE = "id long, status string, video_date date, number long, filename string"


def batch(spark, n, bad):
    rows = [(i, "md5_err" if i <= bad else "insert_ok", dt.date(2016, 6, 1), i, f"{i}.mp4") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, CRE)


def test_gate_boundaries(spark):
    assert L.failure_gate(batch(spark, 200, 200)).first().passed is True
    assert L.failure_gate(batch(spark, 250, 5)).first().passed is True
    assert L.failure_gate(batch(spark, 250, 6)).first().passed is False
    assert L.failure_gate(batch(spark, 250, 6), manual=True).first().passed is True


def test_problem_files_order(spark):
    rows = [(1, "dna_err", dt.date(2016, 6, 1), 1, "a"), (2, "no_exists", dt.date(2016, 6, 1), 2, "b"),
            (3, "md5_err", dt.date(2016, 6, 1), 3, "c"), (4, "insert_ok", dt.date(2016, 6, 1), 4, "d")]
    got = [(r.position, r.reason) for r in L.problem_files(spark.createDataFrame(rows, CRE)).orderBy("position").collect()]
    assert got == [(1, "md5_err"), (2, "no_exists"), (3, "dna_err")]


LEDGER = "id long, daily date, files array<string>, status string, im_files array<string>, created_at timestamp"


def test_missing_delivery_days(spark):
    empty_r = spark.createDataFrame([], "daily date")
    empty_c = spark.createDataFrame([], "video_date date")
    imp = spark.createDataFrame([], "daily date")
    as_of = dt.datetime(2016, 10, 10, 12, 0, tzinfo=dt.timezone.utc)
    got = L.missing_days(imp, empty_r, empty_c, as_of).where("kind = 'delivery'").orderBy("rank").collect()
    assert [r.day for r in got] == [dt.date(2016, 8, 16) + dt.timedelta(days=i) for i in range(7)]
    creative = L.missing_days(imp, empty_r, empty_c, as_of).where("kind = 'creative'").orderBy("rank").collect()
    assert creative[0].day == dt.date(2016, 10, 10)


def test_upsert_keeps_creation_time_and_is_idempotent(spark, sf001):
    from adsift.sources.tables import read_table
    old = read_table(spark, sf001, "input_ledger")
    new = L.standin_import_batch(spark)
    once = L.upsert_ledger(old, new)
    twice = L.upsert_ledger(once, new)
    cols = ["daily", "status", "files", "im_files", "created_at", "updated_at"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert once.select("daily").distinct().count() == once.count()
    kept = {r.daily: r.created_at for r in old.collect()}
    for r in once.where("daily >= '2016-10-15'").collect():
        if r.daily in kept:
            assert r.created_at == kept[r.daily]


def test_pending_files_treats_null_as_empty(spark):
    df = spark.createDataFrame([(1, dt.date(2016, 6, 1), ["a", "b", "a"], "import_err", None, None),
                                (2, dt.date(2016, 6, 2), ["a"], "import_ok", ["a"], None)], LEDGER)
    got = [(r.daily, r.pending) for r in L.pending_files(df).collect()]
    assert got == [(dt.date(2016, 6, 1), ["a", "b"])]


def test_alerts_cover_failed_gates_and_deliveries(spark, sf001):
    from adsift.sources.tables import read_table
    t = {n: read_table(spark, sf001, n) for n in ("drop_files", "input_ledger", "return_ledger", "creative_days",
                                                  "creatives")}
    alerts = L.derive_alerts(t["drop_files"], t["input_ledger"], t["return_ledger"], t["creative_days"], t["creatives"])
    kinds = {r.kind for r in alerts.select("kind").distinct().collect()}
    failed_days = t["creative_days"].where("status = false").count()
    assert alerts.where("kind = 'creative_gate_failed'").count() == failed_days
    delivered = t["return_ledger"].where("status = 'upload_ok'").count()
    assert alerts.where("kind = 'report_delivered'").count() == 2 * delivered
    assert {"customer", "operator"} >= {r.audience for r in alerts.select("audience").distinct().collect()}
    assert "request_manifest_missing" in kinds
