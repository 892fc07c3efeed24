"""Creative ingestion against a sequential model, and the upsert's key rule."""

import datetime as dt
import hashlib

import duckdb
from pyspark.sql import functions as F

from adsift.operators import ledger as L
from adsift.plans import creatives as CR
from tests.models import block_features, digest_id, matches


def model(root, newest_first=False, days=None):
    con = duckdb.connect()
    files = dict(con.execute(f"select path, content from '{root}/drop_files.parquet'").fetchall())
    idx = con.execute(f"select seq, meta_id, features from '{root}/content_index.parquet'").fetchall()
    entries = []
    for path, content in files.items():
        if "/ReferenceCreative/" not in path or not path.endswith("/filelist.txt"):
            continue
        d = path.rsplit("/", 2)[1]
        day = dt.date(int(d[:4]), int(d[4:6]), int(d[6:]))
        if days is not None and day not in days:
            continue
        lines = [x.strip() for x in content.decode().split("\n") if x.strip()]
        for i, name in enumerate(lines, 1):
            entries.append((day, i, name, path.rsplit("/", 1)[0]))
    index = sorted((s, m, set(f)) for s, m, f in idx)
    top = max(s for s, _, _ in index)
    out = {}
    key = (lambda e: (-e[0].toordinal(), e[1])) if newest_first else (lambda e: (e[0], e[1]))
    for day, num, name, d in sorted(entries, key=key):
        b = files.get(f"{d}/{name}")
        if b is None:
            out[(day, num)] = ("no_exists", 0, None)
            continue
        if hashlib.md5(b).hexdigest() != name[:32]:
            out[(day, num)] = ("md5_err", len(b), None)
            continue
        f = block_features(b)
        if not f:
            out[(day, num)] = ("dna_err", len(b), None)
            continue
        hit = next((m for s, m, e in index if matches(f, e)), None)
        if hit:
            out[(day, num)] = ("dna_ok", len(b), hit)
        else:
            top += 1
            index.append((top, digest_id(name[:32]), f))
            out[(day, num)] = ("insert_ok", len(b), digest_id(name[:32]))
    return out


def test_ingest_creatives_equals_sequential_model(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        got = {(r.video_date, r.number): (r.status, r.file_size, r.match_meta)
               for r in CR.ingest_creatives_job(spark, root).collect()}
        assert got == model(root), scale


def test_upsert_creatives_keeps_largest_id_of_repeated_old_rows(spark):
    schema = "id long, status string, video_date date, number long, filename string, created_at timestamp"
    t = dt.datetime(2016, 6, 1)
    old = spark.createDataFrame([(1, "dna_ok", dt.date(2016, 6, 1), 1, "a", t), (2, "md5_err", dt.date(2016, 6, 1), 1, "b", t),
                                 (3, "dna_ok", dt.date(2016, 6, 1), 2, "c", t)], schema)
    new = spark.createDataFrame([("insert_ok", dt.date(2016, 6, 1), 2, "c2", t)],
                                "status string, video_date date, number long, filename string, created_at timestamp")
    got = {(r.number): (r.id, r.status, r.filename) for r in L.upsert_creatives(old, new).collect()}
    assert got == {1: (2, "md5_err", "b"), 2: (3, "insert_ok", "c2")}


def test_creative_day_ingest_newest_first(spark, data_root):
    root = f"{data_root}/sf0.01"
    ledger_days = {d for (d,) in duckdb.connect().execute(
        f"select video_date from '{root}/creative_days.parquet'").fetchall()}
    days = {dt.date(2016, 10, 29) - dt.timedelta(days=i) for i in range(4)} - ledger_days
    got = {(r.video_date, r.number): (r.status, r.file_size, r.match_meta)
           for r in CR.creative_day_ingest_job(spark, root).collect()}
    assert got == model(root, newest_first=True, days=days)


def test_request_files_are_not_fingerprinted_with_the_creatives(spark, monkeypatch):
    # A made-up creative, and a request file that is longer than any creative.
    creative, folder = bytes(range(256)), "/sftp/creative/ReferenceCreative/2016_10/20161028"
    name = f"{hashlib.md5(creative).hexdigest()}.mp4"
    drops = spark.createDataFrame([(f"{folder}/filelist.txt", name.encode()), (f"{folder}/{name}", creative),
                                   ("/sftp/a/DailyInput/2016_10/20161028/url_20161028-1.csv.gz", bytes(5000))], "path string, content binary")
    index = spark.createDataFrame([], "meta_id string, seq long, features array<long>")
    read = spark.sparkContext.accumulator(0)

    @F.udf("array<long>")
    def counted(content):
        read.add(len(content))
        return sorted(block_features(content))

    monkeypatch.setattr(CR, "block_features", counted)
    got = CR.ingest_creatives(drops, index).select("status", "match_meta").collect()
    assert [tuple(r) for r in got] == [("insert_ok", digest_id(name[:32]))]
    assert read.value == len(creative)
