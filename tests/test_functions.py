"""Scalar column functions at their documented boundaries."""

import pytest
from pyspark.sql import functions as F

from adsift.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("url,want", [
    ("h.example/a/x.mp4?t=1", "h.example/a/x.mp4"),
    ("h.example/play?id=3", "h.example/play"),
    ("h.example?x=1", None),
    ("h.example/a/x.flv?u=/b/y.mp4?z", "h.example/a/x.flv?u=/b/y.mp4"),
    ("h.example/a/x.MP4?t=1", "h.example/a/x.MP4"),
    ("h.example/a/x.mp4", None),
])
def test_fallback_url(spark, url, want):
    assert one(spark, C.fallback_url, url) == want


@pytest.mark.parametrize("md5,want", [
    ("0123456789abcdef0123456789ABCDEF", "01234567-89ab-cdef-0123-456789ABCDEF"),
    ("0123", None),
])
def test_digest_to_id(spark, md5, want):
    assert one(spark, C.digest_to_id, md5) == want


@pytest.mark.parametrize("name,want", [
    ("url_20160817-1.csv.gz", "2016-08-17"),
    ("url_20160230-1.csv.gz", None),
    ("u_2016081-1.csv.gz", None),
    ("20160817", "2016-08-17"),
])
def test_batch_date(spark, name, want):
    got = one(spark, C.batch_date, name)
    assert (str(got) if got else None) == want


@pytest.mark.parametrize("name,want", [("url_20160817-1.csv.gz", "url_20160817-1_result.csv.gz"),
                                       ("batch", "batch_result")])
def test_result_file_name(spark, name, want):
    assert one(spark, C.result_file_name, name) == want


def test_fetch_speed_counts_whole_kib(spark):
    df = spark.createDataFrame([(2047, 1000), (2048, 1000), (2048, 0), (2048, None), (10240, 3000)],
                               "s long, l int")
    got = [r.v for r in df.select(C.fetch_speed(F.col("s"), F.col("l")).alias("v")).collect()]
    assert got == [1, 2, 0, 0, 3]


def test_payload_path_directory_level(spark):
    df = spark.createDataFrame([(1, "2016-06-01", "f.csv.gz", 9999, "n.mp4"), (2, "2016-06-01", "f.csv.gz", 10000, ""),
                                (3, "2016-06-01", "f.csv.gz", 10000, "n.mp4")],
                               "id long, d string, f string, n long, name string").withColumn("d", F.to_date("d"))
    got = [r.p for r in df.select(C.payload_path("d", "f", "n", "id", "name").alias("p")).orderBy("id").collect()]
    assert got == ["20160601/f.csv.gz/0/1/n.mp4", None, "20160601/f.csv.gz/1/3/n.mp4"]


def test_file_list_text_round_trip(spark):
    df = spark.createDataFrame([(["/a/x.gz", " ", "", "y.gz"],), (None,)], "f array<string>")
    got = [r.t for r in df.select(C.file_list_text("f").alias("t")).collect()]
    assert got == ["x.gz,y.gz", None]
    back = spark.createDataFrame([("x.gz,y.gz",)], "t string").select(C.text_to_file_list("t").alias("l")).first().l
    assert back == ["x.gz", "y.gz"]


def test_blank_keys_never_equal(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, " ")], "id long, v string")
    k = df.select("id", C.blank_to_null("v").alias("k"))
    joined = k.alias("a").join(k.alias("b"), F.col("a.k") == F.col("b.k")).count()
    assert joined == 1


def test_fallback_matches_unanchored_search_on_real_urls(spark, sf001):
    import re

    import duckdb
    urls = [u for (u,) in duckdb.connect().execute(
        f"select distinct url from '{sf001}/url_requests.parquet'").fetchall()]
    urls += ["a/b\nc/d.mp4?x", "x\n/y.flv?z", "/" * 50 + "?", "h.example/a\r/b.mp4?q"]

    def search(u):
        for ext in (".mp4", ".f4v", ".flv", ".m4a", ".ogg", ".mp3", ".wav", ".swf", ""):
            m = re.search(r"(.*/.+?" + re.escape(ext) + r")\?", u)
            if m:
                return m.group(1)
        return None
    df = spark.createDataFrame([(u,) for u in urls], "v string")
    got = {r.v: r.f for r in df.select("v", C.fallback_url("v").alias("f")).collect()}
    assert got == {u: search(u) for u in urls}
