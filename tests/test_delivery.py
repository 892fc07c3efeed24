"""Delivered files: dialect, order, one file per group, manifests, and reruns."""

import csv
import gzip
import hashlib
import io
import os

from adsift.operators import delivery as DL
from adsift.sources.tables import read_table


def python_csv(header, rows):
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(header)
    for r in rows:
        w.writerow(["" if v is None else v for v in r])
    return buf.getvalue()


def test_request_report_round_trip(spark, sf001, tmp_path):
    req = read_table(spark, sf001, "url_requests").where("url_date <= '2016-06-10'")
    report = DL.request_report(req)
    out = str(tmp_path / "out")
    written = DL.write_request_report(report, out)
    assert written
    expected = {}
    for r in report.orderBy("url_date", "result_file", "line").collect():
        rel = f"DailyReturn/{r.url_date:%Y_%m}/{r.url_date:%Y%m%d}/{r.result_file}"
        expected.setdefault(rel, []).append([r.ad_idc, r.url, r.filename, r.publisher_name, r.metaID])
    assert sorted(expected) == written
    for rel, rows in expected.items():
        with gzip.open(os.path.join(out, rel), "rb") as f:
            assert f.read().decode("utf-8") == python_csv(DL.REQUEST_REPORT_HEADER, rows)
    lines = DL.write_manifests(spark, out)
    day = os.path.dirname(os.path.join(out, written[0]))
    manifest = open(os.path.join(day, "filelist.txt")).read().splitlines()
    for line in manifest:
        name, digest = line.split("    ")
        assert hashlib.md5(open(os.path.join(day, name), "rb").read()).hexdigest() == digest
    assert lines.count() == len(written)
    # A rerun into a new folder publishes the same bytes; the published folder is never overwritten.
    out2 = str(tmp_path / "out2")
    again = DL.write_request_report(report, out2)
    assert again == written
    for rel in written:
        assert open(os.path.join(out, rel), "rb").read() == open(os.path.join(out2, rel), "rb").read()
    import pytest
    with pytest.raises(Exception):
        DL.write_request_report(report, out)


def test_quoting_dialect(spark, tmp_path):
    # Made-up rows that need quoting: commas, quotes, line breaks, spaces and NULLs.
    rows = [("2016-06-01", "f.csv.gz", 1, "a,b", 'say "hi"', " lead", None, "m"),
            ("2016-06-01", "f.csv.gz", 2, "x\r\ny", "", "trail ", "d", "Fail")]
    df = spark.createDataFrame(rows, "url_date string, result_file string, line long, ad_idc string, url string, "
                                     "filename string, publisher_name string, metaID string")
    df = df.selectExpr("cast(url_date as date) url_date", "result_file", "line", "ad_idc", "url", "filename",
                       "publisher_name", "metaID")
    out = str(tmp_path / "q")
    rel = DL.write_request_report(df, out)[0]
    with gzip.open(os.path.join(out, rel), "rb") as f:
        got = f.read().decode()
    assert got == python_csv(DL.REQUEST_REPORT_HEADER, [r[3:] for r in rows])


def test_due_days_wait_for_cutoff(spark, sf001):
    import datetime as dt
    req = read_table(spark, sf001, "url_requests")
    led = read_table(spark, sf001, "return_ledger")
    early = dt.datetime(2016, 10, 29, 8, 0, 0, tzinfo=dt.timezone.utc)
    assert DL.due_delivery_days(req, led, early).count() == 0
    assert DL.due_delivery_days(req, led).count() > 0


def test_custom_export_grouping_order_columns_and_names(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    req = read_table(spark, sf001, "url_requests").where("url_date <= '2016-06-05'")
    out = str(tmp_path / "custom")
    written = DL.export_requests(
        req, out, group_cols=("url_date",), order=("id",), columns=("ad_idc", "label"), compression="none",
        rewrite=lambda df: df.withColumn("label", F.coalesce("match_meta", F.lit("Fail"))),
        name=F.concat(F.lit("by_day/"), F.date_format("url_date", "yyyyMMdd"), F.lit(".csv")))
    days = sorted(r.url_date.strftime("%Y%m%d") for r in req.select("url_date").distinct().collect())
    assert written == [f"by_day/{d}.csv" for d in days]
    for d in days:
        text = open(os.path.join(out, "by_day", f"{d}.csv"), newline="").read()
        lines = text.split("\r\n")
        assert lines[0] == "ad_idc,label" and lines[-1] == ""
        want = [f"{r.ad_idc},{r.match_meta or 'Fail'}" for r in
                req.where(F.date_format("url_date", "yyyyMMdd") == d).orderBy("id").collect()]
        assert lines[1:-1] == want
