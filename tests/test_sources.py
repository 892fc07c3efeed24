"""Simple reads of drops and requests against plain Python over the same tables."""

import datetime as dt
import hashlib
import re

import duckdb
import pytest

from adsift.operators import requests as R
from adsift.operators import reuse as RU
from adsift.sources import drops as D


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _files(root):
    return duckdb.sql(f"select path, content from '{root}/drop_files.parquet'").fetchall()


def _lines(content):
    return (content or b"").decode("utf-8", "replace").split("\n")


def _tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_blobs(spark, root):
    got = {r.path: (r.md5, r.size) for r in D.scan_blobs_job(spark, root).collect()}
    assert got == {p: (hashlib.md5(c).hexdigest(), len(c)) for p, c in _files(root)}


def test_manifests(spark, root):
    checksums, creatives = [], []
    for path, content in _files(root):
        folder, _, name = path.rpartition("/")
        if name != "filelist.txt":
            continue
        if "/DailyInput/" in path:
            for number, line in enumerate(_lines(content), 1):
                if tokens := line.split():
                    checksums.append((folder, number, tokens[0], tokens[1] if len(tokens) > 1 else None, len(tokens) != 2))
        else:
            day = dt.datetime.strptime(folder[-8:], "%Y%m%d").date()
            names = [line.strip() for line in _lines(content) if line.strip()]
            creatives += [(folder, day, number, name) for number, name in enumerate(names, 1)]
    columns = ["dir", "line_no", "file_name", "md5", "bad"]
    assert _tuples(D.read_checksum_manifest_job(spark, root).select(*columns)) == sorted(checksums, key=repr)
    got = D.read_creative_manifest(spark.read.parquet(f"{root}/drop_files.parquet")).select("dir", "video_date", "number", "filename")
    assert _tuples(got) == sorted(creatives, key=repr)


def test_eligible_requests_and_horizon(spark, root):
    rows = duckdb.sql(f"select id, url_date, domain, status, is_valid_url from '{root}/url_requests.parquet'").fetchall()
    assert _tuples(R.eligible_requests_job(spark, root)) == sorted((r[:4] for r in rows if r[4]), key=repr)
    newest = max(r[1] for r in rows)
    assert _tuples(R.retry_horizon_job(spark, root)) == [(newest, newest - dt.timedelta(days=10))]


def test_report_names(spark, root):
    want = set()
    for day, name in duckdb.sql(f"select distinct url_date, csv_file from '{root}/url_requests.parquet'").fetchall():
        want.add(("request", day, name, re.sub(r"^([^.]*)", r"\1_result", name, count=1), f"DailyReturn/{day:%Y_%m}/{day:%Y%m%d}"))
    for day, in duckdb.sql(f"select distinct video_date from '{root}/creatives.parquet' where video_date is not null").fetchall():
        want.add(("creative", day, None, f"ads_{day:%Y%m%d}-1.csv.gz", f"AdsIngestion/{day:%Y_%m}/{day:%Y%m%d}"))
    got = [r for r in _tuples(RU.report_names_job(spark, root)) if r[1] is not None]
    assert got == sorted(want, key=repr)
