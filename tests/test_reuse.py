"""Name reuse, the anchor recurrence and the fetch worker against sequential models."""

import datetime as dt
import hashlib
import random
import re
import uuid

import duckdb
import pytest

from adsift.operators import reuse as RU
from tests.models import anchor_roles

D0 = dt.date(2016, 6, 1)
REQ_SCHEMA = ("id long, ad_idc string, file_name string, url string, url_date date, domain string, file_md5 string, "
              "csv_file string, csv_file_number long, brother_id long, status string, is_valid_url boolean, "
              "is_valid_file boolean, download_speed int, download_count int, file_size long, video_path string, "
              "feature_dir string, query_count int, match_meta string, created_at timestamp, updated_at timestamp")


def req(id_, name, day, status="new", domain="d.example", brother=0, md5=None, url=None, count=0):
    return (id_, f"ad{id_}", name, url or f"h.example/{id_}.mp4", D0 + dt.timedelta(days=day), domain, md5,
            "url_20160601-1.csv.gz", id_, brother, status, True, True, 0, count, 0, None, None, 0, None,
            dt.datetime(2016, 6, 1), dt.datetime(2016, 6, 1))


def payload_df(spark, urls):
    return spark.createDataFrame([(u, b"x" * 64, 64, 10, None) for u in urls],
                                 "url string, content binary, served_bytes long, latency_ms int, content_type string")


def test_anchor_roots_example(spark):
    days = [0, 40, 60, 61, 100, 122]
    rows = [req(i + 1, "long_name_000.mp4", d) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    out = {r.id: (r.role, r.root_id) for r in RU.anchor_reuse(df, payload_df(spark, [r[3] for r in rows])).collect()}
    roots = sorted(days[i - 1] for i, (role, _) in out.items() if role == "root")
    assert roots == [0, 61, 122]
    assert out[2] == ("borrower", 1) and out[5] == ("borrower", 4)


def test_failure_before_first_success_stays_failed(spark):
    rows = [req(1, "long_name_000.mp4", 0), req(2, "long_name_000.mp4", 1)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    out = {r.id: (r.role, r.root_id) for r in RU.anchor_reuse(df, payload_df(spark, [rows[1][3]])).collect()}
    assert out == {1: ("failed", None), 2: ("root", 2)}


def test_anchor_reuse_equals_model(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        con = duckdb.connect()
        ok = {u for (u,) in con.execute(
            f"select url from '{root}/payloads.parquet' where octet_length(content) > 0").fetchall()}
        rows = con.execute(f"select id, file_name, domain, url_date, url from '{root}/url_requests.parquet' "
                           f"where domain is not null and strlen(file_name) > 10").fetchall()
        # An empty domain equals no other, so its requests are groups of their own.
        model = anchor_roles([(i, (n, d) if d else i, day, u in ok) for i, n, d, day, u in rows])
        got = {r.id: (r.role, r.root_id) for r in RU.anchor_reuse_job(spark, root).collect()}
        assert got == model


@pytest.mark.parametrize("name,reused", [("a" * 6 + ".mp4", False), ("a" * 7 + ".mp4", True),
                                         ("广告片.mp4", True)])
def test_name_reuse_needs_more_than_ten_bytes(spark, name, reused):
    rows = [req(1, name, 0, status="query_success", brother=1, md5="m1"), req(2, name, 5, status="new")]
    out = RU.reuse_by_name(spark.createDataFrame(rows, REQ_SCHEMA)).collect()
    assert (len(out) == 1) == reused


@pytest.mark.parametrize("root_day,reused", [(0, True), (-1, False), (150, True)])
def test_name_reuse_window_is_one_sided(spark, root_day, reused):
    rows = [req(1, "long_name_000.mp4", root_day, status="query_success", brother=1, md5="m1"),
            req(2, "long_name_000.mp4", 60, status="new")]
    out = RU.reuse_by_name(spark.createDataFrame(rows, REQ_SCHEMA)).collect()
    assert (len(out) == 1) == reused


def test_blank_names_never_reuse(spark):
    rows = [req(1, None, 0, status="query_success", brother=1, md5="m1"), req(2, None, 1, status="new")]
    assert RU.reuse_by_name(spark.createDataFrame(rows, REQ_SCHEMA)).count() == 0


def fallback(url):
    for ext in (".mp4", ".f4v", ".flv", ".m4a", ".ogg", ".mp3", ".wav", ".swf", ""):
        m = re.search(r"(.*/.+?" + re.escape(ext) + r")\?", url)
        if m:
            return m.group(1)
    return None


def fetch_model(requests, payloads, window=60):
    """Rows with status downloading taken one by one in (url_date, id) order."""
    pay = {u: (c, s) for u, c, s in payloads}
    stored = [(r["id"], r["file_name"], r["domain"], r["url_date"], r["file_md5"]) for r in requests
              if r["brother_id"] == r["id"] and r["file_name"] is not None and r["domain"] is not None]
    run = []
    out = {}
    for r in sorted((r for r in requests if r["status"] == "downloading"), key=lambda r: (r["url_date"], r["id"])):
        keyed = r["file_name"] is not None and r["domain"] is not None and len(r["file_name"].encode()) > 10
        cands = []
        if keyed:
            for rid, n, d, day, md5 in stored + run:
                if n == r["file_name"] and d == r["domain"] and day >= r["url_date"] - dt.timedelta(days=window):
                    cands.append((rid, md5))
        if cands:
            rid, md5 = min(cands)
            out[r["id"]] = ("reused", md5, rid, r["file_size"], r["download_count"])
            continue

        def get(u):
            if u not in pay:
                return False, None, 0
            c, s = pay[u]
            if c:
                return True, hashlib.md5(c).hexdigest(), len(c)
            return False, None, s
        ok, md5, size = get(r["url"])
        if not ok and r["download_count"] >= 5 and fallback(r["url"]):
            first = size
            ok, md5, size = get(fallback(r["url"]))
            size = size if ok else max(first, size)
        if ok:
            out[r["id"]] = ("fetched", md5, r["id"], size, r["download_count"] + 1)
            run.append((r["id"], r["file_name"], r["domain"], r["url_date"], md5))
        else:
            out[r["id"]] = ("failed", None, r["brother_id"], size, r["download_count"] + 1)
    return out


def _made_up_fetcher(url):
    # Made-up transfer for the test: some URLs serve bytes, one breaks, others are unreachable.
    if url.endswith("broken.mp4"):
        return None, 1234, None
    if url.startswith("h.example/a/"):
        return (url * 4).encode(), None, "video/mp4"
    raise OSError("unreachable")


def test_payload_store_is_content_addressed(spark, sf001, tmp_path):
    from adsift.sources.tables import read_table
    pay = read_table(spark, sf001, "payloads")
    store = str(tmp_path / "store")
    a = RU.store_payloads(pay.where("url < 'k'"), store).count()
    b = RU.store_payloads(pay, store).count()
    c = RU.store_payloads(pay, store).count()
    stored = spark.read.parquet(store)
    distinct = pay.where("octet_length(content) > 0").selectExpr("md5(content)").distinct().count()
    assert a + b == distinct and c == 0 and stored.count() == distinct
    assert stored.where("md5(content) <> file_md5").count() == 0


def test_requests_without_a_domain_name_never_share_a_root(spark):
    rows = [req(1, "long_name_000.mp4", 0, domain=""), req(2, "long_name_000.mp4", 1, domain=""),
            req(3, "long_name_000.mp4", 2, domain="", url="h.example/gone.mp4"), req(4, "long_name_000.mp4", 3, domain=None)]
    df = spark.createDataFrame(rows, REQ_SCHEMA)
    out = {r.id: (r.role, r.root_id) for r in RU.anchor_reuse(df, payload_df(spark, ["h.example/1.mp4", "h.example/2.mp4"])).collect()}
    assert out == {1: ("root", 1), 2: ("root", 2), 3: ("failed", None)}


def _fetched_one_by_one(rows, served):
    """The URLs that a worker asks for when it takes the made-up requests one by one, and the ids that get a payload."""
    roots = [(r[2], r[5], r[4], r[0]) for r in rows if r[9] == r[0]]
    asked, got = set(), set()
    for r in sorted((r for r in rows if r[10] == "downloading"), key=lambda r: (r[4], r[0])):
        keyed = r[2] and len(r[2].encode()) > 10 and r[5] is not None
        if keyed and any((n, d) == (r[2], r[5]) and (r[4] - day).days <= 60 for n, d, day, _ in roots):
            got.add(r[0])
            continue
        for url in [r[3]] + ([r[3].split("?")[0]] if r[14] >= 5 and "?" in r[3] else []):
            asked.add(url)
            if url in served:
                got.add(r[0])
                roots.append((r[2], r[5], r[4], r[0]))
                break
    return asked, got
