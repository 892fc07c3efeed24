"""Request-table reports and the identification cascade against plain Python versions."""

import datetime as dt
import gzip
import hashlib
import json
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from adsift.operators import identity as I
from adsift.operators import ledger as L
from adsift.operators import monitoring as M
from adsift.operators import requests as R
from adsift.sources import drops as D
from tests.models import block_features, digest_id, matches
from tests.test_reuse import fetch_model

AS_OF = dt.datetime(2016, 10, 29, 12)


def table(root, name):
    cur = duckdb.connect().execute(f"SET TimeZone='UTC'; SELECT * FROM '{root}/{name}.parquet'")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module")
def requests(data_root):
    return table(f"{data_root}/sf0.01", "url_requests")


@pytest.fixture(scope="module")
def payloads(data_root):
    return table(f"{data_root}/sf0.01", "payloads")


def test_heavy_domains(spark, sf001, requests):
    total = Counter(r["url_date"] for r in requests)
    count = Counter((r["url_date"], r["domain"]) for r in requests if r["domain"] is not None)
    want = {k: n for k, n in count.items() if n >= 0.01 * total[k[0]]}
    assert {(r.url_date, r.domain): r.approx_requests for r in M.heavy_domains_estimate_job(spark, sf001).collect()} == want


def test_backlog_ages_lie_near_the_exact_quantiles(spark, sf001, requests):
    ages = defaultdict(list)
    for r in requests:
        if r["status"] != "query_success":
            ages[r["status"]].append((AS_OF - r["updated_at"].replace(tzinfo=None)).total_seconds() / 3600)
    got = M.backlog_age_quantiles_job(spark, sf001).collect()
    assert {r.status: r.rows for r in got} == {s: len(a) for s, a in ages.items()}
    for r in got:
        own = sorted(ages[r.status])
        for q, value in ((0.5, r.p50_hours), (0.95, r.p95_hours)):
            low, high = (own[min(len(own) - 1, max(0, int(len(own) * x)))] for x in (q - 0.01 - 1 / len(own), q + 0.01 + 1 / len(own)))
            assert low - 1e-6 <= value <= high + 1e-6


@pytest.mark.parametrize("copies", [1, 20])
def test_small_groups_of_payloads_are_counted_exactly(spark, copies):
    rows = [("2016-10-01", f"d{g}", f"{g}-{i}") for g in range(30) for i in range(100)] * copies
    df = spark.createDataFrame(rows, "url_date string, domain string, file_md5 string")
    got = M.distinct_payloads_estimate(df).collect()
    assert len(got) == 30 and all((r.rows, r.approx_md5) == (100 * copies, 100.0) for r in got)


def test_redelivered_tasks(spark, sf001):
    seen = defaultdict(list)
    for m in table(sf001, "task_messages"):
        try:
            body = json.loads(m["body"])
            seen[m["queue"], int(str(body["id"]))].append((m["msg_offset"], m["published_at"].replace(tzinfo=None)))
        except (ValueError, KeyError, TypeError):
            continue
    want = {k: (len({o for o, _ in v}), len(v), min(t for _, t in v), max(t for _, t in v)) for k, v in seen.items() if len(v) > 1}
    got = {(r.queue, r.id): (r.records, r.rows, r.first_at.replace(tzinfo=None), r.last_at.replace(tzinfo=None))
           for r in M.redelivery_counts_job(spark, sf001).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}


def test_retry_yield_keeps_every_retry(spark):
    """Made-up requests: (id, brother_id, download_count)."""
    rows = [(1, 1, 1), (2, 2, 2), (3, 0, 4), (4, 4, 4), (5, 2, 2), (6, None, None)]
    got = {tuple(r) for r in M.retry_yield(spark.createDataFrame(rows, "id long, brother_id long, download_count int")).collect()}
    assert got == {(1, 4, 1, 0.25, 1), (2, 2, 0, 0.0, 1), (3, 2, 1, 0.5, 0)}


def test_index_duplicates_name_the_earliest_match(spark, sf001, requests):
    first = {}
    for e in sorted(table(sf001, "content_index"), key=lambda e: e["seq"]):
        first.setdefault(e["meta_id"], (e["seq"], set(e["features"] or ())))
    entries = sorted((seq, meta, f) for meta, (seq, f) in first.items())
    count, want = Counter(r["match_meta"] for r in requests), {}
    for i, (seq, meta, own) in enumerate(entries):
        hit = next(((s, m, len(f & own)) for s, m, f in entries[:i] if matches(f, own)), None)
        if hit:
            want[meta] = (seq, hit[1], hit[0], hit[2], count[meta])
    assert {r.meta_id: tuple(r[1:]) for r in M.index_duplicates_job(spark, sf001).collect()} == want


def test_labels_lengths_and_backlogs(spark, sf001, requests):
    reason = {"download_failed": "fetch_failed", "query_failed": "match_failed", "query_success": "unswept"}
    want = {r["id"]: (r["match_meta"] or "Fail", "matched" if r["match_meta"] else "ineligible" if r["is_valid_url"] is False
                      else reason.get(r["status"], "pending")) for r in requests}
    assert {r.id: (r.label, r.reason) for r in R.result_label_job(spark, sf001).collect()} == want
    size = lambda v: len((v or "").encode())
    want = {r["id"]: (size(r["file_name"]) > 256, size(r["domain"]) > 256, size(r["url"]) > 2048) for r in requests}
    assert {r.id: tuple(r[1:4]) for r in R.audit_lengths_job(spark, sf001).collect()} == {i: f for i, f in want.items() if any(f)}
    open_rows = sorted((r["url_date"], r["id"]) for r in requests if r["status"] == "query_success" and r["match_meta"] is None
                       and r["url_date"] <= dt.date(2016, 10, 28))
    assert {r.id: r.seq for r in R.unmatched_backlog_job(spark, sf001).collect()} == {i: n for n, (_, i) in enumerate(open_rows, 1)}


def test_dispatchers_choose_the_oldest(spark, sf001, requests):
    new = sorted((r["url_date"], r["id"]) for r in requests if r["status"] == "new" and r["is_valid_url"])[:1000]
    got = R.fetch_dispatch_job(spark, sf001).collect()
    assert {r.id for r in got} == {i for _, i in new} and {r.download_count for r in got} == {0}
    horizon = max(r["url_date"] for r in requests) - dt.timedelta(days=10)
    failed = sorted((r["download_count"], r["url_date"], r["id"]) for r in requests if r["status"] == "download_failed"
                    and r["is_valid_url"] and r["url_date"] >= horizon and (r["file_size"] or 0) <= 52_428_800)[:1000]
    assert {r.id: r.download_count for r in R.fetch_retry_dispatch_job(spark, sf001).collect()} == {i: n for n, _, i in failed}
    since = AS_OF - dt.timedelta(days=60)
    again = sorted(r["id"] for r in requests if r["status"] == "query_failed" and r["created_at"].replace(tzinfo=None) > since)[:100]
    assert sorted(r.id for r in R.match_retry_dispatch_job(spark, sf001).collect()) == again


def test_days_to_resume_or_rerun(spark, sf001):
    want = set()
    for kind, name, done, days, ok in (("import", "input_ledger", "im_files", 7, lambda s: s != "import_ok"),
                                       ("delivery", "return_ledger", "ul_files", 56, lambda s: s in ("export_ok", "upload_err"))):
        for r in table(sf001, name):
            if r["daily"] >= AS_OF.date() - dt.timedelta(days=days) and ok(r["status"]):
                want.add((kind, r["daily"], r["status"], tuple(sorted(set(r["files"] or ()) - set(r[done] or ())))))
    assert {(r.kind, r.daily, r.status, tuple(r.pending)) for r in L.resumable_days_job(spark, sf001).collect()} == want
    passed = defaultdict(list)
    for r in table(sf001, "creative_days"):
        passed[r["video_date"]].append(bool(r["status"]))
    got = {r.video_date: (r.ledger_rows, r.passed, r.rerunnable) for r in L.rerunnable_days_job(spark, sf001).collect()}
    assert set(passed) <= set(got)
    assert all(v == (len(passed[d]), any(passed[d]), not any(passed[d])) for d, v in got.items())


def test_days_and_records_are_read_as_given(spark, sf001):
    day = dt.date(2016, 9, 1)
    every = R.scan_days_job(spark, sf001)
    some = R.scan_days(spark.read.parquet(f"{sf001}/url_requests.parquet"), [day])
    assert some.count() == every.where(f"url_date = '{day}'").count() > 0
    records = D.parse_request_files(spark.read.parquet(f"{sf001}/drop_files.parquet"))
    assert D.map_records(records, D.normalise_record).where("filename <> trim(filename)").isEmpty()


def cascade(requests, payloads, entries):
    """Requests handled one after another: fetched in (url_date, id) order, then matched."""
    content = {u["url"]: (u["content"], u["served_bytes"]) for u in payloads}
    pending = [dict(r, status="downloading") if r["status"] in ("new", "download_failed") else r for r in requests]
    fetched = fetch_model(pending, [(u, *c) for u, c in content.items()])
    data = {hashlib.md5(c).hexdigest(): c for c, _ in content.values() if c}
    donors, out, searched = {}, {}, {}
    for r in sorted(requests, key=lambda r: -r["id"]):
        if r["status"] == "query_success" and r["match_meta"] is not None and r["file_md5"]:
            donors[r["file_md5"]] = r["match_meta"]
    for r in requests:
        md5, brother = r["file_md5"], r["brother_id"]
        if r["id"] in fetched:
            outcome, md5, brother = fetched[r["id"]][:3]
            if outcome == "failed":
                out[r["id"]] = ("download_failed", r["file_md5"], brother, r["match_meta"])
                continue
        elif r["status"] == "query_success":
            continue
        if md5 not in searched:
            own = block_features(data.get(md5, b""))
            searched[md5] = next((m for _, m, f in entries if matches(own, f)), None) if own else "error"
        if md5 in donors:
            out[r["id"]] = ("query_success", md5, brother, donors[md5])
        elif searched[md5] == "error":
            out[r["id"]] = ("query_failed", md5, brother, r["match_meta"])
        else:
            out[r["id"]] = ("query_success", md5, brother, searched[md5])
    return out


def test_new_content_is_registered_in_order(spark, sf001, requests, payloads):
    known = {e["meta_id"] for e in table(sf001, "content_index")}
    data = {hashlib.md5(p["content"]).hexdigest(): p["content"] for p in payloads if p["content"]}
    first = {}
    for r in sorted(requests, key=lambda r: (r["url_date"], r["id"])):
        if r["status"] == "query_success" and r["match_meta"] is None and len(data.get(r["file_md5"], b"")) >= 32:
            first.setdefault(r["file_md5"], len(first))
    want = [digest_id(m) for m in first if digest_id(m) not in known]
    got = sorted(I.register_content_job(spark, sf001).collect(), key=lambda r: r.rank)
    assert [r.meta_id for r in got] == want and [r.rank for r in got] == list(range(1, len(want) + 1))
    assert all(set(r.features) == block_features(data[r.file_md5]) for r in got)


def test_popular_content_is_still_found(spark):
    """Made-up payloads: a hundred near copies of one index entry, with a few blocks changed in each."""
    r = random.Random(3)
    block = lambda: bytes(r.randrange(256) for _ in range(32))
    base = [block() for _ in range(100)]
    rows = [(f"u{i}", b"".join(b if r.random() > 0.1 else block() for b in base)) for i in range(100)]
    payloads = spark.createDataFrame(rows, "url string, content binary")
    index = spark.createDataFrame([("m", 1, sorted(block_features(b"".join(base))))], "meta_id string, seq long, features array<long>")
    assert I.approx_match_content(payloads, index).count() == I.match_content(payloads, index).count() == 100


def test_long_fields_and_damaged_files(spark):
    """Made-up files: one with a very long field, one cut short, one without its header."""
    good = gzip.compress(f'ad_idc,url,filename,publisher_name\r\n1,u,"{"x" * 200_000}",d\r\n\r\n2,u,"a\nb",d\r\n'.encode())
    files = [("/a/DailyInput/2016_10/20161001/1.csv.gz", good), ("/a/DailyInput/2016_10/20161001/2.csv.gz", good[:-20]),
             ("/a/DailyInput/2016_10/20161001/3.csv.gz", gzip.compress(b"x,y\r\n1,2\r\n")), ("/a/DailyInput/2016_10/20161001/4.csv.gz", b"")]
    got = D.parse_request_files(spark.createDataFrame(files, "path string, content binary")).collect()
    assert {(r.path[-8], r.record_no, r.file_error, len(r.filename or "")) for r in got} == {
        ("1", 0, None, 0), ("1", 1, None, 200_000), ("1", 2, None, 3), ("2", 0, "corrupt", 0), ("3", 0, "missing_column", 0), ("4", 0, "corrupt", 0)}


def test_a_manifest_does_not_list_itself(spark):
    """A made-up drop whose manifest names itself."""
    path = "/a/DailyInput/2016_10/20161001/filelist.txt"
    df = spark.createDataFrame([(path, b"filelist.txt 0123\n")], "path string, content binary")
    assert [r.verdict for r in D.verify_manifest(df).collect()] == ["missing"]
