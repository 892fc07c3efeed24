"""Streams give the batch result, however the input is split and across a restart."""

from pyspark.sql import functions as F

from adsift.operators.identity import payload_fingerprints
from adsift.sources.tables import read_table
from adsift import streaming as ST
from adsift.streaming.identify import match_digests, parse_match_tasks


def split_tables(spark, src, dst, name, order, parts):
    """Write ``name`` as ``parts`` files in order, with modification times in the same order."""
    import glob
    import os
    df = read_table(spark, src, name)
    path = f"{dst}/{name}.parquet"
    df.repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(path)
    for i, f in enumerate(sorted(glob.glob(f"{path}/part-*"))):
        os.utime(f, (1_000_000 + i * 10, 1_000_000 + i * 10))


def stage(spark, src, dst, parts=4):
    import os
    os.makedirs(dst, exist_ok=True)
    for t in ("url_requests", "payloads", "content_index", "input_ledger"):
        read_table(spark, src, t).write.parquet(f"{dst}/{t}.parquet")
    split_tables(spark, src, dst, "task_messages", ["published_at", "msg_offset"], parts)
    split_tables(spark, src, dst, "drop_files", ["modification_time", "path"], parts)


def test_identify_survives_restart(spark, sf001, tmp_path):
    root = str(tmp_path / "t")
    stage(spark, sf001, root)
    out = str(tmp_path / "o")
    ST.stream_identify(spark, root, out, max_files_per_trigger=2)
    first = spark.read.parquet(f"{out}/outcomes").count()
    # A second run over the same checkpoint finds nothing new and repeats nothing.
    ST.stream_identify(spark, root, out, max_files_per_trigger=2)
    got = spark.read.parquet(f"{out}/outcomes").drop("batch")
    assert got.count() == first == got.select("id").distinct().count()
    tasks = parse_match_tasks(read_table(spark, sf001, "task_messages"))
    first_task = tasks.groupBy("id").agg(F.min_by("file_md5", F.struct("published_at", "msg_offset")).alias("file_md5"))
    fingerprints = payload_fingerprints(read_table(spark, sf001, "payloads"))
    want = match_digests(first_task, read_table(spark, sf001, "url_requests"), fingerprints,
                         read_table(spark, sf001, "content_index"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_name_reuse_same_for_any_split(spark, sf001, tmp_path):
    results = []
    for parts in (1, 3):
        root = str(tmp_path / f"t{parts}")
        stage(spark, sf001, root, parts)
        out = ST.stream_name_reuse(spark, root, str(tmp_path / f"o{parts}"), max_files_per_trigger=1)
        results.append(spark.read.parquet(f"{out}/outcomes").drop("batch"))
    a, b = results
    assert a.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def name_reuse_model(root):
    """Fetch tasks taken one by one in publication order, as the stream's contract states them."""
    import datetime as dt
    import hashlib
    import json

    import duckdb

    from tests.test_reuse import fallback
    con = duckdb.connect()
    msgs = con.execute(f"select queue, msg_offset, published_at, body from '{root}/task_messages.parquet' "
                       f"where queue in ('fetch', 'fetch_retry') order by published_at, msg_offset").fetchall()
    pay = {u: c for u, c in con.execute(f"select url, content from '{root}/payloads.parquet'").fetchall()}
    cur = con.execute(f"select id, file_name, domain, url_date, file_md5, brother_id from '{root}/url_requests.parquet'")
    reqs = cur.fetchall()
    stored = [(i, n, d, day, m) for i, n, d, day, m, b in reqs if b == i and n is not None and d is not None]
    brother = {i: b for i, n, d, day, m, b in reqs}
    keys = ("id", "url", "domain", "filename", "date", "csv_file", "csv_file_number")
    seen, run, out = set(), [], {}
    for q, off, pub, body in msgs:
        try:
            b = json.loads(body)
        except ValueError:
            continue
        if not isinstance(b, dict) or any(k not in b for k in keys):
            continue
        try:
            rid = int(str(b["id"]).strip())
        except ValueError:
            continue
        if not str(b["id"]).strip().lstrip("-").isdigit() or rid in seen:
            continue
        seen.add(rid)
        try:
            day = dt.datetime.strptime(str(b["date"]), "%Y%m%d").date()
        except (ValueError, TypeError):
            day = None
        name, dom = b["filename"], b["domain"]
        keyed = isinstance(name, str) and len(name.encode()) > 10 and dom is not None and day is not None
        cands = []
        if keyed:
            lo = day - dt.timedelta(days=60)
            cands = [(i, m) for i, n, d, dd, m in stored + run if n == name and d == dom and dd >= lo]
        if cands:
            i, m = min(cands, key=lambda c: c[0])
            out[rid] = ("reused", i, m)
            continue
        url = b["url"]
        c = pay.get(url)
        if not c:
            try:
                count = int(b.get("download_count") or 0)
            except (ValueError, TypeError):
                count = 0
            fb = fallback(url) if isinstance(url, str) and count >= 5 else None
            c = pay.get(fb) if fb else None
        if c:
            md5 = hashlib.md5(c).hexdigest()
            out[rid] = ("fetched", rid, md5)
            if keyed:
                run.append((rid, name, dom, day, md5))
        else:
            out[rid] = ("failed", brother.get(rid), None)
    return out


def test_name_reuse_equals_sequential_model(spark, sf001, tmp_path):
    root = str(tmp_path / "t")
    stage(spark, sf001, root, 3)
    out = ST.stream_name_reuse(spark, root, str(tmp_path / "o"), max_files_per_trigger=1)
    got = {r.id: (r.outcome, r.brother_id, r.file_md5) for r in spark.read.parquet(f"{out}/outcomes").collect()}
    assert got == name_reuse_model(sf001)
