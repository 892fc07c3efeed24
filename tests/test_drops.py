"""Parsing and verifying customer drops built in the test."""

import datetime as dt
import gzip
import hashlib
from adsift.sources import drops as D

DROP = "path string, modification_time timestamp, length long, content binary"
T = dt.datetime(2016, 10, 20, 1, 0)
BASE = "/sftp/acct01/DailyInput/2016_10/20161019"


def gz(text: str) -> bytes:
    return gzip.compress(text.encode("utf-8"))


def drop_df(spark, files):
    return spark.createDataFrame([(p, T, len(c), c) for p, c in files], DROP)


# Made-up request files for the test: reordered header, an extra column, a quoted comma and
# line break, blank lines and CRLF line ends.
F1 = ("url,publisher_name,note,ad_idc,filename\r\n"
      "h.example/a.mp4,pub.example,\"x, \"\"y\"\"\",k1,a.mp4\r\n"
      "\r\n"
      "h.example/b.mp4,pub.example,\"two\r\nlines\",k2,\r\n")
F2 = "ad_idc,url,filename,publisher_name\nk3,h.example/c.mp4, c.mp4 ,\nk3,h.example/d.mp4,d.mp4,p\n"
F3 = "ad_idc,url,filename\nk9,h.example/e.mp4,e.mp4\n"


def test_csv_binds_by_header_and_numbers_records(spark):
    files = [(f"{BASE}/url_20161019-1.csv.gz", gz(F1)), (f"{BASE}/url_20161019-2.csv.gz", gz(F2)),
             (f"{BASE}/url_20161019-3.csv.gz", gz(F3)), (f"{BASE}/url_20161019-4.csv.gz", gz(F2)[:-9])]
    parsed = D.parse_request_files(drop_df(spark, files))
    recs = {(r.path[-8:], r.record_no): (r.ad_idc, r.url, r.filename, r.publisher_name)
            for r in D.preview_requests(parsed).collect()}
    assert recs[("1.csv.gz", 1)] == ("k1", "h.example/a.mp4", "a.mp4", "pub.example")
    assert recs[("1.csv.gz", 2)] == ("k2", "h.example/b.mp4", "", "pub.example")
    assert recs[("2.csv.gz", 1)] == ("k3", "h.example/c.mp4", " c.mp4 ", "")
    errors = {r.path[-8:]: r.file_error for r in parsed.where("record_no = 0").collect()}
    assert errors == {"1.csv.gz": None, "2.csv.gz": None, "3.csv.gz": "missing_column", "4.csv.gz": "corrupt"}
    prov = {(r.csv_file, r.record_no): r.url_date for r in D.row_provenance(parsed).collect()}
    assert prov[("url_20161019-1.csv.gz", 2)] == dt.date(2016, 10, 19)


def _file(i, keys):
    body = "ad_idc,url,filename,publisher_name\n" + "".join(f"{k},h.example/{k}.mp4,{k}.mp4,p\n" for k in keys)
    return (f"{BASE}/url_20161019-{i}.csv.gz", gz(body))


def _manifest(lines):
    return (f"{BASE}/filelist.txt", "".join(lines).encode())


def test_verify_manifest_reasons(spark):
    a = _file(1, ["a"])
    b = _file(2, ["b"])
    md5a = hashlib.md5(a[1]).hexdigest()
    md5b = hashlib.md5(b[1]).hexdigest()
    cases = {
        "ok": [f"url_20161019-1.csv.gz {md5a}\n", "\n", f"url_20161019-2.csv.gz\t{md5b}\r\n"],
        "bad_md5": [f"url_20161019-1.csv.gz {md5a.upper()}\n", f"url_20161019-2.csv.gz {md5b}\n"],
        "missing": [f"url_20161019-3.csv.gz {md5a}\n", f"url_20161019-1.csv.gz {md5a}\n"],
        "bad_line": [f"url_20161019-1.csv.gz {md5a} extra\n"],
        "empty": ["\n", "  \n"],
    }
    for want, lines in cases.items():
        got = D.verify_manifest(drop_df(spark, [a, b, _manifest(lines)])).first()
        assert got.verdict == want, (want, got)


def test_verify_creatives_statuses(spark):
    good = b"g" * 64
    md5g = hashlib.md5(good).hexdigest()
    cdir = "/sftp/creative/ReferenceCreative/2016_10/20161021"
    names = [f"{md5g}.mp4", "0" * 32 + ".mp4", hashlib.md5(b"").hexdigest() + "_v2.flv", "1" * 32 + ".f4v"]
    files = [(f"{cdir}/{names[0]}", good), (f"{cdir}/{names[1]}", b"damaged"), (f"{cdir}/{names[2]}", b""),
             (f"{cdir}/filelist.txt", ("\n\n".join(names) + "\n").encode())]
    got = {r.number: (r.status, r.file_size) for r in D.verify_creatives(drop_df(spark, files)).collect()}
    assert got == {1: ("ok", 64), 2: ("md5_err", 7), 3: ("ok", 0), 4: ("no_exists", 0)}


def test_file_reader_equals_blob_parser(spark, sf001, tmp_path):
    import duckdb
    rows = duckdb.connect().execute(
        f"select path, content from '{sf001}/drop_files.parquet' where path like '%.csv.gz'").fetchall()
    rows.append((f"{BASE}/url_20161019-9.csv.gz", gz(F1)))
    rows.append((f"{BASE}/url_20161019-8.csv.gz", gz(F2)[:-9]))
    paths = []
    for p, c in rows:
        local = str(tmp_path / p.lstrip("/"))
        import os
        os.makedirs(os.path.dirname(local), exist_ok=True)
        open(local, "wb").write(c)
        paths.append(local)
    got = D.read_request_csv_files(spark, paths)
    want = D.parse_request_files(drop_df(spark, [(str(tmp_path / p.lstrip("/")), c) for p, c in rows]))
    cols = ["path", "record_no", "ad_idc", "url", "filename", "publisher_name", "file_error"]
    a, b = got.select(cols), want.select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_discover_drops_readiness(spark):
    acct = "/sftp/acct07/DailyInput/2016_10"
    files = [(f"{acct}/20161022/filelist.txt", b"url_20161022-1.csv.gz abc\n"),
             (f"{acct}/20161022/url_20161022-1.csv.gz", gz(F2)),
             (f"{acct}/20161023/filelist.txt", b" \n\n"),
             (f"{acct}/20161024/url_20161024-1.csv.gz", gz(F2))]
    got = {r.day.isoformat(): (r.manifest, r.ready, r.files)
           for r in D.discover_drops(drop_df(spark, files)).collect()}
    assert len(got) == 7
    assert got["2016-10-22"] == (True, True, 1)
    assert got["2016-10-23"] == (True, False, 0)
    assert got["2016-10-24"] == (False, False, 1)
    assert got["2016-10-25"] == (False, False, 0)


def test_publish_manifest_lines(spark):
    from adsift.operators.delivery import publish_manifest
    files = [(f"{BASE}/a.csv.gz", b"x"), (f"{BASE}/b.CSV.GZ", b"y"), (f"{BASE}/filelist.txt", b"")]
    got = {r.name: r.line for r in publish_manifest(drop_df(spark, files)).collect()}
    assert got == {"a.csv.gz": "a.csv.gz    " + hashlib.md5(b"x").hexdigest()}
