"""Customer drops: raw files of the transfer area, held as a table of blobs.

``drop_files`` has one row per file (``path``, ``modification_time``,
``length``, ``content``).  Request drops live under
``<account>/DailyInput/YYYY_MM/YYYYMMDD/`` with a ``filelist.txt`` of
``name md5`` lines; creative drops under ``ReferenceCreative/YYYY_MM/YYYYMMDD/``
with one file name per line.

Digests and manifests are parsed with built-in functions.  Gzipped CSV
cannot be decoded by a built-in, so :func:`parse_request_files` decodes each
file in a ``mapInPandas`` task; files are spread over tasks by path.
"""

from __future__ import annotations

import csv
import gzip
import io
import itertools
import sys
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.functions import columns as C
from adsift.session import ship_package
from adsift.sources.tables import read_table

REQUEST_COLUMNS = ("ad_idc", "url", "filename", "publisher_name")
REQUEST_MANIFEST = r"/DailyInput/[0-9]{4}_[0-9]{2}/[0-9]{8}/filelist\.txt$"
CREATIVE_MANIFEST = r"/ReferenceCreative/[0-9]{4}_[0-9]{2}/[0-9]{8}/filelist\.txt$"
REQUEST_CSV = r"/DailyInput/.*\.csv\.gz$"

PARSED_SCHEMA = ("path string, record_no long, ad_idc string, url string, filename string, "
                 "publisher_name string, file_error string")


# ---------------------------------------------------------------- blobs and manifests

def scan_blobs(drops: DataFrame) -> DataFrame:
    """Digest and size of every file; an empty file is present with size 0."""
    return drops.select("path", C.dir_name("path").alias("dir"), C.base_name("path").alias("name"),
                        C.md5_hex("content").alias("md5"),
                        F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("size"))


def _lines(drops: DataFrame, pattern: str) -> DataFrame:
    """Physical lines (split at LF) of the manifests matching ``pattern``, numbered from 1."""
    m = drops.where(F.col("path").rlike(pattern))
    return m.select("path", C.dir_name("path").alias("dir"),
                    F.posexplode(F.split(F.col("content").cast("string"), "\n", -1)).alias("pos", "line"))


def _is_blank(line) -> F.Column:
    return C.col(line).rlike(r"^\s*$")


def read_checksum_manifest(drops: DataFrame) -> DataFrame:
    """``name md5`` lines of request manifests; lines without exactly two tokens are bad."""
    lines = _lines(drops, REQUEST_MANIFEST).where(~_is_blank("line"))
    toks = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+")
    return lines.select("dir", (F.col("pos") + 1).cast("long").alias("line_no"),
                        toks.getItem(0).alias("file_name"),
                        F.try_element_at(toks, F.lit(2)).alias("md5"),
                        (F.size(toks) != 2).alias("bad"))


def read_creative_manifest(drops: DataFrame) -> DataFrame:
    """Numbered entries of creative manifests, one name per non-blank line."""
    m = drops.where(F.col("path").rlike(CREATIVE_MANIFEST))
    kept = F.filter(F.split(F.col("content").cast("string"), "\n", -1), lambda x: ~x.rlike(r"^\s*$"))
    e = m.select(C.dir_name("path").alias("dir"), F.posexplode(kept).alias("pos", "line"))
    return e.select("dir", C.yyyymmdd_to_date(C.base_name("dir")).alias("video_date"),
                    (F.col("pos") + 1).cast("long").alias("number"),
                    F.regexp_replace("line", r"^\s+|\s+$", "").alias("filename"))


def verify_manifest_lines(drops: DataFrame) -> DataFrame:
    """Each manifest line with its failure reason (NULL when the file is present with that digest)."""
    lines = read_checksum_manifest(drops)
    files = drops.where(F.col("path").contains("/DailyInput/") & ~F.col("path").endswith("/filelist.txt"))
    blobs = scan_blobs(files).select("dir", F.col("name").alias("file_name"), F.col("md5").alias("_actual"))
    j = lines.join(blobs, ["dir", "file_name"], "left")
    reason = (F.when(F.col("bad"), "bad_line")
              .when(F.col("_actual").isNull(), "missing")
              .when(F.col("_actual") != F.col("md5"), "bad_md5"))
    return j.select("dir", "line_no", "file_name", "md5", reason.alias("reason"))


def verify_manifest(drops: DataFrame) -> DataFrame:
    """Verdict per request manifest: ok, empty, or the reason of its first failing line."""
    manifests = drops.where(F.col("path").rlike(REQUEST_MANIFEST)).select(C.dir_name("path").alias("dir"))
    lines = verify_manifest_lines(drops)
    per = lines.groupBy("dir").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.struct("reason", "file_name"), F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("b"))
    out = manifests.join(per, "dir", "left")
    verdict = (F.when(F.coalesce("lines", F.lit(0)) == 0, "empty")
               .when(F.col("b.reason").isNull(), "ok").otherwise(F.col("b.reason")))
    return out.select("dir", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), verdict.alias("verdict"),
                      F.when(F.col("b.reason").isNotNull(), F.col("b.file_name")).alias("first_bad"))


def creative_files(drops: DataFrame) -> DataFrame:
    """The supplied creatives, without their manifests."""
    return drops.where(F.col("path").contains("/ReferenceCreative/") & ~F.col("path").endswith("/filelist.txt"))


def verify_creatives(drops: DataFrame) -> DataFrame:
    """Each creative manifest entry checked for presence and for the digest named by its file name."""
    entries = read_creative_manifest(drops)
    blobs = scan_blobs(creative_files(drops)).select("dir", F.col("name").alias("filename"), F.col("md5").alias("_actual"),
                                     F.col("size").alias("_size"))
    j = entries.join(blobs, ["dir", "filename"], "left")
    expected = F.substring("filename", 1, 32)
    status = (F.when(F.col("_actual").isNull(), "no_exists")
              .when(F.col("_actual") != expected, "md5_err").otherwise("ok"))
    return j.select("dir", "number", "filename", expected.alias("expected"), status.alias("status"),
                    F.coalesce("_size", F.lit(0)).cast("long").alias("file_size"), "video_date")


def discover_drops(drops: DataFrame, first=None, last=None, as_of=None) -> DataFrame:
    """Readiness of each account's request drop for every expected day.

    The expected days are generated per account with ``sequence``; no join
    multiplies accounts by days.
    """
    day0 = C.as_of_day(as_of)
    import datetime as _dt
    first = first or (day0 + _dt.timedelta(days=-7))
    last = last or (day0 + _dt.timedelta(days=-1))
    req = drops.where(F.col("path").contains("/DailyInput/")).select(
        "path", F.substring_index("path", "/DailyInput/", 1).alias("account"), C.dir_name("path").alias("dir"),
        C.base_name("path").alias("name"), "content")
    accounts = req.select("account").distinct()
    grid = accounts.select("account", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
                           .alias("day"))
    grid = grid.withColumn("dir", F.concat_ws("/", "account", C.day_dir("DailyInput", "day")))
    per_dir = req.groupBy("dir").agg(
        F.max(F.col("name") == "filelist.txt").alias("manifest"),
        F.max((F.col("name") == "filelist.txt")
              & F.exists(F.split(F.col("content").cast("string"), "\n", -1), lambda x: ~x.rlike(r"^\s*$")))
        .alias("ready"),
        F.count_if(F.col("name") != "filelist.txt").alias("files"))
    out = grid.join(per_dir, "dir", "left")
    return out.select("account", "day", F.coalesce("manifest", F.lit(False)).alias("manifest"),
                      F.coalesce("ready", F.lit(False)).alias("ready"),
                      F.coalesce("files", F.lit(0)).cast("long").alias("files"))


# ---------------------------------------------------------------- request CSV files

_CHUNK_RECORDS = 20_000  # records handed on at once, which bounds a task's memory
PARSED_COLUMNS = [c.split()[0] for c in PARSED_SCHEMA.split(", ")]


def _file_row(path: str, error: str | None) -> tuple:
    return (path, 0, None, None, None, None, error)


def _records(path: str, data: bytes):
    """Rows of one gzipped request CSV: its file row, then its records in order.

    The stream is read to its end first, so a damaged file gives its file row only.
    """
    if not _is_complete(data):
        yield _file_row(path, "corrupt")
        return
    csv.field_size_limit(sys.maxsize)  # the default limit would reject a file for one long field
    text = io.TextIOWrapper(gzip.GzipFile(fileobj=io.BytesIO(data)), encoding="utf-8-sig", errors="replace", newline="")
    rows = (row for row in csv.reader(text) if row)
    header = {name.strip(): i for i, name in enumerate(next(rows, []))}
    if any(c not in header for c in REQUEST_COLUMNS):
        yield _file_row(path, "missing_column")
        return
    yield _file_row(path, None)
    places = [header[c] for c in REQUEST_COLUMNS]
    for n, row in enumerate(rows, 1):
        yield (path, n, *(row[i] if i < len(row) else None for i in places), None)


def _parse_batches(batches):
    for pdf in batches:
        rows = (row for path, content in zip(pdf["path"], pdf["content"]) for row in _records(path, bytes(content or b"")))
        while chunk := list(itertools.islice(rows, _CHUNK_RECORDS)):
            yield pd.DataFrame(chunk, columns=PARSED_COLUMNS)


def parse_request_files(drops: DataFrame) -> DataFrame:
    """Parse every request CSV of the drops.

    Returns one file row per file (``record_no`` 0, ``file_error`` NULL when
    readable) followed by its records numbered from 1.  Columns bind by header
    name, so reordered headers and extra columns are handled per file.
    """
    ship_package(drops.sparkSession)
    files = drops.where(F.col("path").rlike(REQUEST_CSV)).select("path", "content")
    files = files.repartition("path")
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def _qualify(spark: SparkSession, path: str) -> str:
    """The qualified path, as ``binaryFile`` and ``_metadata.file_path`` report it."""
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hp).toString()


def _first_line(spark: SparkSession, path: str) -> str | None:
    """Header line of a gzipped file, decompressing only its start; None when unreadable."""
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hp)
    try:
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(jvm.java.util.zip.GZIPInputStream(stream), "UTF-8"))
        line = reader.readLine()
    except Exception:
        return None
    finally:
        stream.close()
    if line is None:
        return None
    return line.lstrip("\ufeff").rstrip("\r")


def _is_complete(data: bytes) -> bool:
    """Whether a gzip file decompresses to its end; output is discarded piece by piece."""
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(data)) as file:
            while file.read(1 << 20):
                pass
    except (OSError, EOFError, zlib.error):
        return False
    return len(data) > 0


def _gzip_complete(contents: pd.Series) -> pd.Series:
    return contents.map(lambda b: _is_complete(bytes(b or b""))).astype(bool)


def complete_gzip_files(spark: SparkSession, paths: list[str]) -> set:
    """The paths whose gzip stream is complete, checked in parallel tasks."""
    ship_package(spark)
    check = F.pandas_udf(_gzip_complete, "boolean")
    df = spark.read.format("binaryFile").load(paths)
    rows = df.select("path", check("content").alias("ok")).where("ok").select("path").collect()
    return {r.path for r in rows}


def read_request_csv_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Parse gzipped request CSV files stored as files, with Spark's CSV reader.

    The counterpart of :func:`parse_request_files` for drops that live on a
    shared file system.  Files are grouped by header so that columns bind by
    name, each group is read with ``multiLine`` (one task per file, in file
    order), and records are numbered per file from their scan position.
    Returns the same columns: a file row (``record_no`` 0) then the records.
    """
    import re as _re

    groups: dict = {}
    bad = []
    complete = complete_gzip_files(spark, paths) if paths else set()
    qualified = {p: _qualify(spark, p) for p in paths}
    for p in paths:
        if qualified[p] not in complete:
            bad.append((p, 0, None, None, None, None, "corrupt"))
            continue
        header = _first_line(spark, p)
        cols = None if header is None else [c.strip() for c in next(csv.reader([header]))]
        if cols is None or any(c not in cols for c in REQUEST_COLUMNS):
            bad.append((p, 0, None, None, None, None, "missing_column" if header is not None else "corrupt"))
        else:
            groups.setdefault(tuple(cols), []).append(p)
    parts = []
    for cols, files in groups.items():
        schema = ", ".join(f"`{_re.sub('`', '', c)}` string" for c in cols)
        df = (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
              .option("escape", '"').option("nullValue", "\u0000").option("emptyValue", "")
              .option("enforceSchema", "false").option("mode", "PERMISSIVE").csv(files))
        names = spark.createDataFrame([(qualified[f], f) for f in files], "_uri string, path string")
        # An unquoted empty field reads as NULL; the record holds an empty string there.
        df = df.select(F.col("_metadata.file_path").alias("_uri"),
                       *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in REQUEST_COLUMNS],
                       F.monotonically_increasing_id().alias("_pos"))
        # Bounded by the number of files of the drop.
        df = df.join(F.broadcast(names), "_uri").drop("_uri")
        parts.append(df)
    schema_out = PARSED_SCHEMA
    spark_rows = spark.createDataFrame(bad, schema_out)
    if not parts:
        return spark_rows
    recs = parts[0]
    for d in parts[1:]:
        recs = recs.unionByName(d)
    # A gzipped file is one split, read whole and in order, so its records hold consecutive scan
    # positions; the record number is the distance from the file's first position.
    from adsift.session import cut_lineage
    recs = cut_lineage(recs)
    first = recs.groupBy("path").agg(F.min("_pos").alias("_first"))
    recs = recs.join(first, "path").withColumn("record_no", (F.col("_pos") - F.col("_first") + 1).cast("long")) \
        .drop("_pos", "_first")
    files_ok = spark.createDataFrame([(p,) for fs in groups.values() for p in fs], "path string")
    file_rows = files_ok.select("path", F.lit(0).cast("long").alias("record_no"),
                                *[F.lit(None).cast("string").alias(c) for c in REQUEST_COLUMNS],
                                F.lit(None).cast("string").alias("file_error"))
    recs = recs.select("path", "record_no", *REQUEST_COLUMNS, F.lit(None).cast("string").alias("file_error"))
    return file_rows.unionByName(recs).unionByName(spark_rows)


def read_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("record_no") > 0).select("path", *REQUEST_COLUMNS)


def row_provenance(parsed: DataFrame) -> DataFrame:
    """Records tagged with file base name, 1-based record number and batch date."""
    r = parsed.where(F.col("record_no") > 0)
    return r.select("path", C.base_name("path").alias("csv_file"), "record_no",
                    C.batch_date(C.base_name("path")).alias("url_date"), "ad_idc")


def preview_requests(parsed: DataFrame, n: int = 10) -> DataFrame:
    return parsed.where((F.col("record_no") > 0) & (F.col("record_no") <= n)) \
        .select("path", "record_no", *REQUEST_COLUMNS)


def batch_dates(drops: DataFrame, day=None) -> DataFrame:
    """Batch day of each request file: the given ``day``, or the date in its name."""
    files = drops.where(F.col("path").rlike(REQUEST_CSV)).select("path", C.base_name("path").alias("csv_file"))
    d = F.lit(day).cast("date") if day is not None else C.batch_date("csv_file")
    return files.select("path", "csv_file", d.alias("url_date"))


def map_records(parsed: DataFrame, fn) -> DataFrame:
    """Apply a caller's DataFrame function to the parsed records (path, record_no and the four fields)."""
    return fn(parsed.where(F.col("record_no") > 0).drop("file_error"))


def normalise_record(records: DataFrame) -> DataFrame:
    """Default record function: strip surrounding white space from names and domains."""
    return records.withColumn("filename", F.trim("filename")).withColumn("publisher_name", F.trim("publisher_name"))


# ---------------------------------------------------------------- jobs

def _drops(spark, root):
    return read_table(spark, root, "drop_files")


def scan_blobs_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_blobs(_drops(spark, root))


def read_checksum_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return read_checksum_manifest(_drops(spark, root))


def read_creative_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return read_creative_manifest(_drops(spark, root))


def verify_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return verify_manifest(_drops(spark, root))


def verify_creatives_job(spark: SparkSession, root: str) -> DataFrame:
    return verify_creatives(_drops(spark, root)).drop("video_date")


def discover_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_drops(_drops(spark, root))


def read_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return read_requests(parse_request_files(_drops(spark, root)))


def row_provenance_job(spark: SparkSession, root: str) -> DataFrame:
    return row_provenance(parse_request_files(_drops(spark, root)))


def preview_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return preview_requests(parse_request_files(_drops(spark, root)))


def batch_date_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_dates(_drops(spark, root))


def map_records_job(spark: SparkSession, root: str) -> DataFrame:
    return map_records(parse_request_files(_drops(spark, root)), normalise_record)
