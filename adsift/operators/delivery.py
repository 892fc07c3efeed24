"""Delivery: ordered, grouped CSV files and their checksum manifests.

Each group (one customer file, or one creative day) becomes exactly one
gzipped CSV: the rows are hash-partitioned by target file, sorted within
partitions by the target and the order columns, and written with
``partitionBy`` on the target, so every file comes from a single task.  Files
are written under a new staging folder and then moved into place, and a
manifest is written only after every data file of its folder exists.

The CSV dialect is that of Python's default writer: comma separated,
fields quoted only when needed with doubled quotes, CRLF line ends, NULL
and empty strings written as nothing, and no trimming.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.operators.common import group_rank
from adsift.operators.ledger import upsert_ledger
from adsift.session import cut_lineage, scratch_path
from adsift.sources.store import TableStore
from adsift.sources.tables import read_table

REQUEST_REPORT_HEADER = ["ad_idc", "url", "filename", "publisher_name", "metaID"]


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def csv_field(c) -> F.Column:
    """One field in the standard dialect: quoted only when it holds a comma, quote or line break."""
    v = F.coalesce(F.col(c).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.rlike('[,"\r\n]'), quoted).otherwise(v)


def csv_record(columns: list[str]) -> F.Column:
    return F.concat_ws(",", *[csv_field(c) for c in columns])


def export_grouped_csv(df: DataFrame, out_root: str, dir_col: str, name_col: str, order: list,
                       columns: list[str], compression: str = "gzip") -> list[str]:
    """Write one CSV per (``dir_col``, ``name_col``) group under ``out_root``.

    Rows are written in ``order`` after a header of ``columns``.  Records are
    formatted with built-in expressions and written as text, so values keep
    their bytes exactly.  Returns the relative paths written.
    ``compression`` is ``gzip`` (the default) or ``none``.
    """
    spark = df.sparkSession
    staging = f"{out_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    target = F.concat_ws("/", F.col(dir_col), F.col(name_col))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    data = df.withColumn("_target", target).withColumn("_h", F.lit(1))
    sort_keys = [f"_o{i}" for i in range(len(order_cols))]
    for k, c in zip(sort_keys, order_cols):
        data = data.withColumn(k, c)
    data = data.select("_target", "_h", *sort_keys, csv_record(columns).alias("value"))
    header = data.select("_target").distinct().select(
        "_target", F.lit(0).alias("_h"), *[F.lit(None).alias(k) for k in sort_keys],
        F.lit(",".join(columns)).alias("value"))
    out = data.unionByName(header, allowMissingColumns=True)
    out = out.repartition("_target").sortWithinPartitions("_target", "_h", *sort_keys).select("_target", "value")
    out.write.option("compression", compression).option("lineSep", "\r\n") \
        .option("maxRecordsPerFile", 0).partitionBy("_target").text(staging)
    fs, root = _fs(spark, staging)
    written = []
    jvm = spark._jvm
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.startswith("_target="):
            continue
        rel = unquote(name[len("_target="):])
        parts = [p for p in fs.listStatus(st.getPath()) if p.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one file for {rel}, found {len(parts)}")
        dest = jvm.org.apache.hadoop.fs.Path(f"{out_root.rstrip('/')}/{rel}")
        fs.mkdirs(dest.getParent())
        if fs.exists(dest):
            raise FileExistsError(f"{rel} is already published under {out_root}; deliver into a new folder")
        if not fs.rename(parts[0].getPath(), dest):
            raise RuntimeError(f"could not publish {rel}")
        written.append(rel)
    fs.delete(root, True)
    return sorted(written)


def write_manifests(spark: SparkSession, out_root: str, suffix: str = ".csv.gz", folders: list[str] | None = None) -> DataFrame:
    """Write ``filelist.txt`` (name, four spaces, MD5) into every folder holding files with ``suffix``.

    With ``folders``, given below ``out_root``, no other folder is read.  A manifest that is there
    already is written anew when files were added.  Digests are computed by Spark; only the file list of
    these folders (one short line per file) reaches the driver, which writes each manifest last.
    """
    paths = [out_root] if folders is None else [f"{out_root}/{folder}" for folder in folders]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
        .option("pathGlobFilter", f"*{suffix}").load(paths)
    lines = cut_lineage(files.select(C.dir_name("path").alias("dir"), C.base_name("path").alias("name"),
                                     F.concat(C.base_name("path"), F.lit("    "), F.md5("content")).alias("line"))
                        .where(F.col("name") != "filelist.txt"))
    by_dir: dict = {}
    for r in lines.orderBy("dir", "name").collect():
        by_dir.setdefault(r["dir"], []).append(r["line"])
    for d, ls in by_dir.items():
        fs, p = _fs(spark, f"{d}/filelist.txt")
        text = ("\n".join(ls) + "\n").encode("utf-8")
        if fs.exists(p) and fs.getFileStatus(p).getLen() == len(text):  # digests have one length, so no file was added
            continue
        out = fs.create(p, True)
        out.write(bytearray(text))
        out.close()
    return lines


def deliver(spark: SparkSession, prepared: str, target: str, files: list[str]) -> None:
    """Move prepared files into ``target`` and then write a manifest into each of their folders.

    A file that is there already stays as it is: an attempt that was stopped
    had delivered it, and customers may have read it.
    """
    for rel in files:
        fs, source = _fs(spark, f"{prepared}/{rel}")
        dest = spark._jvm.org.apache.hadoop.fs.Path(f"{target}/{rel}")
        fs.mkdirs(dest.getParent())
        if not fs.exists(dest) and not fs.rename(source, dest):
            raise RuntimeError(f"could not deliver {rel}")
    if files:
        write_manifests(spark, target, folders=sorted({rel.rpartition("/")[0] for rel in files}))


def publish(spark: SparkSession, rows: DataFrame, target: str, dir_col: str, name_col: str, order: list,
            columns: list[str]) -> list[str]:
    """Write rows as grouped CSV files into a scratch folder and deliver them to ``target``."""
    prepared = scratch_path(spark, "export")
    files = export_grouped_csv(rows, prepared, dir_col, name_col, order, columns)
    deliver(spark, prepared, target, files)
    return files


def publish_manifest(drops: DataFrame, suffix: str = ".csv.gz") -> DataFrame:
    """Manifest lines for the files of each drop folder that end with ``suffix``."""
    f = drops.select(C.dir_name("path").alias("dir"), C.base_name("path").alias("name"), "content") \
        .where(F.col("name").endswith(suffix) & (F.col("name") != "filelist.txt"))
    return f.select("dir", "name", F.concat("name", F.lit("    "), C.md5_hex("content")).alias("line"))


# ---------------------------------------------------------------- request reports

def request_report(requests: DataFrame, days=None) -> DataFrame:
    """The customer's result rows: every request of the chosen days, in original file order."""
    r = requests
    if days:
        r = r.where(F.col("url_date").isin([F.lit(d).cast("date") for d in days]))
    r = r.select("url_date", "csv_file", "csv_file_number", "id", "ad_idc", "url", "file_name", "domain", "match_meta")
    r = group_rank(r, ["url_date", "csv_file"], ["csv_file_number", "id"], "line")
    return r.select("url_date", C.result_file_name("csv_file").alias("result_file"),
                    F.col("line").cast("long").alias("line"), "ad_idc", "url",
                    C.null_to_blank("file_name").alias("filename"), C.null_to_blank("domain").alias("publisher_name"),
                    C.result_label("match_meta").alias("metaID"))


REQUEST_REPORT_SQL = """
SELECT url_date, regexp_replace(csv_file, '^([^.]*)', '\\1_result') AS result_file,
       row_number() OVER (PARTITION BY url_date, csv_file ORDER BY csv_file_number, id) AS line,
       ad_idc, url, coalesce(file_name, '') AS filename, coalesce(domain, '') AS publisher_name,
       coalesce(match_meta, 'Fail') AS metaID
FROM url_requests
"""


def exact_identity_report(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Result rows with identity limited to identical bytes: each payload is named by its digest."""
    p = payloads.where(F.octet_length("content") > 0).select("url", C.md5_hex("content").alias("_md5"))
    r = requests.drop("match_meta").join(p, "url", "left").withColumn("match_meta", C.digest_to_id("_md5"))
    return request_report(r)


EXACT_IDENTITY_REPORT_SQL = """
WITH p AS (SELECT url, md5(content) AS m FROM payloads WHERE octet_length(content) > 0)
SELECT r.url_date, regexp_replace(r.csv_file, '^([^.]*)', '\\1_result') AS result_file,
       row_number() OVER (PARTITION BY r.url_date, r.csv_file ORDER BY r.csv_file_number, r.id) AS line,
       r.ad_idc, r.url, coalesce(r.file_name, '') AS filename, coalesce(r.domain, '') AS publisher_name,
       coalesce(m[1:8] || '-' || m[9:12] || '-' || m[13:16] || '-' || m[17:20] || '-' || m[21:32], 'Fail') AS metaID
FROM url_requests r LEFT JOIN p ON p.url = r.url
"""


def write_request_report(report: DataFrame, out_root: str, kind_dir: str = "DailyReturn") -> list[str]:
    """Write report rows as one gzipped CSV per result file under ``kind_dir/YYYY_MM/YYYYMMDD``."""
    day_col = "url_date" if "url_date" in report.columns else "day"
    df = report.withColumn("_dir", C.day_dir(kind_dir, day_col))
    return export_grouped_csv(df, out_root, "_dir", "result_file", ["line"], REQUEST_REPORT_HEADER)


def due_delivery_days(requests: DataFrame, return_ledger: DataFrame, as_of=None) -> DataFrame:
    """Delivery days that are due: the window without a ledger row, plus exported but not uploaded days."""
    spark = requests.sparkSession
    t = as_of or S.DEFAULT_AS_OF
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    d0 = C.as_of_day(as_of)
    if t.tzinfo is not None:
        t = t.astimezone(_dt.timezone.utc)
    if t.time() <= S.DELIVERY_NOT_BEFORE:
        return spark.range(0).select(F.lit(None).cast("date").alias("day"))
    first, last = d0 + _dt.timedelta(days=S.DELIVERY_DAYS[0]), d0 + _dt.timedelta(days=S.DELIVERY_DAYS[1])
    window = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")) \
        .join(return_ledger.select(F.col("daily").alias("day")), "day", "left_anti")
    resume = return_ledger.where((F.col("daily") >= F.lit(d0 + _dt.timedelta(days=S.DELIVERY_RESUME_FROM)))
                                 & F.col("status").isin("export_ok", "upload_err")).select(F.col("daily").alias("day"))
    return window.unionByName(resume).distinct()


def daily_delivery(requests: DataFrame, return_ledger: DataFrame, as_of=None) -> DataFrame:
    """Result rows of every due day, as written to its result files."""
    days = due_delivery_days(requests, return_ledger, as_of)
    # At most one row per day of the look-back window, so broadcasting it is bounded.
    r = requests.join(F.broadcast(days).withColumnRenamed("day", "url_date"), "url_date", "left_semi")
    rep = request_report(r)
    return rep.select(F.col("url_date").alias("day"), "result_file", "line", "ad_idc", "url", "filename",
                      "publisher_name", "metaID")


def run_daily_delivery(store: TableStore, as_of=None, deliver_files=deliver) -> DataFrame:
    """Export every due day, record it, deliver its files with their manifests, and record that too.

    ``deliver_files(spark, prepared, target, files)`` hands the files over.  If it
    fails, the days are recorded as ``upload_err`` and are due again next time.
    Returns the delivered paths.
    """
    spark = store.spark
    rows = cut_lineage(daily_delivery(store.read("url_requests"), store.read("return_ledger"), as_of))
    prepared = scratch_path(spark, "delivery")
    files = write_request_report(rows, prepared)
    per_day = cut_lineage(rows.groupBy("day").agg(F.array_sort(F.collect_set("result_file")).alias("files")))
    t = C.as_of_lit(as_of)

    def record(status: str) -> None:
        sent = status == "upload_ok"
        new = per_day.select(
            F.col("day").alias("daily"), F.lit(status).alias("status"), "files",
            F.when(F.lit(sent), F.col("files")).alias("ul_files"), t.alias("ex_start"), t.alias("ex_end"),
            F.when(F.lit(status != "export_ok"), t).alias("ul_start"), F.when(F.lit(sent), t).alias("ul_end"),
            C.day_dir("DailyReturn", "day").alias("local_dir"), t.alias("created_at"), t.alias("updated_at"))
        store.replace("return_ledger", upsert_ledger(store.read("return_ledger"), new))

    record("export_ok")
    try:
        deliver_files(spark, prepared, f"{store.state_dir}/files", files)
    except Exception as error:  # whatever stops a delivery, the days stay due
        record("upload_err")
        kind, audience, detail = "delivery_upload_err", ["operator"], F.lit(str(error)[:500])
        files = []
    else:
        record("upload_ok")
        kind, audience, detail = "report_delivered", ["customer", "operator"], C.file_list_text("files")
    store.append("alerts", per_day.select("day", F.lit(kind).alias("kind"), F.explode(F.array(*map(F.lit, audience))).alias("audience"),
                                          detail.alias("detail")))
    return spark.createDataFrame([(f,) for f in files], "path string")


# ---------------------------------------------------------------- grouped exports

def written_files(spark: SparkSession, out_root: str) -> DataFrame:
    """What the CSV files under ``out_root`` hold: ``path`` below it, ``rows`` after the header, and ``header``."""
    files = spark.read.option("recursiveFileLookup", "true").option("multiLine", "true").option("escape", '"') \
        .option("pathGlobFilter", "*.csv*").csv(out_root)
    line = F.concat_ws(",", *files.columns)
    read = files.select(F.col("_metadata.file_path").alias("file"), line.alias("line"), F.monotonically_increasing_id().alias("at"))
    per = read.groupBy("file").agg((F.count(F.lit(1)) - 1).alias("rows"), F.min_by("line", "at").alias("header"))
    below = F.substring_index("file", f"{out_root.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    return per.select(F.url_decode(below).alias("path"), "rows", "header")


def export_requests(requests: DataFrame, out_root: str, group_cols=("url_date", "csv_file"),
                    order=("csv_file_number", "id"), columns=("ad_idc", "url", "file_name", "domain"),
                    compression: str = "gzip", rewrite=None, name=None) -> list[str]:
    """Grouped export with caller-chosen grouping, order, columns, row rewrite and file names.

    ``rewrite`` is a DataFrame function applied before writing; ``name`` a
    Column giving each group's file path relative to ``out_root``.  Without
    group columns everything goes to one file.
    """
    df = rewrite(requests) if rewrite else requests
    if name is None:
        ext = ".csv.gz" if compression == "gzip" else ".csv"
        name = F.concat_ws("_", *[F.col(c).cast("string") for c in group_cols]) if group_cols else F.lit("export")
        name = F.concat(name, F.lit(ext))
    # No folder: concat_ws skips the NULL, so the name alone is the path under out_root.
    df = df.withColumn("_dir", F.lit(None).cast("string")).withColumn("_name", name)
    return export_grouped_csv(df, out_root, "_dir", "_name", list(order), list(columns), compression)


# ---------------------------------------------------------------- jobs

def request_report_job(spark: SparkSession, root: str) -> DataFrame:
    return request_report(read_table(spark, root, "url_requests"))


def exact_identity_report_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_identity_report(read_table(spark, root, "url_requests"), read_table(spark, root, "payloads"))


def daily_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_delivery(read_table(spark, root, "url_requests"), read_table(spark, root, "return_ledger"))


def publish_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_manifest(read_table(spark, root, "drop_files"))


def export_grouped_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export every request by day and source file, and report the written files."""
    out = scratch_path(spark, "grouped-export")
    export_requests(read_table(spark, root, "url_requests"), out)
    # Files are named by their group: the day, then the source file.
    name = F.regexp_replace("path", r"\.csv\.gz$", "")
    return written_files(spark, out).select(
        F.substring(name, 1, 10).cast("date").alias("url_date"), F.substring(name, 12, 1 << 20).alias("csv_file"), "rows", "header")


def custom_export_job(spark: SparkSession, root: str) -> DataFrame:
    """An export with its own grouping, order, label column and names: one file per day, latest requests first."""
    out = scratch_path(spark, "label-export")
    export_requests(read_table(spark, root, "url_requests"), out, ["url_date"], [-F.col("id")], ["ad_idc", "url", "label"],
                    rewrite=lambda df: df.withColumn("label", C.result_label("match_meta")),
                    name=F.concat(F.lit("labels_"), F.date_format("url_date", "yyyyMMdd"), F.lit(".csv.gz")))
    return written_files(spark, out)
