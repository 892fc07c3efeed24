"""Avoiding repeated work: reuse by file name, reuse by bytes, and fetch resolution.

Name reuse has a one-sided 60-day window: a request may borrow the payload
of a *root* (a row that fetched its own bytes) with the same file name and
domain dated at most 60 days earlier, or any time later.  Instead of pairing
every request with every root of its key, roots are reduced to one
candidate per (key, day), and each request scans that short per-key list:
the work per request is bounded by the number of days, however hot the key.

The anchor recurrence (:func:`anchor_roots`) decides which rows of a batch
become roots: the first success of a key is a root, rows up to 60 days
later borrow from it, and the next success after that window is a new root.
It is folded with ``aggregate`` over the sorted per-key candidate days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.sources.tables import read_table

KEY = ("file_name", "domain")


def reusable_name(file_name, min_bytes=S.REUSE_MIN_NAME_BYTES) -> F.Column:
    return F.coalesce(C.utf8_bytes(file_name) > min_bytes, F.lit(False))


# ---------------------------------------------------------------- fetch resolution

def payload_facts(payloads: DataFrame) -> DataFrame:
    """What each URL serves, reduced to digest and sizes so that content never crosses a shuffle."""
    return payloads.select("url", F.lit(True).alias("present"),
                           ((F.col("content").isNotNull()) & (F.octet_length("content") > 0)).alias("ok"),
                           F.when(F.octet_length("content") > 0, C.md5_hex("content")).alias("md5"),
                           F.octet_length("content").cast("long").alias("len"),
                           F.col("served_bytes").alias("served"), F.col("latency_ms").alias("latency"))


def resolve_urls(urls: DataFrame, payloads: DataFrame, url_col: str = "url", prefix: str = "") -> DataFrame:
    """Join each URL to what it serves: ok, file_md5, size, served bytes and latency.

    Every lookup uses the same payload projection, so lookups of several URL
    columns share one scan and one exchange of the payload table.
    """
    facts = payload_facts(payloads)
    p = facts.select(F.col("url").alias(url_col), *[F.col(c).alias(f"{prefix}{c}") for c in facts.columns if c != "url"])
    out = urls.join(p, url_col, "left")
    return out.withColumn(f"{prefix}present", F.coalesce(f"{prefix}present", F.lit(False))) \
        .withColumn(f"{prefix}ok", F.coalesce(f"{prefix}ok", F.lit(False)))


def fetch_payloads(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Resolve every distinct requested URL, failures kept as rows."""
    urls = requests.select("url").distinct()
    r = resolve_urls(urls, payloads)
    size = F.when(F.col("ok"), F.col("len")).when(F.col("present"), F.col("served")).otherwise(F.lit(0)).cast("long")
    speed = F.when(F.col("ok") & (F.col("latency") > 0), C.fetch_speed(F.col("len"), F.col("latency"))) \
        .otherwise(F.lit(0)).cast("int")
    return r.select("url", "ok", F.when(F.col("ok"), F.col("md5")).alias("file_md5"), size.alias("file_size"),
                    speed.alias("speed"))


FETCH_PAYLOADS_SQL = """
WITH u AS (SELECT DISTINCT url FROM url_requests)
SELECT u.url, coalesce(p.content IS NOT NULL AND octet_length(p.content) > 0, false) AS ok,
       CASE WHEN octet_length(p.content) > 0 THEN md5(p.content) END AS file_md5,
       CASE WHEN octet_length(p.content) > 0 THEN octet_length(p.content)
            WHEN p.url IS NOT NULL THEN p.served_bytes ELSE 0 END::BIGINT AS file_size,
       CASE WHEN octet_length(p.content) > 0 AND p.latency_ms > 0
            THEN trunc((octet_length(p.content) // 1024) / (p.latency_ms / 1000.0)) ELSE 0 END::INT AS speed
FROM u LEFT JOIN payloads p ON p.url = u.url
"""


def fetch_speed(payloads: DataFrame) -> DataFrame:
    """Speed of each payload fetch in whole KiB per second."""
    p = payloads.where(F.col("content").isNotNull())
    size = F.octet_length("content").cast("long")
    return p.select("url", size.alias("size"), C.fetch_speed(size, F.col("latency_ms")).alias("speed"))


FETCH_SPEED_SQL = """
SELECT url, octet_length(content)::BIGINT AS size,
       CASE WHEN latency_ms IS NULL OR latency_ms = 0 THEN 0
            ELSE trunc((octet_length(content) // 1024) / (latency_ms / 1000.0)) END::INT AS speed
FROM payloads WHERE content IS NOT NULL
"""


def fallback_urls(requests: DataFrame) -> DataFrame:
    return requests.select("url").distinct().select("url", C.fallback_url("url").alias("fallback"))


PAYLOAD_SCHEMA = "url string, content binary, served_bytes long, latency_ms int, content_type string"


FETCHED_AT_ONCE = 1 << 26  # bytes that a task gathers before it hands them on


def _fetch_turns(fetcher):
    """Fetch the ``urls`` of each row in order, and of each ``turn_of`` only up to its first payload or foreign row."""
    import time

    import pandas as pd

    def fetch(url):
        t = time.monotonic()
        try:
            content, served, ctype = fetcher(url)
        except Exception:
            content, served, ctype = None, 0, None
        ms = int((time.monotonic() - t) * 1000)
        return url, content, int(served if served is not None else len(content or b"")), ms, ctype

    def run(batches):
        columns = ["url", "content", "served_bytes", "latency_ms", "content_type"]
        group, done = None, False
        for pdf in batches:
            rows, size = [], 0
            for turn_of, mine, urls in zip(pdf["turn_of"], pdf["mine"], pdf["urls"]):
                if turn_of != group:
                    group, done = turn_of, False
                done = done or not mine
                for url in urls:
                    if done:
                        break
                    rows.append(fetch(url))
                    done, size = bool(rows[-1][1]), size + len(rows[-1][1] or b"")
                if size > FETCHED_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)
    return run


def fetch_in_turn(rows: DataFrame, fetcher, parallelism: int | None = None) -> DataFrame:
    """Fetch rows (``turn_of``, ``place``, ``mine``, ``urls``) one after the other within each ``turn_of``.

    A turn ends with the first payload, or at a row that is not ``mine``.  Returns every URL tried, as rows
    shaped like ``payloads``.
    """
    from adsift.session import ship_package

    ship_package(rows.sparkSession)
    rows = rows.repartition(int(parallelism), "turn_of") if parallelism else rows.repartition("turn_of")
    return rows.sortWithinPartitions("turn_of", "place").select("turn_of", "mine", "urls").mapInPandas(_fetch_turns(fetcher), PAYLOAD_SCHEMA)


def fetch_urls(urls: DataFrame, fetcher, parallelism: int | None = None) -> DataFrame:
    """Fetch every distinct URL with a caller-supplied function, as rows shaped like ``payloads``.

    ``fetcher(url)`` returns (content or None, bytes served, content type) and
    may raise, which counts as a failed transfer.  URLs are spread over
    ``parallelism`` tasks, which bounds how many fetches run at once.  The
    result can be stored by content address and passed to the workers in
    place of the ``payloads`` table.
    """
    u = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return fetch_in_turn(u.select(F.col("url").alias("turn_of"), F.lit(0).alias("place"), F.lit(True).alias("mine"), F.array("url").alias("urls")),
                         fetcher, parallelism)


def store_payloads(payloads: DataFrame, store_path: str) -> DataFrame:
    """Append the bytes of payloads not yet stored, addressed by digest; return what was added.

    The store is a table partitioned by the first two hex digits of the
    digest.  Writing by content address makes a rerun of a fetch harmless:
    bytes already stored are skipped, and nothing is ever rewritten.
    """
    from adsift.session import cut_lineage

    spark = payloads.sparkSession
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(store_path)
    exists = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)
    p = payloads.where(F.octet_length("content") > 0).select(C.md5_hex("content").alias("file_md5"), "content")
    new = p.groupBy("file_md5").agg(F.any_value("content").alias("content"))
    if exists:
        new = new.join(spark.read.parquet(store_path).select("file_md5"), "file_md5", "left_anti")
    new = cut_lineage(new.withColumn("bucket", F.substring("file_md5", 1, 2)))
    new.write.mode("append").partitionBy("bucket").parquet(store_path)
    return new.select("file_md5", F.octet_length("content").cast("long").alias("size"))


# ---------------------------------------------------------------- reuse by name

def _key_present():
    return F.col("file_name").isNotNull() & F.col("domain").isNotNull()


def stored_root_days(requests: DataFrame) -> DataFrame:
    """Stored roots reduced to the lowest id per key and day, as a sorted list per key.

    Each carries its payload's digest and path, so a borrower needs no second look at the requests.
    """
    roots = requests.where((F.col("brother_id") == F.col("id")) & _key_present())
    root = F.struct("id", F.col("file_md5").alias("md5"), F.col("video_path").alias("path"))
    per_day = roots.groupBy(*KEY, "url_date").agg(F.min(root).alias("root"))
    return per_day.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct(F.col("url_date").alias("d"), "root")))
                                     .alias("_roots"))


def donor_within_window(roots_col: str = "_roots", day_col: str = "url_date",
                        window=S.REUSE_WINDOW_DAYS) -> F.Column:
    """The root (id, md5, path) of lowest id among those dated at most ``window`` days before the row, or later."""
    cands = F.filter(F.col(roots_col), lambda r: r["d"] >= F.date_sub(F.col(day_col), int(window)))
    return F.array_min(F.transform(cands, lambda r: r["root"]))


def reuse_by_name(requests: DataFrame, window=S.REUSE_WINDOW_DAYS, min_bytes=S.REUSE_MIN_NAME_BYTES) -> DataFrame:
    """Pending requests with a stored root of the same name and domain to borrow from."""
    pending = requests.where(F.col("status").isin("new", "downloading") & reusable_name("file_name", min_bytes)
                             & _key_present()).select("id", *KEY, "url_date")
    d = pending.join(stored_root_days(requests), list(KEY)).select("id", donor_within_window(window=window).alias("d"))
    return d.where(F.col("d").isNotNull()).select("id", F.col("d.id").alias("donor_id"), F.col("d.md5").alias("file_md5"),
                                                  F.col("d.path").alias("video_path"))


# ---------------------------------------------------------------- anchor recurrence

def anchor_fold(days: F.Column, window=S.REUSE_WINDOW_DAYS) -> F.Column:
    """The roots among a sorted list of candidate days ``(d, ...)``: each lies beyond the window of the one before."""
    def step(acc, x):
        last = F.try_element_at(acc, F.lit(-1))
        return F.when((F.size(acc) == 0) | (x["d"] > F.date_add(last["d"], int(window))),
                      F.concat(acc, F.array(x))).otherwise(acc)

    return F.aggregate(days, F.filter(days, lambda x: F.lit(False)), step)


def candidate_days(rows: DataFrame, key: list[str], ok_col: str = "ok", carry: tuple[str, ...] = ()) -> DataFrame:
    """Successful rows reduced to the lowest id per key and day, as a sorted list of (d, id, ...) per key.

    This bounds the list by the number of days, whatever the key's volume.
    """
    first = rows.where(F.col(ok_col)).groupBy(*key, "url_date").agg(F.min(F.struct("id", *carry)).alias("x"))
    entry = F.struct(F.col("url_date").alias("d"), *[F.col(f"x.{c}").alias(c) for c in ("id", *carry)])
    return first.groupBy(*key).agg(F.array_sort(F.collect_list(entry)).alias("_c"))


def anchor_roots(rows: DataFrame, key: list[str], ok_col: str = "ok", window=S.REUSE_WINDOW_DAYS) -> DataFrame:
    """Per key, the roots chosen by the anchor recurrence, as a sorted list of (d, id)."""
    return candidate_days(rows, key, ok_col).select(*key, anchor_fold(F.col("_c"), window).alias("_roots"))


def current_root(roots_col: str = "_roots") -> F.Column:
    """The last root at or before the row in (url_date, id) order."""
    before = F.filter(F.col(roots_col), lambda r: (r["d"] < F.col("url_date"))
                      | ((r["d"] == F.col("url_date")) & (r["id"] <= F.col("id"))))
    return F.try_element_at(before, F.lit(-1))


def anchor_reuse(requests: DataFrame, payloads: DataFrame, window=S.REUSE_WINDOW_DAYS,
                 min_bytes=S.REUSE_MIN_NAME_BYTES) -> DataFrame:
    """Role of each request under the anchor recurrence: root, borrower or failed.

    An empty domain equals no other, so such a request is judged by its own fetch alone.
    """
    rows = requests.where(F.col("domain").isNotNull() & reusable_name("file_name", min_bytes)) \
        .select("id", "file_name", C.blank_to_null("domain").alias("domain"), "url_date", "url")
    ok = payloads.where(F.octet_length("content") > 0).select("url", F.lit(True).alias("ok"))
    rows = rows.join(ok, "url", "left").withColumn("ok", F.coalesce("ok", F.lit(False)))
    roots = anchor_roots(rows.where("domain is not null"), list(KEY), "ok", window)
    alone = F.when(F.col("domain").isNull() & F.col("ok"), F.struct(F.col("url_date").alias("d"), "id"))
    j = rows.join(roots, list(KEY), "left").withColumn("_root", F.coalesce(current_root(), alone))
    role = (F.when(F.col("_root").isNull(), "failed")
            .when(F.col("_root.id") == F.col("id"), "root")
            .when(F.datediff("url_date", F.col("_root.d")) <= window, "borrower")
            .otherwise("failed"))
    return j.select("id", role.alias("role"),
                    F.when(role != "failed", F.col("_root.id")).cast("long").alias("root_id"))


# ---------------------------------------------------------------- reuse by bytes and identity

def digest_donors(requests: DataFrame) -> DataFrame:
    """Lowest-id searched row with an identifier, per digest."""
    return requests.where((F.col("status") == "query_success") & F.col("match_meta").isNotNull()
                          & F.col("file_md5").isNotNull()) \
        .groupBy("file_md5").agg(F.min_by(F.struct(F.col("id").alias("donor_id"), "match_meta", "feature_dir"),
                                          # Ties on a repeated id prefer the row with stored features.
                                          F.struct("id", F.col("feature_dir").isNull(), "feature_dir", "match_meta"))
                                 .alias("_d")) \
        .select("file_md5", "_d.donor_id", "_d.match_meta", "_d.feature_dir")


def reuse_by_digest(requests: DataFrame) -> DataFrame:
    """Fetched requests whose bytes already have a match to borrow."""
    req = requests.where(F.col("status").isin("download_success", "query") & F.col("file_md5").isNotNull()) \
        .select("id", "file_md5")
    return req.join(digest_donors(requests), "file_md5").select("id", "donor_id", "match_meta", "feature_dir")


REUSE_BY_DIGEST_SQL = """
WITH d AS (SELECT file_md5, min(id) AS donor_id,
                  arg_min_null(match_meta, (id, feature_dir IS NULL, feature_dir, match_meta)) AS match_meta,
                  arg_min_null(feature_dir, (id, feature_dir IS NULL, feature_dir, match_meta)) AS feature_dir
           FROM url_requests WHERE status = 'query_success' AND match_meta IS NOT NULL AND file_md5 IS NOT NULL
           GROUP BY file_md5)
SELECT r.id, d.donor_id, d.match_meta, d.feature_dir
FROM url_requests r JOIN d USING (file_md5) WHERE r.status IN ('download_success', 'query')
"""


def propagate_identity(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rows whose identifier changes when each digest's new identifier is spread to every copy."""
    a = assignments.where(F.col("meta_id").isNotNull()).select("file_md5", F.col("meta_id").alias("new_meta"))
    j = requests.select("id", "file_md5", F.col("match_meta").alias("old_meta")).join(a, "file_md5")
    return j.where(~F.col("old_meta").eqNullSafe(F.col("new_meta"))).select("id", "file_md5", "old_meta", "new_meta")


def renamed_requests(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """The request rows that take another identifier when each digest's new one is spread, as they are afterwards."""
    a = assignments.where(F.col("meta_id").isNotNull()).select("file_md5", F.col("meta_id").alias("_new"))
    return requests.join(a, "file_md5").where(~F.col("match_meta").eqNullSafe(F.col("_new"))) \
        .withColumn("match_meta", F.col("_new")).select(*requests.columns)


def skip_cached(requests: DataFrame) -> DataFrame:
    """Digests still to fingerprint: none of their rows has stored features."""
    g = requests.where(F.col("file_md5").isNotNull()).groupBy("file_md5").agg(
        F.count_if(F.col("status").isin("download_success", "query")).alias("rows"),
        F.count("feature_dir").alias("_cached"))
    return g.where((F.col("rows") > 0) & (F.col("_cached") == 0)).select("file_md5", "rows")


SKIP_CACHED_SQL = """
SELECT file_md5, count(*) FILTER (WHERE status IN ('download_success', 'query')) AS rows
FROM url_requests WHERE file_md5 IS NOT NULL GROUP BY file_md5
HAVING count(*) FILTER (WHERE status IN ('download_success', 'query')) > 0 AND count(feature_dir) = 0
"""


# ---------------------------------------------------------------- names and paths

def digest_ids(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("file_md5").isNotNull()).select("file_md5").distinct() \
        .select("file_md5", C.digest_to_id("file_md5").alias("meta_id"))


DIGEST_TO_ID_SQL = """
SELECT DISTINCT file_md5,
       CASE WHEN length(file_md5) = 32 THEN concat_ws('-', file_md5[1:8], file_md5[9:12], file_md5[13:16],
                                                      file_md5[17:20], file_md5[21:32]) END AS meta_id
FROM url_requests WHERE file_md5 IS NOT NULL
"""


def storage_paths(requests: DataFrame) -> DataFrame:
    return requests.select("id", C.payload_path("url_date", "csv_file", "csv_file_number", "id", "file_name")
                           .alias("payload_path"),
                           C.day_dir("DailyInput", "url_date").alias("drop_dir"),
                           C.day_dir("DailyReturn", "url_date").alias("return_dir"))


STORAGE_PATHS_SQL = """
SELECT id,
       CASE WHEN file_name IS NULL OR file_name = '' THEN NULL
            ELSE concat_ws('/', strftime(url_date, '%Y%m%d'), csv_file, (csv_file_number // 10000)::VARCHAR, id::VARCHAR, file_name) END AS payload_path,
       'DailyInput/' || strftime(url_date, '%Y_%m') || '/' || strftime(url_date, '%Y%m%d') AS drop_dir,
       'DailyReturn/' || strftime(url_date, '%Y_%m') || '/' || strftime(url_date, '%Y%m%d') AS return_dir
FROM url_requests
"""


def report_names(requests: DataFrame, creatives: DataFrame) -> DataFrame:
    req = requests.select("url_date", "csv_file").distinct().select(
        F.lit("request").alias("kind"), F.col("url_date").alias("day"), F.col("csv_file").alias("source"),
        C.result_file_name("csv_file").alias("name"), C.day_dir("DailyReturn", "url_date").alias("dir"))
    cre = creatives.select("video_date").distinct().select(
        F.lit("creative").alias("kind"), F.col("video_date").alias("day"), F.lit(None).cast("string").alias("source"),
        C.creative_report_name("video_date").alias("name"), C.day_dir("AdsIngestion", "video_date").alias("dir"))
    return req.unionByName(cre)


# ---------------------------------------------------------------- jobs

def fetch_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_payloads(read_table(spark, root, "url_requests"), read_table(spark, root, "payloads"))


def fetch_speed_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_speed(read_table(spark, root, "payloads"))


def fallback_url_job(spark: SparkSession, root: str) -> DataFrame:
    return fallback_urls(read_table(spark, root, "url_requests"))


def reuse_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    return reuse_by_name(read_table(spark, root, "url_requests"))


def anchor_reuse_job(spark: SparkSession, root: str) -> DataFrame:
    return anchor_reuse(read_table(spark, root, "url_requests"), read_table(spark, root, "payloads"))


def reuse_by_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return reuse_by_digest(read_table(spark, root, "url_requests"))


def skip_cached_job(spark: SparkSession, root: str) -> DataFrame:
    return skip_cached(read_table(spark, root, "url_requests"))


def digest_to_id_job(spark: SparkSession, root: str) -> DataFrame:
    return digest_ids(read_table(spark, root, "url_requests"))


def storage_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return storage_paths(read_table(spark, root, "url_requests"))


def report_names_job(spark: SparkSession, root: str) -> DataFrame:
    return report_names(read_table(spark, root, "url_requests"), read_table(spark, root, "creatives"))
