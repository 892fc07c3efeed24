"""Operators on the request table: keys, audits, eligibility, backlogs, claims and tasks.

A request row moves through ``new → downloading → download_success →
query_success`` (or the failure states).  The backlogs here replace polling
loops: each is one query over the table, with ``as_of`` passed in instead of
the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.operators.common import global_rank
from adsift.sources.tables import read_table

FETCHED_STATES = ("download_success", "query", "query_success", "query_failed")
UNFINISHED_STATES = ("new", "downloading", "download_failed", "download_success", "query", "query_failed")


# ---------------------------------------------------------------- keys and audits

def blank_keys(requests: DataFrame) -> DataFrame:
    """Blank names and domains become NULL keys (never equal), and blanks again for export."""
    return requests.select(
        "id",
        C.blank_to_null("file_name").alias("name_key"),
        C.blank_to_null("domain").alias("domain_key"),
        C.null_to_blank(C.blank_to_null("file_name")).alias("export_name"),
        C.null_to_blank(C.blank_to_null("domain")).alias("export_domain"),
    )


def audit_lengths(requests: DataFrame, max_name=S.MAX_NAME_BYTES, max_url=S.MAX_URL_BYTES) -> DataFrame:
    """Flag over-long names, domains and URLs (in UTF-8 bytes) without rejecting them."""
    flagged = requests.select(
        "id",
        F.coalesce(C.utf8_bytes("file_name") > max_name, F.lit(False)).alias("long_name"),
        F.coalesce(C.utf8_bytes("domain") > max_name, F.lit(False)).alias("long_domain"),
        F.coalesce(C.utf8_bytes("url") > max_url, F.lit(False)).alias("long_url"),
        C.utf8_bytes("file_name").cast("int").alias("name_bytes"),
    )
    return flagged.where(F.col("long_name") | F.col("long_domain") | F.col("long_url"))


def result_label(requests: DataFrame) -> DataFrame:
    """The delivered label, with the reason a request has no identifier."""
    st = F.col("status")
    reason = (F.when(F.col("match_meta").isNotNull(), "matched")
              .when(F.col("is_valid_url") == F.lit(False), "ineligible")
              .when(st == "download_failed", "fetch_failed")
              .when(st == "query_failed", "match_failed")
              .when(st == "query_success", "unswept")
              .otherwise("pending"))
    return requests.select("id", C.result_label("match_meta").alias("label"), reason.alias("reason"))


# ---------------------------------------------------------------- eligibility and backlogs

def eligible(requests: DataFrame, domains="*", first=None, last=None) -> DataFrame:
    """Valid URL, allowed domain (exact) and url_date within an optional range."""
    return requests.where((F.col("is_valid_url") == F.lit(True))
                          & C.domain_allowed("domain", domains)
                          & C.date_in_range("url_date", first, last))


def eligible_requests(requests: DataFrame, domains="*", first=None, last=None) -> DataFrame:
    return eligible(requests, domains, first, last).select("id", "url_date", "domain", "status")


def new_backlog(requests: DataFrame, domains="*", first=None, last=None, n=S.NEW_BATCH) -> DataFrame:
    """The oldest ``n`` new requests awaiting a first fetch, ranked by (url_date, id)."""
    rows = eligible(requests.where(F.col("status") == "new"), domains, first, last) \
        .select("id", "url_date", "domain")
    return global_rank(rows, ["url_date", "id"], "rank", limit=n).withColumn("rank", F.col("rank").cast("int"))


def retry_horizon(requests: DataFrame, offset_days=S.RETRY_HORIZON_DAYS) -> DataFrame:
    """Newest url_date of the whole table and the retry horizon derived from it."""
    newest = requests.agg(F.max("url_date").alias("newest"))
    horizon = F.lit(None).cast("date") if offset_days > 0 else F.date_add("newest", int(offset_days))
    return newest.select("newest", horizon.alias("horizon"))


def _in_flight_rows(requests, domains, first, last, max_partial):
    return requests.where((F.col("status") == "downloading") & (F.col("download_count") > 0)
                          & C.domain_allowed("domain", domains) & C.date_in_range("url_date", first, last)
                          & (F.col("file_size") <= max_partial))


def retries_in_flight(requests: DataFrame, domains="*", first=None, last=None,
                      max_partial=S.MAX_PARTIAL_BYTES, limit=S.MAX_RETRIES_IN_FLIGHT) -> DataFrame:
    """Count fetch retries in flight; new retries are selected only while the count is within ``limit``."""
    n = _in_flight_rows(requests, domains, first, last, max_partial).agg(F.count(F.lit(1)).alias("in_flight"))
    return n.select("in_flight", (F.col("in_flight") <= F.lit(limit)).alias("open"))


def fetch_retry_candidates(requests: DataFrame, domains="*", first=None, last=None,
                           max_partial=S.MAX_PARTIAL_BYTES, offset_days=S.RETRY_HORIZON_DAYS,
                           limit=S.MAX_RETRIES_IN_FLIGHT) -> DataFrame:
    """Failed fetches eligible for a retry, before ordering.

    The horizon and the in-flight gate are scalar subqueries: Spark computes
    each once and inlines the value into the filter.
    """
    cond = ((F.col("status") == "download_failed") & (F.col("file_size") <= max_partial))
    if offset_days <= 0:
        horizon = requests.select(F.date_add(F.max("url_date"), int(offset_days))).scalar()
        cond = cond & (F.col("url_date") >= horizon)
    gate = retries_in_flight(requests, domains, first, last, max_partial, limit).select("open").scalar()
    return eligible(requests, domains, first, last).where(cond & gate)


def fetch_retry_backlog(requests: DataFrame, n=S.FETCH_RETRY_BATCH, **kw) -> DataFrame:
    rows = fetch_retry_candidates(requests, **kw).select("id", "download_count", "url_date", "file_size")
    return global_rank(rows, ["download_count", "url_date", "id"], "rank", limit=n) \
        .withColumn("rank", F.col("rank").cast("int"))


def match_retry_candidates(requests: DataFrame, as_of=None, active_seconds=S.MATCH_RETRY_ACTIVE_SECONDS):
    """Failed matches created strictly less than ``active_seconds`` before ``as_of``."""
    since = C.as_of_lit(as_of) - F.make_interval(secs=F.lit(active_seconds))
    return requests.where((F.col("status") == "query_failed") & (F.col("created_at") > since))


def match_retry_backlog(requests: DataFrame, as_of=None, active_seconds=S.MATCH_RETRY_ACTIVE_SECONDS,
                        n=S.MATCH_RETRY_BATCH) -> DataFrame:
    rows = match_retry_candidates(requests, as_of, active_seconds).select("id", "created_at", "is_valid_file")
    return global_rank(rows, ["id"], "rank", limit=n).withColumn("rank", F.col("rank").cast("int"))


def unmatched_backlog(requests: DataFrame, day="2016-10-28") -> DataFrame:
    """Searched requests without a match, numbered in the order the sweep takes them."""
    rows = requests.where((F.col("status") == "query_success") & F.col("match_meta").isNull()
                          & (F.col("url_date") <= F.lit(day).cast("date"))) \
        .select("id", "file_md5", "url_date")
    return global_rank(rows, ["url_date", "id"], "seq")


# ---------------------------------------------------------------- tasks

FETCH_TASK_COLUMNS = ["id", "url", "domain", "csv_file", "csv_file_number", "filename", "date", "download_count"]
MATCH_TASK_COLUMNS = ["id", "file_md5", "csv_file", "csv_file_number", "video_path", "url_date"]


def fetch_task_fields(rows: DataFrame, first_try: bool) -> DataFrame:
    """Project request rows to fetch task fields; a first try always carries 0 attempts."""
    count = F.lit(0).cast("int") if first_try else F.col("download_count").cast("int")
    return rows.select("id", "url", "domain", "csv_file", "csv_file_number",
                       F.col("file_name").alias("filename"),
                       F.date_format("url_date", "yyyyMMdd").alias("date"), count.alias("download_count"))


def match_task_fields(rows: DataFrame, with_feature_dir: bool = False) -> DataFrame:
    cols = ["id", "file_md5", "csv_file", "csv_file_number", "video_path",
            F.date_format("url_date", "yyyyMMdd").alias("url_date")]
    if with_feature_dir:
        cols.append("feature_dir")
    return rows.select(*cols)


def task_json(fields: DataFrame) -> DataFrame:
    """``body`` as a JSON object of every field, NULLs written as JSON null."""
    return fields.select(F.col("id"), F.to_json(F.struct(*fields.columns), {"ignoreNullFields": "false"}).alias("body"))


def task_records(requests: DataFrame) -> DataFrame:
    """Task records for every request a worker could take next, by status."""
    fetch = task_json(fetch_task_fields(requests.where(F.col("status") == "new"), True)) \
        .withColumn("queue", F.lit("fetch"))
    retry = task_json(fetch_task_fields(requests.where(F.col("status") == "download_failed"), False)) \
        .withColumn("queue", F.lit("fetch_retry"))
    match = task_json(match_task_fields(requests.where(F.col("status") == "download_success"))) \
        .withColumn("queue", F.lit("match"))
    return fetch.unionByName(retry).unionByName(match).select("queue", "id", "body")


def fetch_dispatch(requests: DataFrame, domains="*", first=None, last=None, n=S.NEW_BATCH) -> DataFrame:
    """Fetch tasks for the ``n`` oldest eligible new requests."""
    chosen = new_backlog(requests, domains, first, last, n).select("id")
    rows = requests.join(chosen, "id", "left_semi")
    return fetch_task_fields(rows, True)


def fetch_retry_dispatch(requests: DataFrame, n=S.FETCH_RETRY_BATCH, **kw) -> DataFrame:
    chosen = fetch_retry_backlog(requests, n, **kw).select("id")
    return fetch_task_fields(requests.join(chosen, "id", "left_semi"), False)


def match_retry_dispatch(requests: DataFrame, as_of=None, active_seconds=S.MATCH_RETRY_ACTIVE_SECONDS,
                         n=S.MATCH_RETRY_BATCH) -> DataFrame:
    chosen = match_retry_backlog(requests, as_of, active_seconds, n).select("id")
    return match_task_fields(requests.join(chosen, "id", "left_semi"), with_feature_dir=True)


def required_keys(queue: str) -> tuple:
    if queue in ("fetch", "fetch_retry"):
        return S.FETCH_KEYS
    if queue == "match":
        return S.MATCH_KEYS
    return S.MATCH_RETRY_KEYS


def missing_keys(body, keys) -> F.Column:
    """Required keys absent from a JSON object body, sorted; NULL when the body is not a JSON object."""
    present = F.json_object_keys(C.col(body))
    return F.when(present.isNotNull(), F.array_sort(F.array_except(F.array(*[F.lit(k) for k in keys]), present)))


def validate_tasks(messages: DataFrame, queues=("fetch", "fetch_retry")) -> DataFrame:
    """Fetch task records checked for their seven required keys (presence only)."""
    recs = messages.where(F.col("queue").isin(*queues)).dropDuplicates(["queue", "msg_offset"])
    miss = missing_keys("body", S.FETCH_KEYS)
    return recs.select("queue", "msg_offset", (F.coalesce(F.size(miss) == 0, F.lit(False))).alias("valid"),
                       miss.alias("missing"))


def scan_days(requests: DataFrame, days=None) -> DataFrame:
    """Requests of one day, a list of days, or every day when ``days`` is empty.

    The filter is on the partition column of a day-partitioned table, so
    only the chosen days are read.
    """
    r = requests
    if days:
        r = r.where(F.col("url_date").isin([F.lit(d).cast("date") for d in days]))
    return r.select("id", "url_date", "csv_file", "csv_file_number", "status", "match_meta")


# ---------------------------------------------------------------- claims

def claim(requests: DataFrame, selected_ids: DataFrame, kind: str) -> DataFrame:
    """Apply a dispatcher's claim to the selected rows.

    ``first`` claims a row only while it is still new; ``fetch_retry`` only if
    its updated_at is not after the latest updated_at of the selection;
    ``match_retry`` always.  Returns id, old_status, new_status, claimed.
    """
    sel = requests.join(selected_ids.select("id").distinct(), "id", "inner")
    if kind == "first":
        ok, target = F.col("status") == "new", "downloading"
    elif kind == "fetch_retry":
        latest = sel.select(F.max("updated_at")).scalar()
        ok, target = F.col("updated_at") <= latest, "downloading"
    elif kind == "match_retry":
        ok, target = F.lit(True), "query"
    else:
        raise ValueError(f"unknown claim kind {kind!r}")
    ok = F.coalesce(ok, F.lit(False))
    return sel.select("id", F.col("status").alias("old_status"),
                      F.when(ok, F.lit(target)).otherwise(F.col("status")).alias("new_status"),
                      ok.alias("claimed"))


def apply_claims(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """The request table with claimed rows moved to their new status, and nothing else changed."""
    c = claims.where("claimed").select("id", F.col("new_status").alias("_new"))
    out = requests.join(c, "id", "left")
    return out.withColumn("status", F.coalesce("_new", "status")).select(*requests.columns)


def claim_requests(requests: DataFrame, kind: str = "first", as_of=None) -> DataFrame:
    """Claims for the default selection of the dispatcher of ``kind``."""
    if kind == "first":
        sel = fetch_dispatch(requests)
    elif kind == "fetch_retry":
        sel = fetch_retry_dispatch(requests)
    else:
        sel = match_retry_dispatch(requests, as_of)
    return claim(requests, sel, kind)


# ---------------------------------------------------------------- jobs over a folder of tables

def _req(spark, root):
    return read_table(spark, root, "url_requests")


def blank_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return blank_keys(_req(spark, root))


def audit_lengths_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_lengths(_req(spark, root))


def result_label_job(spark: SparkSession, root: str) -> DataFrame:
    return result_label(_req(spark, root))


def eligible_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return eligible_requests(_req(spark, root))


def new_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return new_backlog(_req(spark, root))


def retry_horizon_job(spark: SparkSession, root: str) -> DataFrame:
    return retry_horizon(_req(spark, root))


def retries_in_flight_job(spark: SparkSession, root: str) -> DataFrame:
    return retries_in_flight(_req(spark, root))


def fetch_retry_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_retry_backlog(_req(spark, root))


def match_retry_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return match_retry_backlog(_req(spark, root))


def unmatched_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_backlog(_req(spark, root))


def task_records_job(spark: SparkSession, root: str) -> DataFrame:
    return task_records(_req(spark, root))


def fetch_dispatch_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_dispatch(_req(spark, root))


def fetch_retry_dispatch_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_retry_dispatch(_req(spark, root))


def match_retry_dispatch_job(spark: SparkSession, root: str) -> DataFrame:
    return match_retry_dispatch(_req(spark, root))


def claim_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return claim_requests(_req(spark, root), "first")


def validate_tasks_job(spark: SparkSession, root: str) -> DataFrame:
    return validate_tasks(read_table(spark, root, "task_messages"))


def scan_days_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_days(_req(spark, root))
