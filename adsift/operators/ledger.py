"""Day ledgers: imports, deliveries and creative batches.

Ledgers hold one row per day, so they stay small as requests grow.  Upserts
are an anti join plus a union written to a new snapshot (Parquet has no
MERGE).  Every look-back window is relative to an explicit ``as_of``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.operators.common import group_rank
from adsift.sources.drops import CREATIVE_MANIFEST
from adsift.sources.tables import read_table

BAD_CREATIVE = ("md5_err", "no_exists", "dna_err")


def _day(as_of, offset: int) -> _dt.date:
    return C.as_of_day(as_of) + _dt.timedelta(days=offset)


def _empty_if_null(c):
    return F.coalesce(C.col(c), F.array().cast("array<string>"))


# ---------------------------------------------------------------- upserts

def upsert_by_key(old: DataFrame, new: DataFrame, keys: list[str], keep_from_old=("id", "created_at"),
                  old_pick: str | None = None) -> DataFrame:
    """Rows of ``new`` replace every old row with the same key; other old rows stay.

    Columns in ``keep_from_old`` are carried over from the replaced row (the
    one with the largest ``old_pick`` when old rows repeat a key).
    """
    kept = old.join(new.select(*keys).distinct(), keys, "left_anti")
    if old_pick:
        # Old rows repeating a key keep only the one with the largest ``old_pick``.
        cols = old.columns
        kept = kept.groupBy(*keys).agg(F.max_by(F.struct(*cols), old_pick).alias("_o")).select("_o.*")
    carry = [c for c in keep_from_old if c in old.columns]
    if carry:
        pick = old_pick or carry[0]
        prev = old.groupBy(*keys).agg(F.max_by(F.struct(*carry), pick).alias("_prev"))
        new = new.join(prev, keys, "left")
        for c in carry:
            new = new.withColumn(c, F.coalesce(F.col(f"_prev.{c}"), F.col(c)) if c in new.columns
                                 else F.col(f"_prev.{c}"))
        new = new.drop("_prev")
    return kept.unionByName(new, allowMissingColumns=True)


def standin_import_batch(spark: SparkSession, first="2016-10-15", last="2016-10-28", as_of=None) -> DataFrame:
    """A batch of new import-ledger rows, one per day, as the import job writes them."""
    t = C.as_of_lit(as_of)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("daily"))
    name = F.concat(F.lit("url_"), F.date_format("daily", "yyyyMMdd"), F.lit("-1.csv.gz"))
    return days.select("daily", F.lit("import_ok").alias("status"), F.array(name).alias("files"),
                       F.array(name).alias("im_files"), t.alias("created_at"), t.alias("updated_at"))


def upsert_ledger(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert or replace one ledger row per day, keeping the original creation time."""
    kept = old.join(new.select("daily").distinct(), "daily", "left_anti")
    prev = old.groupBy("daily").agg(F.min("created_at").alias("_created"), F.min("id").alias("_id"))
    n = new.join(prev, "daily", "left").withColumn("created_at", F.coalesce("_created", "created_at"))
    if "id" in old.columns:
        base = old.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
        n = n.withColumn("id", F.coalesce("_id", base + F.dense_rank().over(Window.orderBy("daily"))))
    return kept.unionByName(n.drop("_created", "_id"), allowMissingColumns=True)


def upsert_creatives(old: DataFrame, new: DataFrame) -> DataFrame:
    """Creative outcomes keyed by (video_date, number); id and created_at of a replaced row are kept."""
    return upsert_by_key(old, new, ["video_date", "number"], ("id", "created_at"), old_pick="id")


# ---------------------------------------------------------------- lists and gaps

def pending_files(ledger: DataFrame) -> DataFrame:
    """Verified files of each day not yet imported."""
    p = F.array_sort(F.array_except(_empty_if_null("files"), _empty_if_null("im_files")))
    return ledger.select("daily", "status", p.alias("pending")).where(F.size("pending") > 0)


PENDING_FILES_SQL = """
SELECT daily, status, list_sort(list_distinct(list_filter(coalesce(files, []), lambda x: NOT list_contains(coalesce(im_files, []), x)))) AS pending
FROM input_ledger
WHERE len(list_filter(coalesce(files, []), lambda x: NOT list_contains(coalesce(im_files, []), x))) > 0
"""


def _day_grid(spark: SparkSession, kind: str, first: _dt.date, last: _dt.date) -> DataFrame:
    return spark.range(1).select(F.lit(kind).alias("kind"),
                                 F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))


def missing_days(input_ledger: DataFrame, return_ledger: DataFrame, creative_days: DataFrame,
                 as_of=None) -> DataFrame:
    """Expected import, delivery and creative days with no ledger row at all."""
    spark = input_ledger.sparkSession
    parts = []
    for kind, ledger, col, (a, b), newest_first in (
            ("import", input_ledger, "daily", S.IMPORT_DAYS, False),
            ("delivery", return_ledger, "daily", S.DELIVERY_DAYS, False),
            ("creative", creative_days, "video_date", S.CREATIVE_DAYS, True)):
        grid = _day_grid(spark, kind, _day(as_of, a), _day(as_of, b))
        gaps = grid.join(ledger.select(F.col(col).alias("day")).distinct(), "day", "left_anti")
        order = F.col("day").desc() if newest_first else F.col("day")
        parts.append(gaps.withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(order)).cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "day", "rank")


def resumable_days(input_ledger: DataFrame, return_ledger: DataFrame, as_of=None) -> DataFrame:
    """Imports not finished in the last week, and deliveries exported but not uploaded."""
    imp = input_ledger.where((F.col("daily") >= F.lit(_day(as_of, S.IMPORT_DAYS[0])))
                             & (F.col("status") != "import_ok")).select(
        F.lit("import").alias("kind"), "daily", "status",
        F.array_sort(F.array_except(_empty_if_null("files"), _empty_if_null("im_files"))).alias("pending"))
    dlv = return_ledger.where((F.col("daily") >= F.lit(_day(as_of, S.DELIVERY_RESUME_FROM)))
                              & F.col("status").isin("export_ok", "upload_err")).select(
        F.lit("delivery").alias("kind"), "daily", "status",
        F.array_sort(F.array_except(_empty_if_null("files"), _empty_if_null("ul_files"))).alias("pending"))
    return imp.unionByName(dlv)


def rerunnable_days(creative_days: DataFrame, creatives: DataFrame, drops: DataFrame) -> DataFrame:
    """Creative days that may be rerun by hand: no ledger row, or none that passed its gate."""
    manifest_days = drops.where(F.col("path").rlike(CREATIVE_MANIFEST)) \
        .select(C.yyyymmdd_to_date(C.base_name(C.dir_name("path"))).alias("video_date"))
    days = creatives.select("video_date").unionByName(creative_days.select("video_date")) \
        .unionByName(manifest_days).where(F.col("video_date").isNotNull()).distinct()
    led = creative_days.groupBy("video_date").agg(F.count(F.lit(1)).alias("ledger_rows"),
                                                  F.max(F.coalesce("status", F.lit(False))).alias("passed"))
    out = days.join(led, "video_date", "left")
    passed = F.coalesce("passed", F.lit(False))
    return out.select("video_date", F.coalesce("ledger_rows", F.lit(0)).cast("long").alias("ledger_rows"),
                      passed.alias("passed"), (~passed).alias("rerunnable"))


def _seconds(end, start):
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div 1000000")


def stage_durations(input_ledger: DataFrame, return_ledger: DataFrame) -> DataFrame:
    """Whole seconds spent per day in each stage of import and delivery."""
    imp = input_ledger.select(F.lit("import").alias("kind"), "daily", "status",
                              _seconds("dl_end", "dl_start").alias("first_seconds"),
                              _seconds("im_end", "im_start").alias("second_seconds"))
    dlv = return_ledger.select(F.lit("delivery").alias("kind"), "daily", "status",
                               _seconds("ex_end", "ex_start").alias("first_seconds"),
                               _seconds("ul_end", "ul_start").alias("second_seconds"))
    return imp.unionByName(dlv)


STAGE_DURATIONS_SQL = """
SELECT 'import' AS kind, daily, status, (epoch_us(dl_end) - epoch_us(dl_start)) // 1000000 AS first_seconds,
       (epoch_us(im_end) - epoch_us(im_start)) // 1000000 AS second_seconds FROM input_ledger
UNION ALL
SELECT 'delivery', daily, status, (epoch_us(ex_end) - epoch_us(ex_start)) // 1000000,
       (epoch_us(ul_end) - epoch_us(ul_start)) // 1000000 FROM return_ledger
"""


def file_lists(input_ledger: DataFrame, return_ledger: DataFrame) -> DataFrame:
    """Ledger file lists as comma-joined base names."""
    imp = input_ledger.select(F.lit("import").alias("kind"), "daily",
                              C.file_list_text("files").alias("files_text"), C.file_list_text("im_files").alias("done_text"))
    dlv = return_ledger.select(F.lit("delivery").alias("kind"), "daily",
                               C.file_list_text("files").alias("files_text"), C.file_list_text("ul_files").alias("done_text"))
    return imp.unionByName(dlv)


# ---------------------------------------------------------------- creative batches

def failure_gate(creatives: DataFrame, min_batch=S.GATE_MIN_BATCH, max_bad_percent=S.GATE_MAX_BAD_PERCENT,
                 manual: bool = False, day_col: str = "video_date") -> DataFrame:
    """A batch fails when it has more than ``min_batch`` entries and more than ``max_bad_percent``% bad."""
    g = creatives.groupBy(day_col).agg(F.count(F.lit(1)).alias("entries"),
                                       F.count_if(F.col("status").isin(*BAD_CREATIVE)).alias("bad"))
    fails = (F.col("entries") > min_batch) & (F.col("bad") * 100 > F.col("entries") * max_bad_percent)
    return g.withColumn("passed", F.lit(True) if manual else ~fails)


FAILURE_GATE_SQL = """
SELECT video_date, count(*) AS entries,
       count(*) FILTER (WHERE status IN ('md5_err','no_exists','dna_err')) AS bad,
       NOT (count(*) > 200 AND count(*) FILTER (WHERE status IN ('md5_err','no_exists','dna_err')) * 100 > 2 * count(*)) AS passed
FROM creatives GROUP BY video_date
"""


def problem_files(creatives: DataFrame) -> DataFrame:
    """A day's bad entries: checksum errors, then missing files, then matcher errors."""
    bad = creatives.where(F.col("status").isin(*BAD_CREATIVE)).select("video_date", "status", "number", "id",
                                                                       "filename")
    bad = bad.withColumn("_kind", F.when(F.col("status") == "md5_err", 0).when(F.col("status") == "no_exists", 1)
                         .otherwise(2))
    bad = group_rank(bad, ["video_date"], ["_kind", "number", "id"], "position")
    return bad.select("video_date", F.col("position").cast("int"), F.col("status").alias("reason"), "filename")


PROBLEM_FILES_SQL = """
SELECT video_date,
       row_number() OVER (PARTITION BY video_date ORDER BY CASE status WHEN 'md5_err' THEN 0 WHEN 'no_exists' THEN 1 ELSE 2 END, number, id)::INT AS position,
       status AS reason, filename
FROM creatives WHERE status IN ('md5_err','no_exists','dna_err')
"""


# ---------------------------------------------------------------- cut-offs

INPUT_DUE_HOUR = 11  # of the day after, UTC


def _moment(day, hour: int) -> F.Column:
    """The given UTC hour of a day, whatever the session time zone."""
    return F.timestamp_micros((F.unix_date(day).cast("long") * 24 + hour) * 3_600_000_000)


def day_cutoffs(requests: DataFrame, return_ledger: DataFrame, as_of=None) -> DataFrame:
    """When each day's request drop and results fall due, and how far the day has come.

    Covers every day from the first request to the day before ``as_of``.  A day whose results were
    not delivered is ``missed`` once no new delivery of it would start.
    """
    now, today = C.as_of_lit(as_of), C.as_of_day(as_of)
    counts = requests.groupBy(F.col("url_date").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    days = counts.agg(F.min("day").alias("first")).where(F.col("first") < F.lit(today)) \
        .select(F.explode(F.sequence("first", F.lit(today - _dt.timedelta(days=1)))).alias("day"))
    sent = return_ledger.where("status = 'upload_ok'").select(F.col("daily").alias("day"), F.lit(True).alias("_sent")).distinct()
    latest, earliest = (-d for d in S.DELIVERY_DAYS)  # a delivery looks this many days back
    rows = days.join(counts, "day", "left").join(sent, "day", "left").select(
        "day", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        _moment(F.date_add("day", 1), INPUT_DUE_HOUR).alias("input_due_at"),
        _moment(F.date_add("day", earliest), S.DELIVERY_NOT_BEFORE.hour).alias("results_due_at"),
        F.date_add("day", latest).alias("last_day"), "_sent")
    state = (F.when(F.col("_sent"), "delivered")
             .when((F.col("requests") == 0) & (now > F.col("input_due_at")), "input_missing")
             .when(F.col("requests") == 0, "input_open")
             .when(now <= F.col("results_due_at"), "waiting")
             .when(F.lit(today) <= F.col("last_day"), "due").otherwise("missed"))
    return rows.select("day", "requests", "input_due_at", "results_due_at", "last_day", state.alias("state"))


DAY_CUTOFFS_SQL = """
WITH c AS (SELECT url_date AS day, count(*) AS requests FROM url_requests GROUP BY url_date),
     d AS (SELECT unnest(generate_series((SELECT min(day) FROM c), DATE '2016-10-28', INTERVAL 1 DAY))::DATE AS day),
     r AS (SELECT day, coalesce(requests, 0)::BIGINT AS requests, day + INTERVAL 35 HOUR AS input_due_at,
                  day + INTERVAL 49 DAY + INTERVAL 8 HOUR AS results_due_at, (day + INTERVAL 55 DAY)::DATE AS last_day
           FROM d LEFT JOIN c USING (day))
SELECT *, CASE WHEN day IN (SELECT daily FROM return_ledger WHERE status = 'upload_ok') THEN 'delivered'
               WHEN requests = 0 AND TIMESTAMP '2016-10-29 12:00:00' > input_due_at THEN 'input_missing'
               WHEN requests = 0 THEN 'input_open'
               WHEN TIMESTAMP '2016-10-29 12:00:00' <= results_due_at THEN 'waiting'
               WHEN DATE '2016-10-29' <= last_day THEN 'due' ELSE 'missed' END AS state
FROM r
"""


# ---------------------------------------------------------------- alerts

def missing_drop_alerts(drops: DataFrame, as_of=None) -> DataFrame:
    """Customer and operator hear of every account whose drop of yesterday is not ready after the morning cut-off."""
    from adsift.sources.drops import discover_drops

    late = C.as_of_lit(as_of) > _moment(F.lit(C.as_of_day(as_of)), INPUT_DUE_HOUR)
    return discover_drops(drops, as_of=as_of).where(~F.col("ready") & (F.col("day") >= F.lit(_day(as_of, -1))) & late).select(
        "day", F.lit("request_manifest_missing").alias("kind"),
        F.explode(F.array(F.lit("customer"), F.lit("operator"))).alias("audience"), F.col("account").alias("detail"))


def derive_alerts(drops: DataFrame, input_ledger: DataFrame, return_ledger: DataFrame,
                  creative_days: DataFrame, creatives: DataFrame, as_of=None) -> DataFrame:
    """Who hears about which event, one row per (day, kind, audience).

    Import problems go to the operator, and a missing request manifest also to
    the customer once the morning cut-off has passed.  A delivered report goes
    to both.  Creative gate failures go to the operator, delivered creative
    reports to both, each with the day's problem files.
    """
    from adsift.sources.drops import verify_manifest

    spark = drops.sparkSession
    yesterday = _day(as_of, -1)
    a1 = missing_drop_alerts(drops, as_of)
    ver = verify_manifest(drops).withColumn("day", C.yyyymmdd_to_date(C.base_name("dir")))
    a2 = ver.where((F.col("verdict") == "bad_md5") & (F.col("day") >= F.lit(yesterday))).select(
        "day", F.lit("request_checksum_mismatch").alias("kind"), F.lit("operator").alias("audience"),
        F.col("first_bad").alias("detail"))
    a3 = ver.where(F.col("verdict").isin("missing", "bad_line")).select(
        "day", F.lit("request_file_missing").alias("kind"), F.lit("operator").alias("audience"),
        F.col("first_bad").alias("detail"))
    a4 = input_ledger.where(F.col("status").isin("download_err", "import_err")).select(
        F.col("daily").alias("day"), F.concat(F.lit("request_"), F.col("status")).alias("kind"),
        F.lit("operator").alias("audience"), C.file_list_text("files").alias("detail"))
    a5 = return_ledger.where(F.col("status").isin("export_err", "upload_err")).select(
        F.col("daily").alias("day"), F.concat(F.lit("delivery_"), F.col("status")).alias("kind"),
        F.lit("operator").alias("audience"), C.file_list_text("files").alias("detail"))
    a6 = return_ledger.where(F.col("status") == "upload_ok").select(
        F.col("daily").alias("day"), F.lit("report_delivered").alias("kind"),
        F.explode(F.array(F.lit("customer"), F.lit("operator"))).alias("audience"),
        C.file_list_text("ul_files").alias("detail"))
    problems = problem_files(creatives).groupBy("video_date").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "reason", "filename"))),
                                 lambda s: F.concat_ws(":", s["reason"], s["filename"])), ",").alias("problems"))
    days = creative_days.join(problems, "video_date", "left")
    a7 = days.where(F.col("status") == F.lit(False)).select(
        F.col("video_date").alias("day"), F.lit("creative_gate_failed").alias("kind"),
        F.lit("operator").alias("audience"), F.col("problems").alias("detail"))
    a8 = days.where(F.col("status") == F.lit(True)).select(
        F.col("video_date").alias("day"), F.lit("creative_report_delivered").alias("kind"),
        F.explode(F.array(F.lit("customer"), F.lit("operator"))).alias("audience"), F.col("problems").alias("detail"))
    cman = drops.where(F.col("path").rlike(CREATIVE_MANIFEST)).select(
        C.yyyymmdd_to_date(C.base_name(C.dir_name("path"))).alias("day"),
        F.exists(F.split(F.col("content").cast("string"), "\n", -1), lambda x: ~x.rlike(r"^\s*$")).alias("ok"))
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(_day(as_of, S.CREATIVE_DAYS[0])),
                                                      F.lit(_day(as_of, S.CREATIVE_DAYS[1])))).alias("day"))
    a9 = grid.join(cman.where("ok").select("day"), "day", "left_anti").select(
        "day", F.lit("creative_manifest_missing").alias("kind"), F.lit("operator").alias("audience"),
        F.lit(None).cast("string").alias("detail"))
    out = a1
    for a in (a2, a3, a4, a5, a6, a7, a8, a9):
        out = out.unionByName(a)
    return out


# ---------------------------------------------------------------- jobs

def upsert_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    merged = upsert_ledger(read_table(spark, root, "input_ledger"), standin_import_batch(spark))
    return merged.select("daily", "status", "files", "im_files", "created_at", "updated_at")


def pending_files_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_files(read_table(spark, root, "input_ledger"))


def missing_days_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_days(read_table(spark, root, "input_ledger"), read_table(spark, root, "return_ledger"),
                        read_table(spark, root, "creative_days"))


def resumable_days_job(spark: SparkSession, root: str) -> DataFrame:
    return resumable_days(read_table(spark, root, "input_ledger"), read_table(spark, root, "return_ledger"))


def rerunnable_days_job(spark: SparkSession, root: str) -> DataFrame:
    return rerunnable_days(read_table(spark, root, "creative_days"), read_table(spark, root, "creatives"),
                           read_table(spark, root, "drop_files"))


def day_cutoffs_job(spark: SparkSession, root: str) -> DataFrame:
    return day_cutoffs(read_table(spark, root, "url_requests"), read_table(spark, root, "return_ledger"))


def stage_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_durations(read_table(spark, root, "input_ledger"), read_table(spark, root, "return_ledger"))


def file_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return file_lists(read_table(spark, root, "input_ledger"), read_table(spark, root, "return_ledger"))


def failure_gate_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_gate(read_table(spark, root, "creatives"))


def problem_files_job(spark: SparkSession, root: str) -> DataFrame:
    return problem_files(read_table(spark, root, "creatives"))


def derive_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return derive_alerts(read_table(spark, root, "drop_files"), read_table(spark, root, "input_ledger"),
                         read_table(spark, root, "return_ledger"), read_table(spark, root, "creative_days"),
                         read_table(spark, root, "creatives"))
