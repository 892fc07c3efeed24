"""Ingesting supplied creatives into the fingerprint index.

Each manifest entry is verified (present, digest matching its name), its
bytes fingerprinted, and then, in manifest order, matched against the index
or registered under its digest.  Exact copies are collapsed first: the first
copy in order is the item that is matched or registered, and every later
copy takes its identifier as ``dna_ok``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.functions.fingerprint import block_features
from adsift.operators.common import global_rank, group_rank
from adsift.operators import identity as I
from adsift.operators.delivery import publish
from adsift.operators.ledger import failure_gate, upsert_creatives
from adsift.session import cut_lineage
from adsift.sources import drops as D
from adsift.sources.store import TableStore
from adsift.sources.tables import read_table

ENTRY_COLUMNS = ["video_date", "number", "filename", "status", "file_size", "match_meta"]


def resolve_entries(drops: DataFrame, index: DataFrame, newest_first: bool = False,
                    days: DataFrame | None = None) -> DataFrame:
    """Status, size and identifier of every creative manifest entry (of ``days`` when given)."""
    entries = D.verify_creatives(drops)
    if days is not None:
        entries = entries.join(days.select("video_date"), "video_date", "left_semi")
    entries = cut_lineage(entries)
    day_num = F.datediff("video_date", F.lit("1970-01-01").cast("date"))
    entries = entries.withColumn("ord1", -day_num if newest_first else day_num)
    ok = entries.where(F.col("status") == "ok").withColumn("path", F.concat_ws("/", "dir", "filename"))
    # Only creatives are fingerprinted, and each once: request files are far longer.
    blobs = D.creative_files(drops).join(ok.select("path"), "path", "left_semi") \
        .select("path", block_features("content").alias("features"))
    ok = cut_lineage(ok.join(blobs, "path", "left")).withColumn("n", F.size("features"))
    good = ok.where(F.col("n") > 0).withColumn("file_md5", F.col("expected"))
    items = good.groupBy("file_md5").agg(
        F.min_by(F.struct("features", "n"), F.struct("ord1", "number")).alias("_f"),
        F.min(F.struct("ord1", "number")).alias("_first"))
    items = items.select("file_md5", "_f.features", "_f.n", F.col("_first.ord1").alias("ord1"),
                         F.col("_first.number").alias("ord2"))
    resolved = I.match_or_register(items, index, ["ord1", "ord2", "file_md5"])
    first = items.select("file_md5", "ord1", F.col("ord2").alias("number"), F.lit(True).alias("_is_first"))
    out = entries.join(ok.select("dir", "number", "n"), ["dir", "number"], "left") \
        .join(good.select("dir", "number", "file_md5"), ["dir", "number"], "left") \
        .join(resolved.select("file_md5", "meta_id", "outcome"), "file_md5", "left") \
        .join(first, ["file_md5", "ord1", "number"], "left")
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.coalesce("n", F.lit(0)) == 0, "dna_err")
              .when((F.col("outcome") == "registered") & F.coalesce("_is_first", F.lit(False)), "insert_ok")
              .otherwise("dna_ok"))
    return out.select("video_date", "number", "filename", status.alias("status"), "file_size",
                      F.when(status.isin("dna_ok", "insert_ok"), F.col("meta_id")).alias("match_meta"),
                      "file_md5", "dir", "ord1")


def ingest_creatives(drops: DataFrame, index: DataFrame) -> DataFrame:
    """Every creative of the drops resolved in (video_date, number) order."""
    return resolve_entries(drops, index)


def expected_days(spark: SparkSession, as_of=None) -> DataFrame:
    """The days whose creative drop may still be ingested."""
    d0 = C.as_of_day(as_of)
    first = d0 + _dt.timedelta(days=S.CREATIVE_DAYS[0])
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(d0))).alias("video_date"))


def pending_creative_days(drops: DataFrame, creative_days: DataFrame, as_of=None) -> DataFrame:
    """Days from ``as_of`` back three days with no batch ledger row and a non-blank manifest."""
    grid = expected_days(drops.sparkSession, as_of).join(creative_days.select("video_date"), "video_date", "left_anti")
    ready = D.read_creative_manifest(drops).select("video_date").distinct()
    return grid.join(ready, "video_date", "left_semi")


def creative_day_ingest(drops: DataFrame, index: DataFrame, creative_days: DataFrame, as_of=None) -> DataFrame:
    """Entries of the pending creative days, newest day first."""
    days = pending_creative_days(drops, creative_days, as_of)
    return resolve_entries(drops, index, newest_first=True, days=days)


def creative_report(creatives: DataFrame, days=None) -> DataFrame:
    """Rows of each day's creative report, in manifest order."""
    c = creatives
    if days:
        c = c.where(F.col("video_date").isin([F.lit(d).cast("date") for d in days]))
    c = group_rank(c.select("video_date", "number", "id", "filename", "match_meta"), ["video_date"],
                   ["number", "id"], "line")
    return c.select("video_date", C.creative_report_name("video_date").alias("report_file"),
                    F.col("line").cast("long").alias("line"), "filename", C.result_label("match_meta").alias("metaID"))


CREATIVE_REPORT_SQL = """
SELECT video_date, 'ads_' || strftime(video_date, '%Y%m%d') || '-1.csv.gz' AS report_file,
       row_number() OVER (PARTITION BY video_date ORDER BY number, id) AS line, filename,
       coalesce(match_meta, 'Fail') AS metaID
FROM creatives
"""


def new_creative_rows(entries: DataFrame, as_of=None) -> DataFrame:
    t = C.as_of_lit(as_of)
    return entries.select(
        "status", "video_date", F.concat_ws("/", F.lit("creatives"), F.date_format("video_date", "yyyyMMdd"),
                                            "filename").alias("video_path"),
        "number", "file_size", "match_meta", "filename", t.alias("created_at"), t.alias("updated_at"))


def run_creative_day_ingest(store: TableStore, as_of=None) -> DataFrame:
    """Ingest the pending creative days and write every resulting state.

    Appends registrations to the index in order, upserts ``creatives`` on day
    and number, delivers the report of every day that passed its gate, and then
    records the days' verdicts and alerts.  A day counts as done once its
    verdict is written; repeating it before that changes no identifier.
    Returns the entries.
    """
    drops, index, cdays, old = (store.read(n) for n in ("drop_files", "content_index", "creative_days", "creatives"))
    entries = cut_lineage(creative_day_ingest(drops, index, cdays, as_of))
    new = entries.where(F.col("status") == "insert_ok")
    reg = D.creative_files(drops).select(C.dir_name("path").alias("dir"), C.base_name("path").alias("filename"), "content") \
        .join(new, ["dir", "filename"])
    reg = global_rank(reg.select(F.col("match_meta").alias("meta_id"), block_features("content").alias("features"), "ord1", "number"),
                      ["ord1", "number"], "rank")
    store.append("content_index", I.registrations_to_index(reg, index, "creative", as_of))
    merged = upsert_creatives(old, new_creative_rows(entries, as_of))
    base_id = old.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    fresh = global_rank(merged.where(F.col("id").isNull()), ["video_date", "number"], "_n") \
        .withColumn("id", (base_id + F.col("_n")).cast("long")).drop("_n")
    store.replace("creatives", merged.where(F.col("id").isNotNull()).unionByName(fresh))
    gate = cut_lineage(failure_gate(entries))
    report = creative_report(new_creative_rows(entries, as_of).withColumn("id", F.col("number"))
                             .join(gate.where("passed").select("video_date"), "video_date", "left_semi"))
    publish(store.spark, report.withColumn("_dir", C.day_dir("AdsIngestion", "video_date")), f"{store.state_dir}/files",
            "_dir", "report_file", ["line"], ["filename", "metaID"])
    t = C.as_of_lit(as_of)
    last_id = cdays.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    # One row per day of a four-day window, so ordering them takes one small task.
    number = F.row_number().over(Window.orderBy("video_date"))
    store.append("creative_days", gate.select(
        (last_id + number).cast("long").alias("id"), "video_date", F.col("entries").cast(cdays.schema["num"].dataType).alias("num"),
        F.col("passed").alias("status"), t.alias("start"), t.alias("end"), t.alias("created_at"), t.alias("updated_at")))
    kind = F.when(F.col("passed"), "creative_report_delivered").otherwise("creative_gate_failed")
    told = F.when(F.col("passed"), F.array(F.lit("customer"), F.lit("operator"))).otherwise(F.array(F.lit("operator")))
    alerts = gate.select(F.col("video_date").alias("day"), kind.alias("kind"), F.explode(told).alias("audience"),
                         F.concat(F.col("bad"), F.lit(" of "), F.col("entries"), F.lit(" bad")).alias("detail"))
    missing = expected_days(store.spark, as_of).join(store.read("creative_days").select("video_date"), "video_date", "left_anti") \
        .select(F.col("video_date").alias("day"), F.lit("creative_manifest_missing").alias("kind"),
                F.lit("operator").alias("audience"), F.lit(None).cast("string").alias("detail"))
    store.append("alerts", alerts.unionByName(missing))
    return entries


# ---------------------------------------------------------------- jobs

def ingest_creatives_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_creatives(read_table(spark, root, "drop_files"), read_table(spark, root, "content_index")) \
        .select(*ENTRY_COLUMNS)


def creative_day_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return creative_day_ingest(read_table(spark, root, "drop_files"), read_table(spark, root, "content_index"),
                               read_table(spark, root, "creative_days")).select(*ENTRY_COLUMNS)


def upsert_creatives_job(spark: SparkSession, root: str) -> DataFrame:
    new = new_creative_rows(creative_day_ingest(read_table(spark, root, "drop_files"),
                                                read_table(spark, root, "content_index"),
                                                read_table(spark, root, "creative_days")))
    return upsert_creatives(read_table(spark, root, "creatives"), new).select(
        "video_date", "number", "status", "filename", "file_size", "match_meta")


def creative_report_job(spark: SparkSession, root: str) -> DataFrame:
    return creative_report(read_table(spark, root, "creatives"))
