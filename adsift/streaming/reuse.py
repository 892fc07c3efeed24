"""Name-and-domain reuse over arriving fetch tasks, remembering roots between batches.

Tasks count in the order of their publication.  A fetched task becomes a root when no root of its
name and domain lies within the window before it, so each new root is dated later than the
last one by more than the window.  Per name and domain it is therefore enough to know the
first fetched task of each day: that short list is folded to the new roots, and every
task then finds its root in it.  No step holds all tasks of one name together.

What the stream remembers are its own output tables: the ids handled and the roots found by
earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.operators.monitoring import task_id, task_number
from adsift.operators.requests import missing_keys, task_json
from adsift.operators.reuse import KEY, payload_facts, reusable_name
from adsift.plans.workers import apply_fetch_outcomes
from adsift.session import cut_lineage
from adsift.sources.store import TableStore
from adsift.sources.tables import read_table
from adsift.streaming.common import earlier_batches, output_root, run_available, table_stream, write_batch, write_once


def _field(key: str):
    return F.get_json_object("body", f"$.{key}")


def parse_fetch_tasks(records: DataFrame) -> DataFrame:
    """Valid fetch tasks: JSON objects carrying the seven required keys."""
    r = records.where(F.col("queue").isin("fetch", "fetch_retry"))
    ok = F.coalesce(F.size(missing_keys("body", S.FETCH_KEYS)) == 0, F.lit(False))
    r = r.where(ok)
    return r.select(F.struct("published_at", "msg_offset").alias("place"), task_id("body").alias("id"), _field("url").alias("url"),
                    _field("domain").alias("domain"), _field("filename").alias("file_name"),
                    C.yyyymmdd_to_date(_field("date")).alias("url_date"), _field("csv_file").alias("csv_file"),
                    task_number("body", "csv_file_number").alias("csv_file_number"),
                    F.coalesce(_field("download_count").try_cast("int"), F.lit(0)).alias("download_count")) \
        .where(F.col("id").isNotNull())


def _per_key(roots: DataFrame, name: str) -> DataFrame:
    return roots.groupBy(*KEY).agg(F.collect_list(F.struct("d", "id", "md5", "path")).alias(name))


def stored_roots(requests: DataFrame) -> DataFrame:
    """The lowest-id stored root per name, domain and day, one row each."""
    rows = requests.where((F.col("brother_id") == F.col("id")) & F.col("file_name").isNotNull() & F.col("domain").isNotNull())
    first = rows.groupBy(*KEY, F.col("url_date").alias("d")).agg(
        F.min(F.struct("id", F.col("file_md5").alias("md5"), F.col("video_path").alias("path"))).alias("r"))
    return first.select(*KEY, "d", "r.*")


def decide(tasks: DataFrame, known: DataFrame, facts: DataFrame, brothers: DataFrame, window=S.REUSE_WINDOW_DAYS,
           min_bytes=S.REUSE_MIN_NAME_BYTES, fallback_after=S.FALLBACK_AFTER_ATTEMPTS) -> tuple[DataFrame, DataFrame]:
    """Outcome of each task (one per id), and the roots it leaves for later ones.

    ``known`` holds earlier roots, ``facts`` what each URL serves, ``brothers`` the stored ``brother_id``.
    """
    served = facts.where("ok").select("url", "md5")
    fallback = F.when(F.col("download_count") >= fallback_after, C.fallback_url("url"))
    t = tasks.withColumn("fallback", fallback).join(served, "url", "left") \
        .join(served.select(F.col("url").alias("fallback"), F.col("md5").alias("f_md5")), "fallback", "left") \
        .withColumn("md5", F.coalesce("md5", "f_md5")) \
        .withColumn("path", C.payload_path("url_date", "csv_file", "csv_file_number", "id", "file_name"))
    keyed = reusable_name("file_name", min_bytes) & F.col("domain").isNotNull() & F.col("url_date").isNotNull()
    t = cut_lineage(t.withColumn("keyed", keyed))
    named = t.where("keyed")
    first = named.where(F.col("md5").isNotNull()).groupBy(*KEY, F.col("url_date").alias("d")).agg(
        F.min(F.struct("place", "id", "md5", "path")).alias("c"))
    days = first.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("c.place", "d", "c.id", "c.md5", "c.path"))).alias("days"))
    keys = days.join(_per_key(known, "known"), list(KEY), "full")

    def reaches(roots, day):
        return F.coalesce(F.exists(roots, lambda r: r["d"] >= F.date_sub(day, int(window))), F.lit(False))

    fresh = F.filter("days", lambda c: ~reaches("known", c["d"]))
    new = F.aggregate(fresh, F.filter(fresh, lambda c: F.lit(False)),
                      lambda acc, c: F.when(reaches(acc, c["d"]), acc).otherwise(F.concat(acc, F.array(c))))
    keys = cut_lineage(keys.select(*KEY, "known", new.alias("new")))

    def root(r):
        return F.struct(r["id"].alias("id"), r["md5"].alias("md5"), r["path"].alias("path"))

    earlier = F.filter("new", lambda r: r["place"] < F.col("place"))
    in_reach = [F.array_min(F.transform(F.filter(roots, lambda r: r["d"] >= F.date_sub("url_date", int(window))), root))
                for roots in ("known", earlier)]
    named = named.join(keys, list(KEY), "left").withColumn("root", F.least(*in_reach)).select(*t.columns, "root")
    t = named.unionByName(t.where("not keyed"), allowMissingColumns=True).join(brothers, "id", "left")
    outcome = F.when(F.col("root").isNotNull(), "reused").when(F.col("md5").isNotNull(), "fetched").otherwise("failed")
    result = t.select("id", outcome.alias("outcome"),
                      F.coalesce("root.id", F.when(F.col("md5").isNotNull(), F.col("id")).otherwise(F.col("brother_id"))).alias("brother_id"),
                      F.when(F.col("root").isNotNull(), F.col("root.md5")).otherwise(F.col("md5")).alias("file_md5"),
                      F.when(F.col("root").isNotNull(), F.col("root.path")).otherwise(F.col("path")).alias("video_path"),
                      "csv_file", "csv_file_number", F.date_format("url_date", "yyyyMMdd").alias("url_date"))
    return result, keys.select(*KEY, F.explode("new").alias("r")).select(*KEY, "r.d", "r.id", "r.md5", "r.path")


def fetched_requests(requests: DataFrame, tasks: DataFrame, outcomes: DataFrame, facts: DataFrame,
                     fallback_after=S.FALLBACK_AFTER_ATTEMPTS) -> DataFrame:
    """The request rows that the outcomes of their tasks change, as they are afterwards."""
    fallback = F.when(F.col("download_count") >= fallback_after, C.fallback_url("url"))
    tried = tasks.select("id", F.explode(F.array_compact(F.array("url", fallback))).alias("url")).join(facts, "url") \
        .groupBy("id").agg(F.max("served").alias("served"), F.max(F.when(F.col("ok"), F.struct("md5", "len", "latency"))).alias("got"))
    reused, fetched = F.col("outcome") == "reused", F.col("outcome") == "fetched"
    rows = outcomes.join(tried, "id", "left").join(requests.select("id", "file_size", "download_count"), "id").select(
        "id", "outcome", "file_md5", "brother_id",
        F.when(reused, F.col("file_size")).when(fetched, F.col("got.len")).otherwise(F.coalesce("served", F.lit(0))).cast("long").alias("file_size"),
        (F.coalesce("download_count", F.lit(0)) + F.when(reused, 0).otherwise(1)).cast("int").alias("download_count"),
        F.when(fetched, C.fetch_speed(F.col("got.len"), F.col("got.latency"))).cast("int").alias("download_speed"),
        F.when(reused, F.col("video_path")).alias("donor_video_path"))
    return apply_fetch_outcomes(requests.join(outcomes.select("id"), "id", "left_semi"), rows)


def stream_name_reuse(spark: SparkSession, tables_root: str, out_root: str | None = None,
                      max_files_per_trigger: int | None = None, store: TableStore | None = None) -> str:
    """Decide every request's first valid fetch task, and emit match tasks for those with bytes.

    Each batch writes the new state of its requests to ``store``, by default one beside the outcomes.
    """
    out = output_root(spark, "name-reuse", out_root)
    store = store or TableStore(spark, tables_root, f"{out}/tables")
    requests = read_table(spark, tables_root, "url_requests")
    facts = write_once(payload_facts(read_table(spark, tables_root, "payloads")).drop("present"), f"{out}/served")
    stored = write_once(stored_roots(requests), f"{out}/stored-roots")
    tasks = parse_fetch_tasks(table_stream(spark, tables_root, "task_messages", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        columns = [c for c in batch.columns if c != "id"]
        first = batch.groupBy("id").agg(F.min_by(F.struct(*columns), "place").alias("t")).select("id", "t.*")
        done = earlier_batches(spark, f"{out}/outcomes", batch_id)
        if done is not None:
            first = first.join(done.select("id"), "id", "left_anti")
        before = earlier_batches(spark, f"{out}/roots", batch_id)
        known = stored if before is None else stored.unionByName(before.drop("batch"))
        result, roots = decide(first, known, facts, requests.select("id", "brother_id"))
        result = cut_lineage(result)
        write_batch(roots, f"{out}/roots", batch_id)
        fields = result.where(F.col("outcome") != "failed").select(*S.MATCH_KEYS)
        write_batch(task_json(fields).select("id", F.lit("match").alias("queue"), "body"), f"{out}/match_tasks", batch_id)
        changed = fetched_requests(store.read("url_requests"), first, result, facts)
        store.update("url_requests", changed, once=f"reuse-{batch_id}")
        write_batch(result.select("id", "outcome", "brother_id", "file_md5"), f"{out}/outcomes", batch_id)

    run_available(tasks.writeStream.foreachBatch(handle), "name-reuse", spark, f"{out}/_checkpoint")
    return out


def stream_name_reuse_job(spark: SparkSession, root: str) -> DataFrame:
    out = stream_name_reuse(spark, root)
    return spark.read.parquet(f"{out}/outcomes").select("id", "outcome", "brother_id", "file_md5")
