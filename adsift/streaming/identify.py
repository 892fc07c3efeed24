"""Matching arriving match tasks, each request applied once despite redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.operators import identity as I
from adsift.operators.monitoring import task_id
from adsift.operators.reuse import digest_donors
from adsift.plans.workers import apply_match_outcomes
from adsift.session import cut_lineage
from adsift.sources.store import TableStore
from adsift.sources.tables import read_table
from adsift.streaming.common import earlier_batches, output_root, run_available, table_stream, write_batch, write_once


def match_digests(tasks: DataFrame, requests: DataFrame, fingerprints: DataFrame, index: DataFrame,
                  token_index=None) -> DataFrame:
    """Outcome per task (id, file_md5): borrowed, matched, no_match or fingerprint_error.

    ``fingerprints`` are those of the payloads.  Each digest is looked up once, however many tasks bring it.
    """
    donors = digest_donors(requests).select("file_md5", F.col("match_meta").alias("d_meta"), "donor_id")
    known = cut_lineage(tasks.select("file_md5").distinct().join(donors, "file_md5", "left"))
    fps = fingerprints.select("file_md5", "features", F.col("n_features").alias("n")) \
        .join(known.where(F.col("donor_id").isNull()), "file_md5", "left_semi")
    hits = I.search(fps, index, "file_md5", token_index).select("file_md5", F.col("meta_id").alias("m_meta"))
    searched = fps.select("file_md5", (F.col("n") > 0).alias("has_fp")).join(hits, "file_md5", "left")
    t = tasks.join(cut_lineage(known.join(searched, "file_md5", "left")), "file_md5", "left")
    outcome = (F.when(F.col("donor_id").isNotNull(), "borrowed")
               .when(~F.coalesce("has_fp", F.lit(False)), "fingerprint_error")
               .when(F.col("m_meta").isNotNull(), "matched").otherwise("no_match"))
    return t.select("id", "file_md5", outcome.alias("outcome"),
                    F.when(F.col("donor_id").isNotNull(), F.col("d_meta")).otherwise(F.col("m_meta")).alias("match_meta"))


def searched_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The request rows that match outcomes (id, file_md5, outcome, match_meta) change, as they are afterwards."""
    donors = digest_donors(requests).select("file_md5", F.col("feature_dir").alias("_dir"))
    borrowed, failed = F.col("outcome") == "borrowed", F.col("outcome") == "fingerprint_error"
    own_dir = F.concat_ws("/", F.lit("features"), F.date_format("url_date", "yyyyMMdd"), F.col("file_md5"))
    rows = outcomes.join(donors, "file_md5", "left").join(requests.select("id", "query_count", "url_date"), "id").select(
        "id", "outcome", "match_meta", F.when(failed, "query_failed").otherwise("query_success").alias("status"),
        (F.coalesce("query_count", F.lit(0)) + F.when(borrowed, 0).otherwise(1)).alias("query_count"), (~failed).alias("is_valid_file"),
        F.when(borrowed, F.col("_dir")).otherwise(own_dir).alias("feature_dir"))
    return apply_match_outcomes(requests.join(outcomes.select("id"), "id", "left_semi"), rows)


def parse_match_tasks(records: DataFrame) -> DataFrame:
    """Valid match records: a JSON object with an id and a file_md5."""
    r = records.where(F.col("queue").isin("match", "match_retry")).select(
        "queue", "msg_offset", "published_at", task_id("body").alias("id"),
        F.get_json_object("body", "$.file_md5").alias("file_md5"))
    return r.where(F.col("id").isNotNull() & F.col("file_md5").isNotNull())


def stream_identify(spark: SparkSession, tables_root: str, out_root: str | None = None,
                    max_files_per_trigger: int | None = None, token_index=None, store: TableStore | None = None) -> str:
    """Resolve each request's first valid match task; later redeliveries are ignored.

    Each batch writes the new state of its requests to ``store``, by default one beside the outcomes.
    Payloads are fingerprinted once, when the stream first starts.  ``token_index`` is a stored
    search structure of the index, as :func:`adsift.operators.identity.load_token_index` reads it.
    """
    out = output_root(spark, "identify", out_root)
    store = store or TableStore(spark, tables_root, f"{out}/tables")
    requests = read_table(spark, tables_root, "url_requests")
    fingerprints = write_once(I.payload_fingerprints(read_table(spark, tables_root, "payloads")), f"{out}/fingerprints")
    index = read_table(spark, tables_root, "content_index")
    tasks = parse_match_tasks(table_stream(spark, tables_root, "task_messages", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("id").agg(F.min_by("file_md5", F.struct("published_at", "msg_offset")).alias("file_md5"))
        done = earlier_batches(spark, f"{out}/outcomes", batch_id)
        if done is not None:
            first = first.join(done.select("id"), "id", "left_anti")
        write_batch(match_digests(first, requests, fingerprints, index, token_index), f"{out}/outcomes", batch_id)
        outcomes = spark.read.parquet(f"{out}/outcomes/batch={batch_id}")
        store.update("url_requests", searched_requests(store.read("url_requests"), outcomes), once=f"identify-{batch_id}")

    run_available(tasks.writeStream.foreachBatch(handle), "identify", spark, f"{out}/_checkpoint")
    return out


def stream_identify_job(spark: SparkSession, root: str) -> DataFrame:
    out = stream_identify(spark, root)
    return spark.read.parquet(f"{out}/outcomes").select("id", "file_md5", "outcome", "match_meta")
