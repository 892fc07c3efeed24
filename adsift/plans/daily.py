"""Jobs that change the stored state, and the whole day's run.

Every job reads the tables as the jobs before it left them and writes its own
changes through :class:`adsift.sources.store.TableStore`.  Each step can be repeated
after a stop: what was written is recognised, and nothing is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.operators import identity as I
from adsift.operators import requests as R
from adsift.operators.common import global_rank
from adsift.operators.delivery import run_daily_delivery
from adsift.operators.monitoring import task_number
from adsift.operators.reuse import renamed_requests
from adsift.plans import workers as W
from adsift.plans.creatives import run_creative_day_ingest
from adsift.plans.imports import run_daily_request_import
from adsift.session import cut_lineage, scratch_path
from adsift.sources.store import TableStore
from adsift.sources.tables import read_table
from adsift.streaming.tasks import check_records


def _with_ids(requests: DataFrame, ids: DataFrame) -> DataFrame:
    """The request rows that a job is about to change."""
    return requests.join(ids.select("id"), "id", "left_semi")


# ---------------------------------------------------------------- queues

def emit_tasks(store: TableStore, queue: str, fields: DataFrame, as_of=None) -> DataFrame:
    """Append task records to a queue, with offsets after its last one."""
    messages = store.read("task_messages")
    last = messages.where(F.col("queue") == queue).select(F.coalesce(F.max("msg_offset"), F.lit(-1))).scalar()
    ranked = global_rank(R.task_json(fields), ["id"], "_n")
    records = cut_lineage(ranked.select(F.lit(queue).alias("queue"), (last + F.col("_n")).cast("long").alias("msg_offset"),
                                        C.as_of_lit(as_of).alias("published_at"), "body"))
    store.append("task_messages", records)
    return records


def run_dispatch(store: TableStore, kind: str = "first", as_of=None) -> DataFrame:
    """Claim the selection of one dispatcher (``first``, ``fetch_retry`` or ``match_retry``) and emit its tasks.

    Tasks go out before the claim is written: a stop between the two sends
    them again, which workers recognise, and loses none.  Returns the claims.
    """
    requests = store.read("url_requests")
    select = {"first": R.fetch_dispatch, "fetch_retry": R.fetch_retry_dispatch,
              "match_retry": lambda r: R.match_retry_dispatch(r, as_of)}[kind]
    tasks = cut_lineage(select(requests))
    claims = cut_lineage(R.claim(requests, tasks, kind))
    queue = {"first": "fetch"}.get(kind, kind)
    emit_tasks(store, queue, tasks.join(claims.where("claimed").select("id"), "id", "left_semi"), as_of)
    claimed = claims.where("claimed")
    store.update("url_requests", R.apply_claims(_with_ids(requests, claimed), claimed))
    return claims


def recover_lost_tasks(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Claimed requests that no valid task record will ever finish, with the status they return to."""
    valid = check_records(messages).where("valid and id is not null").select(
        "queue", "id", task_number("body", "download_count").alias("tries"))
    fetches = valid.where(F.col("queue").isin("fetch", "fetch_retry")).select("id", "tries").distinct()
    matches = valid.where(F.col("queue").isin("match", "match_retry")).select("id").distinct()
    tries = F.coalesce("download_count", F.lit(0)).cast("long")
    fetching = requests.where(F.col("status") == "downloading").select("id", "status", tries.alias("tries"))
    lost = fetching.join(fetches, ["id", "tries"], "left_anti").select(
        "id", "status", F.when(F.col("tries") == 0, "new").otherwise("download_failed").alias("new_status"))
    searching = requests.where(F.col("status") == "query").select("id", "status").join(matches, "id", "left_anti")
    lost = lost.unionByName(searching.withColumn("new_status", F.lit("query_failed")))
    return lost.select("id", F.col("status").alias("old_status"), "new_status")


def run_recovery(store: TableStore) -> DataFrame:
    """Put lost requests back, so that they are dispatched again; returns them."""
    requests = store.read("url_requests")
    lost = cut_lineage(recover_lost_tasks(requests, store.read("task_messages")))
    store.update("url_requests", R.apply_claims(_with_ids(requests, lost), lost.withColumn("claimed", F.lit(True))))
    return lost


# ---------------------------------------------------------------- workers

def _payloads(store: TableStore) -> DataFrame:
    """The bytes of every payload at hand: those that URLs serve and those stored by earlier fetches."""
    served, stored = store.read("payloads").select("content"), store.read("stored_payloads")
    return served if stored is None else served.unionByName(stored.select("content"))


def run_fetch_worker(store: TableStore, statuses=("downloading",), as_of=None, emit: bool = True, fetcher=None,
                     parallelism: int | None = None) -> DataFrame:
    """Resolve claimed requests, store their payloads, write their new state, and emit match tasks for those with bytes.

    URLs are looked up in the ``payloads`` table, or fetched with ``fetcher``, which is then
    asked only for payloads that no request can borrow.
    """
    requests, payloads = store.read("url_requests"), store.read("payloads")
    if fetcher is not None:
        payloads = W.fetch_needed(requests, fetcher, scratch_path(store.spark, "fetched"), statuses, parallelism)
    outcomes = cut_lineage(W.fetch_worker(requests, payloads, statuses))
    after = cut_lineage(W.apply_fetch_outcomes(_with_ids(requests, outcomes), outcomes))
    fetched = after.join(outcomes.where("outcome = 'fetched'").select("id"), "id", "left_semi")
    contents = payloads.where(F.octet_length("content") > 0).groupBy(C.md5_hex("content").alias("file_md5")).agg(F.any_value("content").alias("content"))
    store.append("stored_payloads", fetched.join(contents, "file_md5").select("video_path", "file_md5", "content"))
    if emit:
        got = outcomes.where(F.col("outcome") != "failed").select("id")
        emit_tasks(store, "match", R.match_task_fields(after.join(got, "id", "left_semi")), as_of)
    store.update("url_requests", after)
    return outcomes


def run_match_worker(store: TableStore, statuses=("download_success", "query")) -> DataFrame:
    """Match fetched requests against the index and write their new state; the index stays as it is.

    Fingerprints and the search structure of the index are kept with the state and only ever extended.
    """
    requests, index = store.read("url_requests"), store.read("content_index")
    outcomes = cut_lineage(W.match_worker(requests, _payloads(store), index, statuses, feature_store=f"{store.state_dir}/fingerprints",
                                          token_index=I.current_token_index(index, f"{store.state_dir}/index_tokens")))
    store.update("url_requests", W.apply_match_outcomes(_with_ids(requests, outcomes), outcomes))
    return outcomes


def run_unmatched_sweep(store: TableStore, day, as_of=None) -> DataFrame:
    """Name every unmatched payload, on all its requests, and register what is new.

    The index is written first.  After a stop, the sweep finds its own
    entries there and gives the same identifiers.
    """
    requests, payloads, index = store.read("url_requests"), _payloads(store), store.read("content_index")
    features = f"{store.state_dir}/fingerprints"
    found = cut_lineage(W.unmatched_sweep(requests, payloads, index, day, features))
    new = found.where(F.col("outcome") == "registered")
    store.append("content_index", new.join(I.stored_fingerprints(payloads, new, features).select("file_md5", "features"), "file_md5").select(
        "meta_id", "seq", C.as_of_lit(as_of).alias("registered_at"), F.lit("request").alias("source"), "features"))
    store.update("url_requests", renamed_requests(requests, found))
    return found


# ---------------------------------------------------------------- the day

def run_day(store: TableStore, as_of=None) -> DataFrame:
    """Import requests, ingest creatives, identify every pending request, name the rest, and deliver.

    Returns every request's state at the end.
    """
    run_daily_request_import(store, as_of)
    run_creative_day_ingest(store, as_of)
    run_fetch_worker(store, ("new", "downloading", "download_failed"), as_of, emit=False)
    run_match_worker(store, ("download_success", "query", "query_failed"))
    run_unmatched_sweep(store, C.as_of_day(as_of), as_of)
    run_daily_delivery(store, as_of)
    return store.read("url_requests").select("ad_idc", "url_date", "csv_file", "csv_file_number", "status", "file_md5",
                                             C.result_label("match_meta").alias("metaID"))


# ---------------------------------------------------------------- jobs

def daily_run_job(spark: SparkSession, root: str) -> DataFrame:
    """A whole day's run on the stored tables, with its changes in a new scratch folder."""
    return run_day(TableStore(spark, root, scratch_path(spark, "daily-run")), S.DEFAULT_AS_OF)


def recover_lost_tasks_job(spark: SparkSession, root: str) -> DataFrame:
    return recover_lost_tasks(read_table(spark, root, "url_requests"), read_table(spark, root, "task_messages"))
