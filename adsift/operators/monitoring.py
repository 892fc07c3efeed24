"""Monitoring reports over the request table, the index and the queues.

All are grouped aggregations: Spark aggregates each partition before the
shuffle, so a hot domain or day costs one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.operators.common import global_rank
from adsift.operators.identity import similar_sets
from adsift.operators.requests import FETCHED_STATES, UNFINISHED_STATES
from adsift.session import cut_lineage
from adsift.sources.tables import read_table


def request_state_counts(requests: DataFrame) -> DataFrame:
    """Requests per day and status, with payload, label and attempt totals."""
    return requests.groupBy("url_date", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("file_md5").alias("with_md5"),
        F.count("match_meta").alias("labelled"),
        F.coalesce(F.sum("download_count"), F.lit(0)).cast("long").alias("attempts"),
    )


REQUEST_STATE_COUNTS_SQL = """
SELECT url_date, status, count(*) AS requests, count(file_md5) AS with_md5,
       count(match_meta) AS labelled, coalesce(sum(download_count), 0)::BIGINT AS attempts
FROM url_requests GROUP BY url_date, status
"""


def daily_match_rate(requests: DataFrame) -> DataFrame:
    """Per request day: requests, labelled, delivered as Fail, distinct identifiers, share."""
    g = requests.groupBy("url_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("match_meta").alias("labelled"),
        F.countDistinct("match_meta").alias("identifiers"),
    )
    return g.select("url_date", "requests", "labelled", (F.col("requests") - F.col("labelled")).alias("fail"),
                    "identifiers", (F.col("labelled") / F.col("requests")).alias("label_share"))


DAILY_MATCH_RATE_SQL = """
SELECT url_date, count(*) AS requests, count(match_meta) AS labelled,
       count(*) - count(match_meta) AS fail, count(DISTINCT match_meta) AS identifiers,
       count(match_meta) / count(*) AS label_share
FROM url_requests GROUP BY url_date
"""


def domain_fetch_health(requests: DataFrame) -> DataFrame:
    """Fetched, failed and attempted requests per exact domain and day."""
    dom = C.blank_to_null("domain").alias("domain")
    g = requests.groupBy(dom, "url_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").isin(*FETCHED_STATES)).alias("fetched"),
        F.count_if(F.col("status") == "download_failed").alias("failed"),
        F.coalesce(F.sum("download_count"), F.lit(0)).cast("long").alias("attempts"),
    )
    tried = F.col("fetched") + F.col("failed")
    return g.withColumn("fail_share", F.when(tried > 0, F.col("failed") / tried))


DOMAIN_FETCH_HEALTH_SQL = """
SELECT nullif(domain, '') AS domain, url_date, count(*) AS requests,
       count(*) FILTER (WHERE status IN ('download_success','query','query_success','query_failed')) AS fetched,
       count(*) FILTER (WHERE status = 'download_failed') AS failed,
       coalesce(sum(download_count), 0)::BIGINT AS attempts,
       CASE WHEN count(*) FILTER (WHERE status IN ('download_success','query','query_success','query_failed','download_failed')) > 0
            THEN (count(*) FILTER (WHERE status = 'download_failed'))::DOUBLE
                 / count(*) FILTER (WHERE status IN ('download_success','query','query_success','query_failed','download_failed'))
       END AS fail_share
FROM url_requests GROUP BY nullif(domain, ''), url_date
"""


def reuse_savings(requests: DataFrame) -> DataFrame:
    """Per day: payload rows, roots, borrowed rows, distinct and first-seen digests."""
    per_day = requests.groupBy("url_date").agg(
        F.count("file_md5").alias("with_payload"),
        F.count_if(F.col("brother_id") == F.col("id")).alias("roots"),
        F.count_if(F.col("file_md5").isNotNull() & ~F.col("brother_id").eqNullSafe(F.col("id"))).alias("borrowed"),
        F.countDistinct("file_md5").alias("distinct_md5"),
    )
    first_day = requests.where(F.col("file_md5").isNotNull()).groupBy("file_md5") \
        .agg(F.min("url_date").alias("url_date"))
    first_seen = first_day.groupBy("url_date").agg(F.count(F.lit(1)).alias("first_seen"))
    return per_day.join(first_seen, "url_date", "left") \
        .withColumn("first_seen", F.coalesce("first_seen", F.lit(0)).cast("long"))


REUSE_SAVINGS_SQL = """
WITH f AS (SELECT file_md5, min(url_date) AS d FROM url_requests WHERE file_md5 IS NOT NULL GROUP BY file_md5),
fs AS (SELECT d AS url_date, count(*) AS first_seen FROM f GROUP BY d)
SELECT r.url_date, count(file_md5) AS with_payload,
       count(*) FILTER (WHERE brother_id = id) AS roots,
       count(*) FILTER (WHERE file_md5 IS NOT NULL AND brother_id IS DISTINCT FROM id) AS borrowed,
       count(DISTINCT file_md5) AS distinct_md5,
       coalesce(any_value(fs.first_seen), 0)::BIGINT AS first_seen
FROM url_requests r LEFT JOIN fs ON fs.url_date = r.url_date GROUP BY r.url_date
"""


def top_creatives_by_requests(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` identifiers seen on most requests (ties by identifier)."""
    g = requests.where(F.col("match_meta").isNotNull()).groupBy(F.col("match_meta").alias("meta_id")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("domain").alias("domains"),
        F.min("url_date").alias("first_date"),
        F.max("url_date").alias("last_date"),
    )
    ranked = global_rank(g, [F.col("requests").desc(), F.col("meta_id")], "rank", limit=k)
    return ranked.select(F.col("rank").cast("int"), "meta_id", "requests", "domains", "first_date", "last_date")


TOP_CREATIVES_BY_REQUESTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, match_meta)::INT AS rank, match_meta AS meta_id,
       count(*) AS requests, count(DISTINCT domain) AS domains, min(url_date) AS first_date, max(url_date) AS last_date
FROM url_requests WHERE match_meta IS NOT NULL GROUP BY match_meta
ORDER BY requests DESC, meta_id LIMIT 20
"""


def identity_consistency_audit(requests: DataFrame) -> DataFrame:
    """Digests whose searched requests disagree on their identifier."""
    g = requests.where((F.col("status") == "query_success") & F.col("file_md5").isNotNull()) \
        .groupBy("file_md5").agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("match_meta")).alias("identifiers"),
            F.count_if(F.col("match_meta").isNull()).alias("unlabelled"),
        )
    n = F.size("identifiers")
    return g.where((n > 1) | ((n >= 1) & (F.col("unlabelled") > 0)))


IDENTITY_CONSISTENCY_AUDIT_SQL = """
SELECT file_md5, count(*) AS rows, list_sort(list_distinct(list(match_meta))) AS identifiers,
       count(*) FILTER (WHERE match_meta IS NULL) AS unlabelled
FROM url_requests WHERE status = 'query_success' AND file_md5 IS NOT NULL
GROUP BY file_md5
HAVING count(DISTINCT match_meta) > 1 OR (count(DISTINCT match_meta) >= 1 AND count(*) FILTER (WHERE match_meta IS NULL) > 0)
"""


def distinct_payloads(requests: DataFrame) -> DataFrame:
    """One representative request per digest: the row first in (url_date, id)."""
    return requests.where(F.col("file_md5").isNotNull()).groupBy("file_md5").agg(
        F.min_by(F.struct("id", "url_date"), F.struct("url_date", "id")).alias("rep"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    ).select("file_md5", F.col("rep.id").alias("rep_id"), F.col("rep.url_date").alias("rep_date"),
             "copies", "statuses")


DISTINCT_PAYLOADS_SQL = """
SELECT file_md5, arg_min(id, (url_date, id)) AS rep_id, min(url_date) AS rep_date, count(*) AS copies,
       list_sort(list_distinct(list(status))) AS statuses
FROM url_requests WHERE file_md5 IS NOT NULL GROUP BY file_md5
"""


def distinct_payloads_estimate(requests: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimated distinct digests per (day, domain), from one theta sketch per group.

    A sketch counts exactly until it holds ``2 ** log2_entries`` distinct values and
    then estimates with an error of about one percent.  Sketches merge, so a
    group of any size costs one sketch per task.
    """
    g = requests.where(F.col("file_md5").isNotNull()).groupBy("url_date", "domain").agg(
        F.count(F.lit(1)).alias("rows"), F.theta_sketch_agg("file_md5", int(log2_entries)).alias("_sketch"))
    return g.select("url_date", "domain", "rows", F.theta_sketch_estimate("_sketch").cast("double").alias("approx_md5"))


def retry_yield(requests: DataFrame) -> DataFrame:
    """Per fetch retry: how many requests made it, how many succeeded on it, and how many only later.

    Requests are first counted per number of tries, so the rest works on a
    handful of rows.
    """
    tries = requests.select(F.coalesce("download_count", F.lit(0)).alias("tries"),
                            F.coalesce(F.col("brother_id") == F.col("id"), F.lit(False)).alias("ok"))
    per = tries.where("tries > 1").groupBy("tries").agg(F.count(F.lit(1)).alias("n"), F.count_if("ok").alias("n_ok"))
    # Each number of tries counts towards every retry below it.
    reached = per.select(F.explode(F.sequence(F.lit(1), F.col("tries") - 1)).alias("retry"), "tries", "n", "n_ok")
    last = F.col("tries") == F.col("retry") + 1
    out = reached.groupBy("retry").agg(
        F.sum("n").alias("tried"), F.sum(F.when(last, F.col("n_ok")).otherwise(0)).alias("succeeded"),
        F.sum(F.when(~last, F.col("n_ok")).otherwise(0)).alias("later"))
    return out.select(F.col("retry").cast("int"), "tried", "succeeded", (F.col("succeeded") / F.col("tried")).alias("success_share"),
                      "later")


RETRY_YIELD_SQL = """
WITH t AS (SELECT coalesce(download_count, 0) AS tries, coalesce(brother_id = id, false) AS ok FROM url_requests),
     k AS (SELECT unnest(range(1, (SELECT max(tries) FROM t)))::INT AS retry)
SELECT retry, count(*) AS tried, count(*) FILTER (ok AND tries = retry + 1) AS succeeded,
       count(*) FILTER (ok AND tries = retry + 1) / count(*) AS success_share,
       count(*) FILTER (ok AND tries > retry + 1) AS later
FROM k JOIN t ON tries > retry GROUP BY retry
"""


def creative_placements(creatives: DataFrame, requests: DataFrame) -> DataFrame:
    """On which domains each supplied creative was seen, how often and when; unseen creatives too."""
    known = creatives.where(F.col("match_meta").isNotNull()).groupBy(F.col("match_meta").alias("meta_id")).agg(
        F.min_by("filename", "id").alias("filename"))
    # Requests are counted before the join, so a popular creative is one row per domain there.
    seen = requests.where(F.col("match_meta").isNotNull()).groupBy(
        F.col("match_meta").alias("meta_id"), C.blank_to_null("domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("requests"), F.min("url_date").alias("first_date"), F.max("url_date").alias("last_date"))
    return known.join(seen, "meta_id", "left").select(
        "meta_id", "filename", "domain", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "first_date", "last_date")


CREATIVE_PLACEMENTS_SQL = """
WITH c AS (SELECT match_meta AS meta_id, arg_min(filename, id) AS filename FROM creatives WHERE match_meta IS NOT NULL GROUP BY 1),
     r AS (SELECT match_meta AS meta_id, nullif(domain, '') AS domain, count(*) AS requests,
                  min(url_date) AS first_date, max(url_date) AS last_date FROM url_requests GROUP BY 1, 2)
SELECT c.meta_id, filename, domain, coalesce(requests, 0) AS requests, first_date, last_date FROM c LEFT JOIN r USING (meta_id)
"""


def index_duplicates(index: DataFrame, requests: DataFrame, threshold: int = S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """Index entries that match an earlier entry, with the requests that carry their identifier."""
    entries = index.groupBy("meta_id").agg(F.min_by(F.struct("seq", "features"), "seq").alias("e")).select(
        "meta_id", "e.seq", F.sort_array(F.array_distinct(F.array_compact(F.coalesce(
            "e.features", F.array().cast("array<bigint>"))))).alias("features"))
    entries = cut_lineage(entries.withColumn("n", F.size("features")))
    pairs = similar_sets(entries, entries, "seq", "seq", threshold, threshold, same=True)
    first = pairs.groupBy(F.col("key_b").alias("seq")).agg(F.min(F.struct(F.col("key_a").alias("earlier_seq"), "shared")).alias("m"))
    names = entries.select("seq", "meta_id")
    found = first.select("seq", "m.*").join(names, "seq").join(
        names.select(F.col("seq").alias("earlier_seq"), F.col("meta_id").alias("earlier_id")), "earlier_seq")
    counts = requests.where(F.col("match_meta").isNotNull()).groupBy(F.col("match_meta").alias("meta_id")).agg(
        F.count(F.lit(1)).alias("requests"))
    return found.join(counts, "meta_id", "left").select(
        "meta_id", "seq", "earlier_id", "earlier_seq", "shared", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"))


def heavy_domains_estimate(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains carrying at least ``share`` of a day's requests.

    Counts per (day, domain) are combined on the map side before the shuffle,
    which keeps them exact at the cost of a sketch.
    """
    per = requests.groupBy("url_date", "domain").agg(F.count(F.lit(1)).alias("n"))
    day = per.groupBy("url_date").agg(F.sum("n").alias("_total"))
    return per.where(F.col("domain").isNotNull()).join(day, "url_date") \
        .where(F.col("n") >= F.lit(share) * F.col("_total")) \
        .select("url_date", "domain", F.col("n").alias("approx_requests"))


def backlog_age_quantiles(requests: DataFrame, as_of=None, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile age, in hours, of the requests in each unfinished state."""
    age = (F.unix_micros(C.as_of_lit(as_of)) - F.unix_micros("updated_at")) / F.lit(3.6e9)
    q = F.percentile_approx(age, [0.5, 0.95], accuracy)
    g = requests.where(F.col("status").isin(*UNFINISHED_STATES)).groupBy("status") \
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select("status", "rows", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"))


def index_coverage_report(index: DataFrame) -> DataFrame:
    """Entries, identifiers, repeated registrations and mean fingerprint size per source and day."""
    first = index.groupBy("meta_id").agg(F.min("seq").alias("_first"))
    rows = index.join(first, "meta_id").select(
        "source", C.utc_day("registered_at").alias("day"), "meta_id",
        (F.col("seq") > F.col("_first")).alias("_repeat"),
        F.size(F.array_distinct("features")).alias("_n"))
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("meta_id").alias("identifiers"),
        F.count_if("_repeat").alias("repeats"),
        F.avg("_n").alias("mean_features"))


INDEX_COVERAGE_REPORT_SQL = """
WITH f AS (SELECT meta_id, min(seq) AS s FROM content_index GROUP BY meta_id)
SELECT source, CAST(registered_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS entries,
       count(DISTINCT c.meta_id) AS identifiers, count(*) FILTER (WHERE seq > f.s) AS repeats,
       avg(len(list_distinct(features))) AS mean_features
FROM content_index c JOIN f USING (meta_id) GROUP BY 1, 2
"""


def task_number(body, key: str) -> F.Column:
    """A whole number of a task body, also when written as a digit string; NULL otherwise."""
    raw = F.get_json_object(C.col(body), f"$.{key}")
    return F.when(F.json_object_keys(C.col(body)).isNotNull() & raw.rlike(r"^\s*-?[0-9]+\s*$"),
                  F.trim(raw).try_cast("bigint"))


def task_id(body) -> F.Column:
    return task_number(body, "id")


def redelivery_counts(messages: DataFrame) -> DataFrame:
    """Requests whose task appears more than once on a queue."""
    m = messages.select("queue", "msg_offset", "published_at", task_id("body").alias("id")) \
        .where(F.col("id").isNotNull())
    g = m.groupBy("queue", "id").agg(
        F.countDistinct("msg_offset").alias("records"),
        F.count(F.lit(1)).alias("rows"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"))
    return g.where(F.col("rows") > 1)


def url_host(url) -> F.Column:
    """Host of a URL: text before the first '/' after a leading scheme, lower-cased."""
    return F.lower(F.substring_index(F.regexp_replace(C.col(url), r"^https?://", ""), "/", 1))


def shared_payload_urls(payloads: DataFrame) -> DataFrame:
    """Digests served by at least two URLs, with their distinct hosts."""
    p = payloads.where(F.col("content").isNotNull()).select(
        "url", C.md5_hex("content").alias("file_md5"), F.octet_length("content").cast("long").alias("size"))
    g = p.groupBy("file_md5").agg(F.count(F.lit(1)).alias("urls"),
                                  F.countDistinct(url_host("url")).alias("hosts"),
                                  F.max("size").alias("size"))
    return g.where(F.col("urls") >= 2)


SHARED_PAYLOAD_URLS_SQL = """
SELECT md5(content) AS file_md5, count(*) AS urls,
       count(DISTINCT lower(split_part(regexp_replace(url, '^https?://', ''), '/', 1))) AS hosts,
       max(octet_length(content))::BIGINT AS size
FROM payloads WHERE content IS NOT NULL GROUP BY md5(content) HAVING count(*) >= 2
"""


def fetch_failure_reasons(requests: DataFrame, payloads: DataFrame, max_partial: int = 52_428_800) -> DataFrame:
    """Why fetches fail, per domain and day.

    A failed request is ``unreachable`` when its URL serves nothing,
    ``broken`` when the transfer breaks, ``oversize`` when its partial size
    is beyond what retries take, and ``other`` otherwise.  Steers which
    failures are worth retrying.
    """
    p = payloads.select("url", F.lit(True).alias("_present"), F.col("content").isNull().alias("_broken"))
    failed = requests.where(F.col("status") == "download_failed").select("url", "url_date",
                                                                         C.blank_to_null("domain").alias("domain"),
                                                                         "file_size", "download_count")
    j = failed.join(p, "url", "left")
    reason = (F.when(F.col("file_size") > max_partial, "oversize")
              .when(F.col("_present").isNull(), "unreachable")
              .when(F.col("_broken"), "broken").otherwise("other"))
    return j.groupBy("domain", "url_date", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("download_count"), F.lit(0)).cast("long").alias("attempts"))


FETCH_FAILURE_REASONS_SQL = """
SELECT nullif(r.domain, '') AS domain, r.url_date,
       CASE WHEN r.file_size > 52428800 THEN 'oversize' WHEN p.url IS NULL THEN 'unreachable'
            WHEN p.content IS NULL THEN 'broken' ELSE 'other' END AS reason,
       count(*) AS requests, coalesce(sum(r.download_count), 0)::BIGINT AS attempts
FROM url_requests r LEFT JOIN payloads p ON p.url = r.url
WHERE r.status = 'download_failed'
GROUP BY 1, 2, 3
"""


def creative_match_quality(creatives: DataFrame) -> DataFrame:
    """Per creative batch: entries registered as new content, matched to known content, and bad."""
    return creatives.groupBy("video_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("status") == "insert_ok").alias("registered"),
        F.count_if(F.col("status") == "dna_ok").alias("matched"),
        F.count_if(F.col("status").isin("md5_err", "no_exists", "dna_err")).alias("bad"),
        F.countDistinct("match_meta").alias("identifiers"))


CREATIVE_MATCH_QUALITY_SQL = """
SELECT video_date, count(*) AS entries, count(*) FILTER (WHERE status = 'insert_ok') AS registered,
       count(*) FILTER (WHERE status = 'dna_ok') AS matched,
       count(*) FILTER (WHERE status IN ('md5_err', 'no_exists', 'dna_err')) AS bad,
       count(DISTINCT match_meta) AS identifiers
FROM creatives GROUP BY video_date
"""


# ---------------------------------------------------------------- jobs

def request_state_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return request_state_counts(read_table(spark, root, "url_requests"))


def daily_match_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_match_rate(read_table(spark, root, "url_requests"))


def domain_fetch_health_job(spark: SparkSession, root: str) -> DataFrame:
    return domain_fetch_health(read_table(spark, root, "url_requests"))


def reuse_savings_job(spark: SparkSession, root: str) -> DataFrame:
    return reuse_savings(read_table(spark, root, "url_requests"))


def top_creatives_by_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return top_creatives_by_requests(read_table(spark, root, "url_requests"))


def identity_consistency_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return identity_consistency_audit(read_table(spark, root, "url_requests"))


def distinct_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_payloads(read_table(spark, root, "url_requests"))


def distinct_payloads_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_payloads_estimate(read_table(spark, root, "url_requests"))


def heavy_domains_estimate_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_domains_estimate(read_table(spark, root, "url_requests"))


def backlog_age_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return backlog_age_quantiles(read_table(spark, root, "url_requests"))


def index_coverage_report_job(spark: SparkSession, root: str) -> DataFrame:
    return index_coverage_report(read_table(spark, root, "content_index"))


def redelivery_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return redelivery_counts(read_table(spark, root, "task_messages"))


def shared_payload_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_payload_urls(read_table(spark, root, "payloads"))


def fetch_failure_reasons_job(spark: SparkSession, root: str) -> DataFrame:
    return fetch_failure_reasons(read_table(spark, root, "url_requests"), read_table(spark, root, "payloads"))


def creative_match_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return creative_match_quality(read_table(spark, root, "creatives"))


def retry_yield_job(spark: SparkSession, root: str) -> DataFrame:
    return retry_yield(read_table(spark, root, "url_requests"))


def creative_placements_job(spark: SparkSession, root: str) -> DataFrame:
    return creative_placements(read_table(spark, root, "creatives"), read_table(spark, root, "url_requests"))


def index_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return index_duplicates(read_table(spark, root, "content_index"), read_table(spark, root, "url_requests"))
