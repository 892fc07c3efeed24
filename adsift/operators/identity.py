"""Content identity: fingerprints, similarity search and incremental registration.

Matching is an inverted-index join, never a cross join.  Sets are exploded
to (feature, set) tokens and joined on the feature.  To keep frequent
features from exploding the join, only each set's *prefix* takes part in
candidate generation: its features ordered from globally rarest to most
common, cut to the length that any qualifying overlap must reach (prefix
filtering, Bayardo, Ma and Srikant, WWW 2007).  Candidates are then verified
exactly with ``array_intersect``, so no match is lost and none is invented.

Registration is order dependent: an item that matches an earlier *registered*
item takes its identifier and is itself never registered, so identity is not
transitive.  :func:`match_or_register` takes items in batches, in order.
What a batch registers is compared with all later items, and those that match are
settled, so a piece of content is compared with its many near copies once, not they
with each other.  Batches are as long as their own comparisons stay in proportion
to the input; where content is varied, one batch holds everything.  Within
a batch, order is resolved as a greedy maximal independent set in rounds
(Blelloch, Fineman and Shun, SPAA 2012).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift import settings as S
from adsift.functions import columns as C
from adsift.functions.fingerprint import block_features, enough, min_overlap
from adsift.operators.common import global_rank
from adsift.session import cut_lineage
from adsift.sources.tables import read_table


# ---------------------------------------------------------------- fingerprints

def payload_fingerprints(payloads: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One row per distinct payload: file_md5, features, n_features, error.

    Features are computed in the scan, so payload bytes never cross a shuffle;
    the copies of a digest are collapsed afterwards, map-side first.  With
    ``only`` (a ``file_md5`` column) just those digests are kept.
    """
    fp = payloads.where(F.col("content").isNotNull()) \
        .select(C.md5_hex("content").alias("file_md5"), block_features("content").alias("features"))
    if only is not None:
        fp = fp.join(only.select("file_md5").distinct(), "file_md5", "left_semi")
    fp = fp.groupBy("file_md5").agg(F.any_value("features").alias("features"))
    return fp.select("file_md5", "features", F.size("features").cast("int").alias("n_features"),
                     (F.size("features") == 0).alias("error"))


def store_fingerprints(fingerprints: DataFrame, store_path: str) -> DataFrame:
    """Append fingerprints of digests not yet in the store at ``store_path``; return what was added.

    The store is append-only: each call writes new files and never rewrites
    old ones, so a digest's features are computed and stored once.
    """
    spark = fingerprints.sparkSession
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(store_path)
    exists = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp)
    new = fingerprints.select("file_md5", "features", "n_features", "error").dropDuplicates(["file_md5"])
    if exists:
        new = new.join(spark.read.parquet(store_path).select("file_md5"), "file_md5", "left_anti")
    new = cut_lineage(new)
    new.write.mode("append").parquet(store_path)
    return new


def fingerprints_to_compute(payloads: DataFrame, store_path: str, only: DataFrame | None = None) -> DataFrame:
    """Fingerprints of the payloads whose digest the store at ``store_path`` lacks."""
    spark = payloads.sparkSession
    jvm = spark._jvm
    hp = jvm.org.apache.hadoop.fs.Path(store_path)
    if not hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp):
        return payload_fingerprints(payloads, only)
    if only is None:
        only = payloads.where(F.col("content").isNotNull()).select(C.md5_hex("content").alias("file_md5"))
    todo = cut_lineage(only.select("file_md5").distinct().join(spark.read.parquet(store_path).select("file_md5"), "file_md5", "left_anti"))
    # With nothing to do, no payload is read.
    return payload_fingerprints(payloads.limit(0) if todo.isEmpty() else payloads, todo)


def stored_fingerprints(payloads: DataFrame, only: DataFrame, store_path: str) -> DataFrame:
    """:func:`payload_fingerprints` of the digests in ``only``, each computed once and then kept at ``store_path``."""
    store_fingerprints(fingerprints_to_compute(payloads, store_path, only), store_path)
    stored = payloads.sparkSession.read.parquet(store_path).dropDuplicates(["file_md5"])
    return stored.join(only.select("file_md5").distinct(), "file_md5", "left_semi")


def index_entries(index: DataFrame) -> DataFrame:
    """Index entries, one per ``seq`` (rows equal in seq are copies), with distinct features."""
    e = index.select("meta_id", "seq", F.sort_array(F.array_distinct("features")).alias("features")) \
        .dropDuplicates(["seq"])
    return e.withColumn("n", F.size("features").cast("int"))


# ---------------------------------------------------------------- similarity join

def _tokens(sets: DataFrame, key: str) -> DataFrame:
    return sets.select(F.col(key).alias("_k"), "n", F.explode("features").alias("f"))


def _prefix_tokens(tokens: DataFrame, freq: DataFrame, percent: int) -> DataFrame:
    """Each set's features but its ``ceil(p*n) - 1`` most common ones: any qualifying overlap meets them.

    ``tokens`` may lack features that no other set has.  They count as the rarest.
    """
    t = tokens.join(freq, "f")
    w = Window.partitionBy("_k").orderBy(F.desc("df"), F.desc("f"))
    t = t.withColumn("_pos", F.row_number().over(w))
    return t.where(F.col("_pos") >= min_overlap(F.col("n"), percent)).select("_k", "n", "f")


def _sizes_allow(n_left, n_right, left_percent: int, right_percent: int) -> F.Column:
    """Whether two sets are close enough in size for each to hold the other's required share."""
    return (min_overlap(F.col(n_left), left_percent) <= F.col(n_right)) \
        & (min_overlap(F.col(n_right), right_percent) <= F.col(n_left))


def similar_sets(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 left_percent: int = S.SAMPLE_MIN_PERCENT, right_percent: int = S.REFERENCE_MIN_PERCENT,
                 same: bool = False) -> DataFrame:
    """All pairs whose shared distinct features reach both thresholds.

    ``left`` and ``right`` carry ``features`` (distinct) and ``n``.  Returns
    (left_key, right_key, shared, n_left, n_right).  With ``same`` the inputs
    are one set collection and each unordered pair appears once, with
    ``left_key < right_key``.
    """
    L = left.where(F.col("n") > 0)
    R = right.where(F.col("n") > 0)
    lt, rt = _tokens(L, left_key), _tokens(R, right_key)
    if not same:
        # Features of one side only match nothing, so few samples take few tokens of a large index.
        rt = rt.join(lt.select("f").distinct(), "f", "left_semi")
        lt = lt.join(rt.select("f").distinct(), "f", "left_semi")
    # Document frequency of each feature over both sides orders the prefixes.
    all_tokens = lt.select("f") if same else lt.select("f").unionAll(rt.select("f"))
    freq = all_tokens.groupBy("f").agg(F.count(F.lit(1)).alias("df"))
    # Either set of an unordered pair may be the left one, so both prefixes follow the smaller share.
    low = min(left_percent, right_percent)
    lp = _prefix_tokens(lt, freq, low if same else left_percent)
    rp = lp if same else _prefix_tokens(rt, freq, right_percent)
    near = _sizes_allow("_nl", "_nr", low, low) if same else _sizes_allow("_nl", "_nr", left_percent, right_percent)
    if same:
        near &= F.col("_l") < F.col("_r")
    # Sizes and order are tested inside the feature join, before any pair leaves it.
    pairs = lp.select(F.col("_k").alias("_l"), F.col("n").alias("_nl"), "f").join(
        rp.select(F.col("_k").alias("_r"), F.col("n").alias("_nr"), F.col("f").alias("_f")), (F.col("f") == F.col("_f")) & near) \
        .select("_l", "_r").distinct()
    lsets = L.select(F.col(left_key).alias("_l"), F.col("features").alias("_fl"), F.col("n").alias("n_left"))
    rsets = R.select(F.col(right_key).alias("_r"), F.col("features").alias("_fr"), F.col("n").alias("n_right"))
    cand = pairs.join(lsets, "_l").join(rsets, "_r")
    cand = cand.withColumn("shared", F.size(F.array_intersect("_fl", "_fr")).cast("int"))
    ok = enough(F.col("shared"), F.col("n_left"), left_percent) & enough(F.col("shared"), F.col("n_right"), right_percent)
    out = cand.where(ok).select(F.col("_l").alias(left_key if not same else "key_a"),
                                F.col("_r").alias(right_key if not same else "key_b"),
                                "shared", "n_left", "n_right")
    return out


def best_entry(samples: DataFrame, entries: DataFrame, sample_key: str = "file_md5",
               sample_percent=S.SAMPLE_MIN_PERCENT, reference_percent=S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """For each sample with a match: the lowest-seq matching entry and the shared count."""
    ent = entries.select(F.col("seq").alias("_seq"), "meta_id", "features", "n")
    m = similar_sets(samples, ent, sample_key, "_seq", sample_percent, reference_percent)
    m = m.join(ent.select("_seq", "meta_id"), "_seq")
    return m.groupBy(sample_key).agg(F.min_by(F.struct("meta_id", F.col("_seq").alias("seq"), "shared"), "_seq").alias("b")) \
        .select(sample_key, "b.meta_id", "b.seq", "b.shared")


def build_token_index(index: DataFrame, reference_min=S.REFERENCE_MIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """A reusable search structure for the index: feature frequencies and each entry's prefix tokens.

    Returns (``freq``: f, df) and (``prefix``: seq, f, n).  Stored once, it
    spares every search from re-tokenising the whole index.  Prefix filtering
    stays exact for any fixed order shared by both sides, so the stored
    frequencies are that order; features a sample has and the index lacks
    count as frequency 0.
    """
    entries = index_entries(index).where(F.col("n") > 0)
    tokens = _tokens(entries, "seq")
    freq = tokens.groupBy("f").agg(F.count(F.lit(1)).alias("df"))
    prefix = _prefix_tokens(tokens, freq, reference_min).select(F.col("_k").alias("seq"), "f", "n")
    return freq, prefix


def write_token_index(index: DataFrame, path: str, reference_min=S.REFERENCE_MIN_PERCENT) -> None:
    """Store the token index under ``path`` (``freq`` and ``prefix``), partitioned for the feature join."""
    freq, prefix = build_token_index(index, reference_min)
    freq.write.mode("errorifexists").parquet(f"{path}/freq")
    prefix.repartition("f").write.mode("errorifexists").parquet(f"{path}/prefix")


def _prefix_under(tokens: DataFrame, freq: DataFrame, percent: int) -> DataFrame:
    """Prefix tokens of each set under a stored frequency order; unknown features count as 0."""
    t = tokens.join(freq.select("f", "df"), "f", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    w = Window.partitionBy("_k").orderBy("df", "f")
    return t.withColumn("_pos", F.row_number().over(w)) \
        .where(F.col("_pos") <= F.col("n") - min_overlap(F.col("n"), percent) + 1).select("_k", "n", "f")


def extend_token_index(new_rows: DataFrame, path: str, reference_min=S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """Append the prefix tokens of newly registered index rows to a stored token index.

    The stored frequencies stay as they are: prefixes of new entries are
    taken under that same order, which keeps every search exact.  A full
    rebuild refreshes the order when the index has grown a lot.
    """
    spark = new_rows.sparkSession
    freq = spark.read.parquet(f"{path}/freq")
    entries = index_entries(new_rows).where(F.col("n") > 0)
    prefix = _prefix_under(_tokens(entries, "seq"), freq, reference_min).select(F.col("_k").alias("seq"), "f", "n")
    prefix = cut_lineage(prefix)
    prefix.repartition("f").write.mode("append").parquet(f"{path}/prefix")
    return prefix


def best_entry_indexed(samples: DataFrame, entries: DataFrame, freq: DataFrame, prefix: DataFrame,
                       sample_key: str = "file_md5", sample_percent=S.SAMPLE_MIN_PERCENT,
                       reference_percent=S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """:func:`best_entry` against a stored token index; same result, without re-tokenising the index."""
    S_ = samples.where(F.col("n") > 0)
    sp = _prefix_under(_tokens(S_, sample_key), freq, sample_percent)
    ep = prefix.select(F.col("seq").alias("_seq"), F.col("f").alias("_f"), F.col("n").alias("_np"))
    pairs = sp.join(ep, (F.col("f") == F.col("_f")) & _sizes_allow("n", "_np", sample_percent, reference_percent)) \
        .select("_k", "_seq").distinct()
    ent = entries.where(F.col("n") > 0).select(F.col("seq").alias("_seq"), "meta_id", F.col("features").alias("_fe"),
                                               F.col("n").alias("_ne"))
    cand = pairs.join(S_.select(F.col(sample_key).alias("_k"), "features", "n"), "_k").join(ent, "_seq")
    cand = cand.withColumn("shared", F.size(F.array_intersect("features", "_fe")).cast("int"))
    ok = enough(F.col("shared"), F.col("n"), sample_percent) & enough(F.col("shared"), F.col("_ne"), reference_percent)
    return cand.where(ok).groupBy(F.col("_k").alias(sample_key)) \
        .agg(F.min_by(F.struct("meta_id", F.col("_seq").alias("seq"), "shared"), "_seq").alias("b")) \
        .select(sample_key, "b.meta_id", "b.seq", "b.shared")


def load_token_index(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A token index stored by :func:`write_token_index`."""
    return spark.read.parquet(f"{path}/freq"), spark.read.parquet(f"{path}/prefix")


def current_token_index(index: DataFrame, path: str) -> tuple[DataFrame, DataFrame] | None:
    """The token index kept at ``path``, after adding the entries registered since it was last used.

    The first call builds it.  Entries only ever come after those before, so the largest ``seq``
    tells which are new.  None if an attempt to build it was stopped; searches then read the whole index.
    """
    spark = index.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path
    fs = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder(path)):
        write_token_index(index, path)
    elif not fs.exists(folder(f"{path}/prefix/_SUCCESS")):
        return None
    else:
        last = spark.read.parquet(f"{path}/prefix").agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0]
        new = index.where(F.col("seq") > last)
        if not new.isEmpty():
            extend_token_index(new, path)
    return load_token_index(spark, path)


def search(samples: DataFrame, index: DataFrame, sample_key: str = "file_md5", token_index=None,
           sample_min=S.SAMPLE_MIN_PERCENT, reference_min=S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """Lowest-seq matching entry per sample, using a stored token index when one is given.

    A stored token index must have been built from this ``index`` with the
    same ``reference_min``.
    """
    entries = index_entries(index)
    if token_index is None:
        return best_entry(samples, entries, sample_key, sample_min, reference_min)
    freq, prefix = token_index
    return best_entry_indexed(samples, entries, freq, prefix, sample_key, sample_min, reference_min)


def match_content(payloads: DataFrame, index: DataFrame, sample_min=S.SAMPLE_MIN_PERCENT,
                  reference_min=S.REFERENCE_MIN_PERCENT, token_index=None) -> DataFrame:
    """Each distinct payload's earliest-registered index entry that it and the entry contain enough of."""
    fps = payload_fingerprints(payloads).select("file_md5", "features", F.col("n_features").alias("n"))
    return search(fps, index, "file_md5", token_index, sample_min, reference_min)


def approx_match_content(payloads: DataFrame, index: DataFrame, sketch: int = 64,
                         sample_min=S.SAMPLE_MIN_PERCENT, reference_min=S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """Like :func:`match_content`, finding candidates through a small sketch of each set.

    A sketch holds the ``sketch`` smallest hashes of a set's features (all of
    a smaller set), which needs no count of how common features are.  Two sets
    that share 22% of both have at least 12% of their union in common, so their
    sketches miss each other once in thousands of pairs, however popular
    either content is.  Candidates are verified exactly.
    """
    hashes = F.slice(F.sort_array(F.transform("features", lambda f: F.xxhash64(f))), 1, int(sketch))
    fps = payload_fingerprints(payloads).select("file_md5", "features", F.col("n_features").alias("n")) \
        .where(F.col("n") > 0)
    ent = index_entries(index).where(F.col("n") > 0)
    lt = fps.select("file_md5", "n", F.explode(hashes).alias("h"))
    rt = ent.select(F.col("seq").alias("_seq"), F.col("n").alias("_n"), F.explode(hashes).alias("_h"))
    pairs = lt.join(rt, (F.col("h") == F.col("_h")) & _sizes_allow("n", "_n", sample_min, reference_min)) \
        .select("file_md5", "_seq").distinct()
    cand = pairs.join(fps, "file_md5").join(
        ent.select(F.col("seq").alias("_seq"), "meta_id", F.col("features").alias("_fe"),
                   F.col("n").alias("_ne")), "_seq")
    cand = cand.withColumn("shared", F.size(F.array_intersect("features", "_fe")).cast("int"))
    ok = enough(F.col("shared"), F.col("n"), sample_min) & enough(F.col("shared"), F.col("_ne"), reference_min)
    return cand.where(ok).groupBy("file_md5") \
        .agg(F.min_by(F.struct("meta_id", "shared"), "_seq").alias("b")) \
        .select("file_md5", "b.meta_id", "b.shared")


def similar_payload_pairs(payloads: DataFrame, threshold=S.SAMPLE_MIN_PERCENT) -> DataFrame:
    """Unordered pairs of distinct payloads sharing at least ``threshold``% of each one's features."""
    fps = payload_fingerprints(payloads).select("file_md5", "features", F.col("n_features").alias("n"))
    p = similar_sets(fps, fps, "file_md5", "file_md5", threshold, threshold, same=True)
    return p.select(F.col("key_a").alias("md5_a"), F.col("key_b").alias("md5_b"), "shared",
                    F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"))


# ---------------------------------------------------------------- registration

COMPARISONS_PER_TOKEN = 50  # a batch's comparisons with itself, relative to the tokens of all open items
MIN_COMPARISONS = 1_000_000


def _batch_end(tokens: DataFrame, first: int, limit: float) -> int | None:
    """The last rank of the longest batch from ``first`` on whose items meet each other at most ``limit`` times.

    Lengths are powers of two, and their costs are found together: items that share a
    feature meet once per pair.  None when all items fit.
    """
    length = F.ceil(F.log2(F.col("r") - first + 1)).cast("int")
    per_feature = tokens.groupBy("f", length.alias("length")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("f").orderBy("length"))  # at most 64 rows for each feature
    added = so_far * so_far - (so_far - F.col("n")) * (so_far - F.col("n"))
    costs = per_feature.select("length", added.alias("added")).groupBy("length").agg(F.sum("added").alias("added")).collect()
    total, end = 0.0, 0
    for row in sorted(costs):
        total += row.added
        if total > limit:
            return first + (1 << end) - 1
        end = row.length
    return None


def matching_ranks(entries: DataFrame, samples: DataFrame, sets: DataFrame, sample_min: int, reference_min: int) -> DataFrame:
    """Pairs (``entry``, ``sample``) of ranks, the entry before the sample, that contain enough of each other.

    ``entries`` and ``samples`` are prefix tokens (r, n, f), ``sets`` the full feature sets.
    """
    pairs = entries.select(F.col("r").alias("entry"), F.col("n").alias("_ne"), F.col("f").alias("_fe")).join(
        samples.select(F.col("r").alias("sample"), F.col("n").alias("_ns"), "f"),
        (F.col("f") == F.col("_fe")) & _sizes_allow("_ns", "_ne", sample_min, reference_min) & (F.col("entry") < F.col("sample")))
    e, s = (sets.select(F.col("r").alias(name), F.col("features").alias(f"_{name}"), F.col("n").alias(f"_n_{name}"))
            for name in ("entry", "sample"))
    both = pairs.select("entry", "sample").distinct().join(e, "entry").join(s, "sample")
    shared = F.size(F.array_intersect("_entry", "_sample"))
    return both.where(enough(shared, F.col("_n_sample"), sample_min) & enough(shared, F.col("_n_entry"), reference_min)) \
        .select("entry", "sample")


def _leaders_in_order(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """``r`` and ``leader`` of each item: the first leader before it that it matches, or itself."""
    state = items.select("r", F.lit("U").alias("st"))
    if pairs.isEmpty():
        return items.select("r", F.col("r").alias("leader"))
    # Every round settles at least the earliest undecided item, so the loop ends.
    while not (undecided := state.where(F.col("st") == "U")).isEmpty():
        met = pairs.join(state.select(F.col("r").alias("entry"), F.col("st").alias("_st")), "entry") \
            .join(undecided.select(F.col("r").alias("sample")), "sample").groupBy(F.col("sample").alias("r")).agg(
                F.max(F.col("_st") == "L").alias("any_l"), F.max(F.col("_st") == "U").alias("any_u"))
        state = cut_lineage(state.join(met, "r", "left").select(
            "r", F.when(F.col("st") != "U", F.col("st")).when(F.coalesce("any_l", F.lit(False)), F.lit("F"))
            .when(~F.coalesce("any_u", F.lit(False)), F.lit("L")).otherwise(F.lit("U")).alias("st")))
    leaders = state.where(F.col("st") == "L").select(F.col("r").alias("entry"))
    first = pairs.join(leaders, "entry", "left_semi").groupBy(F.col("sample").alias("r")).agg(F.min("entry").alias("leader"))
    return state.join(first, "r", "left").select("r", F.when(F.col("st") == "L", F.col("r")).otherwise(F.col("leader")).alias("leader"))


def first_registered(items: DataFrame, sample_min: int = S.SAMPLE_MIN_PERCENT, reference_min: int = S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """``r`` and ``leader`` for items (``r``, ``features``, ``n``) registered in the order of ``r``.

    An item's leader is the earliest registered item that it matches; registered items lead themselves.
    """
    tokens = _tokens(items.where(F.col("n") > 0), "r")
    freq = tokens.groupBy("f").agg(F.count(F.lit(1)).alias("df"))
    # One prefix serves an item as sample and as entry, so it follows the smaller share.
    open_tokens = cut_lineage(_prefix_tokens(tokens, freq, min(sample_min, reference_min)).select(F.col("_k").alias("r"), "n", "f"))
    settled = []
    while True:
        first, size = open_tokens.agg(F.min("r"), F.count(F.lit(1))).first()
        if first is None:
            break
        end = _batch_end(open_tokens, first, max(MIN_COMPARISONS, COMPARISONS_PER_TOKEN * size))
        batch = open_tokens if end is None else open_tokens.where(F.col("r") <= end)
        pairs = cut_lineage(matching_ranks(batch, batch, items, sample_min, reference_min))
        settled.append(cut_lineage(_leaders_in_order(batch.select("r").distinct(), pairs)))
        if end is None:
            break
        new = batch.join(settled[-1].where("leader = r"), "r", "left_semi")
        later = open_tokens.where(F.col("r") > end)
        followers = matching_ranks(new, later, items, sample_min, reference_min)
        settled.append(cut_lineage(followers.groupBy(F.col("sample").alias("r")).agg(F.min("entry").alias("leader"))))
        open_tokens = cut_lineage(later.join(settled[-1], "r", "left_anti"))
    out = items.select("r")
    if not settled:
        return out.withColumn("leader", F.col("r"))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return out.join(found, "r", "left").select("r", F.coalesce("leader", "r").alias("leader"))


def match_or_register(items: DataFrame, index: DataFrame, order: list,
                      sample_min=S.SAMPLE_MIN_PERCENT, reference_min=S.REFERENCE_MIN_PERCENT) -> DataFrame:
    """Resolve items in ``order`` against an index that grows as items register.

    ``items`` has ``file_md5`` (unique), ``features``, ``n`` and the ``order``
    columns.  Each item takes the lowest-seq matching entry of ``index``;
    failing that, the earliest earlier *registered* item it matches; failing
    that it registers under its digest.  Returns file_md5, meta_id, outcome
    (matched_index, matched_item, registered), order_rank (the position among
    items that match nothing in the index) and, for registered items, ``seq``
    continuing after the index's largest seq.
    """
    entries = index_entries(index)
    by_index = cut_lineage(best_entry(items.select("file_md5", "features", "n"), entries, "file_md5",
                                      sample_min, reference_min).select("file_md5", "meta_id"))
    # Only items that match nothing in the index take part in the ordered registration.
    ranked = cut_lineage(global_rank(items.join(by_index.select("file_md5"), "file_md5", "left_anti"), order, "_rank"))
    led = cut_lineage(first_registered(ranked.select(F.col("_rank").alias("r"), "features", "n"), sample_min, reference_min))
    max_seq = index.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    numbered = global_rank(led.where("leader = r").select("r"), ["r"], "_lrank").withColumn("seq", max_seq + F.col("_lrank"))
    keyed = ranked.select("file_md5", F.col("_rank").alias("r"))
    names = keyed.select(F.col("r").alias("leader"), F.col("file_md5").alias("_lm"))
    own = F.col("leader") == F.col("r")
    resolved = keyed.join(led, "r").join(names, "leader").join(numbered.select("r", "seq"), "r", "left").select(
        "file_md5", C.digest_to_id("_lm").alias("meta_id"), F.when(own, "registered").otherwise("matched_item").alias("outcome"),
        F.col("r").alias("order_rank"), "seq")
    matched = by_index.select(
        "file_md5", "meta_id", F.lit("matched_index").alias("outcome"), F.lit(None).cast("long").alias("order_rank"),
        F.lit(None).cast("long").alias("seq"))
    return matched.unionByName(resolved)


def register_content(requests: DataFrame, payloads: DataFrame, index: DataFrame) -> DataFrame:
    """Unmatched searched payloads to append to the index, skipping identifiers already present."""
    cand = requests.where((F.col("status") == "query_success") & F.col("match_meta").isNull()
                          & F.col("file_md5").isNotNull()) \
        .groupBy("file_md5").agg(F.min(F.struct("url_date", "id")).alias("_first"))
    fps = payload_fingerprints(payloads, only=cand).where(~F.col("error")).select("file_md5", "features")
    cand = cand.join(fps, "file_md5").withColumn("meta_id", C.digest_to_id("file_md5"))
    cand = cand.join(index.select("meta_id").distinct(), "meta_id", "left_anti")
    ranked = global_rank(cand, [F.col("_first"), F.col("file_md5")], "rank")
    return ranked.select("meta_id", "file_md5", "features", F.col("rank").cast("long"))


def registrations_to_index(registered: DataFrame, index: DataFrame, source: str = "request",
                           as_of=None) -> DataFrame:
    """Index rows for ranked registrations: seq continues after the index's largest seq, in rank order."""
    base = index.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    return registered.select("meta_id", (base + F.col("rank")).cast("long").alias("seq"),
                             C.as_of_lit(as_of).alias("registered_at"), F.lit(source).alias("source"), "features")


# ---------------------------------------------------------------- jobs

def fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    return payload_fingerprints(read_table(spark, root, "payloads"))


def match_content_job(spark: SparkSession, root: str) -> DataFrame:
    return match_content(read_table(spark, root, "payloads"), read_table(spark, root, "content_index"))


def approx_match_content_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_match_content(read_table(spark, root, "payloads"), read_table(spark, root, "content_index"))


def similar_payload_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return similar_payload_pairs(read_table(spark, root, "payloads"))


def match_or_register_job(spark: SparkSession, root: str) -> DataFrame:
    fps = payload_fingerprints(read_table(spark, root, "payloads")).where(~F.col("error")) \
        .select("file_md5", "features", F.col("n_features").alias("n"))
    out = match_or_register(fps, read_table(spark, root, "content_index"), ["file_md5"])
    return out.select("file_md5", "meta_id", "outcome")


def register_content_job(spark: SparkSession, root: str) -> DataFrame:
    return register_content(read_table(spark, root, "url_requests"), read_table(spark, root, "payloads"),
                            read_table(spark, root, "content_index"))
