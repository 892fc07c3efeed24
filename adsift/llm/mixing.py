"""Mixing sources to target weights, by weighted fair queueing.

Each source sends its documents in a shuffled order, again and again up to a number of repeats.
A copy finishes at a virtual time: the words its source has sent by then, divided by the
source's weight.  Sorted by that time, all copies form one queue in which every source advances
in proportion to its weight, and the mix is the start of that queue up to a budget of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.common import stored
from adsift.operators.common import global_rank, null_safe_join
from adsift.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3  # times that the mix may take a document
WEIGHTS = (5, 2, 1)  # given to the sources in turn when a caller has no weights of their own


def weights_in_turn(docs: DataFrame, source_col: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source`` and ``weight`` of every source: the weights in turn over the sorted names, null last."""
    names = docs.select(docs[source_col].alias("source")).distinct()
    ranked = global_rank(names, [F.col("source").asc_nulls_last()], "place")
    turn = ((F.col("place") - 1) % len(weights)).cast("int")
    return ranked.select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))


def fair_rate(sources: DataFrame, budget: int) -> float:
    """Words for each unit of weight, so that all sources together receive ``budget`` words.

    No source receives more than its ``most``; what it can't use goes to the others by their
    weight.  Each pass settles the sources that are full at the rate so far.
    """
    rate = 0.0
    while True:
        full = F.col("most") <= F.col("weight") * rate
        given = sources.agg(F.sum(F.when(full, F.col("most"))).alias("words"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not given.weight:
            return float("inf")
        higher = (budget - (given.words or 0)) / given.weight
        if higher <= rate:
            return rate
        rate = higher


def running_total(rows: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` within ``group`` up to each row in ``order``.

    Rows are spread over tasks by range, so a group with a third of all rows has many tasks.
    """
    order = [group, *order]
    # Written once, since a second computation could cut the ranges elsewhere.
    parts = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    sums = parts.groupBy(group, "part").agg(F.sum(value).alias("sum"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return parts.join(before, [group, "part"]).withColumn("total", F.col("before") + F.sum(value).over(within)) \
        .drop("part", "before")


def mix_sources(docs: DataFrame, weights: DataFrame, budget: int | None = None, max_repeats: int = MAX_REPEATS,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words a mix takes from every document.

    ``weights`` has one row per ``source`` with its ``weight``; a source without one is not taken,
    and null is a source like any other.  ``budget`` is the number of words to take, by default as
    many as there are.  Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    ``target`` of its source and ``taken``, which is a multiple of the size.  Each source ends
    within one document of its target.  Null and empty texts have no words and are never taken.
    Every row counts, repeated ones too; the order depends on ids and texts alone, so another run gives the
    same mix.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    sized = stored(rows.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
                               F.xxhash64("doc_id", "text").alias("shuffled")), "sized-documents")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.coalesce("weight", F.lit(0)).cast("double")
    sources = stored(null_safe_join(sizes, weights.select("source", "weight"), ["source"], "left").select(
        "source", "source_size", weight.alias("weight"), F.when(weight > 0, F.col("source_size") * max_repeats).otherwise(0).alias("most"),
        F.monotonically_increasing_id().alias("number")), "sources")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    rate = fair_rate(sources, budget)
    sources = sources.withColumn("target", F.when(F.col("weight") > 0, F.least("most", F.col("weight") * rate)).otherwise(0.0))

    sent = running_total(null_safe_join(sized, sources, ["source"]), "number", ["shuffled", "doc_id", "size"], "size")
    sent = stored(sent, "sent-documents")
    # A copy that starts behind its source's target can't be part of the mix.
    copies = sent.where("size > 0").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))) \
        .withColumn("sent", F.col("turn") * F.col("source_size") + F.col("total")).where("sent - size < target")
    queue = copies.select(F.lit(0).alias("queue"), (F.col("sent") / F.col("weight")).alias("finish"), "number", "sent", "size")
    taken = running_total(queue, "queue", ["finish", "number", "sent"], "size").where(F.col("total") <= budget)
    # One row per source, stored so that its size is known and a common source needs no shuffle.
    reached = stored(taken.groupBy("number").agg(F.max("sent").alias("reached")), "reached")
    # A source's copies finish in order, so how far it came tells how often each document was taken.
    times = F.expr("(coalesce(reached, 0) - total + source_size) div source_size")
    return sent.join(reached, "number", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("size") * times).otherwise(0).cast("long").alias("taken"))


def mix_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents, as many words as there are, with the sources weighted in turn."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, weights_in_turn(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")
