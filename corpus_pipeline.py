"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes what the one before it kept and returns the documents it keeps itself, with
all their columns.  The last returns tokens.  Between stages the documents are written as a
table, so a lost executor never sends the work back to an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm import bpe, decontaminate, exact_dedup, simhash, toxicity
from adsift.llm.common import stored
from adsift.sources.tables import read_table

TOXIC_FROM = 0.5  # score at which a document is rejected


def _keyed(docs: DataFrame) -> DataFrame:
    """Each document as one ``document`` column beside its ``text`` and a ``key``.

    The key holds the id and a hash of the text, so documents without an id, or with the
    same one, are still judged one by one.  Keys of later ids are larger.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("key"), text.alias("text"),
                       F.struct("*").alias("document"))


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose key is not among the rejected ``doc_id`` values."""
    rejected = rejected.select(F.col("doc_id").alias("rejected")).distinct()
    return keyed.join(rejected, F.col("key") == F.col("rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from the ``labels`` table does not find toxic."""
    weights = toxicity.fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    keyed = _keyed(docs)
    toxic = toxicity.score(keyed, weights, id_col="key").where(F.col("score") >= TOXIC_FROM)
    return _without(keyed, toxic).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    keyed = _keyed(docs)
    copies = exact_dedup.exact_duplicates(keyed, id_col="key").where("not kept")
    # Rows that repeat id and text have one key.
    return _without(keyed, copies).dropDuplicates(["key"]).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col="key", shingle_words=3)
    return _without(keyed, groups.where("doc_id <> component_id")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no item of the ``benchmark`` table."""
    keyed = _keyed(docs)
    found = decontaminate.find_items(keyed, read_table(spark, tables_dir, "benchmark"), id_col="key")
    return _without(keyed, found.where(F.size("spans") > 0)).select("document.*")


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    encoded = bpe.encode(docs, bpe.read_vocabulary(), with_decoded=True)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
