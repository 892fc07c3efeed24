"""Exact duplicates, found by comparing recipes of content-defined chunks.

A text is cut where its own content says so: at the first sentence end or line break after
``MIN_CHUNK`` characters, or after ``MAX_CHUNK`` characters without one.  Equal passages in
different texts therefore fall into equal chunks.  Each chunk gets a 128-bit identifier, and a
text becomes its recipe, the ordered list of its chunks' identifiers.  Texts are equal when
their recipes are.

Identifiers are trusted only after a check: every distinct chunk is moved once to see that no
identifier stands for two different chunks.  If one does, all chunks are identified anew with
another seed.  Long documents never move as a whole, and a text repeated in a third of all
rows is reduced to one row per task before it is shuffled.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import id_and_text, sha256, stored
from adsift.sources.tables import read_table

MIN_CHUNK = 512
MAX_CHUNK = 4096
_CHUNKS = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?\n]|.{{1,{MAX_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The text's content-defined chunks in order; joined, they give the text back."""
    return F.regexp_extract_all(text, F.lit(_CHUNKS), F.lit(0))


def chunk_id(chunk: Column, half: int, seed: int) -> Column:
    """One half (0 or 1) of a chunk's identifier."""
    return F.xxhash64(F.lit(2 * seed + half), chunk)


def _has_conflict(docs: DataFrame, seed: int) -> bool:
    """Whether two different chunks share an identifier."""
    one, two = (chunk_id(F.col("chunk"), half, seed) for half in (0, 1))
    distinct = docs.select(F.explode(chunks(F.col("text"))).alias("chunk")).groupBy("chunk").agg(F.lit(1).alias("_one"))
    return not distinct.groupBy(one.alias("one"), two.alias("two")).count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of rows with the same text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the group),
    ``group_size`` (rows), ``kept`` (whether this row has that id) and ``text_sha256``.
    Null texts equal empty ones.  A null id is smaller than any other.  Rows that repeat both
    id and text count in ``group_size`` and are kept or dropped together.
    """
    docs = id_and_text(docs, id_col, text_col)
    seed = next(s for s in count() if not _has_conflict(docs, s))
    halves = [F.transform(chunks(F.col("text")), partial(lambda half, c: chunk_id(c, half, seed), half)) for half in (0, 1)]
    recipes = stored(docs.select("doc_id", F.concat(*halves).alias("recipe"), sha256(F.col("text")).alias("text_sha256")),
                     "recipes")
    # Only groups of several rows are stored and joined; a row without a group stands alone.
    groups = stored(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1"), "copies")
    joined = recipes.join(groups, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
