"""Line deduplication: lines that many documents share stay in one of them only.

Each line is reduced to a key, and each document to the list of its lines' 64-bit key
hashes, so counting and marking move eight bytes per line rather than the line.  The marked
positions are then joined to the documents, which are cut and put together again by position.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import id_and_text, sha256, stored
from adsift.operators.common import null_safe_join
from adsift.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case.

    Letters outside A-Z keep their case, so ``lower`` serves only lines of ASCII characters.
    """
    bare = F.trim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                      min_docs: int = 3) -> DataFrame:
    """Remove lines found in ``min_docs`` documents or more from all but the one with the largest id.

    Lines whose key has fewer than ``min_chars`` characters always stay.  Returns one row per
    input row: ``doc_id``, ``text`` (the remaining lines), ``n_lines`` before dropping and
    ``n_dropped``.  A null or empty text is one empty line.  A null id is smaller than any other.
    Rows that repeat an id count as separate documents, and all rows with the largest id keep
    the line.  Hashes of 64 bits decide equality of keys.
    """
    docs = id_and_text(docs, id_col, text_col)
    lines = F.split("text", "\n")
    hashes = F.transform(lines, lambda x: F.when(F.char_length(F.trim(x, F.lit(BLANKS))) >= min_chars,
                                                 F.xxhash64(line_key(x))))
    # The text's hash tells rows with the same id apart.
    keyed = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), hashes.alias("keys")), "line-keys")
    shared = stored(keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
                    .groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keep_id"))
                    .where(F.col("n_docs") >= min_docs).select("key", "keep_id"), "shared-lines")
    dropped = (keyed.select("doc_id", "text_hash", F.posexplode("keys").alias("pos", "key")).where("key is not null")
               .join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
               .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    joined = null_safe_join(docs.withColumn("text_hash", F.xxhash64("text")), dropped, ["doc_id", "text_hash"], "left")
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    # What stays lies between the dropped positions.
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda p: p + 1))
    ends = F.concat(gone, F.array(F.size(lines)))
    stay = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(F.col("lines"), a + 1, b - a)))
    return (joined.withColumn("lines", lines)
            .select("doc_id", F.array_join(stay, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    F.size(gone).cast("long").alias("n_dropped")))


def drop_shared_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of what stays of every document."""
    out = drop_shared_lines(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))
