"""Finding benchmark items in training documents, by winnowing.

Texts are read as words.  Of every ``SPAN`` consecutive runs of ``GRAM`` words, the run with
the smallest hash is kept as a fingerprint.  A passage of ``GRAM + SPAN - 1`` words holds such a
span, and the same span keeps the same run wherever it stands, so every shared passage of that
length shares a fingerprint.  Fingerprints of both sides are joined, and each hit is extended in
both texts to see how far the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import id_and_text, merged_ranges, sha256, stored
from adsift.llm.words import WORD, WORD_PATTERN, gram_hashes, word_hashes
from adsift.operators.common import null_safe_join
from adsift.session import ship_package
from adsift.sources.tables import read_table

WINDOW = 10  # words of an item that make a document contaminated
GRAM = 5
SPAN = WINDOW - GRAM + 1


def winnow(hashes: np.ndarray, span: int = SPAN) -> np.ndarray:
    """Positions of the smallest hash of every ``span`` consecutive ones; equal ones all count."""
    count = len(hashes) - span + 1
    if count < 1:
        return np.arange(0)
    lowest = np.minimum.reduce([hashes[i:i + count] for i in range(span)])
    keep = np.zeros(len(hashes), bool)
    for i in range(span):
        keep[i:i + count] |= hashes[i:i + count] == lowest
    return np.flatnonzero(keep)


def _fingerprints(texts: DataFrame, short: list[int], is_item: bool) -> DataFrame:
    """Rows (key columns, ``at``, ``print``) for the fingerprints of every text.

    An item shorter than a window is one run of its own length; ``short`` lists those
    lengths, and documents give all their runs of such lengths.
    """
    keys = [c for c in texts.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, prints = [], [], []
            for row, text in enumerate(batch["text"]):
                words = word_hashes(text.as_py().encode().lower())
                lengths = short
                if len(words) >= WINDOW:
                    grams = gram_hashes(words, GRAM)
                    places.append(winnow(grams))
                    prints.append(grams[places[-1]])
                    rows.append(np.full(len(places[-1]), row))
                    lengths = [] if is_item else short
                elif is_item:
                    lengths = [len(words)] if len(words) else []
                for size in lengths:
                    prints.append(gram_hashes(words, size))
                    places.append(np.arange(len(prints[-1])))
                    rows.append(np.full(len(prints[-1]), row))
            if rows:
                own = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[k].take(own) for k in keys), pa.array(np.concatenate(places).astype(np.int32)),
                     pa.array(np.concatenate(prints).view(np.int64))], names=[*keys, "at", "print"])

    types = ", ".join(f"{k} {texts.schema[k].dataType.simpleString()}" for k in keys)
    return texts.mapInArrow(run, f"{types}, at int, print bigint")


def agreeing_runs(words: np.ndarray, item: np.ndarray, shifts: set[int]) -> list[tuple[int, int]]:
    """Word ranges of a document that agree with an item for a whole window.

    A shift is the distance between a document word and the item word it is held against.
    """
    least, found = min(WINDOW, len(item)), []
    for shift in shifts:
        start, stop = max(0, shift), min(len(words), shift + len(item))
        same = words[start:stop] == item[start - shift:stop - shift]
        edges = np.flatnonzero(np.diff(same, prepend=False, append=False)) + start
        found += [(a, b) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a >= least]
    return found


def _extended(candidates: DataFrame) -> DataFrame:
    """Extend the hits of each document row (``text``, ``hits``) and keep those of a whole window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, items = [], []
            for text, hits in zip(batch["text"], batch["hits"]):
                numbers: dict[bytes, int] = {}
                read = lambda t: np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(t.encode().lower())],
                                          np.int64)
                words, runs, names = read(text.as_py()), [], set()
                for hit in hits.as_py():
                    if own := agreeing_runs(words, read(hit["item_text"]), set(hit["shifts"])):
                        runs += own
                        names.update(hit["item_ids"])
                spans.append([{"start": a, "stop": b} for a, b in merged_ranges(runs)])
                items.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"],
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(items, pa.list_(pa.string()))], names=["doc_id", "text_hash", "spans", "items"])

    id_type = candidates.schema["doc_id"].dataType.simpleString()
    return candidates.select("doc_id", "text_hash", "text", "hits").mapInArrow(
        run, f"doc_id {id_type}, text_hash bigint, spans array<struct<start int, stop int>>, items array<string>")


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where documents repeat ten consecutive words of an item, or the whole of a shorter one.

    Returns one row per input row: ``doc_id``, ``n_words``, ``spans`` (ranges of repeated
    words) and ``items`` (sorted ids of the items found, as strings).  Null and empty texts
    have no words, and items without words are never found.  A null item id counts as an empty
    string.  Items with the same text are all found; so are all rows that repeat a document.
    """
    ship_package(docs.sparkSession)
    docs = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    items = (id_and_text(items, item_id_col, item_text_col).groupBy(F.col("text").alias("item_text"))
             .agg(F.collect_set(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias("item_ids"))
             .withColumn("item", F.xxhash64("item_text")))
    items = stored(items, "benchmark-items")
    sizes = items.select(F.regexp_count("item_text", F.lit(WORD_PATTERN)).alias("n")).distinct().where(f"n between 1 and {WINDOW - 1}")
    short = sorted(row.n for row in sizes.collect())  # at most nine numbers
    wanted = stored(_fingerprints(items.select("item", F.col("item_text").alias("text")), short, True)
                    .withColumnRenamed("at", "item_at"), "benchmark-fingerprints")
    hits = (_fingerprints(docs, short, False).join(wanted, "print")
            .groupBy("doc_id", "text_hash", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")))
    hits = (hits.join(items, "item").groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("item_text", "item_ids", "shifts")).alias("hits")))
    hits = stored(hits, "benchmark-hits")
    # A document that occurs in several rows is extended once.
    texts = null_safe_join(docs, hits, ["doc_id", "text_hash"], "inner").dropDuplicates(["doc_id", "text_hash"])
    found = stored(_extended(texts).where(F.size("spans") > 0), "benchmark-spans")
    counted = docs.select("doc_id", "text_hash", F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"))
    none = F.array()
    return null_safe_join(counted, found, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("spans", none.cast(found.schema["spans"].dataType)).alias("spans"),
        F.coalesce("items", none.cast("array<string>")).alias("items"))


def find_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
