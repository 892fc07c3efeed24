"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it set, so similar texts differ in few bits.  Distinct fingerprints are turned into the
keys of :mod:`adsift.llm.golay`, joined on them, and verified by counting the bits in which
they differ.  Links are followed to whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import id_and_text, stored
from adsift.llm.components import connected_components
from adsift.llm.golay import fuzzy_keys
from adsift.session import ship_package
from adsift.sources.tables import read_table

SEED = 42
MAX_BITS = 3  # what the Golay keys are built for
_BLOCK = 1 << 16  # shingles whose bits are unpacked at once


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; zero for a text without words.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    extra = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - extra].tolist(), ends[extra:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])]
        raw = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(raw, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit number) of every row of ``doc_id`` and ``text``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def _keys(distinct: DataFrame, side: int) -> DataFrame:
    """A row per fingerprint and key of one side of the join."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(zero_copy_only=False)
            keys = fuzzy_keys(prints.view(np.uint64))[side]
            row, column = np.nonzero(keys >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(keys[row, column]), pa.array(prints[row])], names=["key", f"fp{side}"])

    return distinct.mapInArrow(run, f"key bigint, fp{side} bigint")


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``), ``a`` < ``b``, of distinct fingerprints at most three bits apart."""
    near = (F.col("fp0") < F.col("fp1")) & (F.bit_count(F.col("fp0").bitwiseXOR(F.col("fp1"))) <= MAX_BITS)
    left, right = _keys(distinct, 0), _keys(distinct, 1).withColumnRenamed("key", "key1")
    return (left.join(right, (F.col("key") == F.col("key1")) & near)
            .select(F.col("fp0").alias("a"), F.col("fp1").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Groups of documents linked, directly or through others, by fingerprints at most three bits apart.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group.  Null texts and texts without words have
    fingerprint zero, which links like any other.  Null ids belong to groups without naming them.
    """
    prints = stored(fingerprints(id_and_text(docs, id_col, text_col), shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    links = stored(near_fingerprints(distinct.select("fingerprint")), "fingerprint-links")
    members = connected_components(links)
    # Only fingerprints with links or copies need a lookup, but all are small rows.
    group = F.coalesce("component", "fingerprint")
    labelled = distinct.join(members, distinct["fingerprint"] == members["node"], "left").withColumn("group", group)
    smallest = labelled.groupBy("group").agg(F.min("smallest").alias("component_id"))
    named = stored(labelled.select("fingerprint", "group").join(smallest, "group").select("fingerprint", "component_id"),
                   "near-duplicate-groups")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
