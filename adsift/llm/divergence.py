"""How the sources of each language differ in the words they use.

Texts are split and counted as Arrow columns inside the scan, so only counts of terms leave it.
The counts are merged and dealt to shards by term.  A shard holds the counts of its terms in all
sources of a language as one matrix and adds up the divergence of every pair of sources; the
sums of all shards are the result.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adsift.llm.common import stored
from adsift.session import ship_package
from adsift.sources.tables import read_table

NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 3  # documents of a language that must hold a term
TOP_TERMS = 200  # most telling terms reported for each source
SLICE_BYTES = 1 << 24  # text counted at once; a longer text is a slice of its own
SHARD_ROWS = 500_000  # counts compared in one task
MATRIX_CELLS = 1 << 21  # of them at a time


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _count(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term, by language and source, and a row without a term for each source."""
    words = pc.split_pattern_regex(pc.ascii_lower(part["text"]), NOT_LETTERS)
    doc, term = pc.list_parent_indices(words), pc.list_flatten(words).dictionary_encode()
    names = [part[c].dictionary_encode() for c in ("lang", "source")]
    found = pa.table({"doc": doc, "term": term.indices}).filter(pc.not_equal(term.dictionary, "").take(term.indices))
    found = found.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    found = pa.table({"lang": names[0].indices.take(found["doc"]), "source": names[1].indices.take(found["doc"]),
                      "term": found["term"], "count": found["count_all"]})
    found = found.group_by(["lang", "source", "term"], use_threads=False).aggregate([("count", "sum"), ("count", "count")])
    sources = pa.table({"lang": names[0].indices, "source": names[1].indices}).group_by(["lang", "source"], use_threads=False).aggregate([])
    for column in ("count_sum", "count_count"):
        sources = sources.append_column(column, pa.repeat(0, len(sources)))
    every = pa.concat_tables([found, sources], promote_options="default").combine_chunks()  # terms of the latter are null
    values = [coded.dictionary.take(every[c].combine_chunks()) for c, coded in (("lang", names[0]), ("source", names[1]), ("term", term))]
    return pa.RecordBatch.from_arrays([*values, every["count_sum"].combine_chunks(), every["count_count"].combine_chunks()],
                                      names=["lang", "source", "term", "count", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """Partial counts of the terms of ``text``, by ``lang`` and ``source``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                yield _count(part)

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, "lang string, source string, term string, count long, docs long")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One more than the billionths of ``total`` that ``counts`` plus one make up, by long division."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _compare(counts: pa.Table, sources: pa.Table, top_terms: int) -> pa.Table:
    """Divergence of the sources of one language over the terms of one shard, and each source's top terms."""
    names = sources["source"].combine_chunks()
    size, everything, kept = (sources[c].to_numpy()[:, None] for c in ("total", "lang_total", "terms"))
    terms = pc.unique(counts["term"])
    terms = terms.take(pc.sort_indices(terms))  # in the order of their bytes, which settles ties
    at = pc.index_in(counts["term"], terms).to_numpy()
    order = np.argsort(at, kind="stable")
    at, source, count = at[order], pc.index_in(counts["source"], names).to_numpy()[order], counts["count"].to_numpy()[order]
    pairs = np.zeros((len(names), len(names)), np.int64)
    top: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step = max(1, MATRIX_CELLS // max(1, len(names)))
    for first in range(0, len(terms), step):
        rows = slice(*np.searchsorted(at, (first, first + step)))
        matrix = np.zeros((len(names), min(step, len(terms) - first)), np.int64)
        matrix[source[rows], at[rows] - first] = count[rows]
        share = shares(matrix, size + kept)
        for i, one in enumerate(share):
            pairs[i] += ((one - share) ** 2 // share).sum(1)
        whole = shares(matrix.sum(0), everything[0] + kept[0])
        telling = (share - whole) ** 2 // whole
        for i in range(len(names)):
            found = np.flatnonzero((matrix[i] > 0) & (share[i] > whole))
            best = found[np.argsort(-telling[i, found], kind="stable")[:top_terms]]
            top.append((np.full(len(best), i), best + first, telling[i, best]))
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    columns = [np.concatenate(c) for c in zip(*top)] if top else [np.zeros(0, np.int64)] * 3
    return pa.table({
        "lang": pa.repeat(sources["lang"][0], len(one) + len(columns[0])),
        "source": pa.concat_arrays([names.take(pa.array(one)), names.take(pa.array(columns[0]))]),
        "part": pa.concat_arrays([pa.repeat("pair", len(one)), pa.repeat("term", len(columns[0]))]),
        "item": pa.concat_arrays([names.take(pa.array(other)), pa.array(terms).take(pa.array(columns[1]))]),
        "value": np.concatenate((pairs[one, other], columns[2]))})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """How far each source of a language is from the others, and which terms set it apart.

    A term is a run of letters or characters outside ASCII, with A-Z in lower case; those in fewer
    than ``min_docs`` documents of the language are left out.  Null texts, languages and sources
    count as empty, and every row is a document of its own, repeated rows too.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``.  The part ``pair`` ranks all other sources of the language by the chi-square
    distance to them, in billionths; the part ``term`` ranks the ``top_terms`` terms that the
    source uses more than its language does.  A source without any terms is compared as well.
    """
    texts = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(name)
                          for name, c in (("text", text_col), ("lang", lang_col), ("source", source_col))])
    merged = count_terms(texts).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")  # at most one row per source
    merged = merged.select("lang", "source", "term", "count", F.sum("docs").over(term).alias("docs"),
                           (F.min("source").over(term) == F.col("source")).alias("first"))
    counts = stored(merged.where((F.col("docs") >= min_docs) | F.col("term").isNull()), "term-counts")

    lang = Window.partitionBy("lang")
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("terms"))
    shards = 1 + counts.count() // SHARD_ROWS
    sources = sizes.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("terms").over(lang).alias("terms")) \
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    terms = counts.where("term is not null").withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("long"))
    compared = terms.groupBy("lang", "shard").cogroup(sources.groupBy("lang", "shard")).applyInArrow(
        lambda counts, sources: _compare(counts, sources, top_terms), "lang string, source string, part string, item string, value long")

    summed = compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    place = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(place)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, language by language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
