"""Removing long passages that occur more than once anywhere in a corpus, by suffix arrays.

No suffix array spans the corpus.  Every window of ``WINDOW`` bytes is named by its anchor, the
smallest hash of the shorter strings inside it.  Equal windows have equal anchors, so all
copies of a window meet when windows are grouped by anchor.  Neighbouring windows mostly share
their anchor and travel together as one piece.

An anchor seen once needs no further look, and neither does one whose pieces are all equal.  For
the rest, one copy of each different piece is fetched, and the pieces of an anchor are sorted together
in a suffix array, where equal windows are neighbours.

An anchor may have very many different pieces, such as a notice quoted in a third of all documents,
with other text around it each time.  Equal windows hold their anchor at the same distance, so pieces are
cut at fixed distances from it, and the parts are grouped by the bytes that all their windows
share.  Parts within the notice are then equal and count as one, and those that reach into the text around it
part ways.  What is still crowded is cut more finely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import id_and_text, merged_ranges, sha256, stored
from adsift.llm.suffixes import repeated_windows
from adsift.operators.common import null_safe_join
from adsift.session import ship_package
from adsift.sources.tables import read_table

WINDOW = 400  # bytes of the shortest passage that counts
GRAM = 32  # bytes of the strings whose smallest hash is the anchor
MANY_PIECES = 1000  # different pieces that are sorted together; an anchor with more is cut up
PART_WINDOWS = (64, 8, 1)  # windows in a part, from cut to cut
_READ_BYTES = 1 << 22  # bytes of a text whose anchors are found at once
_SORT_BYTES = 1 << 20  # bytes of pieces sorted together
_WORD = (1 << 64) - 1

DOC = ["doc_id", "text_hash"]


def _lowest(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each short string, and the smallest one in each window."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    grams = len(data) - GRAM + 1
    hashes = np.zeros(grams, np.uint64)
    for at in range(0, GRAM, 8):
        hashes = (hashes ^ words[at:at + grams]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    # The smallest of every `span` hashes, from running minima to both ends of blocks of that length.
    span, count = window - GRAM + 1, len(data) - window + 1
    blocks = np.full((-(-grams // span), span), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:grams] = hashes
    to_left = np.minimum.accumulate(blocks, axis=1).ravel()
    to_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return hashes, np.minimum(to_right[:count], to_left[span - 1:span - 1 + count])


def _same_as_before(data: bytes, found: np.ndarray, starts: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """Whether each piece equals the one right before it, as in text that repeats itself."""
    text, same = np.frombuffer(data, np.uint8), np.zeros(len(starts), bool)
    maybe = np.flatnonzero((found[1:] == found[:-1]) & (windows[1:] == windows[:-1])) + 1
    for step in np.unique(windows[maybe]).tolist():
        own = maybe[windows[maybe] == step]
        first, last = starts[own[0]], starts[own[-1]] + step + window - 1
        differ = np.concatenate(([0], np.cumsum(text[first:last] != text[first - step:last - step])))
        same[own] = differ[starts[own] + step + window - 1 - first] == differ[starts[own] - first]
    return same


def anchors(data: bytes, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows whose anchor is the same string at the same place.

    Gives the anchor, the first window's position, the number of windows, and how many windows the run and
    its equal successors have together; these are left out.
    """
    found = []
    for offset in range(0, max(0, len(data) - window + 1), _READ_BYTES):
        part = data[offset:offset + _READ_BYTES + window - 1]
        hashes, lowest = _lowest(part, window)
        starts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        cuts = [starts]
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(lowest)]):
            # When a window leaves the anchor behind, the next place of the same string takes over.
            again = np.flatnonzero(hashes[a:b - 1] == lowest[a]) if b - a > 1 else ()
            if len(again):
                cuts.append(again + a + 1)
        starts = np.unique(np.concatenate(cuts))
        counts = np.diff(starts, append=len(lowest))
        first = np.flatnonzero(~_same_as_before(part, lowest[starts], starts, counts, window))
        covered = np.add.reduceat(counts, first)
        found.append((lowest[starts[first]].view(np.int64), starts[first] + offset, counts[first], covered))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros(0, np.int64) for _ in range(4))


def _schema(df: DataFrame, columns: list[str], more: str) -> str:
    return ", ".join([f"{c} {df.schema[c].dataType.simpleString()}" for c in columns] + [more])


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """A row for each piece of each document, without its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, digests = [], [], []
            for row, text in enumerate(batch["text"]):
                data = text.as_py().encode()
                found.append(anchors(data, window))
                _, starts, counts, _ = found[-1]
                rows.append(np.full(len(starts), row))
                digests += [xxhash.xxh3_64_intdigest(data[a:a + n + window - 1]) for a, n in zip(starts.tolist(), counts.tolist())]
            if rows:
                own = pa.array(np.concatenate(rows))
                anchor, start, count, covered = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(own) for c in DOC), pa.array(anchor), pa.array(np.array(digests, np.uint64).view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(covered.astype(np.int32))],
                    names=[*DOC, "anchor", "piece", "start", "windows", "covered"])

    return docs.mapInArrow(run, _schema(docs, DOC, "anchor bigint, piece bigint, start int, windows int, covered int"))


def _texts(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """``anchor``, ``piece``, ``copies`` and ``data`` for one place of each wanted piece."""
    places = wanted.groupBy(*[F.col("place")[c].alias(c) for c in DOC]).agg(
        F.collect_list(F.struct("anchor", "piece", "copies", F.col("place")["start"].alias("start"), "windows")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, cuts in zip(batch["text"], batch["cuts"]):
                data, cuts = text.as_py().encode(), cuts.values
                start, count = cuts.field("start").to_pylist(), cuts.field("windows").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [*(cuts.field(c) for c in ("anchor", "piece", "copies")),
                     pa.array([data[a:a + n + window - 1] for a, n in zip(start, count)], pa.binary())],
                    names=["anchor", "piece", "copies", "data"])

    joined = null_safe_join(docs, places, DOC, "inner").dropDuplicates(DOC)
    return joined.select("text", "cuts").mapInArrow(run, "anchor bigint, piece bigint, copies bigint, data binary")


def _ranges(flags: np.ndarray) -> list[dict]:
    """Runs of flagged windows as their first position and the one after their last."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).tolist()
    return [{"first": a, "after": b} for a, b in zip(edges[::2], edges[1::2])]


_RANGES = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))


def _sorted_together(pieces: DataFrame, window: int) -> DataFrame:
    """Repeated windows of each piece, from suffix arrays over whole anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, bytes]] = []

        def result() -> pa.RecordBatch:
            flags = repeated_windows([data for *_, data in rows], window)
            found = [_ranges(own | (copies > 1)) for own, (_, _, copies, _) in zip(flags, rows)]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                               pa.array(found, _RANGES)], names=["anchor", "piece", "ranges"])

        size = 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "copies", "data"))):
                if size >= _SORT_BYTES and row[0] != rows[-1][0]:
                    yield result()
                    rows.clear()
                    size = 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield result()

    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "anchor bigint, piece bigint, ranges array<struct<first int, after int>>")


def _parts(pieces: DataFrame, size: int, window: int) -> DataFrame:
    """Pieces cut at multiples of ``size`` from their anchor; ``anchor`` names the bytes that a part's windows share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for anchor, piece, copies, data in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "copies", "data"))):
                place = int(_lowest(data[:window], window)[0].argmin())
                last = place - (len(data) - window)  # distance of the last window from the anchor
                for block in range(last // size, place // size + 1):
                    start, stop = place - min(place, block * size + size - 1), place - max(last, block * size)
                    shared = data[place - block * size:max(0, place - block * size - size + 1 + window)]
                    own = data[start:stop + window]
                    rows.append((anchor, piece, start, xxhash.xxh3_64_intdigest(shared, block) ^ anchor & _WORD, xxhash.xxh3_64_intdigest(own), copies, own))
            if rows:
                whole, of, start, anchor, piece, copies, own = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole, pa.int64()), pa.array(of, pa.int64()), pa.array(start, pa.int32()),
                     *(pa.array(np.array([x & _WORD for x in ids], np.uint64).view(np.int64)) for ids in (anchor, piece)),
                     pa.array(copies, pa.int64()), pa.array(own, pa.binary())],
                    names=["whole_anchor", "whole_piece", "at", "anchor", "piece", "copies", "data"])

    return pieces.mapInArrow(run, "whole_anchor bigint, whole_piece bigint, at int, anchor bigint, piece bigint, copies bigint, data binary")


def _repeated(pieces: DataFrame, window: int, many: int, sizes: tuple[int, ...] = PART_WINDOWS) -> DataFrame:
    """``anchor``, ``piece`` and the ``ranges`` of its windows that also start elsewhere."""
    crowded = stored(pieces.groupBy("anchor").count().where(F.col("count") > many).select("anchor"), "crowded-anchors")
    if not sizes or crowded.isEmpty():
        return _sorted_together(pieces, window)
    parts = stored(_parts(pieces.join(crowded, "anchor", "left_semi"), sizes[0], window), "parts")
    distinct = parts.groupBy("anchor", "piece").agg(F.sum("copies").alias("copies"), F.any_value("data").alias("data"))
    found = stored(_repeated(stored(distinct, "distinct-parts"), window, many, sizes[1:]).where(F.size("ranges") > 0), "repeated-parts")
    moved = F.transform("ranges", lambda r: F.struct((r["first"] + F.col("at")).alias("first"), (r["after"] + F.col("at")).alias("after")))
    whole = parts.join(found, ["anchor", "piece"]).groupBy(F.col("whole_anchor").alias("anchor"), F.col("whole_piece").alias("piece")) \
        .agg(F.flatten(F.collect_list(moved)).alias("ranges"))
    return _sorted_together(pieces.join(crowded, "anchor", "left_anti"), window).unionByName(whole)


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                 many_pieces: int = MANY_PIECES) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Strings lie within a document and are judged on the text as it came, so all copies of a
    passage go, overlapping ones too.  Returns one row per input row: ``doc_id``, ``n_bytes``,
    ``spans`` (removed byte ranges) and ``kept``, the remaining bytes, which may hold parts of
    characters.  Null texts are empty.  Rows that repeat a document count as copies.
    """
    if window < GRAM + 8:
        raise ValueError(f"a window needs at least {GRAM + 8} bytes")
    ship_package(docs.sparkSession)
    docs = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    pieces = stored(_pieces(docs, window), "pieces")
    repeats_itself = F.col("covered") > F.col("windows")
    times = F.when(repeats_itself, 2).otherwise(1)  # more than two makes no difference
    seen = pieces.groupBy("anchor").agg(F.sum(times).alias("n"), (F.min("piece") != F.max("piece")).alias("varied")).where("n > 1")
    pieces = pieces.join(stored(seen, "repeated-anchors"), "anchor")
    copied = pieces.where(~F.col("varied") | repeats_itself).select(
        *DOC, "start", F.array(F.struct(F.lit(0).alias("first"), F.col("covered").alias("after"))).alias("ranges"))
    varied = stored(pieces.where("varied").select(*DOC, "anchor", "piece", "start", "windows", times.alias("times")), "varied-pieces")
    distinct = stored(varied.groupBy("anchor", "piece").agg(F.sum("times").alias("copies"), F.first("windows").alias("windows"),
                                                            F.min(F.struct(*DOC, "start")).alias("place")), "distinct-pieces")
    texts = stored(_texts(docs, distinct, window), "piece-texts")
    found = stored(_repeated(texts, window, many_pieces).where(F.size("ranges") > 0), "repeated-windows")
    places = copied.unionByName(varied.join(found, ["anchor", "piece"]).select(*DOC, "start", "ranges"))
    cuts = places.groupBy(*DOC).agg(F.collect_set(F.struct("start", "ranges")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, places in zip(batch["text"], batch["cuts"]):
                data = text.as_py().encode()
                own = merged_ranges([(p["start"] + r["first"], p["start"] + r["after"] + window - 1)
                                     for p in places.as_py() or () for r in p["ranges"]])
                edges = [0, *(x for span in own for x in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "stop": b} for a, b in own])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"])

    joined = null_safe_join(docs, stored(cuts, "cuts"), DOC, "left").select("doc_id", "text", "cuts")
    return joined.mapInArrow(cut, _schema(joined, ["doc_id"], "n_bytes bigint, spans array<struct<start int, stop int>>, kept binary"))


def drop_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left."""
    found = drop_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        sha256(F.col("kept")).alias("kept_sha256"))
