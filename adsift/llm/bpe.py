"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is first cut into pieces (words with their leading space, numbers, punctuation, white
space, English contractions), and byte pairs are merged within each piece.

Pieces are found by an automaton rather than a regular expression.  Each character is
reduced to a symbol; a symbol is a function from the automaton's state before the character to
the state after it.  Composing such functions is associative, so a long text is cut into rows,
the functions of all rows are composed side by side, and each row then starts in the right
state.  The work is a fixed number of array operations however many texts there are.

The ids of a piece are computed once per worker and cached.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tiktoken import Encoding

from adsift.llm.common import id_and_text, sha256
from adsift.session import ship_package
from adsift.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"

# What a character is to the automaton.  White space is "inner" unless text follows it.
LETTER, NUMBER, OTHER, INNER, LAST_SPACE, LAST_BLANK, SHORT, LONG, BREAK = range(9)
# What the piece so far is.  CLOSED takes no more characters; ONE_MORE and TWO_MORE are contractions.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, SPACE, ONE_MORE, TWO_MORE = range(8)

APOSTROPHE = ord("'")
SHORT_ENDINGS = "stmd"  # 's 't 'm 'd
LONG_ENDINGS = ("re", "ve", "ll")  # 're 've 'll

_ROW = 1024  # characters of a row whose functions are composed
_TAIL = 16  # characters at its end that are tried first
_GROUP_BYTES = 1 << 20  # bytes of the texts handled together
_CACHED_PIECES = 400_000


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """State after each (symbol, state), and whether the character begins a piece."""
    after = np.full((9, 8), CLOSED, np.uint8)
    begins = np.ones((9, 8), bool)
    for symbol, state in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
        after[symbol] = state
        begins[symbol, [state, SPACE]] = False
    after[INNER], begins[INNER, BLANKS] = BLANKS, False
    after[LAST_SPACE] = SPACE
    after[LETTER, [TWO_MORE, ONE_MORE]] = ONE_MORE, CLOSED
    begins[LETTER, [TWO_MORE, ONE_MORE]] = False
    for symbol, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        # An apostrophe that continues punctuation or follows a space begins no contraction.
        after[symbol] = state
        after[symbol, [OTHERS, SPACE]] = OTHERS
        begins[symbol, [OTHERS, SPACE]] = False
    return after, begins


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER (white space) for every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": INNER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[*range(0x09, 0x0E), 0x85]] = INNER  # control characters that are white space
    return table


def _symbols(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    symbols = _classes()[points]
    symbols[breaks] = INNER  # white space before the end of a text is not followed by text
    blank = symbols == INNER
    last = np.flatnonzero(blank[:-1] & ~blank[1:])
    symbols[last] = np.where(points[last] == ord(" "), LAST_SPACE, LAST_BLANK)
    marks = np.flatnonzero(points[:-2] == APOSTROPHE)
    one, two = points[marks + 1], points[marks + 2]
    symbols[marks[np.isin(one, [ord(c) for c in SHORT_ENDINGS])]] = SHORT
    for first, second in LONG_ENDINGS:
        symbols[marks[(one == ord(first)) & (two == ord(second))]] = LONG
    symbols[breaks] = BREAK
    return symbols


def _states(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before each character, by composing the functions of whole rows."""
    after = _automaton()[0].ravel()
    rows = -(-len(symbols) // _ROW)
    steps = np.full(rows * _ROW, BREAK, np.uint8)
    steps[:len(symbols)] = symbols
    steps = np.ascontiguousarray(steps.reshape(rows, _ROW).T) * np.uint8(8)
    # Most symbols lead to one state from any other, so a row's last characters mostly decide where it ends.
    for last in (_TAIL, _ROW):
        composed = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
        for step in steps[-last:]:
            composed = after[step[:, None] + composed]
        if (composed == composed[:, :1]).all():
            break
    state = np.empty(rows, np.uint8)
    now = CLOSED
    for row, function in enumerate(composed.tolist()):
        state[row], now = now, function[now]
    before = np.empty_like(steps)
    for at, step in enumerate(steps):
        before[at] = state
        state = after[step + state]
    return before.T.ravel()[:len(symbols)]


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts joined with a break after each, the positions where pieces begin, and the breaks.

    Each break counts as a piece of its own.
    """
    joined = "\n".join(texts) + "\n\n\n"  # two more, so that every character has two after it
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    symbols = _symbols(points, breaks)[:breaks[-1] + 1]
    return joined, np.flatnonzero(_automaton()[1][symbols, _states(symbols)]), breaks


class Vocabulary(dict):
    """Encoded pieces by their text, computed when first asked for.

    A full cache becomes the older one, from which pieces return when they are asked for again.
    """

    def __init__(self, data: bytes):
        self.older: dict[str, bytes] = {}
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        self.tokens = dict(map(reversed, ranks.items()))
        # The pattern takes a piece as it is, so the library only merges pairs.
        self.merge_pairs = Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        by_id = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.sizes = np.fromiter(map(len, by_id), np.int64, len(by_id))
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(by_id), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _CACHED_PIECES:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece) or array("i", self.merge_pairs(piece)).tobytes()
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        joined, starts, breaks = piece_starts(texts)
        ends = np.append(starts[1:], breaks[-1] + 1)
        is_piece = np.ones(len(starts), bool)
        is_piece[np.searchsorted(starts, breaks)] = False
        starts, ends = starts[is_piece], ends[is_piece]
        found = [self[joined[a:b]] for a, b in zip(starts.tolist(), ends.tolist())]
        total = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)))
        return np.frombuffer(b"".join(found), np.int32), np.diff(total[np.searchsorted(starts, breaks)], prepend=0)

    def decode_all(self, rows: pa.ListArray) -> pa.Array:
        """The bytes that each row of ids stands for, gathered from the tokens' bytes in one step."""
        ids, ends = rows.flatten().to_numpy(), np.concatenate(([0], np.cumsum(pc.list_value_length(rows).to_numpy())))
        sizes = self.sizes[ids]
        places = np.concatenate(([0], np.cumsum(sizes)))
        data = self.bytes[np.arange(places[-1]) + np.repeat(self.places[ids] - places[:-1], sizes)]
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(places[ends].astype(np.int32)), pa.py_buffer(data)])


@cache
def _vocabulary(data: bytes) -> Vocabulary:
    return Vocabulary(data)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file's bytes; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about _GROUP_BYTES together."""
    start = size = 0
    for at, length in enumerate(pc.binary_length(texts).to_pylist(), 1):
        size += length
        if size >= _GROUP_BYTES or at == len(texts):
            yield start, at
            start, size = at, 0


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
           with_decoded: bool = False) -> DataFrame:
    """Token ids of every text.

    Returns one row per input row: ``doc_id``, ``ids`` and ``offsets``, the byte at which each
    token begins in the text's UTF-8 form.  Null and empty texts have no tokens.  Strings that
    look like special tokens are ordinary text.  ``with_decoded`` adds ``decoded``, as :func:`decode`
    does, without moving the ids to another task first.
    """
    docs = id_and_text(docs, id_col, text_col)
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary's size does not grow with the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(shared.value)
        for batch in batches:
            for start, stop in _groups(batch["text"]):
                ids, counts = own.encode(batch["text"].slice(start, stop - start).to_pylist())
                ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
                places = np.concatenate(([0], np.cumsum(own.sizes[ids], dtype=np.int64)))
                offsets = places[:-1] - np.repeat(places[ends[:-1]], counts)
                columns = {"doc_id": batch["doc_id"].slice(start, stop - start), "ids": pa.ListArray.from_arrays(ends, ids),
                           "offsets": pa.ListArray.from_arrays(ends, offsets.astype(np.int32))}
                if with_decoded:
                    columns["decoded"] = own.decode_all(columns["ids"])
                yield pa.RecordBatch.from_pydict(columns)

    decoded = ", decoded binary" if with_decoded else ""
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, offsets array<int>{decoded}")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, own.decode_all(batch["ids"])], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def encode_and_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode(read_table(spark, tables_dir, "documents"), read_vocabulary(), with_decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256(ids).alias("ids_sha256"),
                          sha256(F.col("decoded")).alias("decoded_sha256"))
