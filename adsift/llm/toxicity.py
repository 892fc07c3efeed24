"""Toxicity scores from logistic regression over hashed words, word pairs and skip pairs.

The model is learned by FTRL-proximal: every weight has its own learning rate, which falls as
its feature is seen, and an L1 penalty keeps weights at zero until the evidence for them is
strong.  What is left is a short list of weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.common import id_and_text, stored
from adsift.llm.words import gram_hashes, word_hashes
from adsift.session import ship_package
from adsift.sources.tables import read_table

BITS = 20  # features are hashed to 2^20 weights
BIAS = 0  # the weight that every text has
MAX_EXAMPLES = 20_000  # labelled rows that the model is fitted on
EPOCHS = 3


def features(text: str) -> np.ndarray:
    """Distinct features of a text: words, pairs of neighbours, and pairs with one word between."""
    words = word_hashes(text.encode().lower())
    skips = words[:-2] * np.uint64(3) + words[2:] * np.uint64(5)
    hashes = np.concatenate((words, gram_hashes(words, 2), skips))
    return np.unique(np.append(hashes >> np.uint64(64 - BITS), np.uint64(BIAS))).astype(np.int32)


class Ftrl:
    """Logistic regression on binary features, learned one example at a time."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull = np.zeros(1 << BITS)  # gradients so far, corrected for the weight they were taken at
        self.squares = np.zeros(1 << BITS)  # sum of squared gradients

    def weights(self, index: np.ndarray) -> np.ndarray:
        pull = self.pull[index]
        l1 = np.where(index == BIAS, 0.0, self.l1)
        rate = (self.beta + np.sqrt(self.squares[index])) / self.alpha + self.l2
        return np.sign(pull) * np.minimum(0.0, l1 - np.abs(pull)) / rate

    def learn(self, index: np.ndarray, label: int) -> None:
        weights = self.weights(index)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        squares = self.squares[index]
        self.squares[index] = squares + error * error
        self.pull[index] += error - (np.sqrt(squares + error * error) - np.sqrt(squares)) / self.alpha * weights


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, epochs: int = EPOCHS) -> dict[int, float]:
    """Weights other than zero, by feature, from ``doc_id`` and ``text`` and the ``label`` of some ids.

    At most ``max_examples`` labels are used, chosen by a hash of their id, so one task can
    learn from them in sequence.  Labels without a value, an id or a document are left out.
    """
    ship_package(docs.sparkSession)
    order = F.xxhash64("doc_id")
    known = labels.where("label is not null").join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = stored(known.orderBy(order, "doc_id", "label").limit(max_examples), "training-labels")

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["order"], batch["label"], found], names=["order", "label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(label, index.values.to_numpy()) for batch in batches
                for label, index in zip(batch["label"].to_pylist(), batch["features"])]
        model = Ftrl()
        for _ in range(epochs):
            for label, index in rows:
                model.learn(index, label)
        index = np.arange(1 << BITS)
        weights = model.weights(index)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])

    # The sample's size is fixed, so texts stay where they are.
    rows = docs.join(F.broadcast(chosen), "doc_id").select(order.alias("order"), F.col("label").cast("int"), "text")
    prepared = rows.mapInArrow(prepare, "order bigint, label int, features array<int>")
    learned = prepared.repartition(1).sortWithinPartitions("order").mapInArrow(learn, "feature bigint, weight double")
    return {row.feature: row.weight for row in learned.collect()}  # at most 2^BITS weights


def score(docs: DataFrame, weights: dict[int, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the estimated probability that a text is toxic, for every row.

    Null and empty texts are scored by the share of toxic examples alone.  Without any weights,
    nothing was learned and every score is zero.
    """
    docs = id_and_text(docs, id_col, text_col)
    ship_package(docs.sparkSession)
    table = np.zeros(1 << BITS, np.float32)
    table[list(weights)] = list(weights.values())
    if not weights:
        table[BIAS] = -np.inf
    shared = docs.sparkSession.sparkContext.broadcast(table)  # 4 MB whatever the data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([shared.value[features(t.as_py())].sum(dtype=float) for t in batch["text"]], float)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-sums)))], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, score double")


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> dict[int, float]:
    """Weights learned from the labelled documents that are not held out."""
    known = labels.select("doc_id", F.col("toxic").alias("label")).where(~held_out(F.col("doc_id")))
    return fit(id_and_text(docs, "doc_id", "text"), known)


def score_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score(docs, fit_on_labels(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
