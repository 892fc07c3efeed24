"""The corpus pipeline keeps what it should, stage by stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from adsift.llm.common import stored


def test_stages_on_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in P.STAGES[:-1]:
        kept = stored(stage(spark, docs, sf001), "test")
        assert kept.columns == columns and kept.exceptAll(docs).isEmpty()
        docs = kept
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > sizes[4] > 0.7 * sizes[0]
    assert docs.groupBy("text").count().where("count > 1").isEmpty()
    last = P.STAGES[-1][1](spark, docs, sf001)
    assert last.join(docs.withColumnRenamed("text", "before"), "doc_id").where("text <> coalesce(before, '')").isEmpty()
    assert last.count() == sizes[-1]


@pytest.mark.parametrize("rows", [[], [(None, "a b c d e f"), (None, "a b c d e f"), (None, "other words are here"), (1, None), (1, ""),
                                       (2, ""), (3, "x y"), (3, "z w q r t")]])
def test_stages_on_odd_rows(spark, sf001, rows):
    """Nulls, repeated rows and ids, and columns whose names the stages use."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("document", F.lit(2))
    for _, stage in P.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), "test")
        assert docs.columns == ["doc_id", "text", "key", "document"]
    want = {(None, "a b c d e f"), (None, "other words are here"), (2, ""), (3, "x y"), (3, "z w q r t")} if rows else set()
    assert {(r.doc_id, r.text) for r in docs.collect()} == want and docs.count() == len(want)
    assert P.STAGES[-1][1](spark, docs, sf001).count() == len(want)
