"""Held-out accuracy of the trained classifiers, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from newsatlas.llm import language_id, toxicity
from newsatlas.llm.common import held_out


@pytest.fixture(scope="module")
def tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels")]


def test_languages(tables, make_documents):
    docs = tables[0]
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))), max_documents=1500)
    found = language_id.identify(docs.where(held_out(F.col("doc_id"))), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = language_id.identify(make_documents(None, "", "12 !?", "the"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3
    assert [r.score for r in odd[:3]] == [0.0] * 3 and 0 < odd[3].score <= 1


def test_one_or_many_languages(make_documents):
    model = language_id.train(make_documents("the day", "a night"))
    assert {r.lang_pred for r in language_id.identify(make_documents("word"), model).collect()} == {"en"}
    for count in (2, 4, 7, 12):
        code = language_id.codewords(count)
        assert len({tuple(row) for row in code.tolist()}) == count


def test_without_labelled_texts_no_language_is_known(make_documents):
    docs = make_documents("some text", "", None)
    for known in (docs.where("false"), docs.withColumn("lang", F.lit(None).cast("string"))):
        model = language_id.train(known)
        assert {(r.lang_pred, r.score, r.ambiguous) for r in language_id.identify(docs, model).collect()} == {("und", 0.0, True)}
        assert language_id.identify(docs.where("false"), model).count() == 0


def test_toxicity(tables, make_documents):
    docs, labels = tables
    model = toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(docs, model).join(labels.where(held_out(F.col("doc_id"))), "doc_id")
    counts = {(r.toxic, r.found): r["count"] for r in scored.groupBy("toxic", (F.col("score") >= 0.5).alias("found")).count().collect()}
    assert counts[1, True] > 0.7 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.03 * counts[0, False]
    # Made-up lines with the insults of the test tables, spelled apart or with letters put in.
    rows = toxicity.score_toxicity(make_documents("you i.d.i.o.t", "you i d i o t", "an idiiot", None, "", "the day is fine"), model)
    assert [r.score >= 0.5 for r in rows.orderBy("doc_id").collect()] == [True, True, True, False, False, False]
    kept = toxicity.drop_toxic(make_documents("you idiot", "fine", None), model)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_without_toxic_examples_nothing_is_toxic(spark, make_documents):
    docs = make_documents("some text", "", None)
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        scored = toxicity.score_toxicity(docs, toxicity.train(docs, known)).collect()
        assert len(scored) == 3 and all(0 <= row["score"] < 0.5 for row in scored)
