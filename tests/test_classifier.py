"""Topic model maths on a small corpus whose values are known in closed form."""

import math

import pytest
from pyspark.sql import functions as F

from newsatlas.operators import classifier as clf
from newsatlas.operators.analytics import class_precision_recall, confusion_matrix
from newsatlas.plans.training import evaluate_accuracy

SMALL = [("SPORTS", "goal match goal"), ("SPORTS", "the match"), ("POLITICS", "vote election"), ("WAR", "war")]


def _corpus(spark, rows):
    return spark.createDataFrame(
        [("news", i, c, t) for i, (c, t) in enumerate(rows)], "source string, row_id long, category string, text string"
    )


def test_tokens_and_stop_words(spark):
    df = spark.createDataFrame([("news", 1, "A_b  C-9 caf"), ("news", 2, " "), ("news", 3, None), ("news", 4, "The dont is")], "source string, row_id long, text string")
    rows = {r.row_id: (r.words, r.filtered) for r in clf.text_features(df).collect()}
    assert rows[1][0] == ["a_b", "c", "9", "caf"]
    assert rows[2] == ([], []) and rows[3] == ([], [])
    assert rows[4][1] == ["dont"]


def test_hash_buckets(spark):
    df = spark.createDataFrame([("news", 1, "goal vote war match election")], "source string, row_id long, text string")
    buckets = {r.bucket for r in clf.vector_rows(clf.text_features(df), ["row_id"], "raw_features", "tf").collect()}
    assert buckets == {195089, 189214, 58719, 153793, 10132}


def test_small_model_values_and_predictions(spark):
    corpus = _corpus(spark, SMALL)
    model = clf.fit_topic_model(corpus)
    assert clf.model_labels(model) == ["SPORTS", "POLITICS", "WAR"]
    nb = model.stages[-2]
    assert nb.pi[0] == pytest.approx(math.log(3 / 7), abs=1e-6)
    assert nb.theta[0, 195089] == pytest.approx(-11.388039, abs=1e-6)
    assert model.stages[-3].idf[195089] == pytest.approx(math.log(5 / 2), abs=1e-6)
    probe = spark.createDataFrame([("vote vote",), ("war",), ("",), ("zzz",), (None,)], "text string")
    assert [r.predictedString for r in clf.predict(model, probe).collect()] == ["POLITICS", "WAR", "SPORTS", "SPORTS", "SPORTS"]
    # The table form of the model agrees with the fitted parameters.
    weighted = model.transform(corpus)
    weights = clf.vector_rows(weighted, ["row_id", "category"], "features", "weight")
    table = clf.naive_bayes_table(weights, clf.index_labels(corpus))
    goal = table.where((F.col("category") == "SPORTS") & (F.col("bucket") == 195089)).collect()[0]
    assert goal.theta == pytest.approx(-11.388039, abs=1e-6) and goal.pi == pytest.approx(-0.847298, abs=1e-6)
    assert goal.label == 0.0


def test_labels_come_from_training_rows_only(spark):
    rows = [r for r in SMALL if r[0] != "POLITICS"]
    model = clf.fit_topic_model(_corpus(spark, rows))
    probe = spark.createDataFrame([("war war war war",)], "text string")
    assert clf.predict(model, probe).collect()[0].predictedString == "WAR"


def test_index_labels_order(spark):
    corpus = _corpus(spark, [("B", "x"), ("A", "y"), ("C", "z"), ("C", "w")])
    assert [(r.category, r.label) for r in clf.index_labels(corpus).orderBy("label").collect()] == [
        ("C", 0.0), ("A", 1.0), ("B", 2.0)
    ]


def test_save_and_load_refuses_missing_model(spark, scratch):
    model = clf.fit_topic_model(_corpus(spark, SMALL))
    clf.save_topic_model(model, scratch + "/m")
    clf.save_topic_model(model, scratch + "/m")
    reloaded = clf.load_topic_model(spark, scratch + "/m")
    probe = spark.createDataFrame([("vote",)], "text string")
    assert clf.predict(reloaded, probe).collect()[0].predictedString == "POLITICS"
    with pytest.raises(clf.ModelNotFoundError):
        clf.load_topic_model(spark, scratch + "/nothing")


def test_evaluation_reports(spark):
    scored = spark.createDataFrame(
        [("A", "A"), ("A", "B"), ("B", "B"), ("C", "B")], "category string, predictedString string"
    )
    acc = evaluate_accuracy(scored).collect()[0]
    assert (acc.n_test, acc.correct, acc.accuracy) == (4, 2, 0.5)
    pr = {r.category: r for r in class_precision_recall(scored).collect()}
    assert (pr["A"].support, pr["A"].predicted, pr["A"].hits, pr["A"].precision, pr["A"].recall) == (2, 1, 1, 1.0, 0.5)
    assert pr["C"].precision is None and pr["C"].recall == 0.0 and pr["C"].f1 is None
    assert sum(r.rows for r in confusion_matrix(scored).collect()) == 4


def test_accuracy_agrees_with_the_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    from helpers import data_dir
    from newsatlas.plans import model_jobs, training as tr

    root = data_dir("sf0.01")
    model = model_jobs.topic_model(spark, root)
    labels = clf.model_labels(model)
    # The evaluator compares label indexes, so it can only see classes known to the model.
    scored = tr.scored_test_rows(model, model_jobs._split(spark, root)).where(F.col("category").isin(labels))
    mapping = spark.createDataFrame([(c, float(i)) for i, c in enumerate(labels)], "category string, label_index double")
    evaluator = MulticlassClassificationEvaluator(labelCol="label_index", predictionCol="prediction", metricName="accuracy")
    ours = evaluate_accuracy(scored).collect()[0]
    assert ours.n_test > 0
    assert evaluator.evaluate(scored.join(mapping, "category")) == pytest.approx(ours.accuracy)
