"""From built articles to the index: stored steps, reruns and a missing model."""

import os

import pytest

from newsatlas.operators.classifier import ModelNotFoundError, fit_topic_model, save_topic_model
from newsatlas.plans.service import index_articles
from newsatlas.schemas import ARTICLE_SCHEMA
from newsatlas.sinks.scores import ScoreStore


def article(number, stamp="20260601000000", text="goal match", latitude=1.5):
    return (number, "Rome, Italy", "IT", latitude, 2.5, f"http://a.example/{number}", "T", text, text, stamp)


@pytest.fixture(scope="module")
def model_folder(spark, tmp_path_factory):
    corpus = [("SPORTS", "goal match"), ("POLITICS", "vote election")]
    model = fit_topic_model(spark.createDataFrame(corpus, "category string, text string"))
    return save_topic_model(model, str(tmp_path_factory.mktemp("model") / "saved"))


def files_in(folder):
    return {os.path.join(path, name) for path, _, names in os.walk(folder) for name in names if name.endswith((".parquet", ".csv"))}


def test_rerun_reuses_scores_and_changes_nothing(spark, scratch, model_folder):
    rows = [article(1), article(2), article(3, text="vote"), article(4, latitude=95.0), article(5, stamp="soon"), article(6, text="")]
    articles = spark.createDataFrame(rows, ARTICLE_SCHEMA)
    index = index_articles(spark, articles, model_folder, scratch)
    content = sorted((row["source_url"][-1], row["predictedString"]) for row in index.read().collect())
    assert content == [("1", "SPORTS"), ("2", "SPORTS"), ("3", "POLITICS")]
    assert len({row["reject_reason"] for row in index.read_rejected().collect()}) == 2
    assert ScoreStore(spark, f"{scratch}/scores", model_folder).read().count() == 2

    before = files_in(f"{scratch}/scores") | files_in(f"{scratch}/index")
    again = index_articles(spark, articles, model_folder, scratch)
    assert files_in(f"{scratch}/scores") | files_in(f"{scratch}/index") == before
    assert sorted(again.read().collect()) == sorted(index.read().collect())

    # A changed snapshot is staged, sent and indexed anew; known texts keep their scores.
    changed = spark.createDataFrame([article(1, text="vote"), *rows[1:]], ARTICLE_SCHEMA)
    changed = index_articles(spark, changed, model_folder, scratch).read()
    assert {row["source_url"][-1]: row["predictedString"] for row in changed.collect()} == {"1": "POLITICS", "2": "SPORTS", "3": "POLITICS"}
    assert ScoreStore(spark, f"{scratch}/scores", model_folder).read().count() == 2


def test_stops_without_a_saved_model(spark, scratch):
    with pytest.raises(ModelNotFoundError):
        index_articles(spark, spark.createDataFrame([article(1)], ARTICLE_SCHEMA), f"{scratch}/none", f"{scratch}/work")
    assert not os.path.exists(f"{scratch}/work")
