"""Properties: results do not depend on partitioning; a reloaded model predicts the same."""

from collections import Counter

from newsatlas.plans import articles as art
from newsatlas.plans import model_jobs
from newsatlas.plans.scoring import documents
from newsatlas.tables import read_table

from helpers import data_dir


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_articles_and_documents_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    lines = read_table(spark, root, "event_lines")
    pages = read_table(spark, root, "fetched_pages")
    one = art.build_articles(lines.coalesce(1), pages.coalesce(1))
    many = art.build_articles(lines.repartition(7), pages.repartition(5))
    assert _rows(one) == _rows(many)
    model = model_jobs.topic_model(spark, root)
    messages = read_table(spark, root, "article_messages")
    docs_one = documents(messages.coalesce(1), model).drop("location")
    docs_many = documents(messages.repartition(9), model).drop("location")
    assert _rows(docs_one) == _rows(docs_many)


def test_reloaded_model_predicts_the_same(spark):
    root = data_dir("sf0.01")
    assert _rows(model_jobs.save_load_model(spark, root)) == _rows(model_jobs.decode_labels(spark, root))
