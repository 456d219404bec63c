"""The whole service in one chain of stored steps: articles, messages, scores, search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.operators.messages import drop_incomplete_messages
from newsatlas.plans.scoring import shape_documents
from newsatlas.schemas import ARTICLE_FIELDS
from newsatlas.sinks.scores import ScoreStore
from newsatlas.sinks.search_index import SearchIndex
from newsatlas.sinks.staged import read_staged_articles, write_staged_articles
from newsatlas.sources.messages import decode_messages
from newsatlas.streaming.scoring import AVAILABLE_NOW, run_to_end
from newsatlas.streaming.staged import start_forwarding, stream_topic_folder


def changed_articles(articles: DataFrame, staged: DataFrame) -> DataFrame:
    """Articles of the snapshots that are not staged yet, or with other rows."""

    def digests(rows: DataFrame) -> DataFrame:
        row = F.xxhash64(*[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ARTICLE_FIELDS])
        return rows.groupBy("publish_date").agg(F.count("*").alias("rows"), F.bit_xor(row).alias("digest"))

    changed = digests(articles).join(digests(staged), ["publish_date", "rows", "digest"], "left_anti")
    return articles.join(changed.select("publish_date"), "publish_date", "left_semi")


def index_articles(spark: SparkSession, articles: DataFrame, model_folder: str, folder: str) -> SearchIndex:
    """Stage built articles, send them as messages, classify and index them.

    Every step keeps its result in ``folder``: staged files, the articles topic, scores and the
    index. A later call, in this application or another, goes on where the last one stopped.
    Snapshots with the same rows are not staged again, messages are read once, and a text that
    the model has scored before is looked up. The model must have been saved to ``model_folder``;
    without one the call stops before it writes anything.
    """
    folder = folder.rstrip("/")
    scores = ScoreStore(spark, f"{folder}/scores", model_folder)
    index = SearchIndex(spark, f"{folder}/index")
    index.create_if_missing()

    staged = f"{folder}/staged"
    articles = articles.persist()
    try:
        articles.limit(0).withColumn("snapshot", F.lit("")).write.mode("ignore").partitionBy("snapshot").csv(staged)
        write_staged_articles(changed_articles(articles, read_staged_articles(spark, staged)), staged)
    finally:
        articles.unpersist()
    run_to_end(start_forwarding(spark, staged, f"{folder}/forwarded", topic_folder=f"{folder}/topic", trigger=AVAILABLE_NOW))

    def add(batch: DataFrame, batch_id: int) -> None:
        complete = drop_incomplete_messages(decode_messages(batch)).persist()
        try:
            index.upsert(shape_documents(scores.score(complete), keep_provenance=True))
        finally:
            complete.unpersist()

    messages = stream_topic_folder(spark, f"{folder}/topic")
    run_to_end(messages.writeStream.option("checkpointLocation", f"{folder}/indexed").foreachBatch(add).trigger(**AVAILABLE_NOW).start())
    return index
