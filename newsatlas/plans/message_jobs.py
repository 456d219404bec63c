"""Message jobs over a folder of tables: decoding, checks, scoring and the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.functions.times import parse_stamp, stamp_day
from newsatlas.operators import analytics as an
from newsatlas.operators import drift
from newsatlas.operators import messages as msg
from newsatlas.operators import trends
from newsatlas.operators.classifier import predict
from newsatlas.plans.model_jobs import topic_model, training_rows
from newsatlas.plans.scoring import classify_articles as classify
from newsatlas.schemas import ARTICLE_FIELDS
from newsatlas.sinks.search_index import SearchIndex
from newsatlas.sources.messages import decode_messages as decode
from newsatlas.tables import read_table
from newsatlas.workspace import new_folder

ID = ["topic_partition", "msg_offset"]


def _messages(spark, root):
    return read_table(spark, root, "article_messages")


def _decoded(spark, root):
    return decode(_messages(spark, root))


def _complete(spark, root):
    return msg.drop_incomplete_messages(_decoded(spark, root))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message's JSON value as the ten text fields of an article."""
    return _decoded(spark, root).select(*ID, *ARTICLE_FIELDS)


def drop_incomplete_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages with all ten fields present and non-empty."""
    return _complete(spark, root).select(*ID, *ARTICLE_FIELDS)


def quarantine_bad_messages(spark: SparkSession, root: str, folder: str = None) -> DataFrame:
    """Write the messages that cannot become documents to their own table, with reasons."""
    folder = folder or new_folder(spark, "quarantined-messages")
    msg.quarantine_bad_messages(_decoded(spark, root)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def dedup_replayed_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct message value: its first delivery and number of copies."""
    return msg.dedup_replayed_messages(_messages(spark, root))


def project_documents(spark: SparkSession, root: str) -> DataFrame:
    """Complete messages shaped as search documents with location and publisher host."""
    return msg.project_documents(_complete(spark, root))


def geo_point(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of complete messages as doubles and the map point [longitude, latitude]."""
    located = msg.with_location(_complete(spark, root))
    return located.select(
        *ID,
        F.col("latitude_value").alias("latitude"),
        F.col("longitude_value").alias("longitude"),
        "location",
    )


def conform_documents(spark: SparkSession, root: str) -> DataFrame:
    """Complete messages checked against the index mapping, with a rejection reason or null."""
    return msg.conform_documents(_complete(spark, root))


def route_records(spark: SparkSession, root: str) -> DataFrame:
    """Route of every message: articles for a well-formed article object, else console."""
    return msg.route_records(_messages(spark, root))


def parse_publish_time(spark: SparkSession, root: str) -> DataFrame:
    """Distinct publish-date stamps read as UTC times, with their day."""
    stamps = _decoded(spark, root).where(F.col("publish_date").isNotNull()).select("publish_date").distinct()
    published_at = parse_stamp(F.col("publish_date"))
    return stamps.select(
        "publish_date",
        published_at.alias("published_at"),
        stamp_day(F.col("publish_date"), published_at).alias("day"),
    )


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Per publish day: complete messages, those arriving over an hour late, largest delay."""
    return msg.late_message_report(_complete(spark, root))


def distinct_hosts_per_country_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct publishers per country (HyperLogLog++, 1% error)."""
    return an.distinct_hosts_per_country_approx(msg.project_documents(_complete(spark, root)))


def classify_articles(spark: SparkSession, root: str) -> DataFrame:
    """Score every complete message with the saved topic model (replays included)."""
    return classify(_messages(spark, root), topic_model(spark, root))


def index_documents(spark: SparkSession, root: str, folder: str = None) -> DataFrame:
    """Create the index if missing, set aside rejects, upsert by article identity."""
    index = SearchIndex(spark, folder or new_folder(spark, "search-index"))
    index.create_if_missing()
    index.upsert(classify(_messages(spark, root), topic_model(spark, root), keep_provenance=True))
    return index.read()


def write_search_index(spark: SparkSession, root: str, folder: str = None) -> DataFrame:
    """Append scored documents to the index (created with its mapping if missing)."""
    return index_documents(spark, root, folder)


def trending_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The words that rose most in each country's news each day, against the week before."""
    return trends.trending_words(trends.latest_articles(_complete(spark, root)), k)


def model_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per publish day, how far articles are from the training rows in words and topics."""
    latest = trends.latest_articles(_complete(spark, root), ("text",))
    scored = predict(topic_model(spark, root), latest)
    day = F.to_date(F.substring("publish_date", 1, 8), "yyyyMMdd")
    return drift.model_drift(scored.select(day.alias("day"), "text", "predictedString"), training_rows(spark, root))
