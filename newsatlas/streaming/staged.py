"""Following the staged-article folder and forwarding its rows as topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsatlas.operators.messages import encode_messages, route_column
from newsatlas.sinks.staged import STAGED_TEXT_SCHEMA, TSV_OPTIONS
from newsatlas.sinks.topic import write_article_topic


def stream_staged_articles(spark: SparkSession, folder: str, max_files_per_trigger: int = None) -> DataFrame:
    """A stream of staged rows as ten text fields, each new file read from its start.

    Header lines are skipped and empty fields are null. The stream's checkpoint
    remembers which files were read, so a restart re-reads none of them.
    """
    reader = spark.readStream.schema(STAGED_TEXT_SCHEMA).options(**TSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(f"{folder.rstrip('/')}/*/*.csv")


def start_forwarding(
    spark: SparkSession,
    staged_folder: str,
    checkpoint: str,
    topic_folder: str = None,
    bootstrap_servers: str = None,
    trigger: dict = None,
) -> StreamingQuery:
    """Publish every staged data row as a JSON message of ten string fields."""
    rows = stream_staged_articles(spark, staged_folder)
    return write_article_topic(
        encode_messages(rows),
        checkpoint,
        bootstrap_servers=bootstrap_servers,
        folder=topic_folder,
        trigger=trigger,
    )


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published to a topic folder: ``(publish_date, source_url, value)``."""
    published = spark.read.parquet(folder)
    return published.select(
        F.get_json_object("value", "$.publish_date").alias("publish_date"),
        F.get_json_object("value", "$.source_url").alias("source_url"),
        "value",
    )


def stream_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Follow a topic folder as a broker would deliver it: ``(topic_partition, msg_offset, received_at, value)``.

    Files have no offsets. A digest of the message stands for it, so that a message sent twice
    counts as the same one.
    """
    sent = spark.readStream.schema("topic string, key string, value string").parquet(folder)
    return sent.select(
        F.lit(0).alias("topic_partition"),
        F.xxhash64("value").alias("msg_offset"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )


def start_routes(
    messages: DataFrame,
    checkpoint_root: str,
    topic_folder: str = None,
    bootstrap_servers: str = None,
    trigger: dict = None,
):
    """Route a stream of incoming records: well-formed articles to the articles topic,
    everything else to the console as a fallback.

    One query per sink, each filtering on the route, each with its own checkpoint.
    Returns ``(articles_query, console_query)``.
    """
    with_value = _with_route(messages)
    articles = with_value.where(F.col("route") == "articles").select(
        F.get_json_object("value", "$.source_url").alias("source_url"), "value"
    )
    articles_query = write_article_topic(
        articles,
        f"{checkpoint_root}/articles",
        bootstrap_servers=bootstrap_servers,
        folder=topic_folder,
        trigger=trigger,
    )
    console = with_value.where(F.col("route") == "console").select("value")
    writer = console.writeStream.format("console").option("truncate", "false").option(
        "checkpointLocation", f"{checkpoint_root}/console"
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return articles_query, writer.start()


def _with_route(messages: DataFrame) -> DataFrame:
    """The records with their route column, computed in one projection."""
    return messages.select("topic_partition", "msg_offset", "value", route_column().alias("route"))
