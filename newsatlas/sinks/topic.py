"""Publishing encoded article messages on the articles topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.sources.messages import ARTICLES_TOPIC

FLUSH_INTERVAL = "3 seconds"


def write_article_topic(
    messages: DataFrame,
    checkpoint: str,
    bootstrap_servers: str = None,
    topic: str = ARTICLES_TOPIC,
    folder: str = None,
    trigger: dict = None,
):
    """Publish a stream of ``value`` strings, flushing every three seconds.

    With ``bootstrap_servers`` the Kafka sink is used (connector required). Otherwise
    ``folder`` receives the messages as an append-only Parquet topic with the same
    columns a Kafka reader exposes (``topic``, ``key``, ``value``), so downstream
    streams can be tested without a broker.
    """
    payload = messages.select(
        F.lit(topic).alias("topic"),
        F.col("source_url").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    trigger = trigger or {"processingTime": FLUSH_INTERVAL}
    writer = payload.writeStream.outputMode("append").option("checkpointLocation", checkpoint).trigger(**trigger)
    if bootstrap_servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).start()
    if not folder:
        raise ValueError("give bootstrap_servers or a folder for the topic")
    return writer.format("parquet").option("path", folder).start()
