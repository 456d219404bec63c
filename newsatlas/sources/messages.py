"""Article messages: reading the topic and decoding each JSON value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsatlas.functions.json import parse_objects, single_object
from newsatlas.schemas import ARTICLE_FIELDS, MESSAGE_SCHEMA

ARTICLES_TOPIC = "articles"

MESSAGE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_article_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str = ARTICLES_TOPIC, **options
) -> DataFrame:
    """Subscribe to the topic from the earliest offset, value cast to text.

    Needs the Spark Kafka connector on the classpath. Output columns match the
    message table: ``(topic_partition, msg_offset, received_at, value)``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_message_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """Stream a Parquet folder (or glob) of captured messages as the topic would deliver
    them: ``(topic_partition, msg_offset, received_at, value)``."""
    reader = spark.readStream.schema(MESSAGE_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse each value as a JSON object of the ten article fields, all text.

    Adds ``is_json``: false for values that are not one JSON object (truncated text,
    arrays, scalars, blanks); their ten fields are null. Missing keys and JSON nulls
    give nulls, escapes are decoded and empty strings stay empty. Other input columns
    are kept.
    """
    # The parse sits in a one-element explode: filters on the decoded fields cannot be
    # pushed beneath a generator, so each value is parsed once, not once per field test.
    keep = [c for c in messages.columns]
    parsed = messages.select(*keep, F.explode(F.array(parse_objects(F.col("value"), MESSAGE_SCHEMA))).alias("__p"))
    parsed = parsed.withColumn("__m", single_object(F.col("__p")))
    fields = [F.col(f"__m.{n}").alias(n) for n in ARTICLE_FIELDS]
    return parsed.select(*keep, *fields, F.col("__m").isNotNull().alias("is_json"))
