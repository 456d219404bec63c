"""Live hourly article counts per category, kept current as messages stream in.

Each micro-batch appends its articles to a table stored by publish hour, and then recounts
just the hours it touched. An article counts once per ``(publish_date, source_url)``, with the
category of the copy received last (ties: greater partition, then offset). So a message that
is days late updates its hour, a replayed batch changes nothing, and the counts always equal
those of a batch job over all messages.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsatlas.functions.times import bucket_start, parse_stamp
from newsatlas.plans.scoring import ARRIVAL_ORDER, classify_articles

KEY = ["publish_date", "source_url"]
HOUR = 3600

ARTICLES_SCHEMA = (
    "publish_date string, source_url string, received_at timestamp, topic_partition int, msg_offset bigint, "
    "category string, bucket_start timestamp, hour bigint"
)
COUNTS_SCHEMA = "bucket_start timestamp, category string, articles bigint, hour bigint"


def timed_articles(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Classified articles with their publish hour; those without a valid date are left out."""
    docs = classify_articles(messages, model, keep_provenance=True)
    start = bucket_start(parse_stamp(F.col("publish_date")), HOUR)
    timed = docs.select(*KEY, *ARRIVAL_ORDER, F.col("predictedString").alias("category"), start.alias("bucket_start"))
    return timed.where(F.col("bucket_start").isNotNull()).withColumn("hour", F.expr(f"unix_seconds(bucket_start) div {HOUR}"))


class TimelineTable:
    """Hourly counts per category, with the articles they are counted from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.articles = f"{folder.rstrip('/')}/articles"
        self.counts = f"{folder.rstrip('/')}/counts"

    def create_if_missing(self) -> None:
        for path, schema in ((self.articles, ARTICLES_SCHEMA), (self.counts, COUNTS_SCHEMA)):
            self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy("hour").parquet(path)

    def apply(self, articles: DataFrame) -> None:
        """Add articles, as ``timed_articles`` gives them, and recount their hours."""
        articles.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(self.articles)
        # The hours of one micro-batch: bounded by the calendar, not by the data.
        hours = [row["hour"] for row in articles.select("hour").distinct().collect()]
        touched = self.spark.read.schema(ARTICLES_SCHEMA).parquet(self.articles).where(F.col("hour").isin(hours))
        latest = touched.groupBy("hour", "bucket_start", *KEY).agg(F.max(F.struct(*ARRIVAL_ORDER, "category")).alias("last"))
        counts = latest.groupBy("bucket_start", F.col("last.category").alias("category"), "hour").agg(F.count("*").alias("articles"))
        writer = counts.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("hour").parquet(self.counts)

    def read(self) -> DataFrame:
        """The maintained counts: ``(bucket_start, category, articles)``."""
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(self.counts).drop("hour")


def start_live_timeline(
    messages: DataFrame, model: PipelineModel, folder: str, checkpoint: str, trigger: dict = None
) -> StreamingQuery:
    """Maintain the timeline table at ``folder`` from a message stream."""
    table = TimelineTable(messages.sparkSession, folder)
    table.create_if_missing()

    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (rows and hours); keep it instead of scoring it again.
        batch.persist()
        try:
            table.apply(batch)
        finally:
            batch.unpersist()

    writer = timed_articles(messages, model).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
