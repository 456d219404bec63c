"""The article search index as a Parquet table with upserts by article identity.

The index holds one document per ``(publish_date, source_url)``, the copy received last.
Documents are only ever appended, by publish day, and readers keep the last copy of each. So
it does not matter how often a document is written: a stream may replay a batch or start anew
on an existing index, and no write can lose what others have written. ``compacted`` copies
the index without outdated documents once they are many.

- ``documents/day=<yyyyMMdd>/``: accepted documents;
- ``rejected/``: documents that the mapping rejected, with a reason;
- ``mapping/``: the index's definition.

With the Elasticsearch connector available, ``append_to_elasticsearch`` writes the
same documents to a live index keyed by the same identity.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsatlas.functions.times import parse_stamp
from newsatlas.operators.messages import conform_reason
from newsatlas.schemas import DOCUMENT_COLUMNS, INDEX_MAPPING

KEY = ["publish_date", "source_url"]
ORDER = ["received_at", "topic_partition", "msg_offset"]

INDEX_COLUMNS = [
    "publish_date",
    "source_url",
    "published_at",
    "title",
    "description",
    "predictedString",
    "country_name",
    "country_code",
    "location",
    "host",
]

_STORED_SCHEMA = T.StructType(
    [
        T.StructField("publish_date", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("predictedString", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("location", T.ArrayType(T.DoubleType())),
        T.StructField("host", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
    ]
)


def conform(classified: DataFrame) -> DataFrame:
    """Adds ``published_at`` and ``reject_reason`` (null when the document is accepted)."""
    published_at = parse_stamp(F.col("publish_date"))
    lon = F.col("location").getItem(0)
    lat = F.col("location").getItem(1)
    return classified.withColumn("published_at", published_at).withColumn(
        "reject_reason", conform_reason(F.col("published_at"), lon, lat)
    )


def latest_by_key(docs: DataFrame) -> DataFrame:
    """One row per key: the copy received last (ties: greater partition, then offset)."""
    rest = [c for c in _STORED_SCHEMA.fieldNames() if c not in KEY and c not in ORDER]
    latest = docs.groupBy(*KEY).agg(F.max(F.struct(*ORDER, *rest)).alias("d"))
    return latest.select(*KEY, *[F.col(f"d.{c}").alias(c) for c in rest + ORDER])


_REJECTED_SCHEMA = T.StructType([*_STORED_SCHEMA.fields, T.StructField("reject_reason", T.StringType())])


class SearchIndex:
    """A search index in a folder, to which documents are appended by publish day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def create_if_missing(self) -> None:
        """Store the mapping and empty tables where the folder has none yet."""
        mapping = json.dumps({"properties": INDEX_MAPPING}, sort_keys=True)
        self.spark.createDataFrame([(mapping,)], "mapping string").coalesce(1).write.mode("ignore").text(f"{self.folder}/mapping")
        empty = self.spark.createDataFrame([], _REJECTED_SCHEMA)
        empty.write.mode("ignore").parquet(f"{self.folder}/rejected")
        documents = empty.drop("reject_reason").withColumn("day", F.lit(""))
        documents.write.mode("ignore").partitionBy("day").parquet(f"{self.folder}/documents")

    def upsert(self, classified: DataFrame) -> None:
        """Add classified documents (with arrival columns) to an existing index.

        Those that the mapping rejects are set aside.
        """
        checked = conform(classified).select(*_REJECTED_SCHEMA.fieldNames()).persist()
        try:
            checked.where("reject_reason is not null").write.mode("append").parquet(f"{self.folder}/rejected")
            accepted = checked.where("reject_reason is null").drop("reject_reason")
            accepted = accepted.withColumn("day", F.substring("publish_date", 1, 8)).hint("rebalance", "day")
            accepted.write.mode("append").partitionBy("day").parquet(f"{self.folder}/documents")
        finally:
            checked.unpersist()

    def _documents(self) -> DataFrame:
        stored = self.spark.read.schema(_STORED_SCHEMA).parquet(f"{self.folder}/documents")
        return latest_by_key(stored)

    def read(self) -> DataFrame:
        """The current index content, one row per key."""
        return self._documents().select(*INDEX_COLUMNS)

    def read_rejected(self) -> DataFrame:
        """Each rejected message once, with its reason."""
        rejected = self.spark.read.schema(_REJECTED_SCHEMA).parquet(f"{self.folder}/rejected")
        return rejected.dropDuplicates(["topic_partition", "msg_offset"])

    def compacted(self, folder: str) -> "SearchIndex":
        """A copy of the index in a new folder that holds each document and reject once."""
        copy = SearchIndex(self.spark, folder)
        copy.create_if_missing()
        copy.upsert(self._documents())
        self.read_rejected().write.mode("append").parquet(f"{copy.folder}/rejected")
        return copy


def append_to_elasticsearch(
    stream: DataFrame, nodes: str, index: str, checkpoint: str, **options
):
    """Stream documents into a live index with the Elasticsearch Spark connector,
    keyed by article identity so replays overwrite instead of duplicating."""
    keyed = stream.withColumn("doc_id", F.sha2(F.concat_ws("\u0001", *KEY), 256))
    writer = (
        keyed.select("doc_id", *DOCUMENT_COLUMNS)
        .writeStream.outputMode("append")
        .format("org.elasticsearch.spark.sql")
        .option("checkpointLocation", checkpoint)
        .option("es.nodes", nodes)
        .option("es.resource", index)
        .option("es.mapping.id", "doc_id")
        .option("es.mapping.exclude", "doc_id")
        .option("es.write.operation", "upsert")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.start()
