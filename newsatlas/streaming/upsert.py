"""Continuous upserts of classified documents into the search index table."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsatlas.plans.scoring import classify_articles
from newsatlas.sinks.search_index import SearchIndex


def start_stream_upsert(
    messages: DataFrame, model: PipelineModel, index: SearchIndex, checkpoint: str, trigger: dict = None
) -> StreamingQuery:
    """Classify each micro-batch, set rejects aside and upsert by article identity.

    A batch that is replayed after a restart, or from a new checkpoint, changes nothing.
    """
    index.create_if_missing()
    docs = classify_articles(messages, model, keep_provenance=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        index.upsert(batch)

    writer = docs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
