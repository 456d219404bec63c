"""Collecting the titles and descriptions of fetched pages as they arrive."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsatlas.sinks.heads import PageHeads


def start_head_collection(fetches: DataFrame, heads: PageHeads, checkpoint: str, trigger: dict = None) -> StreamingQuery:
    """Add a stream of fetches ``(url, fetched_at, html)`` to the table, each parsed once.

    Batches are stored under the checkpoint's name and their number. A batch that a restart
    repeats is therefore known and left alone.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    writer = fetches.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: heads.add(batch, f"{run}-{batch_id}"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
