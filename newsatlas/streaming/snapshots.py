"""Discovering newly published export snapshots from polls of the update notice."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.sources.feed import first_sighting


EMITTED_SCHEMA = "export_url string, snapshot_id string, poll_id bigint, polled_at timestamp, run string"


class NewSnapshotTracker:
    """Remembers which export URLs were already emitted, across runs.

    Each ``poll`` finds every export URL at the poll that first showed it and keeps those
    that no earlier run emitted. A run's rows are one file, which appears whole or not at all,
    so a run that fails is simply made up for by the next one. The emitted URLs grow by one
    row per snapshot (96 a day), so they stay small next to the polls.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/emitted"

    def emitted(self) -> DataFrame:
        """Every snapshot emitted so far, with the run that did it."""
        self.spark.createDataFrame([], EMITTED_SCHEMA).write.mode("ignore").parquet(self.path)
        return self.spark.read.schema(EMITTED_SCHEMA).parquet(self.path)

    def poll(self, update_polls: DataFrame) -> DataFrame:
        """New snapshots ``(export_url, snapshot_id, poll_id, polled_at)``; records them."""
        run = uuid.uuid4().hex
        fresh = first_sighting(update_polls).join(self.emitted(), "export_url", "left_anti")
        fresh = fresh.select("export_url", "snapshot_id", "poll_id", "polled_at", F.lit(run).alias("run"))
        fresh.repartition(1).write.mode("append").parquet(self.path)
        return self.emitted().where(F.col("run") == run).drop("run")


POLL_SCHEMA = "poll_id bigint, polled_at timestamp, body string"


def start_snapshot_watch(
    spark: SparkSession, polls_folder: str, tracker: NewSnapshotTracker, checkpoint: str, trigger: dict = None
):
    """Follow a folder of captured polls and emit each new export snapshot once.

    Every micro-batch of polls goes through ``tracker.poll``: sightings are reduced to
    the earliest poll per URL and anti-joined with every URL an earlier run emitted.
    Polls arrive in time order, so a URL's first batch holds its earliest poll. The
    default trigger checks every 15 minutes, the feed's publishing interval.
    """
    polls = spark.readStream.schema(POLL_SCHEMA).parquet(polls_folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tracker.poll(batch)

    return (
        polls.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(**(trigger or {"processingTime": "15 minutes"}))
        .start()
    )


def emitted_snapshots(tracker: NewSnapshotTracker) -> DataFrame:
    """Every snapshot the tracker emitted in all its runs."""
    return tracker.emitted().drop("run")
