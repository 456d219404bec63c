"""Following the news feed: from its file list and notices to staged articles.

The feed lists all its snapshots in one file and names the newest one in a notice that changes
every quarter of an hour. A snapshot is due once either names it. The archives of due snapshots
are downloaded and unpacked, the pages that their events cite are fetched unless their titles are
known, and the articles are staged. Then the snapshot counts as finished, also after a restart.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsatlas.operators.events import complete_events, first_event_per_url
from newsatlas.plans.articles import titled_articles
from newsatlas.sinks.heads import PageHeads
from newsatlas.sinks.staged import read_staged_articles, write_staged_articles
from newsatlas.sources.feed import parse_events, parse_manifest, poll_export_urls, readable_archives, unzip_archives
from newsatlas.sources.fetch import download_files, fetch_pages, fetchable_urls
from newsatlas.workspace import new_folder

FINISHED_SCHEMA = "url string, snapshot_id string, error string"

#: The feed publishes a snapshot, and a notice of it, this often.
PUBLISHING_INTERVAL = "15 minutes"


class LiveFeed:
    """All that is known of a feed, in a folder: finished snapshots, page titles and articles.

    ``download`` turns rows of ``url`` into ``(url, status, content, error)`` and ``fetch`` into
    ``(url, fetched_at, status, html, error)``; by default they ask the network, with 30 seconds
    for each whole request.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        download: Callable[[DataFrame], DataFrame] = download_files,
        fetch: Callable[[DataFrame], DataFrame] = fetch_pages,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.download = download
        self.fetch = fetch
        self.heads = PageHeads(spark, f"{self.folder}/heads")

    def finished(self) -> DataFrame:
        """Snapshots that are done with: ``(url, snapshot_id, error)``; those with an error gave no rows."""
        self.spark.createDataFrame([], FINISHED_SCHEMA).write.mode("ignore").parquet(f"{self.folder}/finished")
        return self.spark.read.schema(FINISHED_SCHEMA).parquet(f"{self.folder}/finished")

    def articles(self) -> DataFrame:
        """The articles of all finished snapshots."""
        return read_staged_articles(self.spark, f"{self.folder}/staged")

    def catch_up(self, file_list: DataFrame, days_at_once: int = 31) -> None:
        """Load what the feed's file list ``(line_no, line)`` names, some days at a time, oldest first.

        After a stop, the next call goes on with the days that are not finished.
        """
        named = parse_manifest(file_list).select("url", "snapshot_id").distinct()
        left = named.join(self.finished(), "url", "left_anti").withColumn("day", F.substring("snapshot_id", 1, 8)).persist()
        try:
            days = [row["day"] for row in left.select("day").distinct().orderBy("day").collect()]
            for at in range(0, len(days), days_at_once):
                first, last = days[at], days[at : at + days_at_once][-1]
                self.load(left.where(F.col("day").between(first, last)).select("url", "snapshot_id"))
        finally:
            left.unpersist()

    def take(self, notices: DataFrame) -> None:
        """Load the snapshots that update notices ``(poll_id, polled_at, body)`` show for the first time."""
        self.load(poll_export_urls(notices).select(F.col("export_url").alias("url"), "snapshot_id").distinct())

    def load(self, due: DataFrame) -> None:
        """Stage the articles of due snapshots ``(url, snapshot_id)``, each once.

        An archive that the feed doesn't have, or that is damaged, only costs its own rows. One
        without any answer stays due. Everything that a stopped call has staged is staged anew
        with the same rows.
        """
        due = due.join(self.finished(), "url", "left_anti")
        scratch = new_folder(self.spark, "archives")
        readable_archives(self.download(due.select("url"))).write.parquet(scratch)
        archives = self.spark.read.parquet(scratch).join(due, "url")
        if archives.isEmpty():
            return
        # A snapshot named by several URLs counts once.
        found = archives.where("content is not null").dropDuplicates(["snapshot_id"])
        lines = unzip_archives(found).withColumnRenamed("member", "snapshot")
        events = first_event_per_url(complete_events(parse_events(lines)))
        unknown = fetchable_urls(events).join(self.heads.valid(), "url", "left_anti")
        self.heads.add(self.fetch(unknown), uuid.uuid4().hex)
        write_staged_articles(titled_articles(events, self.heads.valid()), f"{self.folder}/staged")
        answered = archives.where("status is not null").select("url", "snapshot_id", "error")
        answered.write.mode("append").parquet(f"{self.folder}/finished")

    def follow(self, notices: DataFrame, checkpoint: str, trigger: dict = None) -> StreamingQuery:
        """Load new snapshots from a stream of notices that others have fetched."""
        writer = notices.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: self.take(batch))
        return writer.trigger(**(trigger or {"processingTime": PUBLISHING_INTERVAL})).start()

    def poll(self, notice_url: str, checkpoint: str, trigger: dict = None) -> StreamingQuery:
        """Ask for the update notice every quarter of an hour and load what it shows."""
        clock = self.spark.readStream.format("rate").load()

        def ask(batch: DataFrame, batch_id: int) -> None:
            answer = self.download(self.spark.createDataFrame([(notice_url,)], "url string"))
            self.take(answer.select(F.lit(batch_id).alias("poll_id"), F.current_timestamp().alias("polled_at"), F.col("content").cast("string").alias("body")))

        writer = clock.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ask)
        return writer.trigger(**(trigger or {"processingTime": PUBLISHING_INTERVAL})).start()

    def file_list(self, list_url: str) -> DataFrame:
        """Download the feed's file list: ``(line_no, line)``, numbered from 1."""
        answer = self.download(self.spark.createDataFrame([(list_url,)], "url string")).where("status = 200")
        lines = answer.select(F.posexplode(F.split(F.col("content").cast("string"), "\r?\n")).alias("at", "line"))
        return lines.select((F.col("at") + 1).cast("long").alias("line_no"), "line")
