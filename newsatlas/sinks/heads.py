"""A lasting table of page titles and descriptions that every fetch adds to.

Fetches are parsed once and appended; readers see the latest state of each URL. So it does not
matter in which order fetches arrive, how often one is stored, or how many jobs share the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.functions.html import head_fields
from newsatlas.operators.pages import is_valid_page
from newsatlas.workspace import is_complete

_STORED_SCHEMA = "url string, fetched_at timestamp, title string, description string"


class PageHeads:
    """Title and description of every page fetched so far, in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def add(self, pages: DataFrame, name: str) -> None:
        """Parse fetches ``(url, fetched_at, html)`` and store them under a name of their own.

        Fetches stored under the name before, say by a run that was stopped later on, are
        neither parsed nor asked for again. An invalid page keeps its URL and time only.
        """
        path = f"{self.folder}/batch={name}"
        if is_complete(self.spark, path):
            return
        heads = pages.select("url", "fetched_at", head_fields(F.col("html")).alias("head"))
        valid = is_valid_page(F.col("head.title"), F.col("head.description"))
        heads.select(
            "url", "fetched_at", F.when(valid, F.col("head.title")).alias("title"), F.when(valid, F.col("head.description")).alias("description")
        ).write.mode("append").parquet(path)

    def read(self) -> DataFrame:
        """One row per URL: ``(url, title, description, valid_at, last_fetched_at)``.

        Title and description come from the latest valid fetch (ties: the greater text), and
        are null, as is ``valid_at``, if there was none.
        """
        self.spark.createDataFrame([], _STORED_SCHEMA).write.mode("ignore").parquet(f"{self.folder}/batch=none")
        stored = self.spark.read.schema(_STORED_SCHEMA).parquet(self.folder)
        valid = F.when(F.col("title").isNotNull(), F.struct("fetched_at", "title", "description"))
        latest = stored.groupBy("url").agg(F.max(valid).alias("head"), F.max("fetched_at").alias("last_fetched_at"))
        return latest.select("url", "head.title", "head.description", F.col("head.fetched_at").alias("valid_at"), "last_fetched_at")

    def valid(self) -> DataFrame:
        """The URLs with a valid page: ``(url, title, description)``."""
        return self.read().where("valid_at is not null").select("url", "title", "description")
