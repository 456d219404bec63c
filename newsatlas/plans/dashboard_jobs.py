"""Dashboard questions over the classified documents of a folder of tables.

Documents are the classified article messages, one per ``(publish_date,
source_url)``, taken from the copy received last.
"""

from pyspark.sql import DataFrame, SparkSession

from newsatlas.operators import analytics as an
from newsatlas.operators import tiles
from newsatlas.plans.message_jobs import index_documents
from newsatlas.plans.model_jobs import topic_model
from newsatlas.plans.scoring import documents as docs_of
from newsatlas.tables import read_table


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Classified documents of the message table, one per (publish_date, source_url)."""
    return docs_of(read_table(spark, root, "article_messages"), topic_model(spark, root))


def article_map(spark: SparkSession, root: str, bbox=an.DEFAULT_MAP_WINDOW) -> DataFrame:
    """Documents with a point inside the map window, for the map of articles by category."""
    return an.article_map(documents(spark, root), bbox)


def map_tiles(spark: SparkSession, root: str, finest: int = 10) -> DataFrame:
    """Indexed documents summed up in map tiles for every zoom level."""
    return tiles.map_tiles(index_documents(spark, root), finest)


def category_count_by_country(spark: SparkSession, root: str, category: str = "CRIME") -> DataFrame:
    """Documents of one predicted category per country, such as crime news by country."""
    return an.category_count_by_country(documents(spark, root), category)


def top_category_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The commonest predicted category in each country: the service's headline map view."""
    return an.top_category_per_country(documents(spark, root))


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Documents per predicted category with each category's share."""
    return an.category_distribution(documents(spark, root))


def top_hosts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The publishers with most documents, ranked."""
    return an.top_hosts(documents(spark, root), k)


def article_timeline(spark: SparkSession, root: str, interval_seconds: int = 3600) -> DataFrame:
    """Documents per UTC hour and predicted category."""
    return an.article_timeline(documents(spark, root), interval_seconds)


def compare_countries(spark: SparkSession, root: str, codes=("US", "UK", "IN")) -> DataFrame:
    """For chosen countries: documents and share per predicted category."""
    return an.compare_countries(documents(spark, root), codes)


def search_articles(spark: SparkSession, root: str, terms=("election", "vote"), k: int = 20) -> DataFrame:
    """The newest documents whose title or description has one of the words, ranked."""
    return an.search_articles(documents(spark, root), terms, k)


def host_category_mix(spark: SparkSession, root: str, min_articles: int = 20) -> DataFrame:
    """For sizeable publishers: documents and share per predicted category."""
    return an.host_category_mix(documents(spark, root), min_articles)


def category_trend_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Documents per UTC day and predicted category, with the change from the day before."""
    return an.category_trend_by_day(documents(spark, root))


def category_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Documents and their share per world region and predicted category."""
    return an.category_share_by_region(documents(spark, root), read_table(spark, root, "country_regions"))
