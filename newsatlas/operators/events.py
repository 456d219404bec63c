"""Cleaning, deduplication and monitoring of parsed geo events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.urls import url_host

from newsatlas.functions.times import parse_stamp
from newsatlas.functions.urls import name_stem

EVENT_FIELDS = ["country_name", "country_code", "latitude", "longitude", "source_url"]


def drop_equal_coordinates(events: DataFrame) -> DataFrame:
    """Drop events whose latitude equals their longitude numerically, such as (0, 0).

    Rows with a null coordinate are kept for the completeness check.
    """
    equal = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & (
        F.col("latitude") == F.col("longitude")
    )
    return events.where(~equal)


def require_event_fields(events: DataFrame) -> DataFrame:
    """Keep events having all five fields: place, country code, coordinates and URL."""
    return events.na.drop(how="any", subset=EVENT_FIELDS)


def complete_events(events: DataFrame) -> DataFrame:
    """Both event checks, in the feed's order."""
    return require_event_fields(drop_equal_coordinates(events))


def first_event_per_url(events: DataFrame) -> DataFrame:
    """The event with the least ``row_no`` per ``(snapshot_id, source_url)``.

    URLs are compared exactly, and the same URL in two snapshots keeps one row in
    each. Written as a ``min`` over a struct led by ``row_no`` rather than a ranking
    window: the aggregate combines map-side, so a publisher with many events per
    snapshot never lands whole in one sort.
    """
    others = [c for c in events.columns if c not in ("snapshot_id", "source_url", "row_no")]
    firsts = events.groupBy("snapshot_id", "source_url").agg(
        F.min(F.struct("row_no", *others)).alias("first")
    )
    return firsts.select(
        "snapshot_id",
        F.col("first.row_no").alias("row_no"),
        *[F.col(f"first.{c}").alias(c) for c in others],
        "source_url",
    ).select(*events.columns)


def stamp_publish_date(event_lines: DataFrame) -> DataFrame:
    """Per snapshot: its publish-date stamp, that stamp as a UTC time and its line count."""
    counted = event_lines.groupBy("snapshot").agg(F.count(F.lit(1)).alias("lines"))
    stamp = name_stem(F.col("snapshot"))
    return counted.select(
        "snapshot",
        stamp.alias("publish_date"),
        parse_stamp(stamp).alias("published_at"),
        "lines",
    )


def snapshot_counts(articles: DataFrame) -> DataFrame:
    """Number of built articles per publish date."""
    return articles.groupBy("publish_date").agg(F.count(F.lit(1)).alias("articles"))


def column_profile(df: DataFrame) -> DataFrame:
    """Each column's name, Spark type and number of non-null values, in one pass."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    types = dict(df.dtypes)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"`{c}`").cast("bigint").alias("non_null"),
        )
        for c in df.columns
    ]
    return counts.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def country_links(events: DataFrame) -> DataFrame:
    """Pairs of countries that articles report on together: ``(country_a, country_b, articles, share)``.

    An article is a distinct source URL with a host, and belongs to the country of each of its
    events. ``share`` is the pair's part of all articles on at least one of the two. The countries
    of an article are gathered in one row, which no article outgrows as there are few countries.
    So its pairs need no join of all articles with themselves.
    """
    articles = events.where(url_host(F.col("source_url")).isNotNull())
    articles = articles.groupBy("source_url").agg(F.collect_set("country_code").alias("countries"))
    seen = articles.select("countries", F.explode("countries").alias("country_a"))
    totals = seen.groupBy("country_a").agg(F.count("*").alias("total"))
    pairs = seen.select("country_a", F.explode("countries").alias("country_b")).where("country_a < country_b")
    pairs = pairs.groupBy("country_a", "country_b").agg(F.count("*").alias("articles"))
    pairs = pairs.join(totals.withColumnRenamed("total", "total_a"), "country_a")
    pairs = pairs.join(totals.select(F.col("country_a").alias("country_b"), F.col("total").alias("total_b")), "country_b")
    share = F.col("articles") / (F.col("total_a") + F.col("total_b") - F.col("articles"))
    return pairs.select("country_a", "country_b", "articles", share.alias("share"))
