"""From feed lines and fetched pages to staged articles, and its monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.operators.events import complete_events, first_event_per_url
from newsatlas.operators.pages import attach_page_metadata, clean_page_text, drop_unscraped, page_metadata
from newsatlas.schemas import ARTICLE_FIELDS
from newsatlas.sources.feed import parse_events


def events_with_pages(event_lines: DataFrame, fetched_pages: DataFrame, prune_pages: bool = False) -> DataFrame:
    """First complete event per URL and snapshot, with its page fields (null if none).

    Page heads are parsed before any shuffle, so only short fields move. With
    ``prune_pages`` the pages are first semi-joined to the URLs the events need; that
    pays off when the events cover a short range (a history load), since the small
    URL set is broadcast and pages outside it are never parsed. For a full build it
    would shuffle whole page bodies, so it is off by default.
    """
    firsts = first_event_per_url(complete_events(parse_events(event_lines)))
    if prune_pages:
        needed = firsts.select(F.col("source_url").alias("url")).distinct()
        fetched_pages = fetched_pages.join(needed, "url", "left_semi")
    return attach_page_metadata(firsts, page_metadata(fetched_pages))


def shape_articles(rows: DataFrame) -> DataFrame:
    """The ten staged-article columns: ``_c0`` is the row number in the snapshot and
    ``publish_date`` the snapshot's stamp."""
    return rows.select(
        F.col("row_no").alias("_c0"),
        "country_name",
        "country_code",
        "latitude",
        "longitude",
        "source_url",
        "title",
        "description",
        "text",
        F.col("snapshot_id").alias("publish_date"),
    ).select(*ARTICLE_FIELDS)


def build_articles(
    event_lines: DataFrame, fetched_pages: DataFrame, keep_failed: bool = False, prune_pages: bool = False
) -> DataFrame:
    """Cleaned, deduplicated, titled articles from snapshot lines and fetched pages.

    Steps: parse the 61-field lines; drop equal-coordinate and incomplete events; keep
    the first event per URL in each snapshot; attach the cleaned title and description
    of the URL's latest valid page; drop events without one (``keep_failed`` keeps them
    with single-space fields instead). ``prune_pages`` suits short ranges (see
    ``events_with_pages``).
    """
    rows = events_with_pages(event_lines, fetched_pages, prune_pages)
    return shape_articles(drop_unscraped(rows, keep_failed))


def titled_articles(events: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Articles from first complete events and the titles ``(url, title, description)`` of their pages."""
    return shape_articles(drop_unscraped(attach_page_metadata(events, clean_page_text(valid_pages))))


def snapshot_stage_counts(event_lines: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Per snapshot: lines, complete events, first events per URL, and articles.

    Two aggregates suffice: one over the parsed lines and one over the deduplicated
    events after the page join (an article is a first event with page text). Every
    snapshot with lines gets a row, zeros included.
    """
    parsed = parse_events(event_lines)
    complete = F.col("country_name").isNotNull() & F.col("country_code").isNotNull() & F.col(
        "latitude"
    ).isNotNull() & F.col("longitude").isNotNull() & F.col("source_url").isNotNull() & (
        F.col("latitude") != F.col("longitude")
    )
    line_counts = parsed.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(complete, 1)).alias("complete"),
    )
    kept = events_with_pages(event_lines, fetched_pages).groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("first_per_url"),
        F.count(F.col("text")).alias("articles"),
    )
    joined = line_counts.join(kept, "snapshot_id", "left")
    return joined.select(
        F.col("snapshot_id").alias("publish_date"),
        "lines",
        "complete",
        F.coalesce(F.col("first_per_url"), F.lit(0)).alias("first_per_url"),
        F.coalesce(F.col("articles"), F.lit(0)).alias("articles"),
    )


def lines_of_snapshots(event_lines: DataFrame, snapshots: DataFrame, start: str, end: str) -> DataFrame:
    """Lines of the listed snapshots whose stamp lies in ``[start, end]``.

    The range is also applied as a plain comparison on the ``snapshot`` column so the
    Parquet scan can skip row groups; the semi-join then keeps exactly the snapshots
    the file list names.
    """
    bounded = event_lines.where(
        (F.col("snapshot") >= F.lit(start)) & (F.col("snapshot") < F.lit(end + "￿"))
    )
    members = snapshots.select(F.concat("snapshot_id", F.lit(".export.CSV")).alias("snapshot"))
    return bounded.join(members, "snapshot", "left_semi")


def country_page_coverage(event_lines: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Per country code: first complete events per URL, how many have a valid page, and
    that share; low shares point at publishers that block or break the fetcher."""
    joined = events_with_pages(event_lines, fetched_pages)
    return (
        joined.groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.col("text")).alias("with_page"))
        .withColumn("share", F.col("with_page") / F.col("events"))
    )


def host_fetch_latency(event_lines: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Per lower-cased publisher host: fetches, and the median and largest delay in
    seconds between a URL's first listing in a snapshot and each fetch of it.

    The first snapshot per URL is a ``min`` that combines map-side; the delay
    quantile is approximate (``percentile_approx``), so a busy host costs one small
    sketch per task.
    """
    from newsatlas.functions.times import parse_stamp
    from newsatlas.functions.urls import url_host

    first_seen = (
        parse_events(event_lines)
        .where(F.col("source_url").isNotNull())
        .groupBy(F.col("source_url").alias("url"))
        .agg(F.min("snapshot_id").alias("first_snapshot"))
        .withColumn("first_at", parse_stamp(F.col("first_snapshot")))
        .where(F.col("first_at").isNotNull())
    )
    delays = fetched_pages.select("url", "fetched_at").join(first_seen, "url").select(
        F.lower(url_host(F.col("url"))).alias("host"),
        (F.unix_seconds("fetched_at") - F.unix_seconds("first_at")).alias("delay_seconds"),
    )
    return delays.groupBy("host").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.percentile_approx("delay_seconds", 0.5).alias("median_delay_seconds"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )
