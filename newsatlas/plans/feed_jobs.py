"""Feed jobs over a folder of tables: file list, snapshots, events, pages, articles.

Each function takes the session and the folder holding the input tables and returns a
DataFrame; jobs that stage output write it under the session's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.functions.text import collapse_whitespace
from newsatlas.functions.urls import url_host as host_of
from newsatlas.operators import events as ev
from newsatlas.operators import pages as pg
from newsatlas.operators.messages import encode_messages as encode
from newsatlas.plans import articles as art
from newsatlas.sinks.staged import read_staged_articles, write_staged_articles as write_staged
from newsatlas.sources import feed
from newsatlas.streaming.snapshots import NewSnapshotTracker
from newsatlas.tables import read_table
from newsatlas.workspace import new_folder

# Default caller parameters of the feed questions.
DEFAULT_DAY = "20260615"
DEFAULT_RANGE = ("20260610000000", "20260611234500")


def _lines(spark, root):
    return read_table(spark, root, "event_lines")


def _pages(spark, root):
    return read_table(spark, root, "fetched_pages")


def _parsed(spark, root):
    return feed.parse_events(_lines(spark, root))


def parse_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Export snapshot URLs named anywhere in the file list: (line_no, url, snapshot_id)."""
    return feed.parse_manifest(read_table(spark, root, "master_list"))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest export snapshot the file list names: one row (url, snapshot_id)."""
    return feed.latest_snapshot(read_table(spark, root, "master_list"))


def select_snapshots(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct export URLs of one day (yyyyMMdd) from the file list."""
    return feed.select_snapshots(read_table(spark, root, "master_list"), day)


def new_snapshots(spark: SparkSession, root: str, state_folder: str = None) -> DataFrame:
    """Newly published export snapshots since the tracker's last run (all, on a first run)."""
    tracker = NewSnapshotTracker(spark, state_folder or new_folder(spark, "seen-snapshots"))
    return tracker.poll(read_table(spark, root, "update_polls"))


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """The five geo-event fields of every snapshot line, repeats included."""
    return _parsed(spark, root)


def drop_equal_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events without numerically equal latitude and longitude (bogus points)."""
    return ev.drop_equal_coordinates(_parsed(spark, root))


def require_event_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events having place, country code, both coordinates and source URL."""
    return ev.require_event_fields(_parsed(spark, root))


def first_event_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The first complete event per source URL within each snapshot."""
    return ev.first_event_per_url(ev.complete_events(_parsed(spark, root)))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of each parsed event column, for feed quality checks."""
    return ev.column_profile(_parsed(spark, root))


def stamp_publish_date(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: its publish-date stamp, that stamp as a UTC time, and its line count."""
    return ev.stamp_publish_date(_lines(spark, root))


def url_host(spark: SparkSession, root: str) -> DataFrame:
    """Host of each distinct event source URL."""
    urls = _parsed(spark, root).where(F.col("source_url").isNotNull()).select("source_url").distinct()
    return urls.select("source_url", host_of(F.col("source_url")).alias("host"))


def extract_title(spark: SparkSession, root: str) -> DataFrame:
    """Entity-decoded head title of every fetch with a body (null when the head has none)."""
    return pg.extract_head_fields(_pages(spark, root)).select("url", "fetched_at", "title")


def extract_description(spark: SparkSession, root: str) -> DataFrame:
    """Head meta description of every fetch with a body (null when absent or empty of content)."""
    return pg.extract_head_fields(_pages(spark, root)).select("url", "fetched_at", "description")


def collapse_whitespace_titles(spark: SparkSession, root: str) -> DataFrame:
    """Head titles trimmed, with every run of Unicode whitespace made one space."""
    titles = pg.extract_head_fields(_pages(spark, root)).where(F.col("title").isNotNull())
    return titles.select("url", "fetched_at", collapse_whitespace(F.col("title")).alias("title"))


def filter_valid_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetches with a head title and description whose title is not an error marker."""
    return pg.filter_valid_pages(pg.extract_head_fields(_pages(spark, root)))


def page_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher host: fetches, URLs, no-response fetches, HTTP errors and usable pages."""
    return pg.page_fetch_outcomes(_pages(spark, root))


def attach_page_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every first event per URL with its page's cleaned title, description and text (null without a valid page)."""
    joined = art.events_with_pages(_lines(spark, root), _pages(spark, root))
    return joined.select("snapshot_id", "row_no", "source_url", "title", "description", "text")


def drop_unscraped(spark: SparkSession, root: str, keep_failed: bool = True) -> DataFrame:
    """Built articles keeping events without a page, their text fields a single space (``keep_failed``)."""
    return art.build_articles(_lines(spark, root), _pages(spark, root), keep_failed=keep_failed)


def build_articles(spark: SparkSession, root: str, folder: str = None) -> DataFrame:
    """Build articles, stage them per snapshot, and return the staged rows."""
    folder = folder or new_folder(spark, "staged-articles")
    write_staged(art.build_articles(_lines(spark, root), _pages(spark, root)), folder)
    return read_staged_articles(spark, folder)


def write_staged_articles(spark: SparkSession, root: str, folder: str = None) -> DataFrame:
    """Stage built articles per snapshot and read the folder back as typed rows."""
    folder = folder or new_folder(spark, "staged-articles")
    write_staged(art.build_articles(_lines(spark, root), _pages(spark, root)), folder)
    return read_staged_articles(spark, folder)


def snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of built articles per snapshot, for monitoring the feed."""
    return ev.snapshot_counts(art.build_articles(_lines(spark, root), _pages(spark, root)))


def snapshot_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: lines, complete events, first events per URL and articles, zeros included."""
    return art.snapshot_stage_counts(_lines(spark, root), _pages(spark, root))


def load_history_range(
    spark: SparkSession, root: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1], folder: str = None
) -> DataFrame:
    """Build and stage articles for every listed export snapshot in ``[start, end]``.

    Deduplication keys include the snapshot, so building the selected snapshots in
    one job equals building each alone. Staging overwrites per snapshot, so loading a
    range again replaces it.
    """
    listed = feed.snapshots_in_range(read_table(spark, root, "master_list"), start, end)
    lines = art.lines_of_snapshots(_lines(spark, root), listed, start, end)
    folder = folder or new_folder(spark, "history-articles")
    write_staged(art.build_articles(lines, _pages(spark, root), prune_pages=True), folder)
    return read_staged_articles(spark, folder)


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Built articles serialised as the topic's JSON messages of ten string fields."""
    return encode(art.build_articles(_lines(spark, root), _pages(spark, root)))


def fetch_pages(spark: SparkSession, root: str) -> DataFrame:
    """Download each distinct URL of the events that pass the checks, once.

    Filtering and per-snapshot deduplication run first, so no request is made for an
    event that could never become an article; only HTTP(S) URLs without spaces are
    requested.
    """
    from newsatlas.sources.fetch import fetch_pages as fetch, fetchable_urls

    return fetch(fetchable_urls(ev.first_event_per_url(ev.complete_events(_parsed(spark, root)))))


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Quarter hours the file list skips between its first and last export snapshot."""
    return feed.snapshot_gaps(read_table(spark, root, "master_list"))


def country_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per country code: first complete events, those with a valid page, and the share."""
    return art.country_page_coverage(_lines(spark, root), _pages(spark, root))


def host_fetch_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher host: fetches and the median and largest delay after first listing."""
    return art.host_fetch_latency(_lines(spark, root), _pages(spark, root))


def country_links(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of countries that the same articles report on, with count and share."""
    events = feed.parse_events(_lines(spark, root))
    return ev.country_links(ev.require_event_fields(ev.drop_equal_coordinates(events)))
