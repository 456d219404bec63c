"""Fetched pages: head fields, validity, cleaning and attachment to events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.html import head_fields
from newsatlas.functions.text import collapse_whitespace, strip_special_chars
from newsatlas.functions.urls import url_host

# Page titles that mark an error page rather than an article.
ERROR_TITLES = ["ERROR", "403"]


def extract_head_fields(pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, title, description)`` for every fetch with a body.

    The title is the first ``<title>`` inside ``<head>`` and the description the
    ``content`` of the first ``<meta name="description">`` there; tag and attribute
    names ignore case and character references are decoded. Bodies are parsed in
    Arrow batches on executors; only the two short fields come back to the JVM.
    """
    parsed = pages.where(F.col("html").isNotNull()).select(
        "url", "fetched_at", head_fields(F.col("html")).alias("head")
    )
    return parsed.select("url", "fetched_at", "head.title", "head.description")


def is_valid_page(title, description, substring_mode: bool = False):
    """A usable page has a title and a description and is not an error page.

    By default the title must not be exactly one of ``ERROR_TITLES`` (so
    ``403 Forbidden`` passes); ``substring_mode`` rejects titles containing them.
    """
    if substring_mode:
        bad = F.lit(False)
        for t in ERROR_TITLES:
            bad = bad | title.contains(t)
    else:
        bad = title.isin(ERROR_TITLES)
    return title.isNotNull() & description.isNotNull() & ~bad


def filter_valid_pages(head_rows: DataFrame, substring_mode: bool = False) -> DataFrame:
    """Fetches whose head has a usable title and description, uncleaned."""
    return head_rows.where(is_valid_page(F.col("title"), F.col("description"), substring_mode))


def latest_valid_pages(valid_pages: DataFrame) -> DataFrame:
    """Per URL, the latest valid fetch: ``(url, title, description)``.

    A ``max`` over ``(fetched_at, title, description)`` combines map-side, so URLs
    fetched many times never gather in one task.
    """
    latest = valid_pages.groupBy("url").agg(
        F.max(F.struct("fetched_at", "title", "description")).alias("latest")
    )
    return latest.select("url", "latest.title", "latest.description")


def clean_page_text(pages: DataFrame) -> DataFrame:
    """Serving-path cleaning: collapse whitespace and trim, then keep only ASCII
    letters, digits and whitespace; ``text`` is title, a space, and description."""
    title = strip_special_chars(collapse_whitespace(F.col("title")))
    description = strip_special_chars(collapse_whitespace(F.col("description")))
    return pages.select(
        "url",
        title.alias("title"),
        description.alias("description"),
    ).withColumn("text", F.concat(F.col("title"), F.lit(" "), F.col("description")))


def page_metadata(pages: DataFrame, substring_mode: bool = False) -> DataFrame:
    """Per URL, the cleaned title, description and text of its latest valid fetch."""
    heads = extract_head_fields(pages)
    return clean_page_text(latest_valid_pages(filter_valid_pages(heads, substring_mode)))


def attach_page_metadata(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Write each event's page title, description and text onto its row.

    A left equi-join on the exact URL text; events without a valid page keep nulls.
    The metadata side holds one row per URL; Spark's adaptive execution broadcasts it
    only when its measured size is under the broadcast threshold and otherwise
    shuffles both sides on the URL, whose groups are small even for a busy publisher.
    """
    return events.join(
        metadata.withColumnRenamed("url", "source_url"), on="source_url", how="left"
    )


def drop_unscraped(events_with_pages: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Handle events whose page could not be scraped.

    By default they are dropped. ``keep_failed=True`` keeps them with title,
    description and text each a single space, as a service that fills failed
    scrapes with a placeholder would.
    """
    scraped = F.col("text").isNotNull()
    if not keep_failed:
        return events_with_pages.where(scraped)
    return events_with_pages.na.fill(" ", subset=["title", "description", "text"])


def page_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Per lower-cased publisher host: fetches, distinct URLs, no-response fetches,
    HTTP errors (status 400 or above) and fetches that pass the validity check.

    One pass parses every body; a first aggregate per URL combines map-side, so the
    hot publisher reaches the per-host aggregate as one partial row per task.
    """
    head = head_fields(F.col("html"))
    flagged = pages.select(
        "url",
        "status",
        F.when(F.col("html").isNotNull(), head).alias("head"),
    ).select(
        "url",
        F.when(F.col("status").isNull(), 1).otherwise(0).alias("no_response"),
        F.when(F.col("status") >= 400, 1).otherwise(0).alias("http_error"),
        F.when(is_valid_page(F.col("head.title"), F.col("head.description")), 1)
        .otherwise(0)
        .alias("valid"),
    )
    per_url = flagged.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("no_response").alias("no_response"),
        F.sum("http_error").alias("http_error"),
        F.sum("valid").alias("valid"),
    )
    return (
        per_url.withColumn("host", F.lower(url_host(F.col("url"))))
        .groupBy("host")
        .agg(
            F.sum("fetches").cast("bigint").alias("fetches"),
            F.count(F.lit(1)).alias("urls"),
            F.sum("no_response").cast("bigint").alias("no_response"),
            F.sum("http_error").cast("bigint").alias("http_error"),
            F.sum("valid").cast("bigint").alias("valid"),
        )
    )
