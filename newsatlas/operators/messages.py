"""Article messages: completeness, quarantine, replays, routing and encoding."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.geo import decimal_text, geo_point, to_double
from newsatlas.functions.json import parse_objects
from newsatlas.functions.times import parse_stamp, stamp_day
from newsatlas.functions.urls import url_host
from newsatlas.schemas import ARTICLE_FIELDS, MESSAGE_SCHEMA


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def is_complete():
    """All ten fields present, non-null and non-empty."""
    return _all([F.col(n).isNotNull() & (F.col(n) != "") for n in ARTICLE_FIELDS])


def drop_incomplete_messages(decoded: DataFrame) -> DataFrame:
    """Keep decoded messages whose ten fields are all non-null and non-empty.

    This drops broken JSON, staged-file header rows (null ``_c0``), messages missing
    text and empty titles; a title of spaces is kept.
    """
    return decoded.where(is_complete())


def quarantine_reason():
    """Why a message cannot become a document, first reason that applies."""
    header = F.col("_c0").isNull() & _all(
        [F.col(n) == F.lit(n) for n in ARTICLE_FIELDS if n != "_c0"]
    )
    missing = _any([F.col(n).isNull() for n in ARTICLE_FIELDS])
    return (
        F.when(~F.col("is_json"), "invalid_json")
        .when(header, "header")
        .when(missing, "missing_field")
        .otherwise("empty_field")
    )


def quarantine_bad_messages(decoded: DataFrame) -> DataFrame:
    """Messages that ``drop_incomplete_messages`` removes, each with its reason."""
    bad = decoded.where(~is_complete())
    return bad.select("topic_partition", "msg_offset", quarantine_reason().alias("reason"), "value")


def dedup_replayed_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct value: the earliest copy (ties: least partition, then
    offset) and the number of copies. Partial aggregation keeps replay groups local."""
    first = messages.groupBy("value").agg(
        F.min(F.struct("received_at", "topic_partition", "msg_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return first.select(
        "value", "first.topic_partition", "first.msg_offset", "first.received_at", "copies"
    )


def with_location(decoded: DataFrame) -> DataFrame:
    """Adds doubles for the coordinates (null if not numbers) and ``location`` =
    ``[longitude, latitude]``."""
    lat = to_double(F.col("latitude"))
    lon = to_double(F.col("longitude"))
    return decoded.withColumn("latitude_value", lat).withColumn("longitude_value", lon).withColumn(
        "location", geo_point(F.col("longitude_value"), F.col("latitude_value"))
    )


def project_documents(complete: DataFrame, keep=("topic_partition", "msg_offset")) -> DataFrame:
    """Search documents: eight article fields plus the publisher host; ``_c0`` and
    ``text`` dropped."""
    keep = [c for c in keep if c in complete.columns]
    located = with_location(complete)
    return located.select(
        *keep,
        "title",
        "description",
        "publish_date",
        "source_url",
        "country_name",
        "country_code",
        "location",
        url_host(F.col("source_url")).alias("host"),
    )


def conform_reason(published_at, longitude, latitude):
    """``bad_date``, ``bad_location`` or null (accepted), as the index mapping demands."""
    bad_location = (
        longitude.isNull()
        | latitude.isNull()
        | ~longitude.between(-180.0, 180.0)
        | ~latitude.between(-90.0, 90.0)
    )
    return F.when(published_at.isNull(), "bad_date").when(bad_location, "bad_location")


def conform_documents(complete: DataFrame) -> DataFrame:
    """Check complete articles against the index mapping, giving each a reason or null."""
    published_at = parse_stamp(F.col("publish_date"))
    lon = to_double(F.col("longitude"))
    lat = to_double(F.col("latitude"))
    return complete.select(
        "topic_partition",
        "msg_offset",
        "publish_date",
        "source_url",
        published_at.alias("published_at"),
        lon.alias("longitude"),
        lat.alias("latitude"),
    ).withColumn(
        "reject_reason", conform_reason(F.col("published_at"), F.col("longitude"), F.col("latitude"))
    )


def route_column():
    """``articles`` for a JSON object holding all ten keys, each a string or null;
    otherwise ``console``. Header rows have the keys, so they go to ``articles``."""
    v = F.try_parse_json(F.col("value"))
    is_object = F.size(parse_objects(F.col("value"), MESSAGE_SCHEMA)) == 1
    typed_ok = []
    for name in ARTICLE_FIELDS:
        field = F.try_variant_get(v, f"$.{name}", "variant")
        kind = F.schema_of_variant(field)
        typed_ok.append(field.isNotNull() & kind.isin("STRING", "VOID"))
    ok = F.coalesce(is_object & _all(typed_ok), F.lit(False))
    return F.when(ok, "articles").otherwise("console")


def route_records(messages: DataFrame) -> DataFrame:
    """The route of every record: the articles topic or the console fallback."""
    return messages.select("topic_partition", "msg_offset", route_column().alias("route"))


def encode_messages(articles: DataFrame) -> DataFrame:
    """``value``: a JSON object of the ten article fields, all strings.

    Numbers become their decimal text, empty strings are written as null and nulls
    are written, not omitted, so every message has the same ten keys.
    """
    types = dict(articles.dtypes)

    def text(name):
        if types.get(name) in ("double", "float"):
            return decimal_text(F.col(name))
        return F.col(name).cast("string")

    fields = [F.nullif(text(n), F.lit("")).alias(n) for n in ARTICLE_FIELDS]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return articles.select("publish_date", "source_url", value.alias("value"))


def late_message_report(complete: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per publish day: complete messages, those arriving more than an hour after their
    snapshot, and the largest delay in whole seconds (rounded down)."""
    published_at = parse_stamp(F.col("publish_date"))
    timed = complete.select(
        stamp_day(F.col("publish_date"), published_at).alias("day"),
        published_at.alias("published_at"),
        "received_at",
    ).where(F.col("published_at").isNotNull())
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("published_at"))
    delay_s = F.floor(delay_us / F.lit(1_000_000)).cast("bigint")
    return timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay_us > late_after_seconds * 1_000_000, 1)).alias("late"),
        F.max(delay_s).alias("max_delay_seconds"),
    )
