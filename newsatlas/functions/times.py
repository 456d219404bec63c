"""Publish-date stamps: ``yyyyMMddHHmmss`` in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_stamp(col: Column) -> Column:
    """Read a 14-digit ``yyyyMMddHHmmss`` stamp as a UTC timestamp.

    Null unless the text is exactly 14 digits forming a valid time; an explicit
    ``+0000`` offset makes the result independent of ``spark.sql.session.timeZone``.
    """
    valid_shape = col.rlike(r"^[0-9]{14}$")
    parsed = F.try_to_timestamp(F.concat(col, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return F.when(valid_shape, parsed)


def stamp_day(stamp: Column, parsed: Column) -> Column:
    """``yyyyMMdd`` of a stamp that parsed, else null."""
    return F.when(parsed.isNotNull(), F.substring(stamp, 1, 8))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the fixed-width UTC bucket of ``seconds`` containing ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)
