"""Coordinates and map points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


#: A decimal number with or without exponent; no type letters, hexadecimals or names.
NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_double(col: Column) -> Column:
    """Text read as a double; text that is not a number gives null instead of an error."""
    return F.when(col.cast("string").rlike(NUMBER), col.try_cast("double"))


def geo_point(longitude: Column, latitude: Column) -> Column:
    """A map point ``[longitude, latitude]``, longitude first as geo_point arrays expect."""
    return F.array(longitude, latitude)


def in_window(longitude: Column, latitude: Column, bbox) -> Column:
    """Both coordinates non-null and inside ``(min_lon, min_lat, max_lon, max_lat)``."""
    min_lon, min_lat, max_lon, max_lat = bbox
    return (
        longitude.isNotNull()
        & latitude.isNotNull()
        & longitude.between(min_lon, max_lon)
        & latitude.between(min_lat, max_lat)
    )


def decimal_text(col: Column) -> Column:
    """A double as decimal text that parses back to the same double.

    Spark prints doubles below 1e-3 or from 1e7 on in exponent form (``1.0E-4``).
    Those are written through ``decimal(38, 30)`` with trailing zeros trimmed when
    that text reads back as the same double (any value from about 1e-13 to 1e8);
    values outside that range keep Spark's exact exponent form.
    """
    text = col.cast("string")
    exact = col.try_cast("decimal(38,30)")
    trimmed = F.regexp_replace(F.regexp_replace(exact.cast("string"), "0+$", ""), "\\.$", ".0")
    plain_is_exact = exact.isNotNull() & (exact.cast("double") == col)
    return F.when(text.contains("E") & plain_is_exact, trimmed).otherwise(text)
