"""URL and feed-name expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(col: Column) -> Column:
    """Host of an absolute URL, case kept, port and user info removed.

    Null when the text has no scheme, is not a valid URI (for example it holds a
    space) or is plain text. ``try_parse_url`` never raises under ANSI mode.
    """
    return F.try_parse_url(col, F.lit("HOST"))


def last_segment_stem(col: Column) -> Column:
    """The last ``/``-separated segment of a path or URL, up to its first dot."""
    return F.substring_index(F.substring_index(col, "/", -1), ".", 1)


def name_stem(col: Column) -> Column:
    """A file name up to its first dot: ``20260601001500.export.CSV`` -> the stamp."""
    return F.substring_index(col, ".", 1)
