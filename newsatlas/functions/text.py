"""Text cleaning expressions, all evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode whitespace plus the information separators U+001C..U+001F, which
# Python's str.split() also treats as whitespace.
_UNICODE_SPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


def collapse_whitespace(col: Column) -> Column:
    """Replace every run of Unicode whitespace with one space and trim the ends."""
    return F.trim(F.regexp_replace(col, _UNICODE_SPACE_RUN, " "))


def strip_special_chars(col: Column) -> Column:
    """Delete all but ASCII letters, ASCII digits and ASCII whitespace.

    Java's ``\\s`` without the Unicode flag is ``[ \\t\\n\\x0B\\f\\r]``, so a no-break
    space is deleted and ``don't`` becomes ``dont``.
    """
    return F.regexp_replace(col, r"[^a-zA-Z0-9\s]+", "")


def compact_label(col: Column) -> Column:
    """Keep only ASCII letters and digits: ``FOOD & DRINK`` becomes ``FOODDRINK``."""
    return F.regexp_replace(col, "[^a-zA-Z0-9]+", "")


def compose_text(first: Column, second: Column) -> Column:
    """Join two texts with one space, skipping nulls; two nulls give the empty string."""
    return F.concat_ws(" ", first, second)


def word_tokens(col: Column) -> Column:
    """Lower-case text split at every character that is not an ASCII letter or digit."""
    return F.filter(F.split(F.lower(F.coalesce(col, F.lit(""))), "[^a-z0-9]+"), lambda t: t != "")
