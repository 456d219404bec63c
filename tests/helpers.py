"""Test-data folders, and comparing Spark results with DuckDB results as multisets of normalised rows."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "master_list",
    "update_polls",
    "event_lines",
    "fetched_pages",
    "news_records",
    "war_headlines",
    "article_messages",
]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return norm(value.item())
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return value


def rows_of_spark(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(left, right, limit=5):
    only_left = list((left - right).items())[:limit]
    only_right = list((right - left).items())[:limit]
    return f"only in spark: {only_left}\nonly in duckdb: {only_right}"
