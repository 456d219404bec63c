"""The lasting table of page titles."""

import datetime as dt

from newsatlas.sinks.heads import PageHeads

SCHEMA = "url string, fetched_at timestamp, html string"


def at(hour):
    return dt.datetime(2026, 6, 1, hour)


def page(title):
    return f'<head><title>{title}</title><meta name="description" content="x"></head>'


def state(heads):
    return {row["url"]: (row["title"], row["valid_at"], row["last_fetched_at"]) for row in heads.read().collect()}


def test_latest_valid_fetch_counts_whatever_the_order(spark, scratch):
    heads = PageHeads(spark, scratch)
    assert state(heads) == {}
    first = [("a", at(3), page("new")), ("a", at(5), None), ("b", at(1), page("403")), ("c", at(2), page("p")), ("c", at(2), page("q"))]
    heads.add(spark.createDataFrame(first, SCHEMA), "one")
    heads.add(spark.createDataFrame([("a", at(2), page("old")), ("d", at(1), None)], SCHEMA), "two")
    wanted = {"a": ("new", at(3), at(5)), "b": (None, None, at(1)), "c": ("q", at(2), at(2)), "d": (None, None, at(1))}
    assert state(PageHeads(spark, scratch)) == wanted
    assert {row["url"] for row in heads.valid().collect()} == {"a", "c"}


def test_a_stored_batch_is_not_parsed_again(spark, scratch):
    heads = PageHeads(spark, scratch)
    heads.add(spark.createDataFrame([("a", at(1), page("kept"))], SCHEMA), "one")
    heads.add(spark.createDataFrame([("a", at(2), page("repeated under the same name"))], SCHEMA), "one")
    assert state(heads) == {"a": ("kept", at(1), at(1))}
