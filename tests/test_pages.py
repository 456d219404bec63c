"""HTML heads, page validity, cleaning and the join back to events."""

import datetime as dt

from pyspark.sql import functions as F

from newsatlas.functions.html import parse_head
from newsatlas.functions.text import collapse_whitespace, strip_special_chars
from newsatlas.operators import pages as pg


def test_head_parsing_rules():
    assert parse_head("<html><head><title> Oil &amp;  gas </title></head>") == (" Oil &  gas ", None)
    assert parse_head("<HEAD><META content='x' name='description'></HEAD>")[1] == "x"
    assert parse_head('<head><meta property="og:description" content="a"></head>') == (None, None)
    assert parse_head('<head><meta name="description"></head>') == (None, None)
    assert parse_head("<html><body><title>b</title></body>") == (None, None)
    assert parse_head('<head><title>A &#8211; B</title><meta name="description" content="d"><meta name="description" content="e"></head>') == ("A – B", "d")


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string, error string")


def page(title, description='<meta name="description" content="desc">'):
    return f"<html><head><title>{title}</title>{description}</head><body>x</body></html>"


def test_error_titles_exact_by_default(spark):
    t = dt.datetime(2026, 6, 1)
    pages = _pages(
        spark,
        [
            ("u1", t, 200, page("403"), None),
            ("u2", t, 200, page("ERROR"), None),
            ("u3", t, 403, page("403 Forbidden"), None),
            ("u4", t, None, None, "timeout after 30 s"),
            ("u5", t, 200, page("ok", ""), None),
        ],
    )
    heads = pg.extract_head_fields(pages)
    assert sorted(r.url for r in pg.filter_valid_pages(heads).collect()) == ["u3"]
    assert pg.filter_valid_pages(heads, substring_mode=True).count() == 0


def test_cleaning_order_and_text(spark):
    df = spark.createDataFrame([(" Oil &  gas  ", "Café don't co-op")], "a string, b string")
    row = df.select(
        strip_special_chars(collapse_whitespace(F.col("a"))).alias("a"),
        strip_special_chars(F.col("b")).alias("b"),
        collapse_whitespace(F.lit("\u001c x \ty \n")).alias("c"),
    ).collect()[0]
    assert row.a == "Oil  gas"
    assert row.b == "Caf dont coop"
    assert row.c == "x y"


def test_latest_valid_fetch_wins_and_failures_drop_or_fill(spark):
    t = dt.datetime(2026, 6, 1)
    pages = _pages(
        spark,
        [
            ("u", t, 200, page("old"), None),
            ("u", t + dt.timedelta(hours=1), 200, page("new"), None),
            ("u", t + dt.timedelta(hours=2), 404, page("ERROR"), None),
            ("gone", t, None, None, "DNS"),
        ],
    )
    events = spark.createDataFrame(
        [("s", 0, "u"), ("s", 1, "gone")], "snapshot_id string, row_no long, source_url string"
    )
    joined = pg.attach_page_metadata(events, pg.page_metadata(pages))
    rows = {r.source_url: r for r in joined.collect()}
    assert rows["u"].title == "new" and rows["u"].text == "new desc"
    assert rows["gone"].title is None
    assert pg.drop_unscraped(joined).count() == 1
    filled = {r.source_url: r for r in pg.drop_unscraped(joined, keep_failed=True).collect()}
    assert (filled["gone"].title, filled["gone"].description, filled["gone"].text) == (" ", " ", " ")


def test_fetch_outcomes_per_host(spark):
    t = dt.datetime(2026, 6, 1)
    pages = _pages(
        spark,
        [
            ("https://WWW.A.example:80/x", t, 200, page("ok"), None),
            ("https://www.a.example/y", t, 404, page("ERROR"), None),
            ("https://www.a.example/y", t, None, None, "timeout"),
            ("not a url", t, None, None, "refused"),
        ],
    )
    rows = {r.host: r for r in pg.page_fetch_outcomes(pages).collect()}
    a = rows["www.a.example"]
    assert (a.fetches, a.urls, a.no_response, a.http_error, a.valid) == (3, 2, 1, 1, 1)
    assert rows[None].fetches == 1
