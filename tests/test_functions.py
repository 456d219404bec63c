"""Column functions on edge values: hosts, stamps, points and search tokens."""

import datetime as dt

from pyspark.sql import functions as F

from newsatlas.functions.geo import geo_point, to_double
from newsatlas.functions.text import word_tokens
from newsatlas.functions.times import bucket_start, hour_start, parse_stamp, stamp_day
from newsatlas.functions.urls import last_segment_stem, url_host


def test_url_host_keeps_case_and_drops_port_and_user(spark):
    df = spark.createDataFrame(
        [("https://WWW.A.com:80/x",), ("http://a.com/x y",), ("a.com/x",), ("Wire Service Bulletin",), ("http://u:p@h.example/",), (None,)],
        "u string",
    )
    assert [r.h for r in df.select(url_host(F.col("u")).alias("h")).collect()] == ["WWW.A.com", None, None, None, "h.example", None]


def test_stamps_parse_in_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("20230725101500",), ("20230725",), ("publish_date",), ("20230230101500",)], "s string")
        rows = df.select(
            F.unix_seconds(parse_stamp(F.col("s"))).alias("epoch"),
            stamp_day(F.col("s"), parse_stamp(F.col("s"))).alias("day"),
            F.unix_seconds(hour_start(parse_stamp(F.col("s")))).alias("hour"),
            F.unix_seconds(bucket_start(parse_stamp(F.col("s")), 900)).alias("quarter"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = int(dt.datetime(2023, 7, 25, 10, 15, tzinfo=dt.timezone.utc).timestamp())
    assert (rows[0].epoch, rows[0].day, rows[0].hour, rows[0].quarter) == (expected, "20230725", expected - 900, expected)
    assert all(r.epoch is None and r.day is None for r in rows[1:])


def test_points_and_numbers(spark):
    df = spark.createDataFrame([("37.5", "15.25"), ("n/a", "1"), ("", None)], "lat string, lon string")
    rows = df.select(geo_point(to_double(F.col("lon")), to_double(F.col("lat"))).alias("p")).collect()
    assert [r.p for r in rows] == [[15.25, 37.5], [1.0, None], [None, None]]


def test_search_tokens_and_file_stems(spark):
    df = spark.createDataFrame([("Vote, now! voter ÉLECTION-day", "http://f/v2/20260601001500.export.CSV.zip")], "t string, u string")
    row = df.select(word_tokens(F.col("t")).alias("w"), last_segment_stem(F.col("u")).alias("s")).collect()[0]
    assert row.w == ["vote", "now", "voter", "lection", "day"]
    assert row.s == "20260601001500"


def test_decimal_text_round_trips_without_exponents(spark):
    from newsatlas.functions.geo import decimal_text

    values = [0.0001, -0.00012345678901234567, 12.5, 0.0, -0.0, 1.0e7, 123456789.123, 45.123456789012345, 5.5e-283, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r.t for r in df.select(decimal_text(F.col("x")).alias("t")).collect()]
    assert texts[0] == "0.0001" and texts[4] in ("-0.0", "0.0") and texts[5] == "10000000.0"
    assert all(t is None if v is None else float(t) == v for v, t in zip(values, texts))
    assert all("E" not in t for t in texts[:6] if t is not None)
