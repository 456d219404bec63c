"""Values that look like JSON, numbers or missing texts but are not."""

import json

from pyspark.sql import functions as F

from newsatlas.functions.geo import to_double
from newsatlas.operators.messages import route_column
from newsatlas.schemas import ARTICLE_FIELDS, INDEX_MAPPING
from newsatlas.sources.corpus import read_labelled_csv, unparseable_news_lines
from newsatlas.sources.messages import decode_messages


def test_only_one_json_object_counts(spark):
    values = {
        '{"title": "a"}': True, ' {"title": "a"} ': True, "{}": True, '{"title": null}': True,
        '{"title": "a"} junk': False, '{"title": "a"}{"title": "b"}': False, '{"title": "a"},{"title": "b"}': False,
        "{'title': 'a'}": False, '{"title": "a"': False, "[]": False, '[{"title": "a"}]': False, "5": False, "": False, " ": False, "null": False,
        '{"title": "a"}],[{"title": "b"}': False, '{"title": "a"} ] , [ {"title": "b"}': False, '{"title": "a"}}': False,
        '{"title": "[{}]"}': True, '{"other": [{"a": 1}]}': True, '{"title": "a"},"x":{"title": "b"}': False,
    }
    df = spark.createDataFrame([(value,) for value in values], "value string")
    assert {r.value: r.is_json for r in decode_messages(df).collect()} == values
    lines = df.select(F.monotonically_increasing_id().alias("record_no"), F.col("value").alias("line"))
    assert {r.line for r in unparseable_news_lines(lines).collect()} == {value for value, good in values.items() if not good}


def test_only_one_whole_article_is_routed(spark):
    article = json.dumps(dict.fromkeys(ARTICLE_FIELDS, "x"))
    values = {article: "articles", f" {article}\n": "articles", f"{article} junk": "console", article * 2: "console", f"{article}],[{article}": "console", "{}": "console", "[]": "console"}
    df = spark.createDataFrame([(0, 0, value) for value in values], "topic_partition int, msg_offset long, value string")
    assert {r.value: r.route for r in df.select("value", route_column().alias("route")).collect()} == values


def test_only_decimal_numbers_count(spark):
    values = {"1": 1.0, "-1.5": -1.5, "+.5": 0.5, "2.": 2.0, "1.0E-4": 0.0001, "1d": None, "1f": None, "0x1p3": None, "NaN": None, "Infinity": None, "n/a": None, "": None}
    df = spark.createDataFrame([(value,) for value in values], "value string")
    assert {r.value: r.number for r in df.select("value", to_double(F.col("value")).alias("number")).collect()} == values


def test_quoted_empty_field_is_not_null(spark, tmp_path):
    (tmp_path / "war.csv").write_text('headlines,summary,press,published\n"",,"x ",2026-06-01\n')
    row = read_labelled_csv(spark, str(tmp_path / "war.csv")).first()
    assert (row.headlines, row.summary, row.press) == ("", None, "x ")


def test_mapping_names_real_field_types():
    assert {field["type"] for field in INDEX_MAPPING.values()} == {"text", "date", "keyword", "geo_point"}
    assert len(INDEX_MAPPING) == 9
