"""Corpus readers, taxonomy rules, text joins and the deterministic split."""

from pyspark.sql import functions as F

from newsatlas.functions.text import compact_label, compose_text
from newsatlas.operators import corpus as cp
from newsatlas.plans.training import build_training_corpus
from newsatlas.sources.corpus import read_labelled_csv, read_labelled_json


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "record_no long, line string")


def test_json_lines_set_aside_bad_lines(spark):
    # Made-up records for the test, including a deliberately truncated line.
    lines = _lines(
        spark,
        [
            '{"category": " TRAVEL ", "headline": "caf\\u00e9", "extra": 1}',
            '{"category": "TECH", "headline": "x", "short_description": ',
            "[1, 2]",
            '{"category": null}',
        ],
    )
    rows = {r.record_no: r for r in read_labelled_json(lines).collect()}
    assert set(rows) == {1, 4}
    assert rows[1].category == " TRAVEL " and rows[1].headline == "café" and rows[1].link is None


def test_taxonomy_exclusion_keeps_nulls_and_is_case_sensitive(spark):
    recs = spark.createDataFrame(
        [(1, "TRAVEL"), (2, "WORLD NEWS"), (3, "travel"), (4, None), (5, " TRAVEL "), (6, "TECH")],
        "record_no long, category string",
    )
    kept = sorted(r.record_no for r in cp.exclude_categories(recs).collect())
    assert kept == [3, 4, 6]
    matched = cp.match_ambiguous_categories(recs)
    assert sorted(r.record_no for r in matched.collect()) == [1, 2, 5]
    assert sorted(r.record_no for r in cp.exclude_matched(recs, matched).collect()) == kept


def test_merge_rules_first_match_and_compact_labels(spark):
    recs = spark.createDataFrame(
        [(1, "CULTURE & ARTS"), (2, "STYLE"), (3, "COMEDY"), (4, "QUEER VOICES"), (5, "STYLE & BEAUTY"), (6, None)],
        "record_no long, category string",
    )
    merged = cp.merge_categories(recs).select("record_no", compact_label(F.col("category")).alias("c"))
    assert {r.record_no: r.c for r in merged.collect()} == {
        1: "ARTSCULTURE", 2: "STYLEBEAUTY", 3: "ENTERTAINMENT", 4: "RIGHTS", 5: "STYLEBEAUTY", 6: None
    }


def test_compose_text_skips_nulls(spark):
    df = spark.createDataFrame([(None, "b"), (None, None), ("a", "")], "h string, d string")
    assert [r.t for r in df.select(compose_text(F.col("h"), F.col("d")).alias("t")).collect()] == ["b", "", "a "]


def test_build_training_corpus_end_to_end(spark):
    lines = _lines(
        spark,
        [
            '{"category": "FOOD & DRINK", "headline": "Café", "short_description": "don\'t co-op"}',
            '{"category": "TRAVEL", "headline": "x"}',
            '{"headline": "no category"}',
        ],
    )
    war = spark.createDataFrame([(1, "Siege", None, "P", "2024-01-01")], "row_no long, headlines string, summary string, press string, published string")
    rows = sorted(tuple(r) for r in build_training_corpus(lines, war).collect())
    assert rows == [
        ("news", 1, "FOODDRINK", "Caf dont coop"),
        ("news", 3, None, "no category"),
        ("war", 1, "WAR", "Siege"),
    ]


def test_split_is_deterministic_and_partition_independent(spark):
    corpus = spark.range(0, 400).select(F.lit("news").alias("source"), F.col("id").alias("row_id"))
    a = {(r.row_id, r.split) for r in cp.train_test_split(corpus.repartition(7)).collect()}
    b = {(r.row_id, r.split) for r in cp.train_test_split(corpus.coalesce(1)).collect()}
    assert a == b and len(a) == 400
    first = cp.train_test_split(corpus.where("row_id = 1")).collect()[0]
    assert first.bucket == int("e20da944", 16) % 100 == 16


def test_csv_reader_keeps_quoted_commas_quotes_and_line_breaks(spark, scratch):
    # Made-up rows for the test.
    text = 'Headlines,Summary,Press,Published\n"a, b","say ""hi""\nnext line",,Jan 04, 2024\nplain,,P,2025-11-25\n'
    text = text.replace("Jan 04, 2024", '"Jan 04, 2024"')
    with open(f"{scratch}/war.csv", "w", encoding="utf-8") as out:
        out.write(text)
    rows = [tuple(r) for r in read_labelled_csv(spark, scratch).collect()]
    assert rows == [("a, b", 'say "hi"\nnext line', None, "Jan 04, 2024"), ("plain", None, "P", "2025-11-25")]


def test_unparseable_lines_are_set_aside(spark):
    from newsatlas.sources.corpus import unparseable_news_lines

    # Made-up lines for the test; the second is deliberately cut short.

    lines = _lines(spark, ['{"category": "TECH"}', '{"category": "TE', ""])
    assert sorted(r.record_no for r in unparseable_news_lines(lines).collect()) == [2, 3]


def test_random_split_option_covers_every_row_once(spark):
    corpus = spark.range(0, 300).select(F.lit("news").alias("source"), F.col("id").alias("row_id"))
    split = cp.train_test_split(corpus, method="random").collect()
    assert sorted(r.row_id for r in split) == list(range(300))
    assert {r.split for r in split} == {"train", "test"}
