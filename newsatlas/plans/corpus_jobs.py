"""Corpus jobs over a folder of tables: the two labelled corpora and the taxonomy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.functions import text as tx
from newsatlas.operators import corpus as cp
from newsatlas.plans.training import build_training_corpus as build_corpus
from newsatlas.sources.corpus import read_labelled_json as read_json
from newsatlas.sources.corpus import unparseable_news_lines
from newsatlas.tables import read_table


def _records(spark, root):
    return read_json(read_table(spark, root, "news_records"))


def training_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The prepared, cleaned training corpus (source, row_id, category, text)."""
    return build_corpus(read_table(spark, root, "news_records"), read_table(spark, root, "war_headlines"))


def read_labelled_json(spark: SparkSession, root: str) -> DataFrame:
    """Multi-topic records parsed with the fixed schema; lines that are not JSON objects are skipped."""
    return _records(spark, root)


def compact_label(spark: SparkSession, root: str) -> DataFrame:
    """Each record's category with all but ASCII letters and digits deleted, as a class name."""
    return _records(spark, root).select("record_no", "category", tx.compact_label(F.col("category")).alias("label"))


def compose_text(spark: SparkSession, root: str) -> DataFrame:
    """Each record's headline and short description joined by one space, nulls skipped."""
    return _records(spark, root).select(
        "record_no", tx.compose_text(F.col("headline"), F.col("short_description")).alias("text")
    )


def strip_special_chars(spark: SparkSession, root: str) -> DataFrame:
    """Composed record text with all but ASCII letters, digits and whitespace deleted."""
    composed = compose_text(spark, root)
    return composed.select("record_no", tx.strip_special_chars(F.col("text")).alias("clean"))


def match_ambiguous_categories(spark: SparkSession, root: str) -> DataFrame:
    """Records whose category contains one of the ambiguous-category patterns."""
    return cp.match_ambiguous_categories(_records(spark, root)).select("record_no", "category")


def exclude_categories(spark: SparkSession, root: str) -> DataFrame:
    """Records without an ambiguous category; records without a category are kept."""
    return cp.exclude_categories(_records(spark, root)).select("record_no", "category")


def merge_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every record with related categories poured into broader ones (first rule wins)."""
    return cp.merge_categories(_records(spark, root)).select("record_no", "category")


def label_corpus(spark: SparkSession, root: str) -> DataFrame:
    """War headlines labelled WAR, headline and summary joined."""
    return cp.label_corpus(read_table(spark, root, "war_headlines"))


def union_corpora(spark: SparkSession, root: str) -> DataFrame:
    """Prepared multi-topic records stacked on the labelled war rows, duplicates kept, before cleaning."""
    news = cp.news_corpus(_records(spark, root))
    war = cp.label_corpus(read_table(spark, root, "war_headlines"))
    return cp.union_corpora(news, war)


def build_training_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The labelled training corpus with the taxonomy applied and text cleaned."""
    return training_corpus(spark, root)


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Classes of the training corpus with their record counts (null is its own class)."""
    return cp.distinct_categories(training_corpus(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each corpus row's hash bucket and its train or test split (85/15)."""
    return cp.train_test_split(training_corpus(spark, root)).select("source", "row_id", "bucket", "split")


def quarantine_news_records(spark: SparkSession, root: str) -> DataFrame:
    """Corpus lines that are not one JSON object, set aside with their record number."""
    bad = unparseable_news_lines(read_table(spark, root, "news_records"))
    return bad.select("record_no", F.lit("invalid_json").alias("reason"), "line")
