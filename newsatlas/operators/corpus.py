"""The training corpus taxonomy and its preparation steps."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.functions.text import compact_label, compose_text, strip_special_chars

# Category substrings (case-sensitive) whose records are too ambiguous to train on.
AMBIGUOUS_CATEGORIES = [
    "THE WORLDPOST",
    "PARENTING",
    "GREEN",
    "U.S. NEWS",
    "MONEY",
    "WORLD NEWS",
    "WEDDINGS",
    "HOME & LIVING",
    "TASTE",
    "FIFTY",
    "WEIRD NEWS",
    "WORLDPOST",
    "GOOD NEWS",
    "HEALTHY LIVING",
    "PARENTS",
    "MEDIA",
    "COLLEGE",
    "WOMEN",
    "IMPACT",
    "TRAVEL",
    "DIVORCE",
]

# Ordered merge rules (substrings -> broader category); the first matching rule wins.
MERGE_RULES = [
    (["BLACK VOICES", "QUEER VOICES", "LATINO VOICES"], "RIGHTS"),
    (["ARTS"], "ARTS & CULTURE"),
    (["STYLE"], "STYLE & BEAUTY"),
    (["COMEDY"], "ENTERTAINMENT"),
]

WAR_LABEL = "WAR"


def _contains_any(col, patterns):
    return reduce(lambda acc, p: acc | col.contains(p), patterns[1:], col.contains(patterns[0]))


def match_ambiguous_categories(records: DataFrame, patterns=AMBIGUOUS_CATEGORIES) -> DataFrame:
    """Records whose category contains any pattern; null categories never match."""
    return records.where(_contains_any(F.col("category"), patterns))


def exclude_categories(records: DataFrame, patterns=AMBIGUOUS_CATEGORIES) -> DataFrame:
    """Drop records whose category contains any pattern; keep null categories.

    Equivalent to an anti-join against the matched records' categories, since a
    category equals a matched one exactly when it contains a pattern. The null-safe
    filter needs neither a second scan nor a join.
    """
    matched = _contains_any(F.col("category"), patterns)
    return records.where(F.col("category").isNull() | ~matched)


def exclude_matched(records: DataFrame, matched: DataFrame) -> DataFrame:
    """Anti-join form: drop records whose category equals a matched record's category.

    The distinct categories are a short list, and adaptive execution turns the join
    into a broadcast once their measured size is below the threshold. Null categories
    never join, so they survive.
    """
    keys = matched.select("category").where(F.col("category").isNotNull()).distinct()
    return records.join(keys, "category", "left_anti")


def merge_categories(records: DataFrame, rules=MERGE_RULES) -> DataFrame:
    """Pour related categories into broader ones; first matching rule wins."""
    merged = None
    for patterns, target in rules:
        cond = _contains_any(F.col("category"), patterns)
        merged = F.when(cond, F.lit(target)) if merged is None else merged.when(cond, F.lit(target))
    return records.withColumn("category", merged.otherwise(F.col("category")))


def news_corpus(records: DataFrame, patterns=AMBIGUOUS_CATEGORIES, rules=MERGE_RULES) -> DataFrame:
    """Multi-topic records as ``(source, row_id, category, text)``, taxonomy applied."""
    kept = merge_categories(exclude_categories(records, patterns), rules)
    return kept.select(
        F.lit("news").alias("source"),
        F.col("record_no").alias("row_id"),
        "category",
        compose_text(F.col("headline"), F.col("short_description")).alias("text"),
    )


def label_corpus(war_rows: DataFrame, label: str = WAR_LABEL) -> DataFrame:
    """Give every war headline the constant label and project ``(row_no, category, text)``."""
    return war_rows.select(
        "row_no",
        F.lit(label).alias("category"),
        compose_text(F.col("headlines"), F.col("summary")).alias("text"),
    )


def union_corpora(news: DataFrame, war_labelled: DataFrame) -> DataFrame:
    """Stack both corpora as ``(source, row_id, category, text)``, keeping duplicates."""
    war = war_labelled.select(
        F.lit("war").alias("source"), F.col("row_no").alias("row_id"), "category", "text"
    )
    return news.unionByName(war)


def clean_corpus(corpus: DataFrame) -> DataFrame:
    """Training-path cleaning: compact labels and ASCII-only text (no whitespace collapse)."""
    return corpus.withColumn("category", compact_label(F.col("category"))).withColumn(
        "text", strip_special_chars(F.col("text"))
    )


def distinct_categories(corpus: DataFrame) -> DataFrame:
    """Classes of a corpus with their record counts; a null category is its own row."""
    return corpus.groupBy("category").agg(F.count(F.lit(1)).alias("records"))


SPLIT_SEED = 202
TRAIN_PERCENT = 85


def train_test_split(
    corpus: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT, method: str = "hash"
) -> DataFrame:
    """Split into ``train`` and ``test`` rows.

    ``hash`` (default) is deterministic and independent of partitioning and row
    order: ``bucket`` is the first 8 hex digits of ``md5('<seed>:<source>:<row_id>')``
    read as an unsigned integer, mod 100, and rows with a bucket below
    ``train_percent`` train. ``random`` uses ``randomSplit`` with the seed, whose
    assignment changes with the input's partitioning; its ``bucket`` is null.
    """
    if method == "random":
        weights = [train_percent / 100.0, 1 - train_percent / 100.0]
        train, test = corpus.randomSplit(weights, seed=seed)
        tag = lambda df, name: df.withColumn("bucket", F.lit(None).cast("int")).withColumn("split", F.lit(name))
        return tag(train, "train").unionByName(tag(test, "test"))
    key = F.concat_ws(":", F.lit(str(seed)), F.col("source"), F.col("row_id").cast("string"))
    bucket = (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 100).cast("int")
    return corpus.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_percent, "train").otherwise("test")
    )
