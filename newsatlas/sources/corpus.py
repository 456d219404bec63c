"""The two labelled corpora: multi-topic JSON Lines records and war headlines (CSV)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsatlas.functions.json import parse_objects, single_object
from newsatlas.schemas import NEWS_RECORD_FIELDS, NEWS_RECORD_SCHEMA, WAR_HEADLINE_SCHEMA

_CORRUPT = "_corrupt_record"


def parse_news_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(record_no, line)`` JSON Lines with a fixed schema.

    Adds ``is_valid``: false for lines that are not one JSON object (truncated lines,
    arrays, scalars, blanks, an object with text behind it). Missing keys and JSON nulls give nulls; strings are kept exactly.
    """
    # Parsed inside a one-element explode so later filters cannot re-run the parse.
    parsed = lines.select("record_no", "line", F.explode(F.array(parse_objects(F.col("line"), NEWS_RECORD_SCHEMA))).alias("p"))
    parsed = parsed.withColumn("r", single_object(F.col("p")))
    fields = [F.col(f"r.{n}").alias(n) for n in NEWS_RECORD_FIELDS]
    return parsed.select("record_no", *fields, F.col("r").isNotNull().alias("is_valid"), "line")


def read_labelled_json(lines: DataFrame) -> DataFrame:
    """Valid multi-topic records: ``(record_no, link, headline, category,
    short_description, authors, date)``; unparseable lines give no row."""
    return parse_news_lines(lines).where("is_valid").drop("is_valid", "line")


def unparseable_news_lines(lines: DataFrame) -> DataFrame:
    """The lines that ``read_labelled_json`` sets aside, for a quarantine table."""
    return parse_news_lines(lines).where("not is_valid").select("record_no", "line")


def read_labelled_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Multi-topic records from JSON Lines files with the fixed schema."""
    schema = T.StructType(NEWS_RECORD_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
    read = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .json(path)
    )
    return read.where(F.col(_CORRUPT).isNull()).drop(_CORRUPT)


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """The war corpus from CSV with a header: ``(headlines, summary, press, published)``.

    The schema is explicit (no inference pass). Quoted values keep commas, doubled
    quotes and line breaks (``multiLine``); an empty unquoted field is null.
    """
    return (
        spark.read.schema(WAR_HEADLINE_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\0")  # so that a quoted empty field stays an empty text
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
