"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is written before the
next stage reads it. All but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.llm import jobs
from newsatlas.llm.common import stored
from newsatlas.llm.decontamination import drop_contaminated
from newsatlas.llm.line_dedup import remove_repeated_lines
from newsatlas.llm.near_duplicates import near_duplicates
from newsatlas.llm.packing import pack_documents
from newsatlas.llm.toxicity import drop_toxic
from newsatlas.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return drop_toxic(docs, jobs.toxicity_model(spark, root))


#: A document of which at least this share stands elsewhere is a copy with edits.
COPIED_SHARE = 0.8


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents less the blocks of lines that stand elsewhere.

    Near copies go whole: their own edited lines make no sense without the rest, and would no
    longer resemble the text they come from.
    """
    cleaned = remove_repeated_lines(docs)
    whole = F.length("text") + F.col("removed_chars")
    cleaned = cleaned.where((F.col("removed_lines") == 0) | (F.col("removed_chars") < COPIED_SHARE * whole))
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct()
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["dropped"]), "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of at most 2,048 ids, none of which crosses documents."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.CONTEXT)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what the one before has written."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
