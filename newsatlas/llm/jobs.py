"""Corpus jobs over a folder of Parquet tables. Each takes ``(spark, root)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.llm import (
    decontamination,
    language_id,
    line_dedup,
    manifest,
    near_duplicates,
    packing,
    personal_data,
    phrases,
    quality_rules,
    secret_scan,
    token_counts,
    toxicity,
    warc,
)
from newsatlas.llm.common import held_out, scratch_folder
from newsatlas.tables import read_table

#: Longest sequence that the model is trained on, in tokens.
CONTEXT = 2048


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that the held-out fifth played no part in."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 1,024 tokens."""
    docs = read_table(spark, root, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """The toxicity model trained on the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return toxicity.train(read_table(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that the held-out fifth played no part in."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, root))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_word",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    docs = read_table(spark, root, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), CONTEXT)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's record as read back from a content-addressed archive of all pages."""
    folder = scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, root, "pages"), folder, fetched_at="2026-06-01T00:00:00Z")
    records = warc.read_archive(spark, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def count_of(spans: str, kind: str) -> Column:
    """Number of spans of a kind, named after it."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column | str) -> Column:
    """Spans as text: kind, start and end of each."""
    texts = F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string")))
    return F.array_join(texts, ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))

    counts = [count_of("base", kind) for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "inferred"))).alias("spans")
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return decontamination.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules.judge_quality(read_table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the blocks of lines that stand elsewhere too."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"), shingle=2)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))


def dataset_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof that it belongs to the dataset.

    To show that the proofs notice changes, a third of the documents, chosen by id, are checked
    with their text in lower case.
    """
    docs = read_table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    before = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.leaf_digest(*before, F.col("text"))
    found = F.when(changed, manifest.leaf_digest(*before, F.translate("text", capitals, capitals.lower()))).otherwise(leaf)
    proofs = manifest.build_manifest(docs, leaf, found)
    proofs = proofs.withColumn("folded_root", manifest.folded(F.col("found"), F.col("path")))
    proof = manifest.proof_digest(F.col("path")).alias("proof_sha256")
    return proofs.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda x: x["place"] < len(secret_scan.BASE_RULES))
    counts = [count_of("spans", rule.kind) for rule in secret_scan.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
