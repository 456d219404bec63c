"""Scoring article messages into map-ready documents, for batch and streams alike."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.operators.classifier import predict
from newsatlas.operators.messages import drop_incomplete_messages, with_location
from newsatlas.functions.urls import url_host
from newsatlas.schemas import DOCUMENT_COLUMNS
from newsatlas.sources.messages import decode_messages

PROVENANCE = ["topic_partition", "msg_offset", "received_at"]

# Order of arrival: the copy received last wins, then the greater partition and offset.
ARRIVAL_ORDER = ["received_at", "topic_partition", "msg_offset"]


def classify_articles(messages: DataFrame, model: PipelineModel, keep_provenance: bool = False) -> DataFrame:
    """Decode, drop incomplete messages, score ``text`` and shape documents.

    Output: title, description, publish_date, predictedString, source_url,
    country_name, country_code, location (``[longitude, latitude]``, nulls where a
    coordinate is not a number) and host (null without a scheme or for an invalid
    URL). Replayed messages give repeated rows. Only projections and JVM-side MLlib
    stages run, so the same function serves a streaming DataFrame.
    """
    complete = drop_incomplete_messages(decode_messages(messages))
    return shape_documents(predict(model, complete), keep_provenance)


def shape_documents(scored: DataFrame, keep_provenance: bool = False) -> DataFrame:
    """Map-ready documents from complete, scored articles."""
    extra = [c for c in PROVENANCE if keep_provenance and c in scored.columns]
    return with_location(scored).select(
        *extra,
        "title",
        "description",
        "publish_date",
        "predictedString",
        "source_url",
        "country_name",
        "country_code",
        "location",
        url_host(F.col("source_url")).alias("host"),
    )


def latest_documents(classified: DataFrame) -> DataFrame:
    """One document per ``(publish_date, source_url)``: the copy received last (ties:
    greater partition, then offset). A ``max`` over a struct led by the arrival keys
    combines map-side, so replays of a popular article never gather in one task."""
    rest = [c for c in DOCUMENT_COLUMNS if c not in ("publish_date", "source_url")]
    latest = classified.groupBy("publish_date", "source_url").agg(
        F.max(F.struct(*ARRIVAL_ORDER, *rest)).alias("d")
    )
    return latest.select(
        *[F.col(f"d.{c}").alias(c) if c not in ("publish_date", "source_url") else F.col(c) for c in DOCUMENT_COLUMNS]
    )


def documents(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Classified documents, one per article identity."""
    return latest_documents(classify_articles(messages, model, keep_provenance=True))
