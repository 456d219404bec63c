"""Staged files, the search index, and streams against their batch equivalents."""

import json
import os

import pytest
from pyspark.sql import functions as F

from newsatlas.operators.analytics import article_timeline
from newsatlas.operators.classifier import fit_topic_model
from newsatlas.plans.model_jobs import topic_model
from newsatlas.plans.scoring import classify_articles
from newsatlas.sinks.search_index import SearchIndex
from newsatlas.sources.messages import MESSAGE_TABLE_SCHEMA

ARTICLE_DDL = "_c0 long, country_name string, country_code string, latitude double, longitude double, source_url string, title string, description string, text string, publish_date string"


def _article(i, snapshot, title="T"):
    return (i, "Place, X", "NA", 1.5, -2.25, f"https://a/{i}", title, " ", f"{title}  ", snapshot)


def _message(i, title="T", pd="20260601001500", lon="1.0"):
    # Made-up message for the test.
    return json.dumps({"_c0": str(i), "country_name": "P", "country_code": "US", "latitude": "2.0", "longitude": lon,
                       "source_url": f"https://a.example/{i}", "title": title, "description": "d", "text": "vote vote",
                       "publish_date": pd})


def _write_messages(spark, folder, rows):
    spark.createDataFrame(rows, MESSAGE_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _small_model(spark):
    corpus = spark.createDataFrame(
        [("SPORTS", "goal match goal"), ("SPORTS", "the match"), ("POLITICS", "vote election"), ("WAR", "war")],
        "category string, text string",
    )
    return fit_topic_model(corpus)


def test_index_upserts_are_idempotent_and_keep_rejects(spark, scratch):
    import datetime as dt

    model = _small_model(spark)
    t = dt.datetime(2026, 6, 1)
    messages = spark.createDataFrame(
        [(0, 0, t, _message(0, title="old")), (0, 1, t + dt.timedelta(hours=1), _message(0, title="new")),
         (0, 2, t, _message(1, lon="200")), (0, 3, t, _message(2, pd="2026"))],
        MESSAGE_TABLE_SCHEMA,
    )
    index = SearchIndex(spark, scratch)
    index.create_if_missing()
    docs = classify_articles(messages, model, keep_provenance=True)
    index.upsert(docs)
    index.upsert(docs)
    rows = index.read().collect()
    assert [(r.source_url, r.title) for r in rows] == [("https://a.example/0", "new")]
    assert sorted(r.reject_reason for r in index.read_rejected().collect()) == [
        "bad_date", "bad_location"
    ]
