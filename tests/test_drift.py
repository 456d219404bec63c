"""Drift of words and topics against plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest

from newsatlas.operators.drift import model_drift

DAYS = [dt.date(2026, 6, day) for day in (1, 2, 5)]


def plain(articles, training):
    known = {word for _, text in training for word in text.lower().split()}
    usual = Counter(topic for topic, _ in training)
    report = {}
    for day in {day for day, _, _ in articles}:
        own = [(text, topic) for at, text, topic in articles if at == day]
        words = [word for text, _ in own for word in text.lower().split() if word != "the"]
        topics = Counter(topic for _, topic in own)
        shift = sum(abs(topics[t] / len(own) - usual[t] / len(training)) for t in topics | usual) / 2
        report[day] = (len(own), sum(word not in known for word in words) / len(words) if words else None, shift)
    return report


def test_equals_plain_python(spark):
    chance = random.Random(3)
    words = "The storm flood vote goal Vote fire rain snow wind".split()
    training = [(chance.choice("ABCD"), " ".join(chance.choices(words[:6], k=3))) for _ in range(40)]
    articles = [(chance.choice(DAYS), " ".join(chance.choices(words, k=5)), chance.choice("ABC")) for _ in range(90)]
    # A day without words other than stop words.
    articles.append((dt.date(2026, 6, 9), "the The", "A"))
    found = model_drift(
        spark.createDataFrame(articles, "day date, text string, predictedString string"), spark.createDataFrame(training, "category string, text string")
    ).collect()
    expected = plain(articles, training)
    assert len(found) == len(expected)
    for row in found:
        assert tuple(row)[1:] == pytest.approx(expected[row["day"]])


def test_no_articles(spark):
    none = spark.createDataFrame([], "day date, text string, predictedString string")
    assert model_drift(none, spark.createDataFrame([("A", "a word")], "category string, text string")).count() == 0
