"""Trending words against exact fractions, and copies of an article."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

from newsatlas.operators.trends import latest_articles, trending_words

SCHEMA = "country_code string, publish_date string, text string"


def plain(rows, k):
    """Every word of every country's day, ranked with fractions."""
    articles = defaultdict(list)
    for country, stamp, text in rows:
        day = dt.datetime.strptime(stamp[:8], "%Y%m%d").date()
        articles[(country, day)].append(set(text.lower().split()) - {"the"})
    report = set()
    for (country, day), own in articles.items():
        week = [words for back in range(1, 8) for words in articles.get((country, day - dt.timedelta(back)), [])]
        if week:
            rises = []
            for word in set().union(*own):
                share = Fraction(sum(word in words for words in own), len(own))
                rise = share - Fraction(sum(word in words for words in week), len(week))
                if rise > 0:
                    rises.append((-rise, word, share))
            for rank, (rise, word, share) in enumerate(sorted(rises)[:k], 1):
                report.add((country, day, rank, word, share * len(own), round(float(share), 9), round(float(-rise), 9)))
    return report


def test_equals_exact_fractions(spark):
    chance = random.Random(8)
    words = "The storm flood vote goal Vote fire rain snow wind".split()
    rows = []
    for _ in range(260):
        day = dt.date(2026, 2, 20) + dt.timedelta(chance.choice([0, 1, 2, 3, 9, 10, 18, 19]))
        rows.append((chance.choice(["IT", "it", "NA"]), day.strftime("%Y%m%d") + "001500", " ".join(chance.choice(words) for _ in range(4))))
    found = [tuple(row) for row in trending_words(spark.createDataFrame(rows, SCHEMA), k=3).collect()]
    assert len(found) == len(set(found))
    assert {(*row[:5], round(row[5], 9), round(row[6], 9)) for row in found} == plain(rows, 3)


def test_the_copy_received_last_counts(spark):
    at = dt.datetime(2026, 6, 1)
    rows = [("20260601000000", "u", at, 0, 1, "IT", "old"), ("20260601000000", "u", at, 1, 0, "IT", "new"), ("20260631000000", "v", at, 0, 2, "IT", "no such day")]
    schema = "publish_date string, source_url string, received_at timestamp, topic_partition int, msg_offset long, country_code string, text string"
    assert [row["text"] for row in latest_articles(spark.createDataFrame(rows, schema)).collect()] == ["new"]
