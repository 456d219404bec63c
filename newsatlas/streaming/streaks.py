"""How long each country has been in the news for one topic without a day's pause, kept live.

Two streams with keyed state follow each other. The first keeps the articles of every snapshot and
tells what a message changes: a new article adds to its country and category, a differing later
copy also takes away from where the earlier one counted. The second keeps the publish times of
every country and category and rewrites only the streaks that a change touches. No state ever
expires, so a message may come however late.
"""

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from newsatlas.functions.shipping import ship_by_value
from newsatlas.functions.times import parse_stamp

ship_by_value(__name__)

#: Seconds without an article after which a streak ends.
LONGEST_PAUSE = 24 * 3600

CHANGES = "country_code string, category string, published long, change long"
STREAKS = "country_code string, category string, started long, ended long, articles long, version long"


def article_changes(key, batches, state):
    """What new messages of one snapshot change: articles more or less per country and category."""
    known = json.loads(state.get[0]) if state.exists else {}
    changes = Counter()
    for batch in batches:
        for row in batch.itertuples():
            arrival = [row.received_at.value, row.topic_partition, row.msg_offset]
            before = known.get(row.source_url)
            if before is None or arrival > before[0]:
                if before is not None:
                    changes[(*before[1], row.published)] -= 1
                changes[(row.country_code, row.predictedString, row.published)] += 1
                known[row.source_url] = [arrival, [row.country_code, row.predictedString]]
    state.update((json.dumps(known),))
    rows = [(*where, change) for where, change in changes.items() if change]
    yield pd.DataFrame(rows, columns=["country_code", "category", "published", "change"])


def streaks_of(times: dict[int, int]) -> dict[int, tuple[int, int]]:
    """End and number of articles of every streak, by its start."""
    found, start, end = {}, None, None
    for time in sorted(times):
        if start is None or time - end > LONGEST_PAUSE:
            start = time
        end = time
        found[start] = (end, found.get(start, (0, 0))[1] + times[time])
    return found


def changed_streaks(key, batches, state):
    """The streaks of one country and category that changes touch; one that is gone has no articles."""
    version, stored = state.get if state.exists else (0, "{}")
    times = Counter({int(time): count for time, count in json.loads(stored).items()})
    before = streaks_of(times)
    for batch in batches:
        for time, change in zip(batch["published"].tolist(), batch["change"].tolist()):
            times[time] += change
    times = {time: count for time, count in times.items() if count}
    after = streaks_of(times)
    state.update((version + 1, json.dumps(times)))
    rows = [(*key, start, *after[start], version + 1) for start in after if after[start] != before.get(start)]
    rows += [(*key, start, start, 0, version + 1) for start in before if start not in after]
    yield pd.DataFrame(rows, columns=["country_code", "category", "started", "ended", "articles", "version"])


def _start(rows: DataFrame, folder: str, trigger: dict | None) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").format("parquet")
    writer = writer.option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_article_changes(documents: DataFrame, folder: str, trigger: dict = None) -> StreamingQuery:
    """Follow classified documents with their arrival columns and write what they change."""
    published = F.unix_seconds(parse_stamp(F.col("publish_date"))).alias("published")
    dated = documents.select(
        "publish_date", "source_url", "country_code", "predictedString", "received_at", "topic_partition", "msg_offset", published
    ).where("published is not null")
    changes = dated.groupBy("publish_date").applyInPandasWithState(article_changes, CHANGES, "articles string", "append", GroupStateTimeout.NoTimeout)
    return _start(changes, f"{folder}/changes", trigger)


def start_streaks(spark: SparkSession, folder: str, trigger: dict = None) -> StreamingQuery:
    """Follow the changes and write every streak that they touch."""
    changes = spark.readStream.schema(CHANGES).parquet(f"{folder}/changes/rows")
    streaks = changes.groupBy("country_code", "category").applyInPandasWithState(
        changed_streaks, STREAKS, "version long, times string", "append", GroupStateTimeout.NoTimeout
    )
    return _start(streaks, f"{folder}/streaks", trigger)


def read_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """All streaks as they stand: ``(country_code, category, started_at, ended_at, articles)``."""
    written = spark.read.schema(STREAKS).parquet(f"{folder}/streaks/rows")
    latest = written.groupBy("country_code", "category", "started").agg(F.max_by(F.struct("ended", "articles"), "version").alias("last"))
    return latest.where("last.articles > 0").select(
        "country_code",
        "category",
        F.timestamp_seconds("started").alias("started_at"),
        F.timestamp_seconds("last.ended").alias("ended_at"),
        "last.articles",
    )
