"""Words that a country's news suddenly uses more than in the week before."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsatlas.functions.times import parse_stamp
from newsatlas.operators.classifier import text_features

DAYS_BEFORE = 7


def latest_articles(messages: DataFrame, columns: tuple = ("country_code", "text")) -> DataFrame:
    """One complete message per (publish_date, source_url), the one received last, if its date is valid."""
    dated = messages.where(parse_stamp(F.col("publish_date")).isNotNull())
    last = F.max_by(F.struct(*columns), F.struct("received_at", "topic_partition", "msg_offset"))
    return dated.groupBy("publish_date", "source_url").agg(last.alias("last")).select("publish_date", "last.*")


def trending_words(articles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each country and day whose share of articles rose most.

    ``articles`` has country_code, publish_date and text. A word's share is compared with that
    over all articles of the seven calendar days before; days without any are left out. Within
    a country's day all shares have the same two denominators, so whole numbers rank them and
    equal fractions tie exactly; ties go by word.
    """
    day = F.to_date(F.substring("publish_date", 1, 8), "yyyyMMdd")
    articles = articles.withColumn("day", day)
    before = Window.orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)

    def earlier(column: str, *keys: str):
        return F.sum(column).over(before.partitionBy(*keys))

    totals = articles.groupBy("country_code", "day").agg(F.count("*").alias("n"))
    totals = totals.withColumn("m", earlier("n", "country_code")).where("m > 0")
    words = text_features(articles).select("country_code", "day", F.explode(F.array_distinct("filtered")).alias("word"))
    words = words.groupBy("country_code", "day", "word").agg(F.count("*").alias("articles"))
    words = words.withColumn("b", F.coalesce(earlier("articles", "country_code", "word"), F.lit(0)))

    gain = F.col("articles") * F.col("m") - F.col("b") * F.col("n")
    rising = words.join(totals, ["country_code", "day"]).withColumn("gain", gain).where("gain > 0")
    order = Window.partitionBy("country_code", "day").orderBy(F.desc("gain"), "word")
    rising = rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    share = F.col("articles") / F.col("n")
    return rising.select("country_code", "day", "rank", "word", "articles", share.alias("share"), (share - F.col("b") / F.col("m")).alias("rise"))
