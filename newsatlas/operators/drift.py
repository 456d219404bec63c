"""How far incoming articles have moved from the corpus that the topic model learned from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsatlas.operators.classifier import text_features


def model_drift(articles: DataFrame, training: DataFrame) -> DataFrame:
    """Per day: ``articles``, ``unseen_share`` and ``topic_shift``, both shares from 0 (no drift) to 1.

    ``articles`` has day, text and predictedString, ``training`` category and text.
    ``unseen_share`` is the part of the day's words, repeats included, that no training row
    has; null if the day has no words. ``topic_shift`` is the total variation distance between
    the day's topics and those of the training rows. Words are counted per day before they
    meet the vocabulary, so a common word brings one row a day and not one per article.
    """
    topics = articles.groupBy("day", F.col("predictedString").alias("topic")).agg(F.count("*").alias("times"))
    days = topics.groupBy("day").agg(F.sum("times").alias("articles"))

    vocabulary = text_features(training).select(F.explode("filtered").alias("word")).distinct().withColumn("known", F.lit(True))
    words = text_features(articles).select("day", F.explode("filtered").alias("word"))
    words = words.groupBy("day", "word").agg(F.count("*").alias("times")).join(vocabulary, "word", "left")
    unseen = F.sum(F.when(F.col("known").isNull(), F.col("times")).otherwise(0)) / F.sum("times")
    unseen = words.groupBy("day").agg(unseen.alias("unseen_share"))

    learned = training.groupBy(F.col("category").alias("topic")).agg(F.count("*").alias("rows"))
    # One row per class, so the total over all of them is cheap.
    learned = learned.select("topic", (F.col("rows") / F.sum("rows").over(Window.partitionBy())).alias("usual"))
    topics = topics.join(days, "day").join(learned, "topic", "left")
    # Both sides' shares add up to 1, so what some topics gain is half of all differences.
    gain = F.greatest(F.col("times") / F.col("articles") - F.coalesce("usual", F.lit(0.0)), F.lit(0.0))
    shift = topics.groupBy("day").agg(F.sum(gain).alias("topic_shift"))

    return days.join(unseen, "day", "left").join(shift, "day").select("day", "articles", "unseen_share", "topic_shift")
