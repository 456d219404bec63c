"""Dashboard questions over classified documents and model evaluation reports.

Every question aggregates first and ranks or divides only the aggregated rows, so no
step sorts or windows the documents themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsatlas.functions.geo import in_window
from newsatlas.functions.text import word_tokens
from newsatlas.functions.times import bucket_start, parse_stamp

# Map window of the articles map: (min longitude, min latitude, max longitude, max latitude).
DEFAULT_MAP_WINDOW = (-30.0, -40.0, 60.0, 70.0)


def article_map(docs: DataFrame, bbox=DEFAULT_MAP_WINDOW) -> DataFrame:
    """Documents whose point lies inside the map window, with its coordinates."""
    lon = F.col("location").getItem(0)
    lat = F.col("location").getItem(1)
    return docs.where(in_window(lon, lat, bbox)).select(
        "publish_date",
        "source_url",
        "title",
        "predictedString",
        "country_code",
        lon.alias("longitude"),
        lat.alias("latitude"),
    )


def category_count_by_country(docs: DataFrame, category: str = "CRIME") -> DataFrame:
    """Documents of one predicted category per (non-null) country code."""
    return (
        docs.where((F.col("predictedString") == category) & F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def top_category_per_country(docs: DataFrame) -> DataFrame:
    """The commonest predicted category in each country; ties go to the first name.

    Counts per (country, category) first, then a ``min`` over ``(-count, category)``
    per country picks the winner without a sort.
    """
    counts = (
        docs.where(F.col("country_code").isNotNull())
        .groupBy("country_code", "predictedString")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    best = counts.groupBy("country_code").agg(
        F.min(F.struct((-F.col("articles")).alias("neg"), F.col("predictedString").alias("category"))).alias("b")
    )
    return best.select("country_code", "b.category", (-F.col("b.neg")).alias("articles"))


def category_distribution(docs: DataFrame) -> DataFrame:
    """Documents per predicted category and each category's share of all documents."""
    counts = docs.groupBy(F.col("predictedString").alias("category")).agg(
        F.count(F.lit(1)).alias("articles")
    )
    total = F.sum("articles").over(Window.partitionBy())
    return counts.withColumn("share", F.col("articles") / total)


def category_share_by_region(docs: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Documents per world region and predicted category, with the category's share of the region.

    Documents of countries without a region form a group of their own, with region null.
    """
    regions = country_regions.select("country_code", "region")
    counts = docs.join(regions, "country_code", "left").groupBy("region", F.col("predictedString").alias("category"))
    counts = counts.agg(F.count(F.lit(1)).alias("articles"))
    return counts.withColumn("share", F.col("articles") / F.sum("articles").over(Window.partitionBy("region")))


def top_hosts(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lower-cased hosts with most documents (ties by host), ranked from 1."""
    counts = (
        docs.where(F.col("host").isNotNull())
        .groupBy(F.lower("host").alias("host"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    top = counts.orderBy(F.col("articles").desc(), F.col("host").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("articles").desc(), F.col("host").asc()))
    return top.select(rank.cast("int").alias("rank"), "host", "articles")


def article_timeline(docs: DataFrame, interval_seconds: int = 3600, start=None, end=None) -> DataFrame:
    """Documents per UTC time bucket and predicted category; empty buckets give no row.

    ``start`` and ``end`` (UTC datetimes, inclusive and exclusive) optionally bound
    the publish times counted.
    """
    published_at = parse_stamp(F.col("publish_date"))
    timed = docs.select(published_at.alias("published_at"), F.col("predictedString").alias("category")).where(
        F.col("published_at").isNotNull()
    )
    if start is not None:
        timed = timed.where(F.unix_micros("published_at") >= _epoch_micros(start))
    if end is not None:
        timed = timed.where(F.unix_micros("published_at") < _epoch_micros(end))
    return timed.groupBy(bucket_start(F.col("published_at"), interval_seconds).alias("bucket_start"), "category").agg(
        F.count(F.lit(1)).alias("articles")
    )


def _epoch_micros(moment) -> int:
    """Microseconds since the epoch of a datetime; naive datetimes are taken as UTC."""
    import datetime as dt

    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp() * 1_000_000)


def compare_countries(docs: DataFrame, codes=("US", "UK", "IN")) -> DataFrame:
    """For the chosen country codes: documents per category and share of the country."""
    counts = (
        docs.where(F.col("country_code").isin(list(codes)))
        .groupBy("country_code", F.col("predictedString").alias("category"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    total = F.sum("articles").over(Window.partitionBy("country_code"))
    return counts.withColumn("share", F.col("articles") / total)


def search_articles(docs: DataFrame, terms=("election", "vote"), k: int = 20) -> DataFrame:
    """The ``k`` newest documents whose title or description has one of ``terms`` as a
    word (lower-cased, split at non-alphanumerics), ranked from 1.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its best ``k``.
    """
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    hit = F.arrays_overlap(word_tokens(F.col("title")), wanted) | F.arrays_overlap(
        word_tokens(F.col("description")), wanted
    )
    order = [F.col("publish_date").desc(), F.col("source_url").asc()]
    top = docs.where(F.coalesce(hit, F.lit(False))).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "publish_date",
        "source_url",
        "title",
        "predictedString",
    )


def host_category_mix(docs: DataFrame, min_articles: int = 20) -> DataFrame:
    """For hosts with at least ``min_articles`` documents: count and share per category."""
    counts = (
        docs.where(F.col("host").isNotNull())
        .groupBy(F.lower("host").alias("host"), F.col("predictedString").alias("category"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    total = F.sum("articles").over(Window.partitionBy("host"))
    mixed = counts.withColumn("host_total", total).where(F.col("host_total") >= min_articles)
    return mixed.select(
        "host", "category", "articles", (F.col("articles") / F.col("host_total")).alias("share")
    )


def distinct_hosts_per_country_approx(projected: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct lower-cased hosts per country (HyperLogLog++).

    Sketches merge map-side, so a country with millions of articles costs one small
    sketch per task; countries whose hosts are all null get 0.
    """
    return (
        projected.where(F.col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(F.approx_count_distinct(F.lower("host"), relative_error).cast("double").alias("hosts_estimate"))
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Held-out rows per (true category, predicted category) pair that occurs."""
    return scored.groupBy("category", "predictedString").agg(F.count(F.lit(1)).alias("rows"))


def class_precision_recall(scored: DataFrame) -> DataFrame:
    """Per class: support, predicted, hits, precision, recall and F1 (null on a zero
    denominator). Built from the confusion counts, one row per class pair."""
    pairs = confusion_matrix(scored)
    as_true = pairs.select(
        F.col("category").alias("cls"),
        F.col("rows").alias("support"),
        F.lit(0).cast("bigint").alias("predicted"),
        F.when(F.col("category") == F.col("predictedString"), F.col("rows")).otherwise(0).alias("hits"),
    )
    as_pred = pairs.select(
        F.col("predictedString").alias("cls"),
        F.lit(0).cast("bigint").alias("support"),
        F.col("rows").alias("predicted"),
        F.lit(0).cast("bigint").alias("hits"),
    )
    sums = as_true.unionByName(as_pred).groupBy("cls").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("hits").cast("bigint").alias("hits"),
    )
    precision = F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted"))
    recall = F.when(F.col("support") > 0, F.col("hits") / F.col("support"))
    with_pr = sums.select(
        F.col("cls").alias("category"), "support", "predicted", "hits",
        precision.alias("precision"), recall.alias("recall"),
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return with_pr.withColumn("f1", f1)


def category_trend_by_day(docs: DataFrame) -> DataFrame:
    """Documents per UTC publish day and category, with the change from the previous
    listed day of that category (null on its first day).

    Counts are aggregated first; the per-category ``lag`` then runs over at most one
    row per day, never over the documents.
    """
    published_at = parse_stamp(F.col("publish_date"))
    daily = (
        docs.where(published_at.isNotNull())
        .groupBy(F.substring("publish_date", 1, 8).alias("day"), F.col("predictedString").alias("category"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    previous = F.lag("articles").over(Window.partitionBy("category").orderBy("day"))
    return daily.withColumn("change", F.col("articles") - previous)
