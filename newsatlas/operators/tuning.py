"""Cross-validation of the topic model's smoothing from counts that are added up once.

A Naive Bayes model only needs, for each class, how often every term occurs. These counts are
taken per fold. The model that leaves a fold out then follows from a subtraction, for all
smoothings at the same time, so the texts are read once instead of once for each model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsatlas.operators.classifier import NUM_FEATURES, text_features, vector_rows

FOLDS = 5


def fold_of_text(text):
    """A fold from 0 on; equal texts share one."""
    digits = F.substring(F.md5(text.cast("binary")), 1, 8)
    return (F.conv(digits, 16, 10).cast("long") % FOLDS).cast("int")


def left_out(counts: DataFrame, keys: list, value: str) -> DataFrame:
    """For every fold the sum of ``value`` over all the others; sums of zero are left out."""
    folds = F.explode(F.array(*map(F.lit, range(FOLDS)))).alias("fold")
    total = counts.groupBy(*keys).agg(F.sum(value).alias("total")).select("*", folds)
    own = total.join(counts.withColumnRenamed(value, "own"), [*keys, "fold"], "left")
    rest = own.withColumn(value, F.col("total") - F.coalesce("own", F.lit(0)))
    return rest.where(F.col(value) > 0).select("fold", *keys, value)


def cross_validate(train_rows: DataFrame, smoothings: list) -> list:
    """How many rows each smoothing predicts rightly, every fold by a model of the others.

    ``train_rows`` has source, row_id, category and text. Classes and terms are those of the
    other folds; a row of a class that they lack counts as wrong.
    """
    rows = train_rows.select("source", "row_id", "category", "text", fold_of_text(F.col("text")).alias("fold"))
    keys = ["source", "row_id", "fold", "category"]
    terms = vector_rows(text_features(rows), keys, "raw_features", "tf").persist()
    try:
        classes = left_out(rows.groupBy("category", "fold").agg(F.count("*").alias("n_c")), ["category"], "n_c")
        sizes = classes.groupBy("fold").agg(F.sum("n_c").alias("n"), F.count("*").alias("k"))
        # Inverse document frequencies; a term that the other folds lack has the greatest.
        seen = left_out(terms.groupBy("bucket", "fold").agg(F.count("*").alias("df")), ["bucket"], "df")
        idf = F.log((F.col("n") + 1) / (F.coalesce("df", F.lit(0)) + 1))
        weighted = terms.join(F.broadcast(sizes), "fold").join(seen, ["fold", "bucket"], "left").withColumn("x", F.col("tf") * idf)
        sums = left_out(terms.groupBy("category", "bucket", "fold").agg(F.sum("tf").alias("tf")), ["category", "bucket"], "tf")
        sums = sums.join(F.broadcast(sizes), "fold").join(seen, ["fold", "bucket"]).withColumn("w", F.col("tf") * idf).where("w > 0")
        totals = sums.groupBy("fold", "category").agg(F.sum("w").alias("w_c"))
        classes = classes.join(totals, ["fold", "category"], "left").join(sizes, "fold").withColumn("w_c", F.coalesce("w_c", F.lit(0.0)))

        # Terms that a class has raise its score over that of a class without them.
        gains = [F.sum(F.col("x") * (F.log(F.col("w") + s) - F.log(F.lit(s)))).alias(f"gain{k}") for k, s in enumerate(smoothings)]
        found = weighted.select("source", "row_id", "fold", "bucket", "x")
        found = found.join(sums.select("fold", "bucket", F.col("category").alias("guess"), "w"), ["fold", "bucket"])
        found = found.groupBy("source", "row_id", "guess").agg(*gains)

        # One row per class and fold, so this table is small whatever the corpus.
        guesses = F.broadcast(classes.withColumnRenamed("category", "guess"))
        lengths = weighted.groupBy("source", "row_id").agg(F.sum("x").alias("length"))
        scored = rows.drop("text").join(lengths, ["source", "row_id"], "left").join(guesses, "fold").join(found, ["source", "row_id", "guess"], "left")

        def guess(k: int, s: float):
            prior = F.log((F.col("n_c") + s) / (F.col("n") + F.col("k") * s))
            penalty = F.coalesce("length", F.lit(0.0)) * F.log(F.col("w_c") + NUM_FEATURES * s)
            score = prior - penalty + F.coalesce(f"gain{k}", F.lit(0.0))
            return F.min(F.struct((-score).alias("a"), (-F.col("n_c")).alias("b"), "guess"))["guess"].alias(f"guess{k}")

        best = scored.groupBy("source", "row_id", "category").agg(*[guess(k, float(s)) for k, s in enumerate(smoothings)])
        right = best.agg(*[F.count_if(F.col(f"guess{k}") == F.col("category")) for k in range(len(smoothings))])
        return list(right.first())
    finally:
        terms.unpersist()
