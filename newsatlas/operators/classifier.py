"""TF-IDF + multinomial Naive Bayes topic model, built from MLlib stages.

The serving model chains: fill null text -> lower-case word tokens -> English stop
words removed -> term counts in 250,000 hashed buckets -> IDF weights -> Naive Bayes ->
class name. Labels are indexed on training rows only and the indexer is left out of
the serving model, so scoring needs no category column and every predicted index maps
to a class seen in training.

Feature vectors stay sparse. Row-level reports read a vector's ``indices`` and
``values`` through ``unwrap_udt`` and explode them, never a 250,000-wide dense array.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IndexToString,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NUM_FEATURES = 250_000
TEXT_COLUMN = "text"
LABEL_COLUMN = "label"
PREDICTED_NAME = "predictedString"


def _text_stages():
    """Stages from raw text to hashed term counts and their column names."""
    fill = SQLTransformer(
        statement=f"SELECT *, coalesce({TEXT_COLUMN}, '') AS text_filled FROM __THIS__"
    )
    tokenizer = RegexTokenizer(inputCol="text_filled", outputCol="words", pattern="\\W")
    remover = StopWordsRemover(
        inputCol="words",
        outputCol="filtered",
        stopWords=StopWordsRemover.loadDefaultStopWords("english"),
    )
    hashing = HashingTF(inputCol="filtered", outputCol="raw_features", numFeatures=NUM_FEATURES)
    return [fill, tokenizer, remover, hashing]


def text_features(df: DataFrame) -> DataFrame:
    """Adds ``words``, ``filtered`` and ``raw_features`` (needs no fitting)."""
    return PipelineModel(stages=_text_stages()).transform(df)


def index_labels(train_rows: DataFrame) -> DataFrame:
    """Training classes numbered by descending frequency, ties by name: ``(category,
    label, rows)``. Runs over the per-class counts, one row per class."""
    counts = train_rows.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("rows")
    )
    order = Window.orderBy(F.col("rows").desc(), F.col("category").asc())
    return counts.select(
        "category", (F.row_number().over(order) - 1).cast("double").alias("label"), "rows"
    )


def fit_topic_model(train_rows: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit the serving model on rows with non-null ``category`` and ``text``.

    The training rows are persisted for the three passes (labels, IDF, Naive Bayes)
    and released afterwards.
    """
    train = train_rows.where(F.col("category").isNotNull()).select("category", TEXT_COLUMN)
    train = train.persist()
    try:
        indexer = StringIndexer(
            inputCol="category", outputCol=LABEL_COLUMN, stringOrderType="frequencyDesc"
        ).fit(train)
        labelled = indexer.transform(train)
        stages = _text_stages() + [
            IDF(inputCol="raw_features", outputCol="features"),
            NaiveBayes(
                featuresCol="features",
                labelCol=LABEL_COLUMN,
                predictionCol="prediction",
                modelType="multinomial",
                smoothing=smoothing,
            ),
            IndexToString(
                inputCol="prediction", outputCol=PREDICTED_NAME, labels=list(indexer.labels)
            ),
        ]
        return Pipeline(stages=stages).fit(labelled)
    finally:
        train.unpersist()


def model_labels(model: PipelineModel):
    """Class names of a fitted model, in label-index order."""
    return list(model.stages[-1].getLabels())


def save_topic_model(model: PipelineModel, folder: str) -> str:
    """Save the model, replacing any earlier model in ``folder``."""
    model.write().overwrite().save(folder)
    return folder


class ModelNotFoundError(RuntimeError):
    """Raised when scoring is asked for without a saved model."""


def load_topic_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a saved model, refusing clearly when ``folder`` holds no model metadata."""
    try:
        spark.read.text(f"{folder.rstrip('/')}/metadata").limit(1).collect()
    except Exception as exc:
        raise ModelNotFoundError(
            f"No trained topic model at {folder}: train and save one before scoring."
        ) from exc
    return PipelineModel.load(folder)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score ``text``: adds ``prediction`` (class index) and ``predictedString``."""
    return model.transform(df)


def sparse_entries(vector_col: str, value_name: str):
    """Explode a sparse vector column to ``(bucket, <value_name>)`` rows."""
    unwrapped = F.unwrap_udt(F.col(vector_col))
    return F.explode(
        F.arrays_zip(unwrapped["indices"].alias("bucket"), unwrapped["values"].alias(value_name))
    )


def vector_rows(df: DataFrame, keys, vector_col: str, value_name: str) -> DataFrame:
    """``(*keys, bucket, value)`` for every stored entry of a sparse vector column."""
    exploded = df.select(*keys, sparse_entries(vector_col, value_name).alias("e"))
    return exploded.select(
        *keys, F.col("e.bucket").cast("int").alias("bucket"), F.col(f"e.{value_name}").alias(value_name)
    )


def naive_bayes_table(weights: DataFrame, labels: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Multinomial Naive Bayes parameters from TF-IDF weights, as a table.

    ``weights``: ``(row key, category, bucket, weight)`` of training rows; ``labels``:
    ``(category, label, rows)``. For K classes over N rows: ``pi = ln((n_c + 1) /
    (N + K))``, ``theta = ln((w_cj + 1) / (w_c + V))`` and ``theta_default =
    -ln(w_c + V)``. One row per class and bucket with positive weight. Per-bucket sums
    combine map-side, so frequent terms never gather in one task.
    """
    v = float(num_features)
    per_bucket = weights.groupBy("category", "bucket").agg(F.sum("weight").alias("w_cj"))
    per_class = per_bucket.groupBy("category").agg(F.sum("w_cj").alias("w_c"))
    # One row per class: totals over this tiny frame come from an unpartitioned window.
    everything = Window.partitionBy()
    classes = labels.select(
        "category",
        "label",
        "rows",
        F.sum("rows").over(everything).alias("n_rows"),
        F.count(F.lit(1)).over(everything).alias("n_classes"),
    ).join(per_class, "category", "left")
    classes = classes.select(
        "category",
        "label",
        F.log((F.col("rows") + 1) / (F.col("n_rows") + F.col("n_classes"))).alias("pi"),
        F.coalesce(F.col("w_c"), F.lit(0.0)).alias("w_c"),
    )
    table = per_bucket.where(F.col("w_cj") > 0).join(classes, "category")
    return table.select(
        "category",
        "label",
        "pi",
        "bucket",
        (F.log(F.col("w_cj") + 1) - F.log(F.col("w_c") + v)).alias("theta"),
        (-F.log(F.col("w_c") + v)).alias("theta_default"),
    )
