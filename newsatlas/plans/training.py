"""From the labelled corpora to a saved, evaluated topic model."""

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.operators.classifier import (
    fit_topic_model,
    load_topic_model,
    predict,
    save_topic_model,
)
from newsatlas.operators.corpus import clean_corpus, label_corpus, news_corpus, train_test_split, union_corpora
from newsatlas.operators.tuning import cross_validate
from newsatlas.sources.corpus import read_labelled_json
from newsatlas.workspace import fixed_folder


def build_training_corpus(news_lines: DataFrame, war_rows: DataFrame) -> DataFrame:
    """The labelled corpus ``(source, row_id, category, text)``.

    Multi-topic JSON records: unparseable lines skipped, ambiguous categories dropped
    (null categories stay), related ones merged, headline and description joined.
    War headlines: labelled ``WAR``, headline and summary joined. Both stacked with
    duplicates kept; then labels keep only ASCII letters and digits and text only
    ASCII letters, digits and whitespace.
    """
    news = news_corpus(read_labelled_json(news_lines))
    war = label_corpus(war_rows)
    return clean_corpus(union_corpora(news, war))


def split_corpus(corpus: DataFrame) -> DataFrame:
    """Corpus rows with a category, each tagged ``train`` or ``test`` (85/15)."""
    return train_test_split(corpus.where(F.col("category").isNotNull()))


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def scored_test_rows(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Held-out rows with their prediction and predicted class name."""
    return predict(model, test_rows(split))


def evaluate_accuracy(scored: DataFrame) -> DataFrame:
    """``(n_test, correct, accuracy)``: share of rows whose predicted class name equals
    their category; a class never seen in training counts as wrong."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("predictedString") == F.col("category"), 1)).alias("correct"),
    ).select(
        "n_test",
        "correct",
        F.when(F.col("n_test") > 0, F.col("correct") / F.col("n_test")).alias("accuracy"),
    )


def train_topic_model(news_lines: DataFrame, war_rows: DataFrame, model_folder: str):
    """Prepare, split, fit, save (overwriting) and evaluate.

    Returns ``(model, report)``; the report has one row ``(n_train, n_test,
    n_classes, accuracy)`` and is computed before the cached split is released.
    """
    split = split_corpus(build_training_corpus(news_lines, war_rows)).persist()
    try:
        model = fit_topic_model(train_rows(split))
        save_topic_model(model, model_folder)
        scored = scored_test_rows(model, split).select("split", "category", "predictedString")
        trained = train_rows(split).select("split", "category", F.lit(None).cast("string").alias("predictedString"))
        is_train = F.col("split") == "train"
        summary = scored.unionByName(trained).agg(
            F.count(F.when(is_train, 1)).alias("n_train"),
            F.count(F.when(~is_train, 1)).alias("n_test"),
            F.count_distinct(F.when(is_train, F.col("category"))).alias("n_classes"),
            F.count(F.when(~is_train & (F.col("predictedString") == F.col("category")), 1)).alias("correct"),
        ).collect()[0]
    finally:
        split.unpersist()
    accuracy = summary["correct"] / summary["n_test"] if summary["n_test"] else None
    report = split.sparkSession.createDataFrame(
        [(summary["n_train"], summary["n_test"], summary["n_classes"], accuracy)],
        "n_train bigint, n_test bigint, n_classes bigint, accuracy double",
    )
    return model, report


def tune_topic_model(split: DataFrame, smoothings: tuple, model_folder: str) -> DataFrame:
    """Cross-validate each smoothing on the training rows; save the best model, fitted on all of them.

    One row per smoothing: ``(smoothing, accuracy, chosen, test_accuracy)``. Of equally good
    ones the greatest is chosen, and only that one is measured on the test rows.
    """
    split = split.persist()
    try:
        train = train_rows(split)
        count = train.count()
        right = cross_validate(train, smoothings)
        best = max(zip(right, smoothings))[1]
        model = fit_topic_model(train, best)
        save_topic_model(model, model_folder)
        held_out = evaluate_accuracy(scored_test_rows(model, split)).first()["accuracy"]
    finally:
        split.unpersist()
    rows = [(float(s), hits / count if count else None, s == best, held_out if s == best else None) for s, hits in zip(smoothings, right)]
    return split.sparkSession.createDataFrame(rows, "smoothing double, accuracy double, chosen boolean, test_accuracy double")


_MODEL_FOLDERS = {}


def model_folder_for(spark: SparkSession, root: str) -> str:
    """Stable model folder for the corpora under ``root``."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return fixed_folder(spark, f"topic-model-{digest}")


def remember_model_folder(spark: SparkSession, root: str, folder: str) -> None:
    """Record that ``folder`` holds the trained model for the corpora under ``root``."""
    _MODEL_FOLDERS[(spark.sparkContext.applicationId, root.rstrip("/"))] = folder
    _LOADED_MODELS.pop((spark.sparkContext.applicationId, folder), None)


def ensure_topic_model(spark: SparkSession, root: str, news_lines: DataFrame, war_rows: DataFrame) -> str:
    """Train and save the model for ``root`` once per application; return its folder."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    folder = _MODEL_FOLDERS.get(key)
    if folder is None:
        folder = model_folder_for(spark, root)
        split = split_corpus(build_training_corpus(news_lines, war_rows))
        save_topic_model(fit_topic_model(train_rows(split)), folder)
        _MODEL_FOLDERS[key] = folder
    return folder


_LOADED_MODELS = {}


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load a saved model once per application and folder; later calls reuse it."""
    key = (spark.sparkContext.applicationId, folder)
    model = _LOADED_MODELS.get(key)
    if model is None:
        model = load_topic_model(spark, folder)
        _LOADED_MODELS[key] = model
    return model
