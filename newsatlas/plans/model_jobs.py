"""Topic-model jobs over a folder of tables: features, fitting, scoring, evaluation."""

from pyspark.sql import DataFrame, SparkSession

from newsatlas.operators import analytics as an
from newsatlas.operators import classifier as clf
from newsatlas.plans import training as tr
from newsatlas.tables import read_table
from newsatlas.workspace import new_folder

KEYS = ["source", "row_id"]


def _corpus(spark, root):
    return tr.build_training_corpus(read_table(spark, root, "news_records"), read_table(spark, root, "war_headlines"))


def _split(spark, root):
    return tr.split_corpus(_corpus(spark, root))


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The labelled rows that the topic model is fitted on."""
    return tr.train_rows(_split(spark, root))


def saved_model_folder(spark: SparkSession, root: str) -> str:
    """Folder of the topic model for the corpora under ``root``, trained once per application."""
    return tr.ensure_topic_model(
        spark, root, read_table(spark, root, "news_records"), read_table(spark, root, "war_headlines")
    )


def topic_model(spark: SparkSession, root: str):
    """The topic model for the corpora under ``root``: trained and saved once per
    application, then loaded from its folder."""
    return tr.load_model(spark, saved_model_folder(spark, root))


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    """Training classes with their label index: by descending row count, ties by name."""
    return clf.index_labels(tr.train_rows(_split(spark, root)))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case word tokens of every corpus row."""
    return clf.text_features(_corpus(spark, root)).select(*KEYS, "words")


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Corpus tokens without English stop words."""
    return clf.text_features(_corpus(spark, root)).select(*KEYS, "filtered")


def hash_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Per corpus row, term counts in 250,000 hashed buckets (one row per non-empty bucket)."""
    features = clf.text_features(_corpus(spark, root))
    return clf.vector_rows(features, KEYS, "raw_features", "tf")


def _weights(spark, root, rows):
    model = topic_model(spark, root)
    return model.transform(rows)


def tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """IDF fitted on training rows, applied to every corpus row."""
    weighted = _weights(spark, root, _corpus(spark, root))
    return clf.vector_rows(weighted, KEYS, "features", "weight")


def fit_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes class priors and per-bucket log-probabilities fitted on the training rows."""
    train = tr.train_rows(_split(spark, root))
    weighted = _weights(spark, root, train)
    weights = clf.vector_rows(weighted, KEYS + ["category"], "features", "weight")
    return clf.naive_bayes_table(weights, clf.index_labels(train))


def predict_category(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class index of every held-out row."""
    scored = tr.scored_test_rows(topic_model(spark, root), _split(spark, root))
    return scored.select(*KEYS, "prediction")


def decode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class name of every held-out row."""
    scored = tr.scored_test_rows(topic_model(spark, root), _split(spark, root))
    return scored.select(*KEYS, "predictedString")


def fit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The fitted model's prediction for every corpus row with a category."""
    scored = clf.predict(topic_model(spark, root), _split(spark, root))
    return scored.select(*KEYS, "split", "predictedString")


def save_load_model(spark: SparkSession, root: str, folder: str = None) -> DataFrame:
    """Fit, save with overwrite, reload, and score the held-out rows with the reload."""
    split = _split(spark, root)
    model = clf.fit_topic_model(tr.train_rows(split))
    folder = folder or new_folder(spark, "topic-model")
    clf.save_topic_model(model, folder)
    reloaded = clf.load_topic_model(spark, folder)
    return tr.scored_test_rows(reloaded, split).select(*KEYS, "predictedString")


def _scored_test(spark, root):
    return tr.scored_test_rows(topic_model(spark, root), _split(spark, root))


def evaluate_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of held-out rows whose predicted class name is right."""
    return tr.evaluate_accuracy(_scored_test(spark, root))


def train_topic_model(spark: SparkSession, root: str, folder: str = None) -> DataFrame:
    """Prepare, split, fit, save (overwriting) and evaluate; later queries on the same
    tables load the model saved here instead of fitting again."""
    folder = folder or tr.model_folder_for(spark, root)
    _, report = tr.train_topic_model(
        read_table(spark, root, "news_records"), read_table(spark, root, "war_headlines"), folder
    )
    tr.remember_model_folder(spark, root, folder)
    return report


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows per (true, predicted) class pair."""
    return an.confusion_matrix(_scored_test(spark, root))


def class_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Per class precision, recall and F1 on the held-out rows."""
    return an.class_precision_recall(_scored_test(spark, root))


#: Smoothings that are tried out.
SMOOTHINGS = (0.01, 0.1, 1.0, 10.0, 100.0)


def tune_topic_model(spark: SparkSession, root: str, smoothings: tuple = SMOOTHINGS, folder: str = None) -> DataFrame:
    """Choose the smoothing by cross-validation, refit and save the model, and measure it on held-out rows."""
    return tr.tune_topic_model(_split(spark, root), smoothings, folder or new_folder(spark, "tuned-model"))
