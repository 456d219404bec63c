"""Predicted categories that outlive the application, so that no text is scored twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.operators.classifier import PREDICTED_NAME, load_topic_model, predict

_STORED_SCHEMA = f"text_key string, {PREDICTED_NAME} string"


class ScoreStore:
    """Scores texts with a saved model and keeps what it found, apart for each fitted model."""

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        """Load the model; stops with ``ModelNotFoundError`` if there is none."""
        self.spark = spark
        self.model = load_topic_model(spark, model_folder)
        self.path = f"{folder.rstrip('/')}/{self.model.uid}"

    def read(self) -> DataFrame:
        """Digest and category of every text scored so far."""
        self.spark.createDataFrame([], _STORED_SCHEMA).write.mode("ignore").parquet(self.path)
        return self.spark.read.schema(_STORED_SCHEMA).parquet(self.path)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the category of ``text``. Only texts without a stored one go through the model."""
        keyed = rows.withColumn("text_key", F.sha2(F.col("text").cast("binary"), 256))
        texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
        new = predict(self.model, texts.join(self.read(), "text_key", "left_anti"))
        new.select("text_key", PREDICTED_NAME).write.mode("append").parquet(self.path)
        return keyed.join(self.read().dropDuplicates(["text_key"]), "text_key").drop("text_key")
