import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def sample(spark):
    """Folder of the small test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def documents(spark, sample):
    return spark.read.parquet(f"{sample}/documents.parquet")


@pytest.fixture()
def make_documents(spark):
    """Documents with the given texts and ids 0, 1, 2 and so on."""

    def make(*texts):
        rows = [(k, text, "en", "made", None if text is None else len(text)) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def by_id():
    """Collects a table of documents as a dict from id to row."""
    return lambda df: {row["doc_id"]: row for row in df.collect()}
