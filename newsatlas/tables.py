"""Loading the service's input tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def single_file_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source watches folders or globs, not a lone file; a one-character
    class around the last character turns the file path into an equivalent glob.
    """
    return path[:-1] + "[" + path[-1] + "]"
