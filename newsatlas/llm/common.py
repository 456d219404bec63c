"""Helpers shared by the corpus operators: text batches, row samples and stored tables."""

import atexit
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsatlas.functions.shipping import ship_by_value
from newsatlas.workspace import new_folder

ship_by_value(__name__)

#: Bytes of text that one step inside a task handles at once; a longer text comes alone.
CHUNK_BYTES = 1 << 21

#: Entries that a per-task table of words may hold before it starts anew.
CACHE_WORDS = 600_000


def text_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches so that each slice holds about ``CHUNK_BYTES`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def map_text(
    df: DataFrame, text: str, schema: str, start: Callable[[], Callable[[pa.RecordBatch], dict]]
) -> DataFrame:
    """Run a function over slices of ``df`` inside tasks.

    ``start`` runs once per task and returns the function, which gets a slice and returns
    a dict of equally long columns as ``schema`` names them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for part in text_chunks(batches, text):
            yield pa.RecordBatch.from_pydict(step(part))

    return df.mapInArrow(run, schema)


def filter_text(df: DataFrame, text: str, start: Callable[[], Callable[[list], np.ndarray]]) -> DataFrame:
    """Keep the rows for whose texts a function answers true; all columns stay.

    ``start`` runs once per task and returns the function, which gets a list of texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = start()
        for part in text_chunks(batches, text):
            yield part.filter(pa.array(keeps(part.column(text).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` or a loop in it reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents on which no model is trained."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``rows`` distinct keys at most, the same ones for the same data however it is partitioned.

    The result is small enough to be broadcast, so pick keys first and then join their texts.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return F.broadcast(keys.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(rows))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder on the cluster's shared storage, removed when the application ends."""
    path = new_folder(spark, name)
    atexit.register(_remove, spark, path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: later steps survive lost executors without running earlier ones again.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_folder`` named, if the session's JVM still runs."""
    jvm = spark.sparkContext._jvm
    if jvm is None or spark.sparkContext._jsc is None:
        return
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
