"""Shared folders for job outputs, models and streaming checkpoints.

Jobs that write (staged articles, models, index tables, stream checkpoints) put their
files under the folder that the cluster names in ``spark.checkpoint.dir``, which must be
on storage that every executor and the driver share. Only a local session without that
setting gets a fresh temporary folder, so tests and single-machine runs work unchanged.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for outputs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsatlas-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared root."""
    return f"{shared_root(spark)}/newsatlas/{name}-{uuid.uuid4().hex[:12]}"


def fixed_folder(spark: SparkSession, name: str) -> str:
    """A stable folder path under the shared root, reused across calls."""
    return f"{shared_root(spark)}/newsatlas/{name}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a job has written its whole result to ``path``."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
