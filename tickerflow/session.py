"""Session-level helpers: the shared working folder and fresh paths inside it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor, used for staging, stores and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. A local
    session without that setting gets a fresh temporary folder, which is also
    registered as its checkpoint folder; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} must name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tickerflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/tickerflow/{purpose}-{uuid.uuid4().hex[:12]}"
