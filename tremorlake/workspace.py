"""Where jobs write intermediate and published tables.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, which every executor can
reach, so written tables and stream checkpoints survive the loss of any executor. Each run
takes a fresh, uniquely named sub-folder and never removes anything it did not make.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    temporary folder is created and set as the checkpoint folder. On a cluster the setting
    is required, since a machine-local folder would not survive losing that machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tremorlake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared root and read back, so that later steps neither repeat
    its work nor lose it with an executor."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
