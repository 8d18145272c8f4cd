"""Session-level helpers: where jobs may write their own tables and checkpoints.

Jobs never pick a machine-local folder. They write below the shared folder that the
cluster names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), each
run in a fresh sub-folder, so that executors on any node can read what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Rows of a few numbers or short strings that one task works on at least.
ROWS_PER_TASK = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the session's shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def stored(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` as stored in the checkpoint folder, and its number of rows, counted on the way.

    Few rows are read back by few tasks, however many shuffle partitions they came from.
    """
    ensure_context_checkpoint_dir(df.sparkSession)
    seen = Observation()
    df = df.observe(seen, F.count(F.lit(1)).alias("rows")).checkpoint()
    rows = seen.get["rows"]
    return df.coalesce(rows // ROWS_PER_TASK + 1), rows


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/offerlens/{purpose}-{uuid.uuid4().hex[:12]}"
