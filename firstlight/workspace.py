"""Where jobs keep intermediate and output folders.

Jobs that write (checkpoints, stream state, split archives, merged tables)
need a folder every executor can reach. The session names one in
``spark.checkpoint.dir``; this module only reads it. Without it, jobs stop
with an error, since a machine-local folder would not be shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (a remote session)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = _context(spark)
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None) or (sc.getCheckpointDir() if sc is not None else None)
    if not base:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share when starting the session")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/firstlight/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, so that later steps start from files."""
    shared_root(df.sparkSession)
    return df.checkpoint()
