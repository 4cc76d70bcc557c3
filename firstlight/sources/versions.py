"""Versioned tables: each version is a complete Parquet folder.

Layout under a table root::

    data/v=<n>/<attempt>/       rows of one attempt at writing version n
    commits/v=<n>-<attempt>/    a one-row record naming the attempt, written last

Every attempt writes into a folder of its own, so nothing is ever
overwritten or deleted. A version becomes visible when its commit record
exists, and the record is written only after the data job has committed. A
job that stops halfway leaves the previous version current and an orphaned
attempt folder that no reader looks at; re-running it writes a new attempt
and commits that. Should one version be committed twice (a retried
micro-batch that had already committed), both attempts hold the same rows
and readers pick one of them consistently.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType(), True), T.StructField("path", T.StringType(), True)]
)


def _root(root: str) -> str:
    return root.rstrip("/")


def committed_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """Data folder of every committed version."""
    try:
        rows = spark.read.schema(_COMMIT_SCHEMA).json(f"{_root(root)}/commits").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    found: dict[int, str] = {}
    for r in rows:
        if r["version"] is None or r["path"] is None:
            continue
        v = int(r["version"])
        found[v] = min(found.get(v, r["path"]), r["path"])
    return found


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of the table whose write has committed, ascending."""
    return sorted(committed_paths(spark, root))


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest committed version (below ``before`` when given), or None."""
    found = [v for v in committed_versions(spark, root) if before is None or v < before]
    return found[-1] if found else None


def attempt_path(root: str, version: int) -> str:
    """A new, unused data folder for one attempt at writing ``version``."""
    return f"{_root(root)}/data/v={version}/{uuid.uuid4().hex}"


def commit_version(spark: SparkSession, root: str, version: int, path: str) -> None:
    """Write the commit record of a version whose data is already written at ``path``."""
    attempt = path.rstrip("/").rsplit("/", 1)[-1]
    record = spark.range(1).select(
        F.lit(version).cast("long").alias("version"), F.lit(path).alias("path")
    )
    record.coalesce(1).write.json(f"{_root(root)}/commits/v={version}-{attempt}")


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as a new attempt at ``version`` and commit it; returns its folder."""
    path = attempt_path(root, version)
    df.write.parquet(path)
    commit_version(df.sparkSession, root, version, path)
    return path


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(committed_paths(spark, root)[version])


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version; an error when none is committed."""
    paths = committed_paths(spark, root)
    if not paths:
        raise ValueError(f"no committed version under {root}")
    return spark.read.parquet(paths[max(paths)])
