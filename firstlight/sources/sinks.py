"""Writers, and the readers that take their output back.

Writers default to ``mode="errorifexists"``: replacing a folder is the
caller's explicit choice (``mode="overwrite"``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstlight.workspace import checkpointed

# CSV dialect for lossless round trips: RFC 4180 quoting (a quote inside a
# field is doubled), no trimming of outer blanks on either side, null written
# as an empty field and the empty string as "".
_CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = False) -> None:
    """Write ``df`` as CSV in column order, headerless unless ``header``."""
    df.write.options(**_CSV_OPTIONS).option("header", str(header).lower()).mode(mode).csv(path)


# Stands for a quoted empty field while reading; Spark would otherwise read
# it as null, like the unquoted empty field that stands for null.
_EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV written by :func:`write_csv` with an explicit schema.

    ``multiLine`` keeps quoted fields with line breaks intact. An unquoted
    empty field is null and a quoted one (``""``) the empty string.
    """
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def write_buckets(df: DataFrame, path: str, key: str = "key", mode: str = "errorifexists") -> None:
    """Write raw lines as text, one ``key=`` folder per bucket.

    ``df`` holds ``value`` and the bucket column. Rows are gathered by bucket
    first, and large buckets split over several tasks, so that the number of
    files follows the data and not the number of input tasks. Lines end in ``\\n`` only and keep any carriage
    return of their own.
    """
    df.select("value", key).hint("rebalance", key).write.partitionBy(key).option("lineSep", "\n").mode(mode).text(path)


def read_buckets(
    spark: SparkSession, path: str, keys: Iterable[int] | None = None, key: str = "key"
) -> DataFrame:
    """Raw lines of a bucketed archive as ``key INT, value STRING``.

    With ``keys``, the filter on the partition column prunes the scan to the
    chosen folders. An archive without lines has no folders and gives no rows.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    if key not in df.columns:
        df = df.withColumn(key, F.lit(None))
    df = df.select(F.col(key).cast("int").alias(key), "value")
    if keys is not None:
        df = df.where(F.col(key).isin(list(keys)))
    return df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    mode: str = "errorifexists",
    replace_partitions: bool = False,
) -> None:
    """Write a Parquet table.

    ``replace_partitions`` overwrites only the partitions present in ``df``
    and keeps the rest, so a re-run replaces what it writes.
    """
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def materialize(df: DataFrame, reliable: bool = False) -> DataFrame:
    """Keep an intermediate table for several actions.

    ``reliable=False`` caches it in executor memory and disk (recomputed
    from its lineage if an executor is lost); ``reliable=True`` writes it to
    the session's checkpoint folder and cuts the lineage, for long plans or
    iterative jobs.
    """
    return checkpointed(df) if reliable else df.persist(StorageLevel.MEMORY_AND_DISK)
