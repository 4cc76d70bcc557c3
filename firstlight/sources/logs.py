"""Observation log readers.

A log holds one raw 80-column line per row. Lines are never trimmed, split
or decoded on read: blanks, tabs, non-ASCII characters and trailing carriage
returns stay as delivered, because every later operator slices by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstlight.functions.lines import NUMBERED, UNNUMBERED

# Declared schema of an archived log: the raw line, the delivery that carried
# it, and when the archive received that delivery.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived log (Parquet) with the declared schema, no inference."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text log, one row per line, as column ``value``.

    Lines split on ``\\n`` only, so a carriage return before it stays part of
    the line exactly as delivered.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder (or glob) of Parquet delivery files as a stream with the log schema.

    Files are picked up in the order they arrive; ``max_files_per_trigger``
    bounds how many one micro-batch takes.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_layout(df: DataFrame, layout: str) -> DataFrame:
    """Prefix a log with its layout name as column ``layout``."""
    return df.select(F.lit(layout).alias("layout"), *df.columns)


def read_logs(spark: SparkSession, numbered_path: str, unnumbered_path: str) -> DataFrame:
    """Both archived logs as one DataFrame: layout, value, batch_id, received_at."""
    return with_layout(read_log(spark, numbered_path), NUMBERED).unionByName(
        with_layout(read_log(spark, unnumbered_path), UNNUMBERED)
    )
