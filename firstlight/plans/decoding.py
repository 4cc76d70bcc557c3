"""Queries that expose the line decoding itself: slices, ids, times, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.lines import DATE_OFFSET, date_field
from firstlight.functions.times import (
    event_seconds,
    is_valid_date,
    valid_event_seconds,
)
from firstlight.operators import decode
from firstlight.plans.sql import DECODED_LINES
from firstlight.sources.sinks import write_table
from firstlight.sources.tables import ArchiveTables
from firstlight.workspace import fresh_folder


def observation_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw logs as delivered, with their layout; nothing trimmed or decoded."""
    return ArchiveTables(spark, tables_dir).logs()


def slice_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed id and date text of every line of both logs."""
    logs = ArchiveTables(spark, tables_dir).logs()
    return decode.slice_observations(logs).select("layout", "value", "packed_id", "date_text")


def normalize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable id of every distinct id field text per layout (null when it does not decode).

    Distinct texts first, then one decode per text: the partial aggregate
    folds a hot object's lines before the shuffle.
    """
    logs = ArchiveTables(spark, tables_dir).logs()
    fields = decode.slice_observations(logs).select("layout", "packed_id").distinct()
    return decode.normalize_ids(fields)


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds of every numbered line's date (null when invalid), line by line."""
    lines = ArchiveTables(spark, tables_dir).numbered()
    return lines.select("value", event_seconds("value", DATE_OFFSET).alias("ts"))


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC ISO time, weekday and year of every distinct valid date text of both logs."""
    logs = ArchiveTables(spark, tables_dir).logs()
    # Invalid dates are dropped before the distinct, so they never reach the shuffle.
    texts = logs.where(is_valid_date("value", DATE_OFFSET)).select(date_field("value").alias("date_text")).distinct()
    dated = texts.withColumn("ts", valid_event_seconds("date_text"))
    return decode.with_year(decode.with_weekday(decode.with_iso_time(dated)))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine every line whose id or date does not decode, with the reason.

    The quarantine is written as a table in a fresh folder and read back.
    """
    logs = ArchiveTables(spark, tables_dir).logs()
    bad = decode.malformed_lines(logs).select("layout", "value", "batch_id", "received_at", "reason")
    path = fresh_folder(spark, "quarantine") + "/lines"
    write_table(bad, path, partition_by=("layout",))
    return spark.read.schema(bad.schema).parquet(path).select(bad.columns)


def line_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable lines per layout and reason, counted with and without repeats."""
    logs = ArchiveTables(spark, tables_dir).logs()
    return (
        decode.malformed_lines(logs)
        .groupBy("layout", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("value").alias("distinct_lines"))
    )


OBSERVATION_SCAN_SQL = """
SELECT 'numbered' AS layout, value, batch_id, received_at FROM numbered_obs
UNION ALL
SELECT 'unnumbered' AS layout, value, batch_id, received_at FROM unnumbered_obs
"""

SLICE_OBSERVATIONS_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, value, packed_id, date_text FROM decoded
"""

NORMALIZE_IDS_SQL = f"""
WITH {DECODED_LINES}
SELECT DISTINCT layout, packed_id, id FROM decoded
"""

EVENT_TIME_SQL = f"""
WITH {DECODED_LINES}
SELECT value, ts FROM decoded WHERE layout = 'numbered'
"""

DATE_PARTS_SQL = f"""
WITH {DECODED_LINES},
texts AS (SELECT DISTINCT date_text, ts FROM decoded WHERE ts IS NOT NULL)
SELECT date_text, ts,
       strftime(make_timestamp(ts * 1000000), '%Y-%m-%dT%H:%M:%S') AS iso,
       CAST(isodow(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS INTEGER) AS weekday,
       CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS INTEGER) AS year
FROM texts
"""

MALFORMED_LINES_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, value, batch_id, received_at,
       CASE WHEN id IS NULL THEN 'bad_id' ELSE 'bad_date' END AS reason
FROM decoded WHERE id IS NULL OR ts IS NULL
"""

LINE_ERROR_SUMMARY_SQL = f"""
WITH bad AS ({MALFORMED_LINES_SQL})
SELECT layout, reason, count(*) AS lines, count(DISTINCT value) AS distinct_lines FROM bad GROUP BY 1, 2
"""

