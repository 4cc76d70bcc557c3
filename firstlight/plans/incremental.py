"""Incremental maintenance of the first-observation table from yearly deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.ids import decode_valid_id
from firstlight.functions.lines import NUMBERED
from firstlight.functions.times import epoch_seconds, utc_year
from firstlight.operators.decode import usable_lines
from firstlight.operators.incremental import changed_first_times, merge_first_times
from firstlight.plans.sql import DECODED_LINES
from firstlight.sources import versions
from firstlight.sources.tables import ArchiveTables
from firstlight.workspace import checkpointed, fresh_folder

FIRST_INCREMENT_YEAR = 2020


def first_times_by_receipt_year(lines: DataFrame, layout: str = NUMBERED) -> DataFrame:
    """``receipt_year, id, first_ts``: least time per object among rows received each UTC year.

    One scan of the log and one partial aggregate; every increment is then a
    slice of this object-sized table instead of another pass over the lines.
    """
    usable = usable_lines(lines, layout).withColumn("receipt_year", utc_year(epoch_seconds("received_at")))
    per_year = usable.groupBy("receipt_year", "packed_id").agg(F.min("ts").alias("first_ts"))
    return per_year.select("receipt_year", decode_valid_id("packed_id").alias("id"), "first_ts")


def merge_yearly_increments(
    spark: SparkSession,
    per_year: DataFrame,
    table_root: str,
    first_year: int = FIRST_INCREMENT_YEAR,
    last_year: int | None = None,
) -> list[int]:
    """Merge one increment per receipt year into the table, in order.

    Rows received before ``first_year`` make one increment, labelled with the
    year before it. An increment that brings nothing new writes nothing, so a
    stopped run resumes where it was, a merged year can be given again, and
    rows that arrive late for one are merged like any others. Each change is
    committed as the next version. Returns the labels of those written.
    """
    start = first_year - 1
    labelled = per_year.withColumn("label", F.greatest("receipt_year", F.lit(start)))
    if last_year is not None:
        labelled = labelled.where(F.col("label") <= last_year)
    version = versions.latest_version(spark, table_root)
    written = []
    for label in sorted({start} | {r["label"] for r in labelled.select("label").distinct().collect()}):
        increment = labelled.where(F.col("label") == label).groupBy("id").agg(F.min("first_ts").alias("first_ts"))
        if version is None:
            table = increment.withColumn("set_in", F.lit(label).cast("int"))
        else:
            current = versions.read_version(spark, table_root, version)
            if changed_first_times(current, increment, label).isEmpty():
                continue
            table = merge_first_times(current, increment, label)
        version = 0 if version is None else version + 1
        versions.write_version(table, table_root, version)
        written.append(label)
    return written


def incremental_discovery_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First observations of the numbered log kept by yearly merges (2020 onwards)."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "first-obs-merge")
    per_year = checkpointed(first_times_by_receipt_year(t.numbered()))
    merge_yearly_increments(spark, per_year, root)
    return versions.read_latest(spark, root).select("id", "first_ts", "set_in")


INCREMENTAL_DISCOVERY_MERGE_SQL = f"""
WITH {DECODED_LINES},
first AS (SELECT id, min(ts) AS first_ts FROM usable WHERE layout = 'numbered' GROUP BY id),
earliest AS (
    SELECT u.id, min(u.received_at) AS received_at
    FROM usable u JOIN first f ON u.id = f.id AND u.ts = f.first_ts
    WHERE u.layout = 'numbered' GROUP BY u.id
)
SELECT f.id, f.first_ts,
       CAST(greatest(year(make_timestamp(CAST(epoch(e.received_at) AS BIGINT) * 1000000)), 2019) AS INTEGER) AS set_in
FROM first f JOIN earliest e ON e.id = f.id
"""
