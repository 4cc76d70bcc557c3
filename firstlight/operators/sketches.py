"""Distinct counts kept current from small stored sketches.

Each delivery leaves one sketch of its objects per station and receipt year.
Sketches of any deliveries merge into the sketch of all their objects, so a
new delivery needs no look at earlier lines. Merging a sketch twice changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.lines import station_field
from firstlight.operators.decode import usable_lines
from firstlight.sources import versions

# 2**14 registers: a standard error of about 0.8 percent, and 16 KB at most for a full sketch.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = "batch_id BIGINT, station STRING, year INT, objects BINARY"


def delivery_summaries(logs: DataFrame) -> DataFrame:
    """``batch_id, station, year, objects``: a sketch of the objects in each delivery's decodable lines.

    An object is a layout and packed id; the year is that of the receipt, in UTC.
    """
    lines = usable_lines(logs).withColumn("station", station_field("value")).where(F.col("station").isNotNull())
    year = F.year(F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")))
    return lines.groupBy("batch_id", "station", year.alias("year")).agg(
        F.hll_sketch_agg(F.concat("layout", F.lit(":"), "packed_id"), SKETCH_SIZE).alias("objects")
    )


def read_summaries(spark: SparkSession, table_root: str) -> DataFrame:
    """All summaries stored under ``table_root``."""
    paths = versions.committed_paths(spark, table_root)
    if not paths:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*[paths[v] for v in sorted(paths)])


def add_deliveries(logs: DataFrame, table_root: str) -> None:
    """Store the summaries of the deliveries in ``logs`` with one commit.

    A summary that is stored already is left out, so adding a delivery again
    adds nothing. One that brings further objects is stored beside the first.
    """
    spark = logs.sparkSession
    new = delivery_summaries(logs)
    held = read_summaries(spark, table_root)
    keys = ["batch_id", "station", "year"]
    known = held.groupBy(*keys).agg(F.hll_union_agg("objects").alias("known"))
    total = F.hll_sketch_estimate(F.hll_union("known", "objects"))
    fresh = new.join(known, keys, "left").where(F.col("known").isNull() | (total > F.hll_sketch_estimate("known")))
    latest = versions.latest_version(spark, table_root)
    versions.write_version(fresh.select(*keys, "objects"), table_root, 0 if latest is None else latest + 1)


def object_counts(summaries: DataFrame) -> DataFrame:
    """``station, year, objects, objects_so_far``: estimates from stored summaries alone.

    ``objects`` counts those in lines received in that year, ``objects_so_far``
    those up to its end. A station has one row per calendar year, so the
    running merge of its sketches is short.
    """
    yearly = summaries.groupBy("station", "year").agg(F.hll_union_agg("objects").alias("sketch"))
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("station").orderBy("year"))
    return yearly.select(
        "station", "year", F.hll_sketch_estimate("sketch").alias("objects"), F.hll_sketch_estimate(so_far).alias("objects_so_far")
    )
