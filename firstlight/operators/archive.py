"""Archive operators: de-duplication, delivery accounting and the typed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.functions.ids import decode_packed_id
from firstlight.functions.lines import discovery_mark, obs_type, station_field
from firstlight.functions.times import utc_year
from firstlight.operators.decode import usable_lines, with_reason


def deduplicate(logs: DataFrame) -> DataFrame:
    """One row per layout and distinct text: first receipt, its delivery, copies.

    ``received_at`` is the least receipt time and ``batch_id`` the smallest
    delivery among the rows received then (one ``min`` over a struct, so a
    line repeated across many deliveries folds map-side).
    """
    agg = logs.groupBy("layout", "value").agg(
        F.min(F.struct("received_at", "batch_id")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "layout", "value", F.col("first.received_at").alias("received_at"), F.col("first.batch_id").alias("batch_id"), "copies"
    )


def duplicate_lines(logs: DataFrame) -> DataFrame:
    """Texts found in two or more rows of a log: occurrences, deliveries, first receipt."""
    agg = logs.groupBy("layout", "value").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("batch_id").alias("deliveries"),
        F.min("received_at").alias("first_received"),
    )
    return agg.where(F.col("occurrences") >= 2)


def delivery_report(logs: DataFrame) -> DataFrame:
    """Per delivery: size per log, distinct texts, exact repeats and undecodable rows.

    Rows fold to one per delivery and text, with the few times at which the
    delivery arrived, then to deliveries. Both steps combine before they
    shuffle, and texts are checked once each.
    """
    texts = logs.groupBy("batch_id", "layout", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("received_at").alias("arrivals"),
        F.max(F.col("received_at").isNull().cast("int")).alias("undated"),
    )
    texts = with_reason(texts).withColumn("bad", F.col("reason").isNotNull().cast("long"))
    is_n = F.col("layout") == F.lit("numbered")
    return texts.groupBy("batch_id").agg(
        F.min(F.array_min("arrivals")).alias("received_at"),
        F.sum(F.when(is_n, F.col("rows")).otherwise(F.lit(0))).cast("long").alias("numbered_lines"),
        F.sum(F.when(~is_n, F.col("rows")).otherwise(F.lit(0))).cast("long").alias("unnumbered_lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("rows") - F.size("arrivals") - F.col("undated")).cast("long").alias("repeated_rows"),
        F.sum(F.col("rows") * F.col("bad")).cast("long").alias("bad_lines"),
    )


def decoded_archive(logs: DataFrame) -> DataFrame:
    """Typed, de-duplicated rows of every usable line: one per layout and text.

    Copies fold first, then each distinct text is decoded once. Spark moves
    the test for usable lines below the grouping, so others aren't shuffled.
    """
    texts = logs.groupBy("layout", "value").agg(F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("copies"))
    return usable_lines(texts).select(
        "layout",
        "value",
        decode_packed_id("packed_id").alias("id"),
        "ts",
        utc_year("ts").alias("year"),
        station_field("value").alias("station"),
        obs_type("value").alias("obs_type"),
        discovery_mark("value").alias("discovery"),
        "first_received",
        "copies",
    )
