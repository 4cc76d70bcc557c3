"""Streaming versions of the first-observation, discovery, split and count jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firstlight.functions.ids import decode_valid_id
from firstlight.functions.lines import NUMBERED, station_field
from firstlight.functions.times import epoch_day
from firstlight.operators.catalog import ELEMENT_COLUMNS, join_catalog, with_catalog_id
from firstlight.operators.decode import malformed_lines, usable_lines
from firstlight.plans.jobs import year_buckets
from firstlight.sources import versions
from firstlight.sources.catalog import CATALOG_COLUMNS


def _start(writer, state_partitions: int | None, session, path: str | None = None) -> StreamingQuery:
    """Start a streaming query, fixing its number of state partitions when given.

    A stream keeps the shuffle partition count it first ran with in its
    checkpoint, so it is chosen here deliberately: the session setting is
    changed only while the query starts (the query takes a copy of the
    session's settings) and restored at once.
    """
    key = "spark.sql.shuffle.partitions"
    previous = session.conf.get(key)
    if state_partitions is not None:
        session.conf.set(key, str(state_partitions))
    try:
        return writer.start(path) if path is not None else writer.start()
    finally:
        session.conf.set(key, previous)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def upsert_into(table_root: str, key: list[str], as_rows: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """A ``foreachBatch`` function that upserts each micro-batch into a versioned table.

    ``as_rows`` turns a batch into rows of the table; keys that get none lose
    their old row. The batch is kept while it is used, so that the state
    behind it is updated once.

    Version ``epoch_id`` is the previous committed version with the batch's
    keys replaced by the batch's rows. Re-running an epoch after a failure
    rebuilds the same version from the same inputs, so the sink is
    idempotent and a restart neither loses nor repeats an update.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            merged = as_rows(batch)
            base_version = versions.latest_version(spark, table_root, before=epoch_id)
            if base_version is not None:
                base = versions.read_version(spark, table_root, base_version)
                merged = base.join(batch.select(*key).distinct(), on=key, how="left_anti").unionByName(merged)
            versions.write_version(merged, table_root, epoch_id)
        finally:
            batch.unpersist()

    return apply


def quarantine_stream(
    lines: DataFrame, layout: str, path: str, checkpoint: str, available_now: bool = True, wait: bool = True
) -> StreamingQuery:
    """Append undecodable lines of a stream, with their reason, to a Parquet table."""
    bad = malformed_lines(lines, layout).withColumn("layout", F.lit(layout))
    writer = bad.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(_start(_trigger(writer, available_now), None, lines.sparkSession, path), wait)


def first_observation_updates(lines: DataFrame, layout: str = NUMBERED) -> DataFrame:
    """Streaming ``id, first_ts``: least decodable time per object, kept in state.

    In update mode each micro-batch emits the objects whose minimum was
    touched; late lines with earlier times lower it, repeats change nothing.
    """
    per_object = usable_lines(lines, layout).groupBy("packed_id").agg(F.min("ts").alias("first_ts"))
    return per_object.select(decode_valid_id("packed_id").alias("id"), "first_ts")


def run_first_observations(
    lines: DataFrame,
    table_root: str,
    checkpoint: str,
    layout: str = NUMBERED,
    available_now: bool = True,
    wait: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain the first-observation table (versioned, upserted by id) from a line stream."""
    writer = (
        first_observation_updates(lines, layout)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_into(table_root, ["id"]))
    )
    return _run(_start(_trigger(writer, available_now), state_partitions, lines.sparkSession), wait)


def run_discovery_table(
    lines: DataFrame,
    catalog: DataFrame,
    table_root: str,
    checkpoint: str,
    layout: str = NUMBERED,
    available_now: bool = True,
    wait: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the discovery table current as lines stream in.

    The stream keeps the least time per object in state; each micro-batch
    joins the objects it touched to the (static) catalog and replaces their
    rows in the versioned table, so a row moves when its first observation
    moves earlier.
    """
    keyed = with_catalog_id(catalog.select(*[c for c in CATALOG_COLUMNS if c in catalog.columns]))
    keyed = keyed.select("id", "Name", *ELEMENT_COLUMNS)

    def discovered(batch: DataFrame) -> DataFrame:
        return join_catalog(batch, keyed)

    writer = (
        first_observation_updates(lines, layout)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_into(table_root, ["id"], discovered))
    )
    return _run(_start(_trigger(writer, available_now), state_partitions, lines.sparkSession), wait)


def run_year_split(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    first_year: int = 2000,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append validly dated lines, byte for byte, to ``key=`` bucket folders.

    The file sink records each micro-batch's files in its own log, so a
    restarted batch never writes a line twice and readers see only
    committed files.
    """
    buckets = year_buckets(lines, first_year).select("value", "key")
    writer = (
        buckets.writeStream.format("text")
        .partitionBy("key")
        .option("lineSep", "\n")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(_trigger(writer, available_now).start(path), wait)


def nightly_counts(logs: DataFrame) -> DataFrame:
    """Streaming lines per UTC night, per log, over decodable lines; no watermark, so no line is late."""
    usable = usable_lines(logs)
    is_n = F.col("layout") == F.lit(NUMBERED)
    return usable.groupBy(F.date_from_unix_date(epoch_day("ts")).alias("night")).agg(
        F.sum(is_n.cast("long")).alias("numbered_lines"), F.sum((~is_n).cast("long")).alias("unnumbered_lines")
    )


def run_nightly_counts(
    logs: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    wait: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain per-night line counts of both logs, upserted by night."""
    writer = (
        nightly_counts(logs)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_into(table_root, ["night"]))
    )
    return _run(_start(_trigger(writer, available_now), state_partitions, logs.sparkSession), wait)


def station_hour_counts(logs: DataFrame, delay: str = "2 days") -> DataFrame:
    """Streaming lines per station and hour of observation, closed after a watermark.

    The event time is the observation time and the watermark trails the
    latest observation time seen by ``delay``. An hour is emitted, once,
    when the watermark passes its end; a line arriving in a later
    micro-batch with a time before the previous batch's watermark is
    dropped as too late.
    """
    usable = usable_lines(logs).withColumn("station", station_field("value")).where(F.col("station").isNotNull())
    timed = usable.withColumn("observed_at", F.timestamp_seconds("ts"))
    counts = (
        timed.withWatermark("observed_at", delay)
        .groupBy(F.window("observed_at", "1 hour").alias("hour"), "station")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.select(
        "station",
        F.col("hour.start").alias("hour_start"),
        F.col("hour.end").alias("hour_end"),
        "lines",
    )


def run_station_hour_counts(
    logs: DataFrame,
    path: str,
    checkpoint: str,
    delay: str = "2 days",
    available_now: bool = True,
    wait: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append closed station-hours to a Parquet table."""
    writer = (
        station_hour_counts(logs, delay)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    return _run(_start(_trigger(writer, available_now), state_partitions, logs.sparkSession, path), wait)
