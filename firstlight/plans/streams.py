"""Streaming queries over the archive's logs, run to completion over what has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.lines import NUMBERED, UNNUMBERED
from firstlight.plans.sql import DECODED_LINES, FEED_ACCEPTED
from firstlight.sources import versions
from firstlight.sources.logs import with_layout
from firstlight.sources.sinks import read_buckets
from firstlight.sources.tables import ArchiveTables
from firstlight.streaming import alerts, jobs
from firstlight.workspace import fresh_folder


def _state_partitions(spark: SparkSession) -> int | None:
    """State partitions for a new stream: the cluster's default parallelism."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return None


def _both_logs_stream(t: ArchiveTables) -> DataFrame:
    return with_layout(t.log_stream(NUMBERED), NUMBERED).unionByName(
        with_layout(t.log_stream(UNNUMBERED), UNNUMBERED)
    )


def streaming_first_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the numbered log into an upserted first-observation table; return the table."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "stream-first-obs")
    lines = t.log_stream(NUMBERED)
    jobs.quarantine_stream(lines, NUMBERED, f"{root}/quarantine", f"{root}/checkpoints/quarantine")
    jobs.run_first_observations(
        lines, f"{root}/table", f"{root}/checkpoints/table", state_partitions=_state_partitions(spark)
    )
    return versions.read_latest(spark, f"{root}/table").select("id", "first_ts")


def streaming_year_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the numbered log into year buckets; count the committed lines per bucket."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "stream-year-split")
    jobs.run_year_split(t.log_stream(NUMBERED), f"{root}/buckets", f"{root}/checkpoints/buckets")
    return read_buckets(spark, f"{root}/buckets").groupBy("key").agg(F.count(F.lit(1)).alias("lines"))


def streaming_discovery_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the numbered log into a discovery table joined to the catalog; return the table."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "stream-discovery")
    jobs.run_discovery_table(
        t.log_stream(NUMBERED), t.catalog(), f"{root}/table", f"{root}/checkpoints/table",
        state_partitions=_state_partitions(spark),
    )
    return versions.read_latest(spark, f"{root}/table")


def streaming_nightly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both logs into per-night line counts; return the table."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "stream-nightly")
    jobs.run_nightly_counts(
        _both_logs_stream(t), f"{root}/table", f"{root}/checkpoints/table", state_partitions=_state_partitions(spark)
    )
    return versions.read_latest(spark, f"{root}/table").select("night", "numbered_lines", "unnumbered_lines")


def watermarked_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both logs into closed station-hour counts; return what was emitted."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "stream-station-hours")
    jobs.run_station_hour_counts(
        _both_logs_stream(t), f"{root}/counts", f"{root}/checkpoints/counts", state_partitions=_state_partitions(spark)
    )
    return spark.read.parquet(f"{root}/counts")


def _appended(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Run a stream over what has arrived and return the table that it appended to."""
    root = fresh_folder(spark, name)
    alerts.append_to_table(rows, f"{root}/table", f"{root}/checkpoint", state_partitions=_state_partitions(spark))
    return spark.read.schema(rows.schema).parquet(f"{root}/table")


def lost_object_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both logs and raise an alert each time an object becomes lost."""
    return _appended(spark, alerts.lost_objects(_both_logs_stream(ArchiveTables(spark, tables_dir))), "stream-lost-objects")


def new_orbit_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and both logs and pair new orbits with lines that arrive about the same time."""
    t = ArchiveTables(spark, tables_dir)
    logs = [with_layout(t.log_stream(x), x) for x in (NUMBERED, UNNUMBERED)]
    return _appended(spark, alerts.orbits_with_lines(t.feed_stream(), logs), "stream-new-orbits")


STREAMING_NIGHTLY_COUNTS_SQL = f"""
WITH {DECODED_LINES}
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) AS night,
       count(*) FILTER (WHERE layout = 'numbered') AS numbered_lines,
       count(*) FILTER (WHERE layout = 'unnumbered') AS unnumbered_lines
FROM usable GROUP BY 1
"""

# An object is lost from 1000 days after its latest observation, as known at each receipt, until a recent line comes.
LOST_OBJECT_ALERTS_SQL = f"""
WITH {DECODED_LINES},
receipts AS (
    SELECT layout, id, epoch_us(received_at::TIMESTAMPTZ) AS received, max(ts) AS ts FROM usable GROUP BY ALL
),
known AS (
    SELECT layout, id, received, max(ts) OVER w AS last_ts,
           lead(received) OVER (PARTITION BY layout, id ORDER BY received) AS until
    FROM receipts WINDOW w AS (PARTITION BY layout, id ORDER BY received)
),
clock AS (SELECT max(epoch_us(received_at::TIMESTAMPTZ)) AS now FROM logs),
spans AS (
    SELECT layout, id, received, last_ts, until, greatest(received, (last_ts + 86400000) * 1000000) AS lost_from,
           (last_ts + 86400000) * 1000000 < coalesce(until, now + 1) AS lost
    FROM known, clock
),
marked AS (
    SELECT *, lag(lost) OVER (PARTITION BY layout, id ORDER BY received) AND lost_from = received AS goes_on FROM spans
)
SELECT layout, id, make_timestamp(lost_from) AS lost_at, last_ts FROM marked WHERE lost AND NOT coalesce(goes_on, false)
"""

NEW_ORBIT_OBSERVATIONS_SQL = f"""
WITH {DECODED_LINES}, {FEED_ACCEPTED},
orbits AS (
    SELECT feed_file, line_no, published_at, CASE WHEN Number IS NOT NULL
        THEN substr(Number, 2, greatest(length(Number) - 2, 0)) ELSE Principal_desig END AS id
    FROM accepted
)
SELECT o.feed_file, o.line_no, o.published_at, o.id, u.layout, u.value, u.batch_id, u.received_at
FROM orbits o JOIN usable u ON u.id = o.id
WHERE abs(epoch_us(u.received_at::TIMESTAMPTZ) - epoch_us(o.published_at::TIMESTAMPTZ)) <= 30 * 86400000000
"""
