"""Streams that keep state over time: lost objects, and new orbits matched with new lines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from firstlight.functions.catalog import catalog_key
from firstlight.functions.ids import decode_valid_id
from firstlight.operators.decode import usable_lines
from firstlight.operators.feed import parse_feed
from firstlight.streaming.jobs import _run, _start, _trigger

#: An object without an observation for this many seconds is lost.
LOST_AFTER = 1000 * 86400


def lost_objects(logs: DataFrame, lost_after: int = LOST_AFTER) -> DataFrame:
    """Streaming ``layout, id, lost_at, last_ts``: one row each time an object becomes lost.

    ``logs`` is a stream of both logs in order of ``received_at``. Per object
    the state holds its latest observation and whether it is lost. A timer goes
    off when the archive's clock, the latest receipt of any line, reaches the
    moment at which the object is lost. A line that is recent enough when it
    arrives ends that; an old one doesn't.
    """
    # Each line comes twice: once to move the clock, and once, without a time of its own, to be used.
    # Spark drops lines behind the watermark; those without a time are never late.
    ticking = logs.withColumn("clock", F.explode(F.array(F.col("received_at"), F.lit(None).cast("timestamp"))))
    ticking = ticking.withWatermark("clock", "0 seconds").withColumn("value", F.when(F.col("clock").isNull(), F.col("value")))
    lines = usable_lines(ticking).select("layout", "packed_id", "ts", F.unix_micros("received_at").alias("received"), "clock")

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerts: list[tuple[int, int]] = []
        last, lost = state.get if state.exists else (None, False)
        if not state.hasTimedOut:
            latest: dict[int, int] = {}
            for rows in batches:
                for received, ts in rows.groupby("received")["ts"].max().items():
                    latest[received] = max(ts, latest.get(received, ts))
            for received, ts in sorted(latest.items()):
                if last is not None and not lost and (last + lost_after) * 1_000_000 < received:
                    alerts.append(((last + lost_after) * 1_000_000, last))
                    lost = True
                last = int(ts) if last is None else max(last, int(ts))
                still = (last + lost_after) * 1_000_000 <= received
                if still and not lost:
                    alerts.append((received, last))
                lost = still
        due = (last + lost_after) * 1000
        if not lost and due <= state.getCurrentWatermarkMs():
            alerts.append((due * 1000, last))
            lost = True
        state.update((last, lost))
        if not lost:
            state.setTimeoutTimestamp(due - 1)  # timers go off once the clock is past them
        if alerts:
            yield pd.DataFrame([(*key, *a) for a in alerts], columns=["layout", "packed_id", "lost_at", "last_ts"])

    found = lines.groupBy("layout", "packed_id").applyInPandasWithState(
        watch, "layout string, packed_id string, lost_at bigint, last_ts bigint", "last_ts bigint, lost boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select("layout", decode_valid_id("packed_id").alias("id"), F.timestamp_micros("lost_at").alias("lost_at"), "last_ts")


#: Orbits and lines match when they arrive within this many hours of each other.
MATCH_HOURS = 30 * 24
#: How far a source may hand on its rows out of order.
DISORDER = "1 day"


def orbits_with_lines(feed: DataFrame, logs: list[DataFrame]) -> DataFrame:
    """Streaming pairs of newly published orbits and lines of the same object that arrive within 30 days.

    ``logs`` are streams with ``layout``. Every source has a watermark of its
    own and the slowest of them counts, so it doesn't matter which side comes
    first or which source is ahead. Rows leave the state once nothing that may
    still arrive can match them.
    """
    orbits = parse_feed(feed.withWatermark("published_at", DISORDER)).accepted
    orbits = orbits.select("feed_file", "line_no", "published_at", catalog_key().alias("id")).where(F.col("id").isNotNull())
    parts = [usable_lines(x.withWatermark("received_at", DISORDER), readable=True) for x in logs]
    lines = parts[0]
    for more in parts[1:]:
        lines = lines.unionByName(more)
    lines = lines.select(F.col("id").alias("line_id"), "layout", "value", "batch_id", "received_at")
    hours = F.expr(f"INTERVAL '{MATCH_HOURS}' HOUR")
    near = (F.col("received_at") >= F.col("published_at") - hours) & (F.col("received_at") <= F.col("published_at") + hours)
    return orbits.join(lines, (F.col("id") == F.col("line_id")) & near).drop("line_id")


def append_to_table(
    rows: DataFrame, path: str, checkpoint: str, available_now: bool = True, wait: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table; a restart neither loses nor repeats rows."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(_start(_trigger(writer, available_now), state_partitions, rows.sparkSession, path), wait)
