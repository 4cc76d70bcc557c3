"""Streaming jobs: results after everything arrived, and restarts from a checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from firstlight.functions.lines import NUMBERED, station_field
from firstlight.operators.decode import usable_lines
from firstlight.plans import discovery, jobs
from firstlight.sources import versions
from firstlight.sources.logs import read_log_stream
from firstlight.sources.sinks import read_buckets
from firstlight.sources.tables import ArchiveTables
from firstlight.streaming import jobs as sjobs
from tests.helpers import multiset


def _land_deliveries(spark, t: ArchiveTables, landing: str, years: range) -> None:
    """Copy the numbered log's rows received in ``years`` into a landing folder, one folder per year."""
    from firstlight.functions.times import epoch_seconds, utc_year

    log = t.numbered().withColumn("ry", utc_year(epoch_seconds("received_at")))
    part = log.where(F.col("ry").between(years.start, years.stop - 1)).repartition("ry")
    part.write.mode("append").partitionBy("ry").parquet(landing)


def _stream(spark, landing):
    return read_log_stream(spark, landing + "/*/*.parquet", max_files_per_trigger=5)


def test_first_observations_survive_a_restart(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _land_deliveries(spark, t, landing, range(1998, 2012))
    sjobs.run_first_observations(_stream(spark, landing), table, ckpt)
    first_run = versions.latest_version(spark, table)
    _land_deliveries(spark, t, landing, range(2012, 2027))
    sjobs.run_first_observations(_stream(spark, landing), table, ckpt)
    assert versions.latest_version(spark, table) > first_run
    got = versions.read_latest(spark, table).collect()
    expected = discovery.first_observations(spark, sf001).collect()
    assert multiset(got) == multiset(expected)
    # A third run with nothing new changes nothing.
    sjobs.run_first_observations(_stream(spark, landing), table, ckpt)
    assert multiset(versions.read_latest(spark, table).collect()) == multiset(expected)


def test_year_split_stream_writes_each_line_once_across_restarts(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "buckets"), os.path.join(scratch, "ckpt")
    _land_deliveries(spark, t, landing, range(1998, 2010))
    sjobs.run_year_split(_stream(spark, landing), out, ckpt)
    _land_deliveries(spark, t, landing, range(2010, 2027))
    sjobs.run_year_split(_stream(spark, landing), out, ckpt)
    got = read_buckets(spark, out).collect()
    expected = jobs.year_buckets(t.numbered()).select("key", "value").collect()
    assert multiset(got) == multiset(expected)


def test_discovery_stream_matches_the_batch_table(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _land_deliveries(spark, t, landing, range(1998, 2027))
    sjobs.run_discovery_table(_stream(spark, landing), t.catalog(), table, ckpt)
    got = versions.read_latest(spark, table).collect()
    expected = jobs.discovery_table(t.numbered(), t.catalog(), NUMBERED).collect()
    assert multiset(got) == multiset(expected)


def test_station_hours_drop_only_late_lines(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    landing = os.path.join(scratch, "landing")
    _land_deliveries(spark, t, landing, range(1998, 2027))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    logs = _stream(spark, landing).select(F.lit(NUMBERED).alias("layout"), "*")
    sjobs.run_station_hour_counts(logs, out, ckpt)
    emitted = spark.read.parquet(out)
    total = emitted.agg(F.sum("lines")).first()[0]
    all_lines = usable_lines(t.numbered(), NUMBERED).where(station_field("value").isNotNull()).count()
    assert 0 < total <= all_lines
    assert emitted.groupBy("station", "hour_start").count().where("count > 1").count() == 0


def test_watermark_drops_lines_that_arrive_too_late(spark, scratch):
    import datetime

    from firstlight.sources.logs import LOG_SCHEMA as SCHEMA

    received = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)

    def line(day: str, station: str) -> str:
        return f"00433         C{day} 10 33 31.21 -42 05 04.6          19.6 c      {station}"

    # Made-up deliveries, one micro-batch each. Late rows are judged against
    # the watermark of the batch before, so the third delivery is the late one.
    first = [(line("2020 01 10.50000", "G96"), 1, received), (line("2020 01 20.50000", "G96"), 1, received)]
    second = [(line("2020 01 25.50000", "G96"), 2, received)]
    late = [(line("2020 01 10.50000", "G96"), 3, received)]
    landing = os.path.join(scratch, "landing")
    for name, rows in [("a", first), ("b", second), ("c", late)]:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
    stream = (
        spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing + "/*/*.parquet")
        .select(F.lit(NUMBERED).alias("layout"), "*")
    )
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    sjobs.run_station_hour_counts(stream, out, ckpt, delay="1 day")
    counts = {(r["hour_start"].day, r["lines"]) for r in spark.read.parquet(out).collect()}
    # The 10 January hour was closed before its late copy arrived, which is dropped.
    assert (10, 1) in counts and (10, 2) not in counts and (20, 1) in counts


def test_nightly_counts_survive_a_restart(spark, sf001, scratch):
    from firstlight.functions.lines import UNNUMBERED
    from firstlight.functions.times import epoch_seconds, utc_year

    t = ArchiveTables(spark, sf001)
    landing = {layout: os.path.join(scratch, layout) for layout in (NUMBERED, UNNUMBERED)}

    def land(years: range) -> None:
        for layout, path in landing.items():
            log = t.log(layout).withColumn("ry", utc_year(epoch_seconds("received_at")))
            part = log.where(F.col("ry").between(years.start, years.stop - 1)).repartition("ry")
            part.write.mode("append").partitionBy("ry").parquet(path)

    def stream():
        return _stream(spark, landing[NUMBERED]).select(F.lit(NUMBERED).alias("layout"), "*").unionByName(
            _stream(spark, landing[UNNUMBERED]).select(F.lit(UNNUMBERED).alias("layout"), "*")
        )

    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    land(range(1998, 2010))
    sjobs.run_nightly_counts(stream(), table, ckpt)
    land(range(2010, 2027))
    sjobs.run_nightly_counts(stream(), table, ckpt)
    got = versions.read_latest(spark, table).select("night", "numbered_lines", "unnumbered_lines").collect()
    expected = sjobs.nightly_counts(t.logs()).collect()
    assert multiset(got) == multiset(expected)


def test_command_line_stream_once(spark, sf001, scratch):
    from firstlight.__main__ import main

    t = ArchiveTables(spark, sf001)
    landing = os.path.join(scratch, "landing")
    _land_deliveries(spark, t, landing, range(1998, 2027))
    table = os.path.join(scratch, "table")
    args = ["stream-first", "--landing", landing + "/*/*.parquet", "--checkpoint", os.path.join(scratch, "ckpt"),
            "--table", table, "--max-files", "10", "--once", "--state-partitions", "4"]
    assert main(args) == 0
    got = versions.read_latest(spark, table).collect()
    assert multiset(got) == multiset(discovery.first_observations(spark, sf001).collect())
