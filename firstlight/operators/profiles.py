"""Per-object, per-station and per-year profiles of decoded lines.

Inputs are usable lines (see :func:`firstlight.operators.decode.usable_lines`)
with ``layout, value, packed_id, ts``. Objects are grouped by packed id and
decoded afterwards, once per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstlight.functions.ids import decode_packed_id
from firstlight.functions.lines import obs_type, station_field
from firstlight.functions.positions import (
    has_position,
    has_ra,
    separation_arcsec,
    valid_dec_degrees,
    valid_ra_degrees,
)
from firstlight.functions.times import epoch_day, utc_date, utc_year


def with_station(lines: DataFrame) -> DataFrame:
    return lines.withColumn("station", station_field("value"))


def object_stats(usable: DataFrame) -> DataFrame:
    """Per layout and object: line counts, first and last time, nights, arc in days.

    Lines fold to object and night first; equal lines share both, so the
    distinct lines of an object are the sum over its nights.
    """
    nightly = usable.groupBy("layout", "packed_id", epoch_day("ts").alias("night")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("value").alias("distinct_lines"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    agg = nightly.groupBy("layout", "packed_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("distinct_lines").alias("distinct_lines"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("nights"),
    )
    return agg.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        "lines",
        "distinct_lines",
        "first_ts",
        "last_ts",
        "nights",
        (epoch_day("last_ts") - epoch_day("first_ts")).cast("int").alias("arc_days"),
    )


def tracklets(usable: DataFrame) -> DataFrame:
    """One row per layout, object, station (null included) and UTC night."""
    agg = with_station(usable).groupBy("layout", "packed_id", "station", utc_date("ts").alias("night")).agg(
        F.count_distinct("value").alias("lines"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return agg.select(
        "layout", decode_packed_id("packed_id").alias("id"), "station", "night", "lines", "first_ts", "last_ts"
    )


def station_activity(usable: DataFrame) -> DataFrame:
    """Per station and UTC year: lines, objects (layout and id) and nights.

    Lines fold to station, object and night first; only those rows are
    counted in two ways.
    """
    lines = with_station(usable).where(F.col("station").isNotNull())
    visits = lines.groupBy(
        "station", utc_year("ts").alias("year"), epoch_day("ts").alias("night"), "layout", "packed_id"
    ).agg(F.count(F.lit(1)).alias("lines"))
    return visits.groupBy("station", "year").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("layout", "packed_id").alias("objects"),
        F.count_distinct("night").alias("nights"),
    )


def observations_per_year(usable: DataFrame) -> DataFrame:
    """Per layout and UTC year: lines, distinct texts, distinct objects.

    Lines fold to one row per object and year first; equal lines name the
    same object, so distinct texts add up.
    """
    per_object = usable.groupBy("layout", utc_year("ts").alias("year"), "packed_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("value").alias("distinct_lines")
    )
    return per_object.groupBy("layout", "year").agg(
        F.sum("lines").alias("lines"),
        F.sum("distinct_lines").alias("distinct_lines"),
        F.count(F.lit(1)).alias("objects"),
    )


def obs_type_by_year(usable: DataFrame) -> DataFrame:
    """Per UTC year and observation type (column 15 as written): lines, distinct texts."""
    return usable.groupBy(utc_year("ts").alias("year"), obs_type("value").alias("obs_type")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("layout", "value").alias("distinct_lines")
    )


def longest_gaps(usable: DataFrame) -> DataFrame:
    """Longest stretch between consecutive observed UTC dates, per object.

    Lines fold to distinct ``(object, day)`` first, so the window over an
    object holds one row per observed day: at most the days in the observed
    date range, however many lines a hot object has. Ties keep the earliest
    gap.
    """
    days = usable.select("layout", "packed_id", epoch_day("ts").alias("day")).distinct()
    order = Window.partitionBy("layout", "packed_id").orderBy("day")
    gaps = days.withColumn("prev", F.lag("day").over(order)).where(F.col("prev").isNotNull())
    best = gaps.groupBy("layout", "packed_id").agg(
        F.min(F.struct((F.col("prev") - F.col("day")).alias("neg_gap"), F.col("prev").alias("start"))).alias("b")
    )
    return best.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        (-F.col("b.neg_gap")).cast("int").alias("gap_days"),
        F.date_from_unix_date(F.col("b.start")).alias("gap_start"),
        F.date_from_unix_date(F.col("b.start") - F.col("b.neg_gap")).alias("gap_end"),
    )


def tracklet_motion(usable: DataFrame) -> DataFrame:
    """Apparent motion across each tracklet (object, station, UTC night).

    The earliest and latest positioned lines of a tracklet give the arc in
    arcseconds and the rate in arcseconds per minute; tracklets with fewer
    than two distinct times have no row. Deleted observations (type ``X``)
    and lines without a valid position are left out. Lines at the same time
    fold first (the smallest position at that time for the start, the
    greatest for the end), then each tracklet keeps its first and last
    time: two partial aggregates over narrow rows.
    """
    keys = ["layout", "packed_id", "station", "night"]
    # Filter on the pattern tests first, then parse each position once.
    positioned = (
        with_station(usable)
        .where((obs_type("value") != F.lit("X")) & has_position("value"))
        .withColumn("ra", valid_ra_degrees("value"))
        .withColumn("dec", valid_dec_degrees("value"))
        .withColumn("night", utc_date("ts"))
    )
    per_time = positioned.groupBy(*keys, "ts").agg(
        F.min(F.struct("ra", "dec")).alias("lo"), F.max(F.struct("ra", "dec")).alias("hi")
    )
    ends = per_time.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("times"),
        F.min(F.struct("ts", "lo")).alias("a"),
        F.max(F.struct("ts", "hi")).alias("b"),
    )
    ends = ends.where(F.col("times") >= 2)
    arc = separation_arcsec(F.col("a.lo.ra"), F.col("a.lo.dec"), F.col("b.hi.ra"), F.col("b.hi.dec"))
    minutes = (F.col("b.ts") - F.col("a.ts")) / 60
    return ends.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        "station",
        "night",
        "times",
        F.col("a.ts").alias("first_ts"),
        F.col("b.ts").alias("last_ts"),
        arc.alias("arc_arcsec"),
        (arc / minutes).alias("rate_arcsec_per_min"),
    )


def arc_growth(usable: DataFrame) -> DataFrame:
    """Per object and UTC receipt year: the observed arc over everything received so far.

    Lines fold to one row per object and receipt year (least and greatest
    time, line count), then running minimum and maximum over the receipt
    years of each object give the arc known at the end of each year. The
    window per object holds one row per receipt year, so its size is
    bounded by the calendar however many lines an object has.
    """
    received = usable.withColumn("receipt_year", utc_year(F.unix_seconds("received_at")))
    per_year = received.groupBy("layout", "packed_id", "receipt_year").agg(
        F.min("ts").alias("year_first"), F.max("ts").alias("year_last"), F.count(F.lit(1)).alias("new_lines")
    )
    so_far = Window.partitionBy("layout", "packed_id").orderBy("receipt_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_ts = F.min("year_first").over(so_far)
    last_ts = F.max("year_last").over(so_far)
    return per_year.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        F.col("receipt_year").cast("int").alias("receipt_year"),
        "new_lines",
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        (epoch_day(last_ts) - epoch_day(first_ts)).cast("int").alias("arc_days"),
    )


def station_precision(usable: DataFrame) -> DataFrame:
    """Per station and UTC year: how many decimals its times and right ascensions carry.

    The time's decimals are the non-blank characters after the day's
    decimal point (columns 27-32, the sixth decimal included); the right
    ascension's are those after the seconds' point (columns 42-44), counted
    on lines whose right ascension is valid. Averages and the maximum show
    how a station's astrometry sharpened over the years.
    """
    lines = with_station(usable).where(F.col("station").isNotNull() & has_ra("value"))
    time_decimals = F.length(F.rtrim(F.substring("value", 27, 6)))
    ra_decimals = F.when(
        F.substring("value", 41, 1) == F.lit("."), F.length(F.rtrim(F.substring("value", 42, 3)))
    ).otherwise(F.lit(0))
    return lines.groupBy("station", utc_year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(time_decimals).alias("mean_time_decimals"),
        F.max(time_decimals).cast("int").alias("max_time_decimals"),
        F.avg(ra_decimals).alias("mean_ra_decimals"),
        F.max(ra_decimals).cast("int").alias("max_ra_decimals"),
    )


def station_followup(usable: DataFrame) -> DataFrame:
    """Per station: how soon after an object's first observation anywhere it observed it.

    Lines fold to each object's first time at each station. The least of
    these is its first time anywhere; the window that finds it holds one row
    per station. The delays in whole days are summarised per station:
    objects observed, objects it saw first (delay 0, ties shared), mean and
    greatest delay. All aggregates are decomposable, so a station observing
    a quarter of all objects costs one partial row per task.
    """
    at_station = with_station(usable).groupBy("layout", "packed_id", "station").agg(F.min("ts").alias("station_ts"))
    anywhere = Window.partitionBy("layout", "packed_id")
    delays = (
        at_station.withColumn("first_ts", F.min("station_ts").over(anywhere))
        .where(F.col("station").isNotNull())
        .withColumn("delay_days", F.floor((F.col("station_ts") - F.col("first_ts")) / 86400).cast("long"))
    )
    return delays.groupBy("station").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum((F.col("station_ts") == F.col("first_ts")).cast("long")).alias("first_observer"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def observing_sessions(usable: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Runs of observed UTC nights per object, broken where nights are more than ``max_gap_days`` apart.

    Lines fold once, to one row per object, night and station. A window over
    these rows of each object, in order of nights, numbers the sessions; its
    size is bounded by the calendar and the stations, not by the lines.
    """
    visits = with_station(usable).groupBy("layout", "packed_id", epoch_day("ts").alias("day"), "station").agg(
        F.count(F.lit(1)).alias("lines")
    )
    order = Window.partitionBy("layout", "packed_id").orderBy("day", "station")
    since = F.col("day") - F.lag("day").over(order)
    numbered = (
        visits.withColumn("since", since)
        .withColumn("starts", F.col("since").isNull() | (F.col("since") > max_gap_days))
        .withColumn("session", F.sum(F.col("starts").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    sessions = numbered.groupBy("layout", "packed_id", "session").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum((F.col("starts") | (F.col("since") > 0)).cast("long")).alias("nights"),
        F.sum("lines").alias("lines"),
        F.count_distinct("station").alias("stations"),
    )
    return sessions.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        F.col("session").cast("int").alias("session"),
        F.date_from_unix_date("first_day").alias("first_night"),
        F.date_from_unix_date("last_day").alias("last_night"),
        "nights",
        "lines",
        "stations",
    )


def top_n(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n as ``rank``.

    ``orderBy().limit()`` plans as a per-task top-n with one small merge, so
    only ``n`` rows per task cross the network.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
