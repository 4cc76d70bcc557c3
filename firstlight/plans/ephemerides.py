"""Queries that compare observations with the positions that orbits predict."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.catalog import catalog_key
from firstlight.functions.ephemeris import angle, direction, julian_date, sun, to_equator, zenith
from firstlight.functions.ids import decode_valid_id
from firstlight.functions.lines import UNNUMBERED, station_field
from firstlight.functions.positions import has_position, valid_dec_degrees, valid_ra_degrees
from firstlight.operators import ephemeris as eph
from firstlight.operators import linking, orbits, profiles
from firstlight.functions.times import utc_date
from firstlight.operators.crosscheck import per_object, repeat_rows
from firstlight.operators.decode import usable_lines
from firstlight.sources.sinks import materialize, write_table
from firstlight.sources.tables import ArchiveTables
from firstlight.workspace import fresh_folder

# A magnitude with one or two decimals in columns 66-70.
MAGNITUDE_PATTERN = r"^[ 0-9][0-9][.][0-9][0-9 ]\z"
LAST_FRAME = datetime.date(2027, 1, 1)


def _positioned_lines(t: ArchiveTables) -> DataFrame:
    """Distinct decodable lines with a valid position: ``layout, value, packed_id, ts``."""
    lines = usable_lines(t.logs().where(has_position("value")))
    return lines.select("layout", "value", "packed_id", "ts").distinct()


def keyed_orbits(catalog: DataFrame, *columns: str) -> DataFrame:
    """Catalog records with a key: ``id``, the orbit's columns and those named."""
    return catalog.select(catalog_key().alias("id"), *eph.ORBIT_COLUMNS, *columns).where(F.col("id").isNotNull())


def ephemeris_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Angle between each observed position and the one that the object's orbit predicts.

    Every distinct line meets each catalog record of its object. Records that
    predict nothing give a null angle.
    """
    t = ArchiveTables(spark, tables_dir)
    lines = _positioned_lines(t).withColumn("id", decode_valid_id("packed_id"))
    predicted = eph.with_geocentric(lines.join(keyed_orbits(t.catalog()), "id"))
    observed = direction(valid_ra_degrees("value"), valid_dec_degrees("value"))
    return predicted.select("layout", "value", "id", angle(observed, eph.parts("geo")).alias("separation"))


def visibility_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines taken with the object below the station's horizon or with the Sun above it.

    Station codes have three characters, so the station table stays small
    enough to send to every task.
    """
    t = ArchiveTables(spark, tables_dir)
    lines = _positioned_lines(t).withColumn("station", station_field("value"))
    places = t.stations().select(F.col("code").alias("station"), "longitude", "rho_cos", "rho_sin")
    jd = julian_date("ts")
    up = zenith(jd, F.col("longitude"), F.col("rho_cos"), F.col("rho_sin"))
    observed = direction(valid_ra_degrees("value"), valid_dec_degrees("value"))
    angles = lines.join(F.broadcast(places), "station", "left").select(
        "layout", "value", "station", angle(up, observed).alias("zenith"), angle(up, to_equator(sun(jd))).alias("sun_zenith")
    )
    fault = F.when(F.col("zenith") > 90, "below_horizon").when(F.col("sun_zenith") < 90, "daylight")
    return angles.withColumn("fault", fault)


def similar_orbits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of catalogued objects on nearly the same orbit."""
    return orbits.similar_orbits(ArchiveTables(spark, tables_dir).catalog())


def _known_tracklets(t: ArchiveTables) -> DataFrame:
    """Unnumbered tracklets of objects with one orbit, with the directions that it predicts for their ends."""
    lines = usable_lines(t.logs().where(F.col("layout") == UNNUMBERED))
    tracklets = profiles.tracklets(lines).where(F.col("first_ts") < F.col("last_ts"))
    records = keyed_orbits(t.catalog())
    single = records.groupBy("id").agg(F.count(F.lit(1)).alias("records")).where("records = 1").select("id")
    known = tracklets.join(records.where(eph.predicts_position()).join(single, "id"), "id")
    for end in ("first", "last"):
        known = eph.with_geocentric(known, f"{end}_ts", end)
    return known.select("id", "station", "night", "first_ts", "last_ts", "first", "last")


def tracklet_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of tracklets, up to 15 nights apart, that their motion shows to be one object.

    The ids stay hidden from the linking. They only serve to report how many
    of the true pairs were found and how many of those found are true; that
    report and the pairs are written as tables.
    """
    root = fresh_folder(spark, "tracklet-links")
    known = _known_tracklets(ArchiveTables(spark, tables_dir))
    write_table(known, f"{root}/tracklets")
    known = spark.read.schema(known.schema).parquet(f"{root}/tracklets")
    links = linking.link_tracklets(known, ["id", "station", "night"])
    write_table(links, f"{root}/links")
    links = spark.read.schema(links.schema).parquet(f"{root}/links")
    write_table(linking_quality(known, links), f"{root}/quality")
    return links


def linking_quality(tracklets: DataFrame, links: DataFrame) -> DataFrame:
    """One row: pairs found, those of them that are true, all true pairs, and both shares.

    True pairs are counted from each object's tracklets per night.
    """
    nightly = tracklets.groupBy("id", F.unix_date("night").alias("night")).agg(F.count(F.lit(1)).alias("n"))
    later = nightly.select("id", F.col("night").alias("other"), F.col("n").alias("m"))
    true = nightly.join(later, "id").where(F.col("other").between(F.col("night") + 1, F.col("night") + linking.MOST_NIGHTS))
    counted = links.agg(F.count(F.lit(1)).alias("found"), F.count_if(F.col("id_a") == F.col("id_b")).alias("found_true"))
    both = counted.join(F.broadcast(true.agg(F.coalesce(F.sum(F.col("n") * F.col("m")), F.lit(0)).alias("all_true"))))
    return both.select(
        "*", F.try_divide("found_true", "all_true").alias("share_found"), F.try_divide("found_true", "found").alias("share_true")
    )


def absolute_magnitudes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's absolute magnitude as the median over its observed magnitudes.

    The median is found in two steps, so that no task holds all magnitudes of
    an object: counts of narrow classes tell in which class the middle lies,
    and only that class is sorted.
    """
    t = ArchiveTables(spark, tables_dir)
    field = F.substring("value", 66, 5)
    lines = usable_lines(t.logs()).where(field.rlike(MAGNITUDE_PATTERN)).select("layout", "value", "packed_id", "ts").distinct()
    lines = lines.select(decode_valid_id("packed_id").alias("id"), "ts", F.trim(field).cast("double").alias("magnitude"))
    records = keyed_orbits(t.catalog(), "H", "G").where(eph.predicts_position())
    records = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies"))
    # Records that repeat share one number.
    records = materialize(records.withColumn("record", F.monotonically_increasing_id()), reliable=True)
    seen = eph.with_geocentric(lines.join(records, "id"))
    h = materialize(seen.select("record", eph.absolute_magnitude(F.col("magnitude"), F.col("G")).alias("h")), reliable=True)
    middle = medians(h.where(F.col("h").isNotNull()), "record", "h").withColumnsRenamed({"n": "lines", "median": "H_observed"})
    return repeat_rows(records.join(middle, "record").select("id", "H", "lines", "H_observed", "copies"), "copies")


def medians(values: DataFrame, key: str, value: str, width: float = 0.001) -> DataFrame:
    """``key, n, median`` over finite values; of an even number, the mean of the middle two."""
    classed = values.withColumn("class", F.floor(F.col(value) / width))
    upto = Window.partitionBy(key).orderBy("class")
    classes = classed.groupBy(key, "class").agg(F.count(F.lit(1)).alias("held"))
    classes = classes.withColumn("before", F.sum("held").over(upto) - F.col("held")).withColumn("n", F.sum("held").over(Window.partitionBy(key)))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    holds_middle = (F.col("before") < high) & (F.col("before") + F.col("held") >= low)
    ranked = classed.join(classes.where(holds_middle).drop("held"), [key, "class"])
    place = F.col("before") + F.row_number().over(Window.partitionBy(key, "class").orderBy(value))
    return ranked.withColumn("place", place).where(F.col("place").isin(low, high)).groupBy(key, "n").agg(F.avg(value).alias("median"))


def discovery_animation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every object known by then stood at the start of each month, up to the start of 2027.

    The table is written by year, with each frame's rows together, so a reader
    of one frame opens few files.
    """
    t = ArchiveTables(spark, tables_dir)
    first = per_object(usable_lines(t.logs()), F.min("ts").alias("first_ts"))
    objects = first.join(keyed_orbits(t.catalog(), "Name", "H").where(eph.predicts_position()), "id")
    month = F.trunc(utc_date("first_ts"), "month")
    start = F.when(F.unix_date(month).cast("bigint") * 86400 >= F.col("first_ts"), month).otherwise(F.add_months(month, 1))
    months = F.when(start <= F.lit(LAST_FRAME), F.sequence(start, F.lit(LAST_FRAME), F.expr("INTERVAL 1 MONTH")))
    frames = objects.withColumn("frame", F.explode(months)).withColumn("ts", F.unix_date("frame").cast("bigint") * 86400)
    days = F.floor((F.col("ts") - F.col("first_ts")) / 86400).cast("int").alias("days_known")
    placed = eph.with_heliocentric(frames).select("frame", "id", "Name", "H", days, *eph.parts("helio"), F.year("frame").alias("year"))
    path = fresh_folder(spark, "discovery-animation") + "/frames"
    write_table(placed.hint("rebalance", "year").sortWithinPartitions("year", "frame"), path, partition_by=("year",))
    return spark.read.schema(placed.schema).parquet(path).drop("year")
