"""Queries about observing activity: stations, years, objects and their gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstlight.functions.ids import decode_packed_id
from firstlight.functions.times import epoch_seconds, utc_year
from firstlight.operators import profiles
from firstlight.operators.decode import usable_lines
from firstlight.plans.discovery import first_observation_line
from firstlight.plans.sql import DECODED_LINES
from firstlight.sources.tables import ArchiveTables


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_lines(ArchiveTables(spark, tables_dir).logs())


def _station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station code to name. Codes are three characters, so the table is small
    and bounded however the logs grow; it is broadcast to the join."""
    st = ArchiveTables(spark, tables_dir).stations()
    return F.broadcast(st.select(F.col("code").alias("station"), "name"))


def station_discoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations of the earliest line of each object, both logs, with station names."""
    firsts = first_observation_line(spark, tables_dir)
    counts = firsts.groupBy("station").agg(F.count(F.lit(1)).alias("discoveries"))
    return counts.join(_station_names(spark, tables_dir), on="station", how="left").select(
        "station", "name", "discoveries"
    )


def top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty stations with the most usable lines, both logs."""
    lines = profiles.with_station(_usable(spark, tables_dir)).where(F.col("station").isNotNull())
    counts = lines.groupBy("station").agg(F.count(F.lit(1)).alias("lines"))
    top = profiles.top_n(counts, 20, [F.col("lines").desc(), F.col("station").asc()])
    return top.join(_station_names(spark, tables_dir), on="station", how="left").select(
        "rank", "station", "name", "lines"
    )


def top_observed_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten objects with the most usable lines, both logs."""
    counts = (
        _usable(spark, tables_dir)
        .groupBy("layout", "packed_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("layout", decode_packed_id("packed_id").alias("id"), "lines")
    )
    top = profiles.top_n(counts, 10, [F.col("lines").desc(), F.col("layout").asc(), F.col("id").asc()])
    return top.select("rank", "layout", "id", "lines")


def nightly_tracklets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations grouped per object, station and UTC night."""
    return profiles.tracklets(_usable(spark, tables_dir))


def station_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, objects and nights per station and UTC year."""
    return profiles.station_activity(_usable(spark, tables_dir))


def observations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct lines and objects per log and UTC year."""
    return profiles.observations_per_year(_usable(spark, tables_dir))


def object_observation_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-object line counts, first and last time, nights and arc length."""
    return profiles.object_stats(_usable(spark, tables_dir))


def longest_observation_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of days without observations per object."""
    return profiles.longest_gaps(_usable(spark, tables_dir))


def obs_type_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of observation types per UTC year, both logs."""
    return profiles.obs_type_by_year(_usable(spark, tables_dir))


def tracklet_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apparent motion rate of every tracklet with two or more observation times."""
    return profiles.tracklet_motion(_usable(spark, tables_dir))


def object_arc_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each object's observed arc grew with every receipt year, both logs."""
    return profiles.arc_growth(_usable(spark, tables_dir))


def station_precision_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimals given in time and right ascension per station and UTC year, both logs."""
    return profiles.station_precision(_usable(spark, tables_dir))


def station_followup_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How quickly each station followed up objects after their first observation anywhere."""
    return profiles.station_followup(_usable(spark, tables_dir))


SESSION_GAP_DAYS = 30


def observing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up sessions of each object: runs of nights at most 30 days apart."""
    return profiles.observing_sessions(_usable(spark, tables_dir), SESSION_GAP_DAYS)


def discovery_share_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's share of first observations per decade, both logs.

    From the earliest line of every object: per decade of its time and its
    station (null being a station), the count and its share of the decade.
    The decade totals come from a window over the aggregated rows, whose
    size per decade is bounded by the number of station codes.
    """
    firsts = first_observation_line(spark, tables_dir)
    decade = (F.floor(utc_year("first_ts") / 10) * 10).cast("int")
    counts = firsts.groupBy(decade.alias("decade"), "station").agg(F.count(F.lit(1)).alias("discoveries"))
    total = F.sum("discoveries").over(Window.partitionBy("decade"))
    shares = counts.withColumn("share", F.col("discoveries") / total)
    return shares.join(_station_names(spark, tables_dir), on="station", how="left").select(
        "decade", "station", "name", "discoveries", "share"
    )


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_SKETCH_RSD = 0.01


def approx_distinct_objects_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct objects per log and UTC year, one mergeable sketch per group."""
    return _usable(spark, tables_dir).groupBy("layout", utc_year("ts").alias("year")).agg(
        F.approx_count_distinct("packed_id", rsd=DISTINCT_SKETCH_RSD).alias("objects")
    )


QUANTILES = [0.5, 0.9, 0.99]
# Accuracy of the quantile sketch: rank error about 1/accuracy of the count.
QUANTILE_ACCURACY = 10000


def approx_lines_per_object_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of lines per object, per log."""
    per_object = _usable(spark, tables_dir).groupBy("layout", "packed_id").agg(F.count(F.lit(1)).alias("lines"))
    sketch = per_object.groupBy("layout").agg(
        F.percentile_approx("lines", QUANTILES, QUANTILE_ACCURACY).alias("values")
    )
    qs = F.array(*(F.lit(q) for q in QUANTILES))
    return sketch.select(
        "layout", F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z")
    ).select("layout", F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value"))


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def sample_observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one percent of numbered rows, each kept independently (seeded).

    A row is chosen by its place in its file, so the same files give the same
    sample however a cluster splits them.
    """
    log = ArchiveTables(spark, tables_dir).numbered()
    place = F.xxhash64(F.lit(SAMPLE_SEED), "_metadata.file_name", "_metadata.row_index")
    return log.where(F.pmod(place, F.lit(1_000_000)) < int(SAMPLE_FRACTION * 1_000_000))


LATE_AFTER_SECONDS = 365 * 86400


def late_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines received more than a year after they were observed."""
    lines = _usable(spark, tables_dir)
    delay = epoch_seconds("received_at") - F.col("ts")
    late = lines.where(delay > LATE_AFTER_SECONDS)
    return late.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        "ts",
        "received_at",
        F.floor(delay / 86400).cast("long").alias("delay_days"),
        "value",
    )


_STATION = "CASE WHEN length(value) >= 80 THEN substr(value, 78, 3) END"
_DAY = "CAST(floor(ts / 86400.0) AS INTEGER)"
_YEAR = f"CAST(year(DATE '1970-01-01' + {_DAY}) AS INTEGER)"

STATION_DISCOVERIES_SQL = f"""
WITH {DECODED_LINES},
first AS (SELECT layout, id, min(ts) AS first_ts FROM usable GROUP BY layout, id),
pick AS (
    SELECT f.layout, f.id, min(u.value) AS value
    FROM first f JOIN usable u ON u.layout = f.layout AND u.id = f.id AND u.ts = f.first_ts
    GROUP BY 1, 2
),
per_station AS (
    SELECT CASE WHEN length(value) >= 80 THEN substr(value, 78, 3) END AS station, count(*) AS discoveries
    FROM pick GROUP BY 1
)
SELECT p.station, s.name, p.discoveries FROM per_station p LEFT JOIN stations s ON s.code = p.station
"""

TOP_STATIONS_SQL = f"""
WITH {DECODED_LINES},
counts AS (SELECT {_STATION} AS station, count(*) AS lines FROM usable WHERE length(value) >= 80 GROUP BY 1),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY lines DESC, station) AS INTEGER) AS rank, station, lines FROM counts)
SELECT r.rank, r.station, s.name, r.lines FROM ranked r LEFT JOIN stations s ON s.code = r.station WHERE r.rank <= 20
"""

TOP_OBSERVED_OBJECTS_SQL = f"""
WITH {DECODED_LINES},
counts AS (SELECT layout, id, count(*) AS lines FROM usable GROUP BY 1, 2),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY lines DESC, layout, id) AS INTEGER) AS rank, layout, id, lines FROM counts)
SELECT * FROM ranked WHERE rank <= 10
"""

NIGHTLY_TRACKLETS_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, id, {_STATION} AS station, DATE '1970-01-01' + {_DAY} AS night,
       count(DISTINCT value) AS lines, min(ts) AS first_ts, max(ts) AS last_ts
FROM usable GROUP BY 1, 2, 3, 4
"""

STATION_ACTIVITY_SQL = f"""
WITH {DECODED_LINES}
SELECT {_STATION} AS station, {_YEAR} AS year, count(*) AS lines,
       count(DISTINCT (layout, id)) AS objects, count(DISTINCT {_DAY}) AS nights
FROM usable WHERE length(value) >= 80 GROUP BY 1, 2
"""

OBSERVATIONS_PER_YEAR_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, {_YEAR} AS year, count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       count(DISTINCT id) AS objects
FROM usable GROUP BY 1, 2
"""

OBJECT_OBSERVATION_STATS_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, id, count(*) AS lines, count(DISTINCT value) AS distinct_lines, min(ts) AS first_ts,
       max(ts) AS last_ts, count(DISTINCT {_DAY}) AS nights,
       CAST(floor(max(ts) / 86400.0) - floor(min(ts) / 86400.0) AS INTEGER) AS arc_days
FROM usable GROUP BY 1, 2
"""

LONGEST_OBSERVATION_GAP_SQL = f"""
WITH {DECODED_LINES},
days AS (SELECT DISTINCT layout, id, {_DAY} AS day FROM usable),
gaps AS (
    SELECT layout, id, lag(day) OVER (PARTITION BY layout, id ORDER BY day) AS prev, day FROM days
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY layout, id ORDER BY day - prev DESC, prev) AS r
    FROM gaps WHERE prev IS NOT NULL
)
SELECT layout, id, CAST(day - prev AS INTEGER) AS gap_days, DATE '1970-01-01' + prev AS gap_start,
       DATE '1970-01-01' + day AS gap_end
FROM ranked WHERE r = 1
"""

OBS_TYPE_BY_YEAR_SQL = f"""
WITH {DECODED_LINES}
SELECT {_YEAR} AS year, substr(value, 15, 1) AS obs_type, count(*) AS lines,
       count(DISTINCT (layout, value)) AS distinct_lines
FROM usable GROUP BY 1, 2
"""

LATE_OBSERVATIONS_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, id, ts, received_at,
       CAST(floor((epoch(received_at) - ts) / 86400.0) AS BIGINT) AS delay_days, value
FROM usable WHERE CAST(epoch(received_at) AS BIGINT) - ts > 365 * 86400
"""

DISCOVERY_SHARE_BY_DECADE_SQL = f"""
WITH {DECODED_LINES},
first AS (SELECT layout, id, min(ts) AS first_ts FROM usable GROUP BY layout, id),
pick AS (
    SELECT f.layout, f.id, f.first_ts, min(u.value) AS value
    FROM first f JOIN usable u ON u.layout = f.layout AND u.id = f.id AND u.ts = f.first_ts
    GROUP BY 1, 2, 3
),
counts AS (
    SELECT CAST(floor(year(DATE '1970-01-01' + CAST(floor(first_ts / 86400.0) AS INTEGER)) / 10) * 10 AS INTEGER)
               AS decade,
           CASE WHEN length(value) >= 80 THEN substr(value, 78, 3) END AS station, count(*) AS discoveries
    FROM pick GROUP BY 1, 2
)
SELECT c.decade, c.station, s.name, c.discoveries,
       c.discoveries / sum(c.discoveries) OVER (PARTITION BY c.decade) AS share
FROM counts c LEFT JOIN stations s ON s.code = c.station
"""

OBJECT_ARC_GROWTH_SQL = f"""
WITH {DECODED_LINES},
per_year AS (
    SELECT layout, id,
           CAST(year(make_timestamp(CAST(epoch(received_at) AS BIGINT) * 1000000)) AS INTEGER) AS receipt_year,
           min(ts) AS year_first, max(ts) AS year_last, count(*) AS new_lines
    FROM usable GROUP BY 1, 2, 3
),
running AS (
    SELECT layout, id, receipt_year, new_lines,
           min(year_first) OVER w AS first_ts, max(year_last) OVER w AS last_ts
    FROM per_year
    WINDOW w AS (PARTITION BY layout, id ORDER BY receipt_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT layout, id, receipt_year, new_lines, first_ts, last_ts,
       CAST(floor(last_ts / 86400.0) - floor(first_ts / 86400.0) AS INTEGER) AS arc_days
FROM running
"""

STATION_PRECISION_BY_YEAR_SQL = f"""
WITH {DECODED_LINES},
lines AS (
    SELECT substr(value, 78, 3) AS station, {_YEAR} AS year,
           length(rtrim(substr(value, 27, 6))) AS time_decimals,
           CASE WHEN substr(value, 41, 1) = '.' THEN length(rtrim(substr(value, 42, 3))) ELSE 0 END AS ra_decimals
    FROM usable
    WHERE length(value) >= 80
      AND regexp_full_match(substr(value, 33, 12), '[0-9]{{2}} [0-9]{{2}} [0-9]{{2}}(\\.[0-9]+)? *')
      AND CAST(substr(value, 33, 2) AS INTEGER) < 24 AND CAST(substr(value, 36, 2) AS INTEGER) < 60
      AND CAST(trim(substr(value, 39, 6)) AS DOUBLE) < 60
)
SELECT station, year, count(*) AS lines, avg(time_decimals) AS mean_time_decimals,
       max(time_decimals) AS max_time_decimals, avg(ra_decimals) AS mean_ra_decimals,
       max(ra_decimals) AS max_ra_decimals
FROM lines GROUP BY 1, 2
"""

STATION_FOLLOWUP_DELAY_SQL = f"""
WITH {DECODED_LINES},
first AS (SELECT layout, id, min(ts) AS first_ts FROM usable GROUP BY 1, 2),
at_station AS (
    SELECT layout, id, {_STATION} AS station, min(ts) AS station_ts
    FROM usable WHERE length(value) >= 80 GROUP BY 1, 2, 3
),
delays AS (
    SELECT s.station, s.station_ts, f.first_ts,
           CAST(floor((s.station_ts - f.first_ts) / 86400.0) AS BIGINT) AS delay_days
    FROM at_station s JOIN first f ON f.layout = s.layout AND f.id = s.id
)
SELECT station, count(*) AS objects, count(*) FILTER (WHERE station_ts = first_ts) AS first_observer,
       avg(delay_days) AS mean_delay_days, max(delay_days) AS max_delay_days
FROM delays GROUP BY station
"""

OBSERVING_SESSIONS_SQL = f"""
WITH {DECODED_LINES},
nights AS (SELECT layout, id, {_DAY} AS day, count(*) AS lines FROM usable GROUP BY 1, 2, 3),
marked AS (
    SELECT *, CASE WHEN lag(day) OVER w IS NULL OR day - lag(day) OVER w > 30 THEN 1 ELSE 0 END AS starts
    FROM nights WINDOW w AS (PARTITION BY layout, id ORDER BY day)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY layout, id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS session
    FROM marked
),
station_days AS (
    SELECT DISTINCT layout, id, {_DAY} AS day, {_STATION} AS station FROM usable WHERE length(value) >= 80
)
SELECT n.layout, n.id, CAST(n.session AS INTEGER) AS session,
       DATE '1970-01-01' + CAST(min(n.day) AS INTEGER) AS first_night,
       DATE '1970-01-01' + CAST(max(n.day) AS INTEGER) AS last_night,
       count(*) AS nights, sum(n.lines) AS lines,
       (SELECT count(DISTINCT s.station) FROM station_days s JOIN numbered m
            ON m.layout = s.layout AND m.id = s.id AND m.day = s.day
        WHERE m.layout = n.layout AND m.id = n.id AND m.session = n.session) AS stations
FROM numbered n GROUP BY n.layout, n.id, n.session
"""
