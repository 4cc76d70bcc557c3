"""Queries about first observations and the discovery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.ids import decode_packed_id, is_provisional, provisional_year
from firstlight.functions.lines import NUMBERED, UNNUMBERED, discovery_mark, station_field
from firstlight.functions.times import utc_year
from firstlight.operators.aggregates import first_observations as first_obs_op
from firstlight.operators.aggregates import reconcile
from firstlight.operators.catalog import join_catalog, with_catalog_id
from firstlight.operators.decode import usable_lines
from firstlight.plans import jobs
from firstlight.plans.sql import CATALOG_KEYED, DECODED_LINES
from firstlight.sources.sinks import read_csv, write_csv, write_table
from firstlight.sources.tables import ArchiveTables
from firstlight.workspace import checkpointed, fresh_folder


def _discovery_run(spark: SparkSession, tables_dir: str, layout: str, date_col: str) -> DataFrame:
    """Run a discovery job into a fresh folder and return the CSV it wrote.

    The job also writes its quarantine beside the table and counts observed
    ids, catalog records and joined rows.
    """
    t = ArchiveTables(spark, tables_dir)
    run_dir = fresh_folder(spark, f"discovery-{layout}")
    lines = t.log(layout)
    if date_col == "date":
        run = jobs.run_unnumbered_discovery(
            spark, t.catalog(), lines, f"{run_dir}/table", f"{run_dir}/quarantine"
        )
    else:
        run = jobs.run_discovery(
            spark, lines, t.catalog(), layout, f"{run_dir}/table", f"{run_dir}/quarantine", date_col=date_col
        )
    return read_csv(spark, run.output_path, jobs.discovery_schema(date_col))


def discovery_numbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the numbered discovery job and return the table it wrote."""
    return _discovery_run(spark, tables_dir, NUMBERED, "FirstObs")


def discovery_unnumbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the discovery job on the unnumbered log (time column ``FirstObs``) and return its table."""
    return _discovery_run(spark, tables_dir, UNNUMBERED, "FirstObs")


def discovery_unnumbered_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the unnumbered job (catalog first, column ``date``) and return what it wrote."""
    return _discovery_run(spark, tables_dir, UNNUMBERED, "date")


def first_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest decodable time of every numbered object: ``id, first_ts``."""
    t = ArchiveTables(spark, tables_dir)
    return jobs.observed_first_times(t.numbered(), NUMBERED)


def discovery_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of a numbered discovery run: observed ids, catalog records, joined rows.

    First observations are checkpointed, so the log is read once for both counts.
    """
    t = ArchiveTables(spark, tables_dir)
    first = checkpointed(jobs.observed_first_times(t.numbered(), NUMBERED))
    return reconcile(first, t.catalog(), join_catalog(first, with_catalog_id(t.catalog())))


def discovery_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the numbered discovery table as CSV to a fresh folder and read it back."""
    t = ArchiveTables(spark, tables_dir)
    path = fresh_folder(spark, "discovery-csv") + "/table"
    write_csv(jobs.discovery_table(t.numbered(), t.catalog(), NUMBERED), path)
    return read_csv(spark, path, jobs.discovery_schema())


def weekday_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered objects (raw id text) per UTC weekday of first observation.

    Lines with invalid dates are written to a quarantine table first.
    """
    t = ArchiveTables(spark, tables_dir)
    write_table(jobs.invalid_date_lines(t.numbered()), fresh_folder(spark, "weekday-quarantine") + "/lines")
    histogram, _ = jobs.weekday_profile(t.numbered(), NUMBERED)
    return histogram


def weekday_histogram_unnumbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekday histogram of the unnumbered log, ids from columns 6-12."""
    t = ArchiveTables(spark, tables_dir)
    histogram, _ = jobs.weekday_profile(t.unnumbered(), UNNUMBERED)
    return histogram


def weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the numbered weekday counts."""
    t = ArchiveTables(spark, tables_dir)
    _, summary = jobs.weekday_profile(t.numbered(), NUMBERED)
    return summary


def _first_per_object(t: ArchiveTables) -> DataFrame:
    """``layout, packed_id, first_ts`` over the usable lines of both logs."""
    return first_obs_op(usable_lines(t.logs()), keys=("layout", "packed_id"))


def discoveries_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects first observed in each UTC year, per log."""
    t = ArchiveTables(spark, tables_dir)
    return (
        _first_per_object(t)
        .groupBy("layout", utc_year("first_ts").alias("year"))
        .agg(F.count(F.lit(1)).alias("objects"))
    )


def discovery_depth_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brightness (H) of discovered objects by year of first observation, both logs."""
    t = ArchiveTables(spark, tables_dir)
    both = jobs.discovery_table(t.numbered(), t.catalog(), NUMBERED).unionByName(
        jobs.discovery_table(t.unnumbered(), t.catalog(), UNNUMBERED)
    )
    return both.groupBy(F.substring("FirstObs", 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count("H").alias("with_h"),
        F.avg("H").alias("mean_h"),
        F.min("H").alias("min_h"),
        F.max("H").alias("max_h"),
    )


def first_observation_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest line of each object, its station and when that text first arrived.

    Copies of a text share its object and time, so the least of (time, text,
    receipt) holds all three. One aggregation finds it, combined before the
    shuffle to a row per object and task. A known receipt comes before none.
    """
    t = ArchiveTables(spark, tables_dir)
    row = F.struct("ts", "value", F.col("received_at").isNull().alias("undated"), F.col("received_at").alias("first_received"))
    best = usable_lines(t.logs()).groupBy("layout", "packed_id").agg(F.min(row).alias("best"))
    return best.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        F.col("best.ts").alias("first_ts"),
        F.col("best.value").alias("value"),
        station_field(F.col("best.value")).alias("station"),
        F.col("best.first_received").alias("first_received"),
    )


def discovery_marker_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the observers' discovery asterisk sit on each object's earliest line?"""
    t = ArchiveTables(spark, tables_dir)
    marked = discovery_mark("value")
    agg = (
        usable_lines(t.logs())
        .groupBy("layout", "packed_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.min(F.when(marked, F.col("ts"))).alias("marked_ts"),
            F.count_distinct(F.when(marked, F.col("value"))).alias("marked_lines"),
        )
    )
    agrees = F.coalesce(F.col("marked_ts") == F.col("first_ts"), F.lit(False))
    return agg.select(
        "layout", decode_packed_id("packed_id").alias("id"), "first_ts", "marked_ts", "marked_lines", agrees.alias("agrees")
    )


REVISION_CUTOFF = "2020-01-01 00:00:00"


def first_obs_revisions(spark: SparkSession, tables_dir: str, cutoff: str = REVISION_CUTOFF) -> DataFrame:
    """Objects whose first observation moved earlier through lines received after ``cutoff`` (UTC)."""
    t = ArchiveTables(spark, tables_dir)
    cut = F.to_timestamp(F.lit(cutoff.replace(" ", "T") + "Z"))
    agg = (
        usable_lines(t.logs())
        .groupBy("layout", "packed_id")
        .agg(
            F.min(F.when(F.col("received_at") < cut, F.col("ts"))).alias("before_ts"),
            F.min("ts").alias("now_ts"),
        )
        .where(F.col("before_ts").isNotNull() & (F.col("now_ts") < F.col("before_ts")))
    )
    return agg.select(
        "layout",
        decode_packed_id("packed_id").alias("id"),
        "before_ts",
        "now_ts",
        F.floor((F.col("before_ts") - F.col("now_ts")) / 86400).cast("long").alias("days_earlier"),
    )


def precovery_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provisional designations first observed in a year before their designation year."""
    t = ArchiveTables(spark, tables_dir)
    lines = usable_lines(t.unnumbered(), UNNUMBERED).where(is_provisional(F.col("packed_id")))
    first = first_obs_op(lines, keys=("packed_id",))
    out = first.select(
        decode_packed_id("packed_id").alias("id"),
        provisional_year("packed_id").alias("designation_year"),
        utc_year("first_ts").alias("first_year"),
        "first_ts",
    )
    return out.where(F.col("first_year") < F.col("designation_year"))


FIRST_OBSERVATIONS_SQL = f"""
WITH {DECODED_LINES}
SELECT id, min(ts) AS first_ts FROM usable WHERE layout = 'numbered' GROUP BY id
"""

_DISCOVERY_SQL = """
WITH {lines}, {keyed},
first AS (SELECT id, min(ts) AS first_ts FROM usable WHERE layout = '{layout}' GROUP BY id)
SELECT f.id, k.Name,
       strftime(make_timestamp(f.first_ts * 1000000), '%Y-%m-%dT%H:%M:%S') AS {date_col},
       k.a, k.e, k.i, k.Epoch, k.H, k.G, k.Node, k.Peri
FROM first f JOIN keyed k ON f.id = k.id
"""

DISCOVERY_NUMBERED_SQL = _DISCOVERY_SQL.format(
    lines=DECODED_LINES, keyed=CATALOG_KEYED, layout="numbered", date_col="FirstObs"
)
DISCOVERY_UNNUMBERED_SQL = _DISCOVERY_SQL.format(
    lines=DECODED_LINES, keyed=CATALOG_KEYED, layout="unnumbered", date_col="FirstObs"
)
DISCOVERY_UNNUMBERED_DATED_SQL = _DISCOVERY_SQL.format(
    lines=DECODED_LINES, keyed=CATALOG_KEYED, layout="unnumbered", date_col="date"
)

DISCOVERY_RECONCILE_SQL = f"""
WITH {DECODED_LINES}, {CATALOG_KEYED},
first AS (SELECT id, min(ts) AS first_ts FROM usable WHERE layout = 'numbered' GROUP BY id)
SELECT (SELECT count(*) FROM first) AS observed,
       (SELECT count(*) FROM orbit_catalog) AS records,
       (SELECT count(*) FROM first f JOIN keyed k ON f.id = k.id) AS joined
"""

_WEEKDAY_SQL = """
WITH {lines},
first AS (
    SELECT {field} AS object, min(ts) AS first_ts FROM decoded
    WHERE layout = '{layout}' AND ts IS NOT NULL GROUP BY 1
)
SELECT CAST(isodow(DATE '1970-01-01' + CAST(floor(first_ts / 86400.0) AS INTEGER)) AS INTEGER) AS weekday,
       count(*) AS count
FROM first GROUP BY 1
"""
WEEKDAY_HISTOGRAM_SQL = _WEEKDAY_SQL.format(lines=DECODED_LINES, field="substr(value, 1, 5)", layout="numbered")
WEEKDAY_HISTOGRAM_UNNUMBERED_SQL = _WEEKDAY_SQL.format(
    lines=DECODED_LINES, field="substr(value, 6, 7)", layout="unnumbered"
)
WEEKDAY_SUMMARY_SQL = f"""
WITH hist AS ({WEEKDAY_HISTOGRAM_SQL})
SELECT count(*) AS count, avg(count) AS mean, stddev_samp(count) AS stddev,
       min(count) AS min, max(count) AS max
FROM hist
"""

DISCOVERIES_PER_YEAR_SQL = f"""
WITH {DECODED_LINES},
first AS (SELECT layout, id, min(ts) AS first_ts FROM usable GROUP BY layout, id)
SELECT layout, CAST(year(DATE '1970-01-01' + CAST(floor(first_ts / 86400.0) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS objects
FROM first GROUP BY 1, 2
"""

DISCOVERY_DEPTH_BY_YEAR_SQL = f"""
WITH both_tables AS (
    SELECT * FROM ({DISCOVERY_NUMBERED_SQL})
    UNION ALL
    SELECT * FROM ({DISCOVERY_UNNUMBERED_SQL})
)
SELECT CAST(substr(FirstObs, 1, 4) AS INTEGER) AS year, count(*) AS objects, count(H) AS with_h,
       avg(H) AS mean_h, min(H) AS min_h, max(H) AS max_h
FROM both_tables GROUP BY 1
"""

FIRST_OBSERVATION_LINE_SQL = f"""
WITH {DECODED_LINES},
first AS (SELECT layout, id, min(ts) AS first_ts FROM usable GROUP BY layout, id),
pick AS (
    SELECT f.layout, f.id, f.first_ts, min(u.value) AS value
    FROM first f JOIN usable u ON u.layout = f.layout AND u.id = f.id AND u.ts = f.first_ts
    GROUP BY 1, 2, 3
),
received AS (SELECT layout, value, min(received_at) AS first_received FROM decoded GROUP BY 1, 2)
SELECT p.layout, p.id, p.first_ts, p.value,
       CASE WHEN length(p.value) >= 80 THEN substr(p.value, 78, 3) END AS station,
       r.first_received
FROM pick p JOIN received r ON r.layout = p.layout AND r.value = p.value
"""

DISCOVERY_MARKER_CHECK_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, id, min(ts) AS first_ts,
       min(CASE WHEN substr(value, 13, 1) = '*' THEN ts END) AS marked_ts,
       count(DISTINCT CASE WHEN substr(value, 13, 1) = '*' THEN value END) AS marked_lines,
       coalesce(min(CASE WHEN substr(value, 13, 1) = '*' THEN ts END) = min(ts), false) AS agrees
FROM usable GROUP BY layout, id
"""

FIRST_OBS_REVISIONS_SQL = f"""
WITH {DECODED_LINES},
agg AS (
    SELECT layout, id,
           min(CASE WHEN received_at < TIMESTAMPTZ '2020-01-01 00:00:00+00' THEN ts END) AS before_ts,
           min(ts) AS now_ts
    FROM usable GROUP BY layout, id
)
SELECT layout, id, before_ts, now_ts, CAST(floor((before_ts - now_ts) / 86400.0) AS BIGINT) AS days_earlier
FROM agg WHERE before_ts IS NOT NULL AND now_ts < before_ts
"""

PRECOVERY_OBJECTS_SQL = f"""
WITH {DECODED_LINES},
first AS (
    SELECT id, any_value(packed_id) AS packed_id, min(ts) AS first_ts FROM usable
    WHERE layout = 'unnumbered' AND regexp_full_match(packed_id, '[A-Z][0-9]{{2}}[A-Z][0-9A-Za-z][0-9][A-Z]')
    GROUP BY id
),
dated AS (
    SELECT id, CAST(substr(id, 1, 4) AS INTEGER) AS designation_year,
           CAST(year(DATE '1970-01-01' + CAST(floor(first_ts / 86400.0) AS INTEGER)) AS INTEGER) AS first_year,
           first_ts
    FROM first
)
SELECT * FROM dated WHERE first_year < designation_year
"""
