"""Queries that build and read the archive: year buckets, typed archive, deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.times import epoch_seconds, utc_year
from firstlight.operators import archive as arc
from firstlight.operators.decode import malformed_lines
from firstlight.plans import jobs
from firstlight.plans.sql import DECODED_LINES
from firstlight.sources import versions
from firstlight.sources.sinks import read_buckets, write_table
from firstlight.sources.tables import ArchiveTables
from firstlight.workspace import fresh_folder


def split_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the numbered log into year buckets (one pass) and count what was written."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "year-split")
    write_table(jobs.invalid_date_lines(t.numbered()), f"{root}/quarantine")
    return jobs.split_by_year(spark, t.numbered(), f"{root}/buckets")


SELECTED_BUCKETS = (1, 2020)


def select_bucket(spark: SparkSession, tables_dir: str, keys: Sequence[int] = SELECTED_BUCKETS) -> DataFrame:
    """Split the numbered log, then read back only the chosen bucket folders."""
    t = ArchiveTables(spark, tables_dir)
    path = fresh_folder(spark, "year-split") + "/buckets"
    jobs.split_by_year(spark, t.numbered(), path)
    return read_buckets(spark, path, keys=keys)


def decoded_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed, de-duplicated archive partitioned by layout and year; read it back.

    The write replaces only the partitions it produces. The rebalance hint
    lets adaptive execution cut large (layout, year) groups into several
    files and merge small ones, so a busy year neither lands in one task nor
    leaves thousands of tiny files. Undecodable lines go to a quarantine
    table beside it.
    """
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "decoded-archive")
    logs = t.logs()
    write_table(malformed_lines(logs).select("layout", "value", "batch_id", "received_at", "reason"), f"{root}/quarantine")
    table = arc.decoded_archive(logs).hint("rebalance", "layout", "year")
    write_table(table, f"{root}/archive", partition_by=("layout", "year"), replace_partitions=True)
    out = spark.read.schema(table.schema).parquet(f"{root}/archive")
    return out.select("layout", "value", "id", "ts", "year", "station", "obs_type", "discovery", "first_received", "copies")


def deduplicated_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct line per log, written as a table and read back."""
    t = ArchiveTables(spark, tables_dir)
    path = fresh_folder(spark, "deduplicated-log") + "/lines"
    lines = arc.deduplicate(t.logs())
    write_table(lines, path, partition_by=("layout",))
    return spark.read.schema(lines.schema).parquet(path).select("layout", "value", "received_at", "batch_id", "copies")


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that occur more than once in a log."""
    return arc.duplicate_lines(ArchiveTables(spark, tables_dir).logs())


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-delivery size, repeats and bad lines across both logs."""
    return arc.delivery_report(ArchiveTables(spark, tables_dir).logs())


ARCHIVE_COLUMNS = ["layout", "value", "batch_id", "received_at"]


def ingest_deliveries(spark: SparkSession, logs: DataFrame, archive_root: str) -> int:
    """Load every delivery that the archive doesn't hold yet; returns how many.

    A delivery (``batch_id``) counts as loaded only by its id, so one that
    turns up late is loaded whatever its receipt time. Of a delivery that
    arrives more than once, the first arrival is loaded, with one copy of each
    whole row. All new deliveries are appended in one commit, together with
    the list of their ids: a stopped run leaves the archive as it was, and the
    next one loads what is missing.
    """
    rows = logs.select(*ARCHIVE_COLUMNS)
    committed = versions.committed_paths(spark, archive_root)
    arrivals = rows.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    if committed:
        loaded = spark.read.schema("batch_id BIGINT").parquet(*[f"{committed[v]}/deliveries" for v in sorted(committed)])
        arrivals = arrivals.join(loaded, on="batch_id", how="left_anti")
    version = max(committed, default=0) + 1
    path = versions.attempt_path(archive_root, version)
    arrivals.write.parquet(f"{path}/deliveries")
    new = spark.read.schema("batch_id BIGINT, received_at TIMESTAMP").parquet(f"{path}/deliveries")
    found = new.count()
    if found:
        rows.join(new, on=["batch_id", "received_at"], how="left_semi").select(*ARCHIVE_COLUMNS).distinct().write.parquet(f"{path}/rows")
        versions.commit_version(spark, archive_root, version, path)
    return found


def read_ingested(spark: SparkSession, archive_root: str) -> DataFrame:
    """Every row the ingest has committed: ``layout, value, batch_id, received_at``."""
    committed = versions.committed_paths(spark, archive_root)
    schema = "layout STRING, value STRING, batch_id BIGINT, received_at TIMESTAMP"
    if not committed:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{committed[v]}/rows" for v in sorted(committed)])


def delivery_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both logs delivery by delivery into an archive and return the archive."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "delivery-archive")
    ingest_deliveries(spark, t.logs(), root)
    return read_ingested(spark, root)


_VALID_DATE = f"""
WITH {DECODED_LINES}
SELECT * FROM decoded WHERE layout = 'numbered' AND ts IS NOT NULL
"""

SPLIT_BY_YEAR_SQL = f"""
WITH dated AS ({_VALID_DATE}),
keyed AS (
    SELECT CASE WHEN year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) < 2000 THEN 1
                ELSE CAST(year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) AS INTEGER) END AS key
    FROM dated
)
SELECT CAST(key AS INTEGER) AS key, count(*) AS lines FROM keyed GROUP BY 1
"""

SELECT_BUCKET_SQL = f"""
WITH dated AS ({_VALID_DATE}),
keyed AS (
    SELECT CAST(CASE WHEN year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) < 2000 THEN 1
                ELSE year(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)) END AS INTEGER) AS key, value
    FROM dated
)
SELECT key, value FROM keyed WHERE key IN (1, 2020)
"""

DECODED_ARCHIVE_SQL = f"""
WITH {DECODED_LINES}
SELECT layout, value, any_value(id) AS id, any_value(ts) AS ts,
       CAST(year(DATE '1970-01-01' + CAST(floor(any_value(ts) / 86400.0) AS INTEGER)) AS INTEGER) AS year,
       CASE WHEN length(value) >= 80 THEN substr(value, 78, 3) END AS station,
       substr(value, 15, 1) AS obs_type, substr(value, 13, 1) = '*' AS discovery,
       min(received_at) AS first_received, count(*) AS copies
FROM usable GROUP BY layout, value
"""

DEDUPLICATED_LOG_SQL = """
WITH logs AS (
    SELECT 'numbered' AS layout, * FROM numbered_obs
    UNION ALL
    SELECT 'unnumbered' AS layout, * FROM unnumbered_obs
)
SELECT layout, value, min(received_at) AS received_at,
       min(batch_id) FILTER (WHERE received_at = first_received) AS batch_id, count(*) AS copies
FROM (SELECT *, min(received_at) OVER (PARTITION BY layout, value) AS first_received FROM logs)
GROUP BY layout, value
"""

DUPLICATE_LINES_SQL = """
WITH logs AS (
    SELECT 'numbered' AS layout, * FROM numbered_obs
    UNION ALL
    SELECT 'unnumbered' AS layout, * FROM unnumbered_obs
)
SELECT layout, value, count(*) AS occurrences, count(DISTINCT batch_id) AS deliveries,
       min(received_at) AS first_received
FROM logs GROUP BY layout, value HAVING count(*) >= 2
"""

DELIVERY_INGEST_SQL = """
WITH logs AS (
    SELECT 'numbered' AS layout, value, batch_id, received_at FROM numbered_obs
    UNION ALL
    SELECT 'unnumbered' AS layout, value, batch_id, received_at FROM unnumbered_obs
),
first_arrival AS (SELECT batch_id, min(received_at) AS received_at FROM logs GROUP BY batch_id)
SELECT DISTINCT l.layout, l.value, l.batch_id, l.received_at
FROM logs l JOIN first_arrival f ON f.batch_id = l.batch_id AND f.received_at = l.received_at
"""

DELIVERY_REPORT_SQL = f"""
WITH {DECODED_LINES},
flagged AS (SELECT *, CASE WHEN id IS NULL OR ts IS NULL THEN 1 ELSE 0 END AS bad FROM decoded)
SELECT batch_id, min(received_at) AS received_at,
       count(*) FILTER (WHERE layout = 'numbered') AS numbered_lines,
       count(*) FILTER (WHERE layout = 'unnumbered') AS unnumbered_lines,
       count(DISTINCT (layout, value)) AS distinct_lines,
       count(*) - count(DISTINCT (layout, value, received_at)) AS repeated_rows,
       sum(bad) AS bad_lines
FROM flagged GROUP BY batch_id
"""
