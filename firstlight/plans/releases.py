"""Jobs that keep published tables current: refiled logs, release deltas, orbits at receipt, object counts."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.lines import LAYOUTS
from firstlight.operators import feed as feed_ops
from firstlight.operators import sketches
from firstlight.operators.decode import usable_lines
from firstlight.operators.refile import designation_claims, refile_lines
from firstlight.operators.releases import discovery_releases, table_delta
from firstlight.plans.catalog import CATALOG_PACKED_IDS_SQL, ORBIT_VERSIONS_SQL
from firstlight.plans.sql import CATALOG_KEYED, DECODED_LINES, FEED_ACCEPTED
from firstlight.sources.sinks import write_table
from firstlight.sources.tables import ArchiveTables
from firstlight.workspace import fresh_folder

# Before this moment the last release of the discovery tables was made.
LAST_RELEASE = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def refile_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs with each line under its object's current number or designation.

    Writes the rewritten rows as a table, the lines of each log as raw text and
    a report of the designations that several keys claim, whose lines stay.
    """
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "refiled-logs")
    claims = designation_claims(t.catalog())
    write_table(claims.disputed, f"{root}/disputed_designations")
    refiled = refile_lines(t.logs(), claims)
    write_table(refiled, f"{root}/rows")
    rows = spark.read.schema(refiled.schema).parquet(f"{root}/rows")
    for layout in LAYOUTS:
        rows.where(F.col("layout") == layout).select("value").write.option("lineSep", "\n").text(f"{root}/{layout}_lines")
    return rows


def discovery_release_delta(spark: SparkSession, tables_dir: str, last: datetime.datetime = LAST_RELEASE) -> DataFrame:
    """Rows removed from and added to the discovery tables since the last release.

    Both releases come from one pass over the logs. The new release and the
    delta are written as tables; the delta is read back.
    """
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "discovery-release")
    old, new = discovery_releases(t.logs(), t.catalog(), feed_ops.parse_feed(t.feed()).accepted, [last, None])
    write_table(new, f"{root}/release")
    delta = table_delta(old, spark.read.schema(new.schema).parquet(f"{root}/release"))
    write_table(delta, f"{root}/delta")
    return spark.read.schema(delta.schema).parquet(f"{root}/delta")


def orbit_at_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable line with the orbit that was current for its object when it arrived."""
    t = ArchiveTables(spark, tables_dir)
    lines = usable_lines(t.logs(), readable=True).select("layout", "value", "batch_id", "received_at", "id")
    versions = feed_ops.orbit_versions(feed_ops.parse_feed(t.feed()).accepted)
    return feed_ops.with_current_orbit(lines, versions, ["feed_file", "line_no", "valid_from", "a", "e", "i", "Epoch"])


def running_object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct objects per station and receipt year, estimated from one stored sketch per delivery."""
    root = fresh_folder(spark, "delivery-sketches")
    sketches.add_deliveries(ArchiveTables(spark, tables_dir).logs(), root)
    return sketches.object_counts(sketches.read_summaries(spark, root))


REFILE_OBSERVATIONS_SQL = f"""
WITH {DECODED_LINES}, {CATALOG_KEYED},
claims AS (
    SELECT id AS key, unnest(list_concat([Principal_desig], coalesce(Other_desigs, []))) AS designation
    FROM keyed WHERE id IS NOT NULL AND (Number IS NULL OR regexp_full_match(Number, '\\([1-9][0-9]*\\)'))
),
single AS (
    SELECT designation, min(key) AS key FROM claims WHERE designation IS NOT NULL
    GROUP BY designation HAVING count(DISTINCT key) = 1 AND min(key) <> designation
),
moves AS (
    SELECT DISTINCT s.designation, p.packed FROM single s JOIN ({CATALOG_PACKED_IDS_SQL}) p ON p.id = s.key
    WHERE p.packed IS NOT NULL
)
SELECT CASE WHEN length(m.packed) = 5 THEN 'numbered' ELSE d.layout END AS layout,
       CASE WHEN length(m.packed) = 5 THEN m.packed || substr(d.value, 6)
            WHEN m.packed IS NOT NULL THEN substr(d.value, 1, 5) || m.packed || substr(d.value, 13)
            ELSE d.value END AS value,
       d.batch_id, d.received_at, m.designation AS refiled_from
FROM decoded d LEFT JOIN moves m ON m.designation = d.id AND d.layout = 'unnumbered'
"""

DISCOVERY_RELEASE_DELTA_SQL = f"""
WITH {DECODED_LINES}, {CATALOG_KEYED}, {FEED_ACCEPTED},
feed_keyed AS (
    SELECT *, CASE WHEN Number IS NOT NULL THEN substr(Number, 2, greatest(length(Number) - 2, 0))
                   ELSE Principal_desig END AS id
    FROM accepted
),
moments AS (SELECT * FROM (VALUES ('old', TIMESTAMPTZ '2025-01-01 00:00:00+00'), ('new', 'infinity'::TIMESTAMPTZ)) m(release, moment)),
latest AS (
    SELECT release, f.* FROM feed_keyed f JOIN moments ON f.published_at < moment WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY release, id ORDER BY published_at DESC, feed_file DESC, line_no DESC) = 1
),
records AS (
    SELECT release, id, Name, a, e, i, Epoch, H, G, Node, Peri FROM latest
    UNION ALL
    SELECT m.release, k.id, k.Name, k.a, k.e, k.i, k.Epoch, k.H, k.G, k.Node, k.Peri FROM keyed k, moments m
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.release = m.release AND l.id = k.id)
),
firsts AS (
    SELECT release, layout, id, min(ts) AS ts FROM usable JOIN moments ON received_at < moment GROUP BY ALL
),
discoveries AS (
    SELECT f.release, f.layout, f.id, r.Name, strftime(make_timestamp(f.ts * 1000000), '%Y-%m-%dT%H:%M:%S') AS FirstObs,
           r.a, r.e, r.i, r.Epoch, r.H, r.G, r.Node, r.Peri
    FROM firsts f JOIN records r ON r.release = f.release AND r.id = f.id
),
old_rows AS (SELECT * EXCLUDE (release) FROM discoveries WHERE release = 'old'),
new_rows AS (SELECT * EXCLUDE (release) FROM discoveries WHERE release = 'new')
SELECT 'removed' AS change, * FROM (FROM old_rows EXCEPT ALL FROM new_rows)
UNION ALL
SELECT 'added' AS change, * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
"""

ORBIT_AT_RECEIPT_SQL = f"""
WITH {DECODED_LINES}
SELECT u.layout, u.value, u.batch_id, u.received_at, u.id, v.feed_file, v.line_no, v.valid_from, v.a, v.e, v.i, v.Epoch
FROM usable u LEFT JOIN ({ORBIT_VERSIONS_SQL}) v
  ON v.id = u.id AND v.valid_from <= u.received_at AND (v.valid_to IS NULL OR u.received_at < v.valid_to)
"""
