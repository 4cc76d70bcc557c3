"""Queries over the orbit catalog and the feed of republished records."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstlight.functions.catalog import NUMBER_PATTERN, catalog_key
from firstlight.functions.ids import pack_id
from firstlight.operators import catalog as cat
from firstlight.operators import feed as feed_ops
from firstlight.operators import graph, orbits
from firstlight.plans.sql import CATALOG_KEYED, FEED_ACCEPTED
from firstlight.sources import versions
from firstlight.sources.catalog import CATALOG_COLUMNS
from firstlight.sources.sinks import write_table
from firstlight.sources.tables import ArchiveTables
from firstlight.workspace import checkpointed, fresh_folder


def catalog_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record keyed the way the discovery join matches it."""
    c = ArchiveTables(spark, tables_dir).catalog()
    return cat.with_catalog_id(c).select("id", "Number", "Principal_desig", "Name")


def arc_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's own first-observation year of each record, from ``Arc_years``."""
    c = ArchiveTables(spark, tables_dir).catalog()
    return cat.with_arc_start_year(cat.with_catalog_id(c)).select("id", "Arc_years", "year_firstObs")


def catalog_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five records with the smallest keys, ranked."""
    c = cat.with_catalog_id(ArchiveTables(spark, tables_dir).catalog())
    return cat.preview(c, 5).select("rank", "id", "Name", "Principal_desig", "a", "e", "i")


_log = logging.getLogger(__name__)

VALIDATION_CHECKS = ["no_key", "bad_number", "duplicate_key", "no_elements", "bad_elements", "no_orbit_type"]


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records failing each basic check, one row per check (all six always present).

    Row-local checks are summed in one global aggregate. Duplicate keys are
    counted from a per-key count (records whose key is held more than once),
    so no record has to meet its duplicates in a join or a window.
    """
    c = cat.with_catalog_id(ArchiveTables(spark, tables_dir).catalog())

    def flag(cond):
        return F.sum(F.coalesce(cond, F.lit(False)).cast("long"))

    a, e = F.col("a"), F.col("e")
    local = c.agg(
        flag(F.col("Number").isNull() & F.col("Principal_desig").isNull()).alias("no_key"),
        flag(F.col("Number").isNotNull() & ~F.col("Number").rlike(NUMBER_PATTERN)).alias("bad_number"),
        flag(a.isNull() | e.isNull() | F.col("i").isNull()).alias("no_elements"),
        flag(F.coalesce(a <= 0, F.lit(False)) | F.coalesce(e < 0, F.lit(False)) | F.coalesce(e >= 1, F.lit(False))).alias(
            "bad_elements"
        ),
        flag(F.col("Orbit_type").isNull()).alias("no_orbit_type"),
    )
    dupes = (
        c.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("holders"))
        .agg(F.sum(F.when(F.col("holders") > 1, F.col("holders")).otherwise(F.lit(0))).alias("duplicate_key"))
    )
    local_rows = local.select(
        F.explode(
            F.array(
                *(F.struct(F.lit(k).alias("check"), F.coalesce(F.col(k), F.lit(0)).cast("long").alias("records"))
                  for k in ["no_key", "bad_number", "no_elements", "bad_elements", "no_orbit_type"])
            )
        ).alias("r")
    ).select("r.*")
    dupe_rows = dupes.select(
        F.lit("duplicate_key").alias("check"), F.coalesce("duplicate_key", F.lit(0)).cast("long").alias("records")
    )
    return local_rows.unionByName(dupe_rows)


def duplicate_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by two or more records, with the number of distinct versions among them.

    Two partial aggregations: identical records fold together first (all 25
    columns, nulls equal), then per key the folded rows are counted.
    """
    c = cat.with_catalog_id(ArchiveTables(spark, tables_dir).catalog()).where(F.col("id").isNotNull())
    per_version = c.groupBy("id", *CATALOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_version.groupBy("id")
        .agg(F.sum("copies").alias("records"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("records") > 1)
    )


def catalog_packed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed form of every non-null catalog key (null when the key has none)."""
    c = ArchiveTables(spark, tables_dir).catalog()
    keyed = c.select(catalog_key().alias("id")).where(F.col("id").isNotNull())
    return keyed.select("id", pack_id("id").alias("packed"))


def catalog_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted feed records parsed with the catalog schema; rejected rows go to quarantine."""
    parsed = feed_ops.parse_feed(ArchiveTables(spark, tables_dir).feed())
    write_table(parsed.rejected, fresh_folder(spark, "feed-quarantine") + "/rejected")
    return parsed.accepted


def merge_feed_into_catalog(spark: SparkSession, feed: DataFrame, table_root: str) -> int:
    """Apply a feed to a versioned merged catalog; returns the version it committed.

    The current version (or nothing, for a new table) is merged with the
    feed's accepted records and committed as the next version in one step,
    so readers see either the old catalog or the new one. Rejected feed rows
    go to ``<table_root>/rejected/v=<n>``.
    """
    current = versions.latest_version(spark, table_root)
    if current is None:
        raise ValueError(f"no catalog version under {table_root}; start it with start_merged_catalog")
    parsed = feed_ops.parse_feed(feed)
    nxt = current + 1
    write_table(parsed.rejected, f"{table_root.rstrip('/')}/rejected/v={nxt}-{uuid.uuid4().hex}")
    merged = feed_ops.upsert_catalog(versions.read_version(spark, table_root, current), parsed.accepted)
    versions.write_version(merged, table_root, nxt)
    return nxt


def start_merged_catalog(catalog: DataFrame, table_root: str) -> None:
    """Commit a plain catalog as version 0 of a merged catalog table."""
    versions.write_version(feed_ops.as_merged_catalog(catalog), table_root, 0)


def catalog_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the catalog as a new table version and return it."""
    t = ArchiveTables(spark, tables_dir)
    root = fresh_folder(spark, "catalog-upsert")
    start_merged_catalog(t.catalog(), root)
    merge_feed_into_catalog(spark, t.feed(), root)
    return versions.read_latest(spark, root)


def orbit_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of each object's published orbit, written as a table."""
    parsed = feed_ops.parse_feed(ArchiveTables(spark, tables_dir).feed())
    path = fresh_folder(spark, "orbit-versions") + "/history"
    write_table(feed_ops.orbit_versions(parsed.accepted), path)
    return spark.read.parquet(path)


def designation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designations the catalog ties together, grouped transitively."""
    return graph.designation_components(ArchiveTables(spark, tables_dir).catalog())


def orbit_element_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six k-means clusters of inner solar-system orbits in (a, e, sin i)."""
    points = checkpointed(orbits.element_points(ArchiveTables(spark, tables_dir).catalog()))
    return orbits.clusters_frame(spark, orbits.kmeans(points))


def orbit_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted dynamical class of every record that lacks one.

    The model's accuracy on the held-out fifth of the labeled records is
    logged and written as a one-row report table beside the predictions.
    """
    result = orbits.classify_orbit_types(ArchiveTables(spark, tables_dir).catalog())
    _log.info("orbit class model: %.4f accuracy on %d held-out records", result.holdout_accuracy, result.holdout_rows)
    report = spark.createDataFrame(
        [(result.holdout_rows, result.holdout_accuracy)], "holdout_records BIGINT, accuracy DOUBLE"
    )
    write_table(report, fresh_folder(spark, "orbit-class-model") + "/holdout_report")
    return result.predictions


CATALOG_ID_SQL = f"""
WITH {CATALOG_KEYED}
SELECT id, Number, Principal_desig, Name FROM keyed
"""

ARC_START_YEAR_SQL = f"""
WITH {CATALOG_KEYED}
SELECT id, Arc_years, substr(Arc_years, 1, 4) AS year_firstObs FROM keyed
"""

CATALOG_VALIDATION_SQL = f"""
WITH {CATALOG_KEYED},
key_counts AS (SELECT id, count(*) AS n FROM keyed WHERE id IS NOT NULL GROUP BY id)
SELECT 'no_key' AS "check", count(*) FILTER (WHERE Number IS NULL AND Principal_desig IS NULL) AS records FROM keyed
UNION ALL
SELECT 'bad_number', count(*) FILTER (WHERE Number IS NOT NULL AND NOT regexp_full_match(Number, '\\([1-9][0-9]*\\)')) FROM keyed
UNION ALL
SELECT 'duplicate_key', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM key_counts
UNION ALL
SELECT 'no_elements', count(*) FILTER (WHERE a IS NULL OR e IS NULL OR i IS NULL) FROM keyed
UNION ALL
SELECT 'bad_elements', count(*) FILTER (WHERE coalesce(a <= 0, false) OR coalesce(e < 0, false) OR coalesce(e >= 1, false)) FROM keyed
UNION ALL
SELECT 'no_orbit_type', count(*) FILTER (WHERE Orbit_type IS NULL) FROM keyed
"""

DUPLICATE_CATALOG_IDS_SQL = f"""
WITH {CATALOG_KEYED},
versions AS (
    SELECT id, count(*) AS copies FROM keyed WHERE id IS NOT NULL
    GROUP BY id, Number, Name, Principal_desig, Other_desigs, Epoch, M, Peri, Node, i, e, n, a, H, G,
             Num_obs, Num_opps, Arc_years, Arc_length, rms, U, Last_obs, Perihelion_dist, Aphelion_dist,
             Orbital_period, Orbit_type
)
SELECT id, sum(copies) AS records, count(*) AS versions FROM versions GROUP BY id HAVING sum(copies) > 1
"""

CATALOG_PREVIEW_SQL = f"""
WITH {CATALOG_KEYED}
SELECT CAST(row_number() OVER (ORDER BY id ASC NULLS LAST) AS INTEGER) AS rank, id,
       Name, Principal_desig, a, e, i
FROM keyed ORDER BY id ASC NULLS LAST LIMIT 5
"""

CATALOG_SCAN_SQL = f"""
WITH {FEED_ACCEPTED}
SELECT * FROM accepted
"""

ORBIT_VERSIONS_SQL = f"""
WITH {FEED_ACCEPTED},
keyed AS (
    SELECT *, CASE WHEN Number IS NOT NULL THEN substr(Number, 2, greatest(length(Number) - 2, 0))
                   ELSE Principal_desig END AS id
    FROM accepted
),
marked AS (
    SELECT *,
        lag(struct_pack(Number, Name, Principal_desig, Other_desigs, Epoch, M, Peri, Node, i, e, n, a, H, G,
                        Num_obs, Num_opps, Arc_years, Arc_length, rms, U, Last_obs, Perihelion_dist,
                        Aphelion_dist, Orbital_period, Orbit_type))
            OVER (PARTITION BY id ORDER BY published_at, feed_file, line_no) AS prev,
        struct_pack(Number, Name, Principal_desig, Other_desigs, Epoch, M, Peri, Node, i, e, n, a, H, G,
                    Num_obs, Num_opps, Arc_years, Arc_length, rms, U, Last_obs, Perihelion_dist,
                    Aphelion_dist, Orbital_period, Orbit_type) AS cur
    FROM keyed WHERE id IS NOT NULL
),
versions AS (SELECT * FROM marked WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT id, feed_file, line_no, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY id ORDER BY published_at, feed_file, line_no) AS valid_to,
       a, e, i, H, Epoch
FROM versions
"""

CATALOG_UPSERT_SQL = f"""
WITH {FEED_ACCEPTED},
feed_keyed AS (
    SELECT *, CASE WHEN Number IS NOT NULL THEN substr(Number, 2, greatest(length(Number) - 2, 0))
                   ELSE Principal_desig END AS id
    FROM accepted
),
latest AS (
    SELECT * FROM feed_keyed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY published_at DESC, feed_file DESC, line_no DESC) = 1
),
{CATALOG_KEYED.strip()}
SELECT id, 'catalog' AS source, CAST(NULL AS TIMESTAMPTZ) AS published_at,
       Number, Name, Principal_desig, Other_desigs, Epoch, M, Peri, Node, i, e, n, a, H, G, Num_obs, Num_opps,
       Arc_years, Arc_length, rms, U, Last_obs, Perihelion_dist, Aphelion_dist, Orbital_period, Orbit_type
FROM keyed WHERE id IS NULL OR id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, feed_file AS source, published_at,
       Number, Name, Principal_desig, Other_desigs, Epoch, M, Peri, Node, i, e, n, a, H, G, Num_obs, Num_opps,
       Arc_years, Arc_length, rms, U, Last_obs, Perihelion_dist, Aphelion_dist, Orbital_period, Orbit_type
FROM latest
"""

CATALOG_PACKED_IDS_SQL = f"""
WITH {CATALOG_KEYED},
k AS (
    SELECT id, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz' AS digits
    FROM keyed WHERE id IS NOT NULL
)
SELECT id,
    CASE
        WHEN regexp_full_match(id, '[1-9][0-9]{{0,5}}') AND CAST(id AS INTEGER) <= 619999
            THEN substr(digits, CAST(id AS INTEGER) // 10000 + 1, 1) || lpad(CAST(CAST(id AS INTEGER) % 10000 AS VARCHAR), 4, '0')
        WHEN regexp_full_match(id, '(18|19|20)[0-9]{{2}} [A-Z][A-Z]([1-9][0-9]{{0,2}})?')
             AND coalesce(TRY_CAST(substr(id, 8) AS INTEGER), 0) <= 619
            THEN substr(digits, CAST(substr(id, 1, 2) AS INTEGER) + 1, 1) || substr(id, 3, 2) || substr(id, 6, 1)
                 || substr(digits, coalesce(TRY_CAST(substr(id, 8) AS INTEGER), 0) // 10 + 1, 1)
                 || CAST(coalesce(TRY_CAST(substr(id, 8) AS INTEGER), 0) % 10 AS VARCHAR)
                 || substr(id, 7, 1)
        WHEN regexp_full_match(id, '[0-9]{{4}} (P-L|T-[123])')
            THEN substr(id, 6, 1) || substr(id, 8, 1) || 'S' || substr(id, 1, 4)
    END AS packed
FROM k
"""
