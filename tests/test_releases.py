"""Refiled logs, discovery releases and stored object counts."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from firstlight.operators import feed, sketches
from firstlight.operators.refile import designation_claims, refile_lines
from firstlight.operators.releases import discovery_releases, table_delta
from firstlight.plans import releases
from firstlight.plans.sql import DECODED_LINES
from firstlight.sources import versions
from firstlight.sources.tables import ArchiveTables
from tests.conftest import duck_for


def test_refiling_again_changes_nothing(spark, odd):
    t = ArchiveTables(spark, odd)
    claims = designation_claims(t.catalog())
    once = refile_lines(t.logs(), claims).drop("refiled_from")
    again = refile_lines(once, claims)
    assert once.count() == t.logs().count()
    assert again.where(F.col("refiled_from").isNotNull()).count() == 0
    assert table_delta(once, again.drop("refiled_from")).count() == 0


def test_disputed_designations_stay(spark):
    # Made-up records: two objects claim 1999 AB, one alone claims 1999 AC.
    schema = "Number string, Principal_desig string, Other_desigs array<string>"
    catalog = spark.createDataFrame(
        [("(5)", "1999 AB", ["1999 AC"]), ("(6)", None, ["1999 AB", None]), ("7", "1999 AD", None), (None, "2001 AA", ["2000 XX"])], schema
    )
    claims = designation_claims(catalog)
    assert [r["designation"] for r in claims.disputed.collect()] == ["1999 AB"]
    lines = [("unnumbered", f"     {d}  C2010 11 29") for d in ["J99A00B", "J99A00C", "J99A00D", "K00X00X", "K01A00A"]]
    got = refile_lines(spark.createDataFrame(lines, "layout string, value string"), claims).collect()
    assert sorted((tuple(r) for r in got), key=repr) == [
        ("numbered", "00005J99A00C  C2010 11 29", "1999 AC"),
        ("unnumbered", "     J99A00B  C2010 11 29", None),
        ("unnumbered", "     J99A00D  C2010 11 29", None),
        ("unnumbered", "     K01A00A  C2010 11 29", "2000 XX"),
        ("unnumbered", "     K01A00A  C2010 11 29", None),
    ]


def test_old_release_and_delta_make_the_new_one(spark, sf001):
    t = ArchiveTables(spark, sf001)
    old, new = discovery_releases(t.logs(), t.catalog(), feed.parse_feed(t.feed()).accepted, [releases.LAST_RELEASE, None])
    delta = Counter()
    for change, *row in table_delta(old, new).collect():
        delta[tuple(row)] += 1 if change == "added" else -1
    rows = Counter(tuple(r) for r in old.collect())
    assert delta and all(delta.values())
    for row, n in delta.items():
        rows[row] += n
    assert +rows == Counter(tuple(r) for r in new.collect())


def test_object_counts_from_stored_sketches(spark, sf001, scratch):
    logs = ArchiveTables(spark, sf001).logs()
    half = F.pmod("batch_id", F.lit(2)) == 0
    root = f"{scratch}/sketches"
    for part in (logs.where(half), logs.where(~half), logs.where(half)):
        sketches.add_deliveries(part, root)
    assert versions.read_latest(spark, root).count() == 0  # the last part was stored already
    exact = duck_for(sf001).execute(f"""
        WITH {DECODED_LINES},
        seen AS (SELECT DISTINCT substr(value, 78, 3) AS station, year(timezone('UTC', received_at::TIMESTAMPTZ)) AS year, layout, id
                 FROM usable WHERE length(value) >= 80),
        years AS (SELECT DISTINCT station, year FROM seen)
        SELECT y.station, y.year, count(DISTINCT CASE WHEN s.year = y.year THEN (s.layout, s.id) END), count(DISTINCT (s.layout, s.id))
        FROM years y JOIN seen s ON s.station = y.station AND s.year <= y.year GROUP BY ALL""").fetchall()
    got = {(r[0], r[1]): (r[2], r[3]) for r in sketches.object_counts(sketches.read_summaries(spark, root)).collect()}
    assert len(got) == len(exact)
    for station, year, objects, so_far in exact:
        for estimate, n in zip(got[station, year], (objects, so_far), strict=True):
            assert abs(estimate - n) <= max(1, 0.05 * n)
