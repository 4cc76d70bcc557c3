"""Stateful streams over files that arrive in several batches, with a stop in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firstlight.plans import streams
from firstlight.plans.sql import DECODED_LINES
from firstlight.sources.logs import LOG_SCHEMA, with_layout
from firstlight.sources.tables import FEED_SCHEMA, ArchiveTables
from firstlight.streaming import alerts
from tests.conftest import duck_for
from tests.helpers import collect, multiset


def _land(df, time, folder, bounds, name):
    """Write the rows between two moments as one file of a landing folder."""
    low, high = bounds
    df.where((F.col(time) >= low) & (F.col(time) < high)).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _stream(spark, schema, path):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)


PARTS = [("1990-01-01", "2005-03-01"), ("2005-03-01", "2015-01-01"), ("2015-01-01", "2024-06-01"), ("2024-06-01", "2025-02-01"), ("2025-02-01", "2030-01-01")]


def test_lost_objects_across_batches_and_a_restart(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    for some in (PARTS[:3], PARTS[3:]):
        for bounds in some:
            for layout in ("numbered", "unnumbered"):
                _land(t.log(layout), "received_at", scratch, bounds, layout)
        both = [with_layout(_stream(spark, LOG_SCHEMA, f"{scratch}/{x}"), x) for x in ("numbered", "unnumbered")]
        rows = alerts.lost_objects(both[0].unionByName(both[1]))
        alerts.append_to_table(rows, f"{scratch}/alerts", f"{scratch}/checkpoint", state_partitions=4)
    got = multiset(collect(spark.read.schema(rows.schema).parquet(f"{scratch}/alerts")))
    assert got == multiset(duck_for(sf001).execute(streams.LOST_OBJECT_ALERTS_SQL).fetchall())


@pytest.mark.parametrize("late", ["feed", "logs"])
def test_new_orbits_match_whichever_comes_first(spark, sf001, scratch, late):
    t = ArchiveTables(spark, sf001)
    sources = [("feed", t.feed(), "published_at"), ("numbered", t.numbered(), "received_at"), ("unnumbered", t.unnumbered(), "received_at")]
    landed = {name: 0 for name, _, _ in sources}
    for step in range(1, len(PARTS) + 2):
        for name, df, time in sources:
            behind = (name == "feed") == (late == "feed")
            upto = min(step - behind, len(PARTS))
            for bounds in PARTS[landed[name] : upto]:
                _land(df, time, scratch, bounds, name)
            landed[name] = max(landed[name], upto)
        if min(landed.values()) == 0:
            continue
        logs = [with_layout(_stream(spark, LOG_SCHEMA, f"{scratch}/{x}"), x) for x in ("numbered", "unnumbered")]
        rows = alerts.orbits_with_lines(_stream(spark, FEED_SCHEMA, f"{scratch}/feed"), logs)
        alerts.append_to_table(rows, f"{scratch}/pairs", f"{scratch}/checkpoint", state_partitions=2)
    got = multiset(collect(spark.read.schema(rows.schema).parquet(f"{scratch}/pairs")))
    assert got == multiset(duck_for(sf001).execute(streams.NEW_ORBIT_OBSERVATIONS_SQL).fetchall())


def test_pairs_leave_the_state(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    for bounds in PARTS:
        for name, df, time in [("feed", t.feed(), "published_at"), ("numbered", t.numbered(), "received_at"), ("unnumbered", t.unnumbered(), "received_at")]:
            _land(df, time, scratch, bounds, name)
    logs = [with_layout(_stream(spark, LOG_SCHEMA, f"{scratch}/{x}"), x) for x in ("numbered", "unnumbered")]
    rows = alerts.orbits_with_lines(_stream(spark, FEED_SCHEMA, f"{scratch}/feed"), logs)
    alerts.append_to_table(rows, f"{scratch}/pairs", f"{scratch}/checkpoint", state_partitions=2)
    # Only what the slowest source can still match stays in the state.
    kept = sum(spark.read.format("statestore").option("joinSide", side).load(f"{scratch}/checkpoint").count() for side in ("left", "right"))
    still_open = duck_for(sf001).execute(f"""
        WITH {DECODED_LINES},
        ends AS (SELECT least(max(published_at)::TIMESTAMPTZ, (SELECT min(m) FROM (SELECT max(received_at)::TIMESTAMPTZ AS m FROM logs GROUP BY layout))) AS e
                 FROM catalog_feed)
        SELECT (SELECT count(*) FROM usable, ends WHERE received_at >= e - INTERVAL 31 DAY)
             + (SELECT count(*) FROM catalog_feed, ends WHERE published_at >= e - INTERVAL 31 DAY)""").fetchone()[0]
    assert 0 < kept <= still_open < 10_000
