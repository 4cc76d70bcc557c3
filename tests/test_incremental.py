"""Incremental jobs: yearly merges and delivery ingest, including resumed runs."""

from __future__ import annotations

import os


from firstlight.plans import discovery
from firstlight.plans.archive import ingest_deliveries, read_ingested
from firstlight.plans.incremental import first_times_by_receipt_year, merge_yearly_increments
from firstlight.sources import versions
from firstlight.sources.tables import ArchiveTables
from tests.helpers import multiset


def test_yearly_merge_resumes_and_is_idempotent(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    per_year = first_times_by_receipt_year(t.numbered()).checkpoint()
    root = os.path.join(scratch, "merge")
    assert merge_yearly_increments(spark, per_year, root, last_year=2022) == [2019, 2020, 2021, 2022]
    # A stopped run picks up at the first unmerged increment.
    rest = merge_yearly_increments(spark, per_year, root, last_year=2026)
    assert rest and min(rest) > 2022
    assert merge_yearly_increments(spark, per_year, root) == []
    final = versions.read_latest(spark, root)
    expected = discovery.first_observations(spark, sf001).collect()
    assert multiset(final.select("id", "first_ts").collect()) == multiset(expected)
    # Merging an increment already in changes nothing.
    from firstlight.operators.incremental import merge_first_times

    again = merge_first_times(final, per_year.where("receipt_year = 2024").select("id", "first_ts"), 2024)
    assert multiset(again.collect()) == multiset(final.collect())


def test_ingest_loads_each_delivery_once_across_restarts(spark, sf001, scratch):
    t = ArchiveTables(spark, sf001)
    from firstlight.functions.times import epoch_seconds, utc_year

    logs = t.logs()
    root = os.path.join(scratch, "archive")
    early = logs.where(utc_year(epoch_seconds("received_at")) <= 2005)
    # Half of the deliveries of the early years come only after later ones.
    early = early.where("batch_id % 2 = 0")
    first = ingest_deliveries(spark, early, root)
    assert first == early.select("batch_id").distinct().count()
    rest = ingest_deliveries(spark, logs, root)
    assert first + rest == logs.select("batch_id").distinct().count()
    assert ingest_deliveries(spark, logs, root) == 0
    got = read_ingested(spark, root).collect()
    assert multiset(got) == multiset(logs.distinct().collect())


def test_redelivered_batch_is_skipped(spark, scratch):
    import datetime

    # Made-up deliveries: batch 7 arrives again later the same year and a year
    # later; batch 9 twice within one delivery. Each delivery is loaded once.
    t1 = datetime.datetime(2001, 5, 1, tzinfo=datetime.timezone.utc)
    t1b = datetime.datetime(2001, 9, 1, tzinfo=datetime.timezone.utc)
    t2 = datetime.datetime(2002, 5, 1, tzinfo=datetime.timezone.utc)
    rows = [
        ("numbered", "line a", 7, t1),
        ("numbered", "line a", 7, t1),
        ("numbered", "line b", 7, t1),
        ("numbered", "line b", 7, t1b),
        ("numbered", "line c", 7, t1b),
        ("numbered", "line a", 8, t2),
        ("numbered", "line b", 7, t2),
    ]
    df = spark.createDataFrame(rows, "layout string, value string, batch_id bigint, received_at timestamp")
    root = os.path.join(scratch, "archive")
    ingest_deliveries(spark, df, root)
    got = read_ingested(spark, root).select("value", "batch_id").collect()
    assert sorted(map(tuple, got)) == [("line a", 7), ("line a", 8), ("line b", 7)]


def test_rows_that_arrive_late_for_a_merged_year_reach_the_table(spark, scratch):
    # Made-up first times: year, object and time.
    known = [(2019, "a", 50), (2021, "a", 40), (2021, "b", 70)]
    late = [(2020, "a", 40), (2020, "c", 10), (2021, "b", 60)]
    frame = lambda rows: spark.createDataFrame(rows, "receipt_year int, id string, first_ts bigint")
    root, whole = os.path.join(scratch, "late"), os.path.join(scratch, "whole")
    assert merge_yearly_increments(spark, frame(known), root) == [2019, 2021]
    assert merge_yearly_increments(spark, frame(known + late), root) == [2020, 2021]
    assert merge_yearly_increments(spark, frame(known + late), root) == []
    merge_yearly_increments(spark, frame(known + late), whole)
    final = sorted(map(tuple, versions.read_latest(spark, root).collect()))
    assert final == [("a", 40, 2020), ("b", 60, 2021), ("c", 10, 2020)]
    assert final == sorted(map(tuple, versions.read_latest(spark, whole).collect()))
