"""Physical plan checks: native expressions, pruned scans, partial aggregation."""

from __future__ import annotations

import os

from firstlight.operators.feed import parse_feed
from firstlight.plans import activity, discovery, jobs
from firstlight.sources.tables import ArchiveTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_decoding(spark, sf001):
    for q in [discovery.first_observations, discovery.discovery_unnumbered, activity.station_activity,
              activity.object_observation_stats, activity.top_stations]:
        plan = _plan(q(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__


def test_first_observations_aggregate_partially_before_the_shuffle(spark, sf001):
    df = discovery.first_observations(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    # The adaptive plan shows its initial form; the partial aggregate sits under the exchange.
    assert "partial_min" in text and "Exchange" in text


def test_scans_read_only_the_columns_they_need(spark, sf001):
    df = discovery.first_observations(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in text


def test_year_split_reads_the_log_once(spark, sf001):
    t = ArchiveTables(spark, sf001)
    buckets = jobs.year_buckets(t.numbered()).select("value", "key")
    text = buckets._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 1 and "Exchange" not in text


def test_bucket_reads_prune_to_chosen_folders(spark, sf001, scratch):
    from firstlight.sources.sinks import read_buckets

    t = ArchiveTables(spark, sf001)
    path = os.path.join(scratch, "split")
    jobs.split_by_year(spark, t.numbered(), path)
    df = read_buckets(spark, path, keys=[2020])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "2020" in text
    assert {r["key"] for r in df.collect()} <= {2020}


def test_profiles_expand_no_raw_line_and_read_each_log_once(spark, sf001):
    logs = _plan(ArchiveTables(spark, sf001).logs()).count("FileScan parquet")
    for q in [activity.object_observation_stats, activity.observations_per_year]:
        assert "Expand" not in _plan(q(spark, sf001)), q.__name__
    for q in [activity.station_followup_delay, activity.observing_sessions]:
        assert _plan(q(spark, sf001)).count("FileScan parquet") == logs, q.__name__


def test_accepted_feed_records_are_parsed_once(spark, sf001):
    plan = parse_feed(ArchiveTables(spark, sf001).feed()).accepted._jdf.queryExecution().optimizedPlan().toString()
    # Once for the fields, once to see that nothing follows them.
    assert plan.count("from_json") + plan.count("jsontostructs") <= 2, plan
