"""Activity and cross-check queries on a few lines made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firstlight.plans import activity

NUMBERED = [
    ("00001", "2000 01 01.50000", "500"),
    ("00001", "2000 01 01.50000", "500"),
    ("00001", "2000 01 01.60000", "501"),
    ("00001", "2000 01 11.50000", "501"),
    ("00001", "2000 03 01.25000", "500"),
    ("00002", "2000 01 01.00000", ""),
    ("00002", "2000 01 03.00000", "500"),
    ("A0000", "2001 01 01.00000", "502"),
]
UNNUMBERED = [
    ("     J99A00B", "2000 01 01.50000", "502"),
    ("     J99A00B", "2000 01 01.50000", "502"),
    ("     K10B05C", "2010 01 20.00000", "502"),
    ("     PLS1234", "1970 01 01.00000", "502"),
]
CATALOG = [
    {"Number": "(1)", "Principal_desig": None, "Other_desigs": None},
    {"Number": "(100000)", "Principal_desig": "1999 AB", "Other_desigs": ["2010 BC5"]},
]
NOON = 946728000  # 2000-01-01T12:00:00


def _log(lines: list[tuple[str, str, str]]) -> pa.Table:
    received = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [{"value": (i.ljust(15) + date).ljust(77) + station, "batch_id": int(i == "00002"), "received_at": received} for i, date, station in lines]
    return pa.Table.from_pylist(rows)


@pytest.fixture
def archive(scratch):
    pq.write_table(_log(NUMBERED), f"{scratch}/numbered_obs.parquet")
    pq.write_table(_log(UNNUMBERED), f"{scratch}/unnumbered_obs.parquet")
    pq.write_table(pa.Table.from_pylist(CATALOG), f"{scratch}/orbit_catalog.parquet")
    pq.write_table(pa.Table.from_pylist([{"code": "500", "name": "Invented Hill"}]), f"{scratch}/stations.parquet")
    return scratch


def _rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_object_stats_count_repeated_lines_once_as_texts(spark, archive):
    one = activity.object_observation_stats(spark, archive).where("id = '1'")
    assert _rows(one, "lines", "distinct_lines", "nights", "first_ts", "arc_days") == [(5, 4, 3, NOON, 60)]


def test_longest_gap_lies_between_observed_nights(spark, archive):
    one = activity.longest_observation_gap(spark, archive).where("id = '1'")
    assert _rows(one, "gap_days", "gap_start", "gap_end") == [(50, datetime.date(2000, 1, 11), datetime.date(2000, 3, 1))]


def test_sessions_break_after_thirty_days(spark, archive):
    one = activity.observing_sessions(spark, archive).where("id = '1'")
    assert _rows(one, "session", "first_night", "last_night", "nights", "lines", "stations") == [
        (1, datetime.date(2000, 1, 1), datetime.date(2000, 1, 11), 2, 4, 2),
        (2, datetime.date(2000, 3, 1), datetime.date(2000, 3, 1), 1, 1, 1),
    ]


def test_followup_counts_from_the_first_observation_anywhere(spark, archive):
    """Object 2 was first observed by a line too short to name a station."""
    found = activity.station_followup_delay(spark, archive)
    assert _rows(found, "station", "objects", "first_observer", "mean_delay_days", "max_delay_days") == [
        ("500", 2, 1, 1.0, 2),
        ("501", 1, 0, 0.0, 0),
        ("502", 4, 4, 0.0, 0),
    ]


def _join_rows(plan) -> int:
    """The most rows that any join of a plan gave when it ran."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return _join_rows(plan.executedPlan())
    if "QueryStage" in name:
        return _join_rows(plan.plan())
    own = plan.metrics().apply("numOutputRows").value() if "Join" in name else 0
    return max([own, *(_join_rows(plan.children().apply(k)) for k in range(plan.children().size()))])
