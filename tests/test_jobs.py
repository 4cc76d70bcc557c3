"""The four jobs on a small hand-made log and catalog with hand-derived results."""

from __future__ import annotations

import json
import os

import pytest

from firstlight.plans import jobs
from firstlight.sources.catalog import read_catalog_json
from firstlight.sources.logs import read_log_text
from firstlight.sources.sinks import read_buckets, read_csv


def _line(text: str) -> str:
    return text.ljust(80)


NUMBERED_LOG = [
    "00001          1801 01 01.82630",
    "00001          2000 02 29.5",
    "00002          1970 01 01.00000",
    "00100          1970 01 01.00001",
    "00100          1969 12 31.99999",
    "A0000          1999 12 31.99999",
    "A0000          2000 01 01.00000",
    "a0000          2017 03 12.10417",
    "z9999          2019 01 01.25000",
]
UNNUMBERED_LOG = [
    "     K10B05C   2019 01 01.25000",
    "     K10B05C   2018 12 31.75000",
    "     J99A00B   1999 12 31.99999",
    "     PLS1234   1970 01 01.00000",
]
# Invented orbit records for the test; absent fields read as null.
CATALOG = [
    {"Number": "(1)", "Name": "Alpha", "Arc_years": "1801-2000", "a": 2.5, "e": 0.125, "i": 10.5,
     "Epoch": 2458000.5, "H": 3.25, "G": 0.15, "Node": 80.25, "Peri": 73.5},
    {"Number": "(7)", "Name": "Unobserved"},
    {"Number": "(100)", "Name": "Beta, Minor"},
    {"Number": "(100000)", "Principal_desig": "1999 AB"},
    {"Number": "(360000)"},
    {"Principal_desig": "2010 BC5"},
    {"Principal_desig": "1234 P-L"},
    {"Name": "Keyless"},
]


@pytest.fixture
def fixture_files(scratch):
    paths = {}
    for name, lines in [("numbered", NUMBERED_LOG), ("unnumbered", UNNUMBERED_LOG)]:
        p = os.path.join(scratch, f"{name}.txt")
        with open(p, "w", newline="") as f:
            f.write("".join(_line(x) + "\n" for x in lines))
        paths[name] = p
    cat = os.path.join(scratch, "catalog.json")
    with open(cat, "w") as f:
        json.dump(CATALOG, f)
    paths["catalog"] = cat
    return paths


def test_numbered_discovery_job(spark, fixture_files, scratch):
    lines = read_log_text(spark, fixture_files["numbered"])
    catalog = read_catalog_json(spark, fixture_files["catalog"])
    out = os.path.join(scratch, "out")
    run = jobs.run_discovery(spark, lines, catalog, "numbered", out, os.path.join(scratch, "q"))
    got = {(r["id"], r["FirstObs"]) for r in read_csv(spark, out, jobs.discovery_schema()).collect()}
    assert got == {
        ("1", "1801-01-01T19:49:52"),
        ("100", "1969-12-31T23:59:59"),
        ("100000", "1999-12-31T23:59:59"),
        ("360000", "2017-03-12T02:30:00"),
    }
    assert (run.observed, run.records, run.joined) == (6, 8, 4)
    alpha = read_csv(spark, out, jobs.discovery_schema()).where("id = '1'").first()
    assert (alpha["Name"], alpha["a"], alpha["Peri"]) == ("Alpha", 2.5, 73.5)


def test_discovery_job_replaces_output_only_when_asked(spark, fixture_files, scratch):
    lines = read_log_text(spark, fixture_files["numbered"])
    catalog = read_catalog_json(spark, fixture_files["catalog"])
    out = os.path.join(scratch, "out")
    jobs.run_discovery(spark, lines, catalog, "numbered", out)
    with pytest.raises(Exception):
        jobs.run_discovery(spark, lines, catalog, "numbered", out)
    run = jobs.run_discovery(spark, lines, catalog, "numbered", out, mode="overwrite")
    assert run.joined == 4


def test_unnumbered_discovery_job(spark, fixture_files, scratch):
    lines = read_log_text(spark, fixture_files["unnumbered"])
    catalog = read_catalog_json(spark, fixture_files["catalog"])
    out = os.path.join(scratch, "out")
    run = jobs.run_unnumbered_discovery(spark, catalog, lines, out)
    got = {(r["id"], r["date"]) for r in read_csv(spark, out, jobs.discovery_schema("date")).collect()}
    assert got == {("2010 BC5", "2018-12-31T18:00:00"), ("1234 P-L", "1970-01-01T00:00:00")}
    assert (run.observed, run.records, run.joined) == (3, 8, 2)


def test_weekday_profile(spark, fixture_files):
    hist, summary = jobs.weekday_profile(read_log_text(spark, fixture_files["numbered"]), "numbered")
    assert {r["weekday"]: r["count"] for r in hist.collect()} == {4: 2, 2: 1, 3: 1, 5: 1, 7: 1}
    s = summary.first()
    assert (s["count"], s["min"], s["max"]) == (5, 1, 2)
    assert s["mean"] == pytest.approx(1.2) and s["stddev"] == pytest.approx(0.447214, abs=1e-6)


def test_split_by_year_keeps_lines_byte_for_byte(spark, fixture_files, scratch):
    lines = read_log_text(spark, fixture_files["numbered"])
    path = os.path.join(scratch, "split")
    counts = jobs.split_by_year(spark, lines, path)
    assert {r["key"]: r["lines"] for r in counts.collect()} == {1: 5, 2000: 2, 2017: 1, 2019: 1}
    back = sorted(r["value"] for r in read_buckets(spark, path).collect())
    assert back == sorted(_line(x) for x in NUMBERED_LOG)
    limited = jobs.split_by_year(spark, lines, os.path.join(scratch, "split2"), last_year=2018)
    assert 2019 not in {r["key"] for r in limited.collect()}


def test_split_keeps_blanks_and_carriage_returns(spark, fixture_files, scratch):
    # Made-up lines: leading blanks (unnumbered layout) and a trailing carriage return.
    rows = [(_line(UNNUMBERED_LOG[0]),), ("     K10B05C   2018 12 31.75000   X\r",)]
    df = spark.createDataFrame(rows, "value string")
    path = os.path.join(scratch, "split")
    jobs.split_by_year(spark, df, path)
    assert sorted(r["value"] for r in read_buckets(spark, path).collect()) == sorted(r[0] for r in rows)
    pruned = read_buckets(spark, path, keys=[2018])
    assert [r["value"] for r in pruned.collect()] == [rows[1][0]]


def test_discovery_fails_on_bad_ids_when_asked(spark):
    from firstlight.operators.decode import decode_lines, normalize_ids, slice_observations

    df = spark.createDataFrame([(_line("~0000          2000 01 01.00000"),)], "value string")
    with pytest.raises(Exception, match="undecodable id"):
        normalize_ids(slice_observations(df, "numbered"), on_error="fail").select("id").collect()
    assert decode_lines(df, "numbered").first()["id"] is None


def test_csv_round_trip_keeps_awkward_names(spark, scratch):
    from firstlight.sources.sinks import write_csv

    schema = jobs.discovery_schema()
    # Made-up names with commas, quotes, apostrophes, blanks, a line break and non-ASCII letters.
    rows = [
        ("1", 'Beta, "Minor"', "2000-01-01T00:00:00", 0.1, 0.2, 0.3, 2458000.5, None, 0.15, 1e-300, 359.99999999999994),
        ("2", " O'Brien ", "1801-01-01T19:49:52", None, None, None, None, None, None, None, None),
        ("3", "", "1970-01-01T00:00:00", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0),
        ("4", None, "1970-01-01T00:00:00", -0.0, 1.7976931348623157e308, 5e-324, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("5", "Šťastný\nline", "2017-03-12T02:30:00", 2.2866049, 0.0123656, 2.09098, 1.0, 19.03, 0.15, 1.0, 1.0),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_jobs_stop_on_bad_input_when_asked(spark, fixture_files, scratch):
    # A made-up log with one impossible date among good lines.
    rows = [(_line(x),) for x in NUMBERED_LOG] + [(_line("00003          2001 02 29.00000"),)]
    lines = spark.createDataFrame(rows, "value string")
    catalog = read_catalog_json(spark, fixture_files["catalog"])
    with pytest.raises(Exception, match="undecodable date: '2001 02 29.00000'"):
        jobs.discovery_table(lines, catalog, "numbered", on_error="fail").collect()
    with pytest.raises(Exception, match="undecodable date"):
        jobs.weekday_profile(lines, "numbered", on_error="fail")[0].collect()
    with pytest.raises(Exception, match="undecodable date"):
        jobs.split_by_year(spark, lines, os.path.join(scratch, "s"), on_error="fail")
    assert jobs.discovery_table(lines, catalog, "numbered").count() == 4


def test_materialize_keeps_rows(spark, fixture_files):
    from firstlight.sources.sinks import materialize

    lines = read_log_text(spark, fixture_files["numbered"])
    assert materialize(lines).count() == len(NUMBERED_LOG)
    assert materialize(lines, reliable=True).count() == len(NUMBERED_LOG)


def test_select_bucket_operator(spark, fixture_files):
    buckets = jobs.year_buckets(read_log_text(spark, fixture_files["numbered"]))
    assert jobs.select_bucket(buckets, 2000).count() == 2
    assert jobs.select_bucket(buckets, 1).count() == 5


def test_truncated_json_catalog_is_an_error(spark, scratch):
    path = os.path.join(scratch, "cut.json")
    with open(path, "w") as f:
        f.write(json.dumps(CATALOG)[:-40])
    with pytest.raises(Exception):
        read_catalog_json(spark, path).collect()


def test_absent_catalog_fields_read_as_null(spark, fixture_files):
    catalog = read_catalog_json(spark, fixture_files["catalog"])
    keyless = catalog.where("Name = 'Keyless'").first()
    assert keyless["Number"] is None and keyless["Orbit_type"] is None and keyless["Other_desigs"] is None


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from firstlight.sources.tables import ArchiveTables

    t = ArchiveTables(spark, sf0001)
    base = sorted(map(tuple, jobs.discovery_table(t.numbered(), t.catalog(), "numbered").collect()))
    for n in (1, 7):
        lines = t.numbered().repartition(n)
        again = sorted(map(tuple, jobs.discovery_table(lines, t.catalog().repartition(n), "numbered").collect()))
        assert again == base


def test_command_line_jobs(spark, fixture_files, scratch, capsys):
    from firstlight.__main__ import main

    out = os.path.join(scratch, "cli")
    assert main(["discovery", "--log", fixture_files["numbered"], "--catalog", fixture_files["catalog"],
                 "--out", out]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"observed": 6, "records": 8, "joined": 4}
    assert main(["weekday", "--log", fixture_files["numbered"]]) == 0
    printed = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    assert printed[-1]["count"] == 5
    assert main(["split", "--log", fixture_files["numbered"], "--out", os.path.join(scratch, "years")]) == 0
    keys = {json.loads(x)["key"] for x in capsys.readouterr().out.strip().splitlines()}
    assert keys == {1, 2000, 2017, 2019}


def test_archive_rewrite_replaces_only_its_partitions(spark, sf0001, scratch):
    from firstlight.operators.archive import decoded_archive
    from firstlight.sources.sinks import write_table
    from firstlight.sources.tables import ArchiveTables

    logs = ArchiveTables(spark, sf0001).logs()
    path = os.path.join(scratch, "archive")
    table = decoded_archive(logs)
    write_table(table, path, partition_by=("layout", "year"), replace_partitions=True)
    first = spark.read.parquet(path).count()
    # Rewriting one year replaces that year's partition and keeps the others.
    write_table(table.where("year = 2000"), path, partition_by=("layout", "year"), replace_partitions=True)
    write_table(table.where("year = 2000"), path, partition_by=("layout", "year"), replace_partitions=True)
    assert spark.read.parquet(path).count() == first


def test_catalog_reader_picks_the_format(spark, fixture_files, sf0001):
    from firstlight.sources.catalog import read_catalog

    assert read_catalog(spark, fixture_files["catalog"]).count() == len(CATALOG)
    assert read_catalog(spark, f"{sf0001}/orbit_catalog.parquet").count() > 0


def test_csv_with_header(spark, scratch):
    from firstlight.sources.sinks import write_csv

    path = os.path.join(scratch, "h")
    write_csv(spark.createDataFrame([("1", 2.5)], "id string, a double"), path, header=True)
    assert spark.read.option("header", "true").csv(path).columns == ["id", "a"]
