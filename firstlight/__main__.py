"""Run the archive's batch jobs from the command line.

    spark-submit --py-files firstlight.zip firstlight/__main__.py discovery \\
        --log obs.txt --log-format text --catalog orbits.json --catalog-format json \\
        --layout numbered --out discoveries --quarantine quarantine

or, locally, ``python -m firstlight discovery ...``.

Subcommands: ``discovery`` (first observations joined to the catalog, written
as headerless CSV, with totals printed), ``weekday`` (discoveries per UTC
weekday and their summary, printed), ``split`` (one folder of raw lines per
year bucket), and the streaming jobs ``stream-first`` (first observations
kept current), ``stream-discovery`` (the discovery table kept current) and
``stream-split`` (year buckets appended as deliveries land), which read a
landing folder of Parquet delivery files and run until stopped, or with
``--once`` until what has arrived is processed. The session comes from
``spark-submit`` (or local mode under ``python -m``); nothing here sets a
master.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from firstlight.functions.lines import LAYOUTS
from firstlight.plans import jobs
from firstlight.sources.catalog import read_catalog
from firstlight.sources.logs import read_log, read_log_stream, read_log_text
from firstlight.streaming import jobs as streaming


def _log(spark: SparkSession, args) -> DataFrame:
    return read_log_text(spark, args.log) if args.log_format == "text" else read_log(spark, args.log)


def _catalog(spark: SparkSession, args) -> DataFrame:
    return read_catalog(spark, args.catalog, multi_line=not args.json_lines, format=args.catalog_format)


def _mode(args) -> str:
    return "overwrite" if args.replace else "errorifexists"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="firstlight", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def log_args(p):
        p.add_argument("--log", required=True, help="observation log (text file/folder or Parquet)")
        p.add_argument("--log-format", choices=["text", "parquet"], default="text")
        p.add_argument("--layout", choices=LAYOUTS, default="numbered")
        p.add_argument("--on-error", choices=["null", "fail"], default="null")

    d = sub.add_parser("discovery", help="first observation of each object joined to its orbit")
    log_args(d)
    d.add_argument("--catalog", required=True)
    d.add_argument("--catalog-format", choices=["json", "parquet"], default="json")
    d.add_argument("--json-lines", action="store_true", help="catalog is JSON Lines, not whole JSON files")
    d.add_argument("--out", required=True)
    d.add_argument("--quarantine")
    d.add_argument("--date-column", default="FirstObs")
    d.add_argument("--replace", action="store_true", help="replace existing output folders")

    w = sub.add_parser("weekday", help="discoveries per UTC weekday")
    log_args(w)

    s = sub.add_parser("split", help="raw lines into one folder per year bucket")
    log_args(s)
    s.add_argument("--out", required=True)
    s.add_argument("--first-year", type=int, default=2000)
    s.add_argument("--last-year", type=int)
    s.add_argument("--replace", action="store_true")

    def stream_args(p):
        p.add_argument("--landing", required=True, help="folder or glob of Parquet delivery files")
        p.add_argument("--layout", choices=LAYOUTS, default="numbered")
        p.add_argument("--checkpoint", required=True, help="stream state and progress (shared storage)")
        p.add_argument("--max-files", type=int, help="delivery files per micro-batch")
        p.add_argument("--once", action="store_true", help="process what has arrived, then stop")
        p.add_argument("--state-partitions", type=int, help="state partitions of a new stream (fixed once it runs)")

    sf = sub.add_parser("stream-first", help="keep the first-observation table current")
    stream_args(sf)
    sf.add_argument("--table", required=True)

    sd = sub.add_parser("stream-discovery", help="keep the discovery table current")
    stream_args(sd)
    sd.add_argument("--table", required=True)
    sd.add_argument("--catalog", required=True)
    sd.add_argument("--catalog-format", choices=["json", "parquet"], default="json")
    sd.add_argument("--json-lines", action="store_true")

    ss = sub.add_parser("stream-split", help="append arriving lines to year buckets")
    stream_args(ss)
    ss.add_argument("--out", required=True)
    ss.add_argument("--first-year", type=int, default=2000)

    args = parser.parse_args(argv)
    if args.command.startswith("stream-"):
        return _run_stream(args)
    spark = SparkSession.builder.appName(f"firstlight-{args.command}").getOrCreate()
    lines = _log(spark, args)
    if args.command == "discovery":
        run = jobs.run_discovery(
            spark, lines, _catalog(spark, args), args.layout, args.out, args.quarantine,
            mode=_mode(args), date_col=args.date_column, on_error=args.on_error,
        )
        print(json.dumps({"observed": run.observed, "records": run.records, "joined": run.joined}))
    elif args.command == "weekday":
        histogram, summary = jobs.weekday_profile(lines, args.layout, on_error=args.on_error)
        for row in histogram.orderBy("weekday").collect():
            print(json.dumps(row.asDict()))
        print(json.dumps(summary.first().asDict()))
    else:
        counts = jobs.split_by_year(
            spark, lines, args.out, args.first_year, args.last_year, mode=_mode(args), on_error=args.on_error
        )
        for row in counts.orderBy("key").collect():
            print(json.dumps(row.asDict()))
    return 0


def _run_stream(args) -> int:
    spark = SparkSession.builder.appName(f"firstlight-{args.command}").getOrCreate()
    lines = read_log_stream(spark, args.landing, args.max_files)
    common = {"available_now": args.once, "wait": True}
    stateful = {**common, "state_partitions": args.state_partitions}
    if args.command == "stream-first":
        streaming.run_first_observations(lines, args.table, args.checkpoint, layout=args.layout, **stateful)
    elif args.command == "stream-discovery":
        streaming.run_discovery_table(
            lines, _catalog(spark, args), args.table, args.checkpoint, layout=args.layout, **stateful
        )
    else:
        streaming.run_year_split(lines, args.out, args.checkpoint, first_year=args.first_year, **common)
    return 0


if __name__ == "__main__":
    sys.exit(main())
