"""The four batch jobs of the archive.

* :func:`run_discovery` - when was each object first observed, with its
  orbit: decode, take the earliest time per object, join the catalog, write
  headerless CSV, quarantine bad lines and report totals.
* :func:`run_unnumbered_discovery` - the same for the unnumbered log, taking
  the catalog first and naming the time column ``date``.
* :func:`weekday_profile` - discoveries per UTC weekday and their summary.
* :func:`split_by_year` - re-partition a log into one folder per year bucket
  in a single pass.

Each job takes ``on_error``: ``"null"`` leaves undecodable lines out (they
are what :func:`malformed_lines` quarantines), ``"fail"`` stops the job at
the first one and names its text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firstlight.functions.ids import decode_valid_id
from firstlight.functions.lines import DATE_OFFSET, NUMBERED, UNNUMBERED, date_field, id_field
from firstlight.functions.times import is_valid_date
from firstlight.operators.aggregates import count_by_weekday, first_observations, summarize_counts
from firstlight.operators.catalog import DISCOVERY_COLUMNS, join_catalog, with_catalog_id
from firstlight.operators.decode import (
    decode_lines,
    malformed_lines,
    usable_lines,
    valid_date_lines,
    with_event_time,
    with_year,
)
from firstlight.sources.catalog import CATALOG_COLUMNS
from firstlight.sources.sinks import materialize, read_buckets, read_csv, write_buckets, write_csv, write_table


def discovery_schema(date_col: str = "FirstObs") -> T.StructType:
    """Schema of the discovery table, for reading its CSV back."""
    fields = [T.StructField(c, T.StringType(), True) for c in ("id", "Name", date_col)]
    fields += [T.StructField(c, T.DoubleType(), True) for c in DISCOVERY_COLUMNS[3:]]
    return T.StructType(fields)


def observed_first_times(lines: DataFrame, layout: str, on_error: str = "null") -> DataFrame:
    """``id, first_ts`` over the lines of one layout whose id and date decode.

    With ``on_error="null"`` undecodable lines are left out; grouping is on
    the packed id and the readable id is decoded once per object. With
    ``on_error="fail"`` the first undecodable line stops the job and its
    text is named in the error.
    """
    if on_error == "fail":
        decoded = decode_lines(lines, layout, on_error="fail")
        return first_observations(decoded, keys=("id",))
    usable = usable_lines(lines, layout)
    first = first_observations(usable, keys=("packed_id",))
    return first.select(decode_valid_id("packed_id").alias("id"), "first_ts")


def discovery_table(
    lines: DataFrame, catalog: DataFrame, layout: str, date_col: str = "FirstObs", on_error: str = "null"
) -> DataFrame:
    """First observation of each object joined to its orbit record (lazy)."""
    keyed = with_catalog_id(catalog.select(*[c for c in CATALOG_COLUMNS if c in catalog.columns]))
    return join_catalog(observed_first_times(lines, layout, on_error), keyed, date_col=date_col)


def unnumbered_discovery_table(catalog: DataFrame, lines: DataFrame, on_error: str = "null") -> DataFrame:
    """The unnumbered discovery table, catalog first, with the time column named ``date``."""
    return discovery_table(lines, catalog, UNNUMBERED, date_col="date", on_error=on_error)


@dataclass(frozen=True)
class DiscoveryRun:
    """What one discovery run wrote and counted."""

    output_path: str
    quarantine_path: str | None
    observed: int
    records: int
    joined: int


def run_discovery(
    spark: SparkSession,
    lines: DataFrame,
    catalog: DataFrame,
    layout: str,
    output_path: str,
    quarantine_path: str | None = None,
    mode: str = "errorifexists",
    date_col: str = "FirstObs",
    on_error: str = "null",
) -> DiscoveryRun:
    """Run the discovery job and write its table as headerless CSV.

    ``layout`` names the log's id layout (``numbered`` or ``unnumbered``).
    Undecodable lines go, with their reason, to ``quarantine_path`` when
    given. The first-observation table is checkpointed to the shared folder
    once and then feeds both the join and the report, so the log is scanned
    a single time for the result. ``on_error="fail"`` stops at the first
    undecodable line instead.
    """
    if layout not in (NUMBERED, UNNUMBERED):
        raise ValueError(f"unknown layout {layout!r}")
    if quarantine_path is not None:
        bad = malformed_lines(lines, layout).select(F.lit(layout).alias("layout"), *lines.columns, "reason")
        write_table(bad, quarantine_path, mode=mode)
    first = materialize(observed_first_times(lines, layout, on_error), reliable=True)
    keyed = with_catalog_id(catalog.select(*[c for c in CATALOG_COLUMNS if c in catalog.columns]))
    result = join_catalog(first, keyed, date_col=date_col)
    write_csv(result, output_path, mode=mode)
    written = read_csv(spark, output_path, discovery_schema(date_col))
    return DiscoveryRun(
        output_path=output_path,
        quarantine_path=quarantine_path,
        observed=first.count(),
        records=catalog.count(),
        joined=written.count(),
    )


def run_unnumbered_discovery(
    spark: SparkSession,
    catalog: DataFrame,
    lines: DataFrame,
    output_path: str,
    quarantine_path: str | None = None,
    mode: str = "errorifexists",
    on_error: str = "null",
) -> DiscoveryRun:
    """The unnumbered discovery job: catalog first, then the log; time column ``date``."""
    return run_discovery(
        spark, lines, catalog, UNNUMBERED, output_path, quarantine_path, mode=mode, date_col="date",
        on_error=on_error,
    )


def _dated(lines: DataFrame, on_error: str) -> DataFrame:
    if on_error == "fail":
        return with_event_time(lines.withColumn("date_text", date_field("value")), on_error="fail")
    return valid_date_lines(lines)


def first_times_by_text(lines: DataFrame, layout: str, on_error: str = "null") -> DataFrame:
    """Earliest valid time per raw id text (not decoded): ``object, first_ts``."""
    dated = _dated(lines, on_error).withColumn("object", id_field("value", layout))
    return first_observations(dated, keys=("object",))


def weekday_profile(
    lines: DataFrame, layout: str = NUMBERED, on_error: str = "null"
) -> tuple[DataFrame, DataFrame]:
    """Discoveries per UTC weekday and a numeric summary of those counts.

    An object is the exact text of its id field, not decoded; lines with an
    invalid date are left out (see :func:`invalid_date_lines` for them) or,
    with ``on_error="fail"``, stop the job.
    """
    histogram = count_by_weekday(first_times_by_text(lines, layout, on_error))
    return histogram, summarize_counts(histogram)


def invalid_date_lines(lines: DataFrame) -> DataFrame:
    """Lines whose date field does not decode, with ``reason = 'bad_date'``."""
    return lines.where(~is_valid_date("value", DATE_OFFSET)).withColumn("reason", F.lit("bad_date"))


def with_year_bucket(df: DataFrame, first_year: int = 2000, year_col: str = "year", out: str = "key") -> DataFrame:
    """Add the bucket key: 1 for years before ``first_year``, else the year."""
    key = F.when(F.col(year_col) < first_year, F.lit(1)).otherwise(F.col(year_col))
    return df.withColumn(out, key.cast("int"))


def select_bucket(buckets: DataFrame, key: int) -> DataFrame:
    """The raw lines of one bucket of a keyed DataFrame."""
    return buckets.where(F.col("key") == key).select("value")


def year_buckets(
    lines: DataFrame, first_year: int = 2000, last_year: int | None = None, on_error: str = "null"
) -> DataFrame:
    """Lines with a valid date and their bucket ``key``.

    ``key`` is 1 for UTC years before ``first_year``, else the year. With
    ``last_year``, later years are left out.
    """
    dated = with_year(_dated(lines, on_error))
    if last_year is not None:
        dated = dated.where(F.col("year") <= last_year)
    return with_year_bucket(dated, first_year)


def split_by_year(
    spark: SparkSession,
    lines: DataFrame,
    path: str,
    first_year: int = 2000,
    last_year: int | None = None,
    mode: str = "errorifexists",
    on_error: str = "null",
) -> DataFrame:
    """Write every validly dated line, byte for byte, into ``key=`` folders.

    One read of the log feeds all buckets, and one shuffle gathers each
    bucket's lines into few files; large buckets, such as the one that holds
    every year before ``first_year``, are split over several tasks. Returns ``key, lines`` counted from what was written.
    """
    write_buckets(year_buckets(lines, first_year, last_year, on_error).select("value", "key"), path, mode=mode)
    return read_buckets(spark, path).groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
