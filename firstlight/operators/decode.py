"""Decoding raw observation lines.

The operators here turn the raw ``value`` column of a log into typed fields:
the packed id and date text (slicing), the readable id (``normalize_ids``)
and epoch seconds (``with_event_time``). A line whose id or date does not
decode is either dropped into quarantine (:func:`malformed_lines`), turned
into nulls (``on_error="null"``) or made to fail the job with the offending
text (``on_error="fail"``).

Aggregating jobs use :func:`usable_lines`, which keeps the packed id and
decodes it only after aggregation: decoding is one-to-one on valid ids, so
grouping by the packed text gives the same groups with one decode per object
instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.functions.ids import decode_packed_id, decode_valid_id, is_packed_id
from firstlight.functions.lines import DATE_OFFSET, LAYOUTS, date_field, id_field
from firstlight.functions.times import (
    event_seconds,
    is_valid_date,
    iso_text,
    utc_weekday,
    utc_year,
    valid_event_seconds,
)

ON_ERROR = ("null", "fail")
BAD_ID = "bad_id"
BAD_DATE = "bad_date"


def _check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def _layout_arg(df: DataFrame, layout: str | None) -> str | Column:
    if layout is not None:
        if layout not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")
        return layout
    if "layout" not in df.columns:
        raise ValueError("pass layout= or give the DataFrame a 'layout' column")
    return F.col("layout")


def slice_observations(lines: DataFrame, layout: str | None = None) -> DataFrame:
    """Add ``packed_id`` and ``date_text`` cut from ``value``.

    ``layout`` is ``"numbered"`` (id in columns 1-5) or ``"unnumbered"``
    (columns 6-12); without it, each row's ``layout`` column decides.
    """
    lay = _layout_arg(lines, layout)
    return lines.withColumn("packed_id", id_field("value", lay)).withColumn(
        "date_text", date_field("value")
    )


def _guarded(value: Column, ok: Column, what: str, text: Column, on_error: str) -> Column:
    if on_error == "null":
        return value
    return F.when(ok, value).otherwise(
        F.raise_error(F.concat(F.lit(f"undecodable {what}: '"), F.coalesce(text, F.lit("<null>")), F.lit("'")))
    )


def normalize_ids(
    df: DataFrame, packed: str = "packed_id", out: str = "id", on_error: str = "null"
) -> DataFrame:
    """Add the readable id of a packed id column (null or an error when invalid)."""
    _check_on_error(on_error)
    p = F.col(packed)
    return df.withColumn(out, _guarded(decode_packed_id(p), is_packed_id(p), "id", p, on_error))


def with_event_time(
    df: DataFrame, date_text: str = "date_text", out: str = "ts", on_error: str = "null"
) -> DataFrame:
    """Add epoch seconds of a date text column (null or an error when invalid)."""
    _check_on_error(on_error)
    ts = event_seconds(date_text)
    return df.withColumn(out, _guarded(ts, ts.isNotNull(), "date", F.col(date_text), on_error))


def with_iso_time(df: DataFrame, ts_col: str = "ts", out: str = "iso") -> DataFrame:
    """Add the UTC time of ``ts_col`` as ``YYYY-MM-DDTHH:MM:SS``."""
    return df.withColumn(out, iso_text(ts_col))


def with_weekday(df: DataFrame, ts_col: str = "ts", out: str = "weekday") -> DataFrame:
    """Add the UTC weekday of ``ts_col``, Monday 1 to Sunday 7."""
    return df.withColumn(out, utc_weekday(ts_col))


def with_year(df: DataFrame, ts_col: str = "ts", out: str = "year") -> DataFrame:
    """Add the UTC year of ``ts_col``."""
    return df.withColumn(out, utc_year(ts_col))


def decode_lines(lines: DataFrame, layout: str | None = None, on_error: str = "null") -> DataFrame:
    """Slice and decode every line: adds packed_id, date_text, id and ts.

    Invalid fields give nulls, or with ``on_error="fail"`` an error naming
    the text.
    """
    sliced = slice_observations(lines, layout)
    return with_event_time(normalize_ids(sliced, on_error=on_error), on_error=on_error)


def with_reason(lines: DataFrame, layout: str | None = None) -> DataFrame:
    """Add ``reason``: ``bad_id``, else ``bad_date``, else null for a usable line."""
    lay = _layout_arg(lines, layout)
    packed = id_field("value", lay)
    return lines.withColumn(
        "reason",
        F.when(~is_packed_id(packed) | packed.isNull(), F.lit(BAD_ID)).when(
            ~is_valid_date("value", DATE_OFFSET), F.lit(BAD_DATE)
        ),
    )


def malformed_lines(lines: DataFrame, layout: str | None = None) -> DataFrame:
    """Lines the discovery jobs cannot use, each with its ``reason``.

    Repeats are kept: this is the quarantine of the input, row for row.
    """
    return with_reason(lines, layout).where(F.col("reason").isNotNull())


def usable_lines(lines: DataFrame, layout: str | None = None, readable: bool = False) -> DataFrame:
    """Lines whose id and date both decode, with ``packed_id`` and ``ts``.

    With ``readable=True`` the readable ``id`` is added per line as well; by
    default it is left for after aggregation (:func:`with_readable_id`).
    """
    lay = _layout_arg(lines, layout)
    packed = id_field("value", lay)
    # Filter on the validity tests first, then compute the time once.
    out = lines.where(is_packed_id(packed) & is_valid_date("value", DATE_OFFSET))
    out = out.withColumn("packed_id", packed).withColumn("ts", valid_event_seconds("value", DATE_OFFSET))
    if readable:
        out = out.withColumn("id", decode_packed_id("packed_id"))
    return out


def with_readable_id(df: DataFrame, packed: str = "packed_id", out: str = "id") -> DataFrame:
    """Decode an already validated packed id column."""
    return df.withColumn(out, decode_valid_id(packed))


def valid_date_lines(lines: DataFrame) -> DataFrame:
    """Lines with a valid date, with ``ts``; ids are not looked at."""
    return lines.where(is_valid_date("value", DATE_OFFSET)).withColumn(
        "ts", valid_event_seconds("value", DATE_OFFSET)
    )
