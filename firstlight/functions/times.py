"""Observation times.

A line's date field is ``YYYY MM DD.ddddd``: a UTC calendar date and a day
fraction of up to five decimals. It becomes signed whole epoch seconds
(``ts``, a long), negative before 1970. Everything derived from ``ts`` here
(ISO text, weekday, year, date) is computed by integer arithmetic on days and
seconds, never through a session-time-zone timestamp, so results do not
depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid date field: date, a "." or blank, then up to five digits or blanks.
# "\z" rather than "$", so a field ending in a carriage return is invalid.
DATE_PATTERN = r"^[0-9]{4} [0-9]{2} [0-9]{2}[. ][0-9 ]{0,5}\z"
SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _slices(src: Column | str, offset: int) -> dict[str, Column]:
    """Parts of a date field starting ``offset`` characters into ``src``.

    With ``offset=0`` the source is the date text itself; an observation line
    holds it at offset 15. Parts are cut from the source directly rather
    than from a copy of the field, which saves a string copy per part.
    """
    c = _col(src)
    return {
        "field": c if offset == 0 else F.substring(c, offset + 1, 16),
        "year": F.substring(c, offset + 1, 4).try_cast("int"),
        "month": F.substring(c, offset + 6, 2).try_cast("int"),
        "day": F.substring(c, offset + 9, 2).try_cast("int"),
        "fraction": F.substring(c, offset + 12, 5),
    }


def is_valid_date(src: Column | str, offset: int = 0) -> Column:
    """True when the date field matches the pattern and names a real calendar day."""
    p = _slices(src, offset)
    real_day = F.try_make_timestamp_ntz(p["year"], p["month"], p["day"], F.lit(0), F.lit(0), F.lit(0))
    return F.coalesce(p["field"].rlike(DATE_PATTERN) & real_day.isNotNull(), F.lit(False))


def calendar_day(src: Column | str, offset: int = 0) -> Column:
    """The date of a valid field (proleptic Gregorian), else null."""
    p = _slices(src, offset)
    return F.when(is_valid_date(src, offset), F.make_date(p["year"], p["month"], p["day"]))


def _fraction_seconds(fraction: Column) -> Column:
    digits = F.translate(F.rpad(fraction, 5, " "), " ", "0")
    f = digits.try_cast("long")
    return F.floor((f * 864 + 500) / 1000)


def fraction_seconds(src: Column | str, offset: int = 0) -> Column:
    """Seconds after midnight: round(0.864 * f) with f the five-digit fraction.

    The fraction is right-padded to five places and blanks count as zeros,
    so ``.5`` is noon. ``(f * 864 + 500) div 1000`` rounds half up exactly and
    never reaches 86400.
    """
    return _fraction_seconds(_slices(src, offset)["fraction"])


def valid_event_seconds(src: Column | str, offset: int = 0) -> Column:
    """Epoch seconds of a field already known to satisfy :func:`is_valid_date`.

    For use after a filter on :func:`is_valid_date`: the validity test is
    not repeated, so a plan that filters and then projects evaluates it once.
    """
    p = _slices(src, offset)
    day = F.make_date(p["year"], p["month"], p["day"])
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY + _fraction_seconds(p["fraction"])


def event_seconds(src: Column | str, offset: int = 0) -> Column:
    """Epoch seconds (UTC) of a date field; null when the field is invalid.

    ``src`` is the date text, or a whole line with ``offset=15``.
    """
    return F.when(is_valid_date(src, offset), valid_event_seconds(src, offset))


def epoch_day(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts`` (floor division)."""
    return F.floor(_col(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts`` as a DATE."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_weekday(ts: Column | str) -> Column:
    """UTC day of week, Monday 1 to Sunday 7."""
    return F.weekday(utc_date(ts)) + 1


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year."""
    return F.year(utc_date(ts))


def iso_text(ts: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` in UTC, seconds always shown, no zone."""
    t = _col(ts)
    second_of_day = F.pmod(t, F.lit(SECONDS_PER_DAY))
    hh = F.floor(second_of_day / 3600)
    mm = F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)
    ss = F.pmod(second_of_day, F.lit(60))
    return F.concat(
        utc_date(t).cast("string"),
        F.lit("T"),
        F.lpad(hh.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(mm.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(ss.cast("string"), 2, "0"),
    )


def epoch_seconds(timestamp: Column | str) -> Column:
    """Whole epoch seconds of a TIMESTAMP (an instant, so zone-independent)."""
    return F.unix_seconds(_col(timestamp))
