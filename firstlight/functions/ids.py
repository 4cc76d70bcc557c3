"""Packed minor-planet ids and their readable forms.

Observation lines carry ids in a packed form; the orbit catalog uses the
readable form. Three packed forms exist:

* numbered     ``^[0-9A-Za-z][0-9]{4}$`` (not ``00000``): the first character
  is a base-62 digit, so ``A0000`` is 100000 and ``a0000`` is 360000;
* provisional  ``^[A-Z][0-9]{2}[A-Z][0-9A-Za-z][0-9][A-Z]$``: century letter,
  two year digits, half-month letter, two-character cycle count, order
  letter, so ``K10B05C`` is ``2010 BC5``;
* survey       ``^(PL|T[123])S[0-9]{4}$``: ``PLS2040`` is ``2040 P-L``.

Anything else does not decode and gives null. All expressions are built-in
Spark functions, so decoding runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits of base 62 in value order: 0-9 are 0-9, A-Z are 10-35, a-z are 36-61.
BASE62_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Java's "$" also matches before a final line terminator, so the patterns end
# in "\z" to reject an id field that ends in a carriage return.
NUMBERED_PATTERN = r"^[0-9A-Za-z][0-9]{4}\z"
PROVISIONAL_PATTERN = r"^[A-Z][0-9]{2}[A-Z][0-9A-Za-z][0-9][A-Z]\z"
SURVEY_PATTERN = r"^(PL|T[123])S[0-9]{4}\z"

# Largest number a five-character packed number can hold ("z9999").
MAX_PACKED_NUMBER = 619999
# Largest cycle count a two-character packed cycle can hold ("z9").
MAX_PACKED_CYCLE = 619


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _char(p: Column, n: int) -> Column:
    return F.substring(p, n, 1)


def base62_value(char: Column) -> Column:
    """Value of one base-62 digit; -1 for anything else (case-sensitive)."""
    return F.instr(F.lit(BASE62_DIGITS), char) - 1


def base62_digit(value: Column) -> Column:
    """Base-62 digit for a value in 0..61."""
    return F.substring(F.lit(BASE62_DIGITS), value + 1, 1)


def is_numbered(p: Column) -> Column:
    return p.rlike(NUMBERED_PATTERN) & (p != F.lit("00000"))


def is_provisional(p: Column) -> Column:
    return p.rlike(PROVISIONAL_PATTERN)


def is_survey(p: Column) -> Column:
    return p.rlike(SURVEY_PATTERN)


def is_packed_id(packed: Column | str) -> Column:
    """True when the field decodes under one of the three forms."""
    p = _col(packed)
    return is_numbered(p) | is_provisional(p) | is_survey(p)


def _numbered(p: Column) -> Column:
    number = base62_value(_char(p, 1)) * 10000 + F.substring(p, 2, 4).try_cast("int")
    return number.cast("string")


def _provisional(p: Column) -> Column:
    cycle = base62_value(_char(p, 5)) * 10 + _char(p, 6).try_cast("int")
    return F.concat(
        base62_value(_char(p, 1)).cast("string"),
        F.substring(p, 2, 2),
        F.lit(" "),
        _char(p, 4),
        _char(p, 7),
        F.when(cycle > 0, cycle.cast("string")).otherwise(F.lit("")),
    )


def _survey(p: Column) -> Column:
    return F.concat(F.substring(p, 4, 4), F.lit(" "), _char(p, 1), F.lit("-"), _char(p, 2))


def decode_valid_id(packed: Column | str) -> Column:
    """Readable id of a packed id that is known to be valid.

    Spark sees that it is never null. A join on it then needs no not-null
    test, which would move down to the scan and decode the id of every line.
    """
    return F.coalesce(decode_packed_id(packed), F.lit(""))


def decode_packed_id(packed: Column | str) -> Column:
    """Readable id of a packed id field, or null when it does not decode."""
    p = _col(packed)
    return (
        F.when(is_numbered(p), _numbered(p))
        .when(is_provisional(p), _provisional(p))
        .when(is_survey(p), _survey(p))
    )


def packed_kind(packed: Column | str) -> Column:
    """``numbered``, ``provisional``, ``survey`` or null."""
    p = _col(packed)
    return (
        F.when(is_numbered(p), F.lit("numbered"))
        .when(is_provisional(p), F.lit("provisional"))
        .when(is_survey(p), F.lit("survey"))
    )


# Readable forms that have a packed form.
READABLE_NUMBER_PATTERN = r"^[1-9][0-9]{0,5}\z"
READABLE_PROVISIONAL_PATTERN = r"^(18|19|20)[0-9]{2} [A-Z][A-Z]([1-9][0-9]{0,2})?\z"
READABLE_SURVEY_PATTERN = r"^[0-9]{4} (P-L|T-[123])\z"


def _pack_number(r: Column) -> Column:
    n = r.try_cast("int")
    return F.when(
        n.between(1, MAX_PACKED_NUMBER),
        F.concat(base62_digit(F.floor(n / 10000).cast("int")), F.lpad((n % 10000).cast("string"), 4, "0")),
    )


def _pack_provisional(r: Column) -> Column:
    year = F.substring(r, 1, 4).try_cast("int")
    cycle = F.coalesce(F.substring(r, 8, 3).try_cast("int"), F.lit(0))
    century = base62_digit(F.floor(year / 100).cast("int"))
    packed_cycle = F.concat(base62_digit(F.floor(cycle / 10).cast("int")), (cycle % 10).cast("string"))
    return F.when(
        cycle <= MAX_PACKED_CYCLE,
        F.concat(century, F.substring(r, 3, 2), _char(r, 6), packed_cycle, _char(r, 7)),
    )


def _pack_survey(r: Column) -> Column:
    return F.concat(_char(r, 6), _char(r, 8), F.lit("S"), F.substring(r, 1, 4))


def pack_id(readable: Column | str) -> Column:
    """Packed form of a readable id, or null when it has none.

    The inverse of :func:`decode_packed_id`: numbers 1-619999, provisional
    designations of the years 1800-2099 with a cycle up to 619, and the
    four survey designations.
    """
    r = _col(readable)
    return (
        F.when(r.rlike(READABLE_NUMBER_PATTERN), _pack_number(r))
        .when(r.rlike(READABLE_PROVISIONAL_PATTERN), _pack_provisional(r))
        .when(r.rlike(READABLE_SURVEY_PATTERN), _pack_survey(r))
    )


def provisional_year(packed: Column | str) -> Column:
    """Designation year of a packed provisional designation, else null."""
    p = _col(packed)
    return F.when(
        is_provisional(p), base62_value(_char(p, 1)) * 100 + F.substring(p, 2, 2).try_cast("int")
    )
