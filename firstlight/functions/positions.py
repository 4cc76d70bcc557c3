"""Sky positions of observation lines.

Right ascension sits in columns 33-44 as ``HH MM SS.sss`` and declination
in columns 45-56 as ``sDD MM SS.ss``; both are J2000 and their seconds carry
as many decimals as the observation's precision. Lines whose fields do not
have that form (for example the second line of a satellite observation,
which holds the observer's position there) have no position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RA_FIELD = (33, 12)
DEC_FIELD = (45, 12)
# Valid fields, ranges included: hours 00-23, minutes and seconds 00-59, declination degrees 00-89.
RA_PATTERN = r"^([01][0-9]|2[0-3])( [0-5][0-9]){2}(\.[0-9]*)? *\z"
DEC_PATTERN = r"^[+-][0-8][0-9]( [0-5][0-9]){2}(\.[0-9]*)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(value: Column | str, spec: tuple[int, int]) -> Column:
    start, width = spec
    return F.substring(_col(value), start, width)


def has_ra(value: Column | str = "value") -> Column:
    """True when the right ascension field is valid."""
    return F.coalesce(_field(value, RA_FIELD).rlike(RA_PATTERN), F.lit(False))


def has_position(value: Column | str = "value") -> Column:
    """True when both the right ascension and the declination fields are valid."""
    return F.coalesce(
        _field(value, RA_FIELD).rlike(RA_PATTERN) & _field(value, DEC_FIELD).rlike(DEC_PATTERN), F.lit(False)
    )


def valid_ra_degrees(value: Column | str = "value") -> Column:
    """Right ascension in degrees of a line already known to satisfy :func:`has_position`."""
    field = _field(value, RA_FIELD)
    h = F.substring(field, 1, 2).try_cast("double")
    m = F.substring(field, 4, 2).try_cast("double")
    s = F.trim(F.substring(field, 7, 6)).try_cast("double")
    return (h + m / 60 + s / 3600) * 15


def valid_dec_degrees(value: Column | str = "value") -> Column:
    """Declination in degrees of a line already known to satisfy :func:`has_position`."""
    field = _field(value, DEC_FIELD)
    sign = F.when(F.substring(field, 1, 1) == F.lit("-"), F.lit(-1.0)).otherwise(F.lit(1.0))
    d = F.substring(field, 2, 2).try_cast("double")
    m = F.substring(field, 5, 2).try_cast("double")
    s = F.trim(F.substring(field, 8, 5)).try_cast("double")
    return sign * (d + m / 60 + s / 3600)


def ra_degrees(value: Column | str = "value") -> Column:
    """Right ascension in degrees, or null when the field is not a valid ``HH MM SS.s``."""
    return F.when(_field(value, RA_FIELD).rlike(RA_PATTERN), valid_ra_degrees(value))


def dec_degrees(value: Column | str = "value") -> Column:
    """Declination in degrees, or null when the field is not a valid ``sDD MM SS.s``."""
    return F.when(_field(value, DEC_FIELD).rlike(DEC_PATTERN), valid_dec_degrees(value))


def separation_arcsec(ra1: Column, dec1: Column, ra2: Column, dec2: Column) -> Column:
    """Great-circle distance between two positions in degrees, in arcseconds (haversine)."""
    d1, d2 = F.radians(dec1), F.radians(dec2)
    half_dd = (d2 - d1) / 2
    half_da = F.radians(ra2 - ra1) / 2
    hav = F.sin(half_dd) ** 2 + F.cos(d1) * F.cos(d2) * F.sin(half_da) ** 2
    return F.degrees(2 * F.asin(F.sqrt(F.least(hav, F.lit(1.0))))) * 3600
