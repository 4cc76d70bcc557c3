"""Directions on the sky as vectors, the Sun's position and the time scales behind them.

Vectors are tuples of three columns. Angles are in degrees, distances in
astronomical units (au).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = tuple[Column, Column, Column]

# Julian date of 1970-01-01T00:00:00 and of 2000-01-01T12:00:00.
UNIX_EPOCH_JD = 2440587.5
J2000_JD = 2451545.0
# Angle between the ecliptic and the equator.
OBLIQUITY = 23.4393


def julian_date(ts: Column | str) -> Column:
    """Julian date of epoch seconds."""
    return (F.col(ts) if isinstance(ts, str) else ts) / 86400 + UNIX_EPOCH_JD


def direction(longitude: Column, latitude: Column) -> Vector:
    """Unit vector of two angles, such as right ascension and declination."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def to_equator(v: Vector) -> Vector:
    """A vector on ecliptic axes, turned to equatorial axes."""
    sin, cos = F.sin(F.radians(F.lit(OBLIQUITY))), F.cos(F.radians(F.lit(OBLIQUITY)))
    return v[0], v[1] * cos - v[2] * sin, v[1] * sin + v[2] * cos


def add(u: Vector, v: Vector) -> Vector:
    return u[0] + v[0], u[1] + v[1], u[2] + v[2]


def length(v: Vector) -> Column:
    return F.sqrt(v[0] * v[0] + v[1] * v[1] + v[2] * v[2])


def angle(u: Vector, v: Vector) -> Column:
    """Angle between two vectors of any length, exact for very small angles too."""
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return F.degrees(F.atan2(length(cross), u[0] * v[0] + u[1] * v[1] + u[2] * v[2]))


def sun(jd: Column) -> Vector:
    """The Sun as seen from the Earth's centre, on ecliptic axes (a low-precision series)."""
    d = jd - J2000_JD
    g = F.radians(357.529 + 0.98560028 * d)
    longitude = F.radians(280.459 + 0.98560911 * d + 1.915 * F.sin(g) + 0.02 * F.sin(2 * g))
    distance = 1.00014 - 0.01671 * F.cos(g) - 0.00014 * F.cos(2 * g)
    return distance * F.cos(longitude), distance * F.sin(longitude), F.lit(0.0)


def zenith(jd: Column, longitude: Column, rho_cos: Column, rho_sin: Column) -> Vector:
    """Direction of a station's zenith on equatorial axes (not of unit length).

    ``longitude`` is the station's, to the east; ``rho_cos`` and ``rho_sin``
    are its parallax constants, in proportion to the cosine and sine of its
    latitude. Null when the station has none, as in orbit, or both are 0.
    """
    sidereal = F.radians(280.46061837 + 360.98564736629 * (jd - J2000_JD) + longitude)
    known = (rho_cos != 0) | (rho_sin != 0)
    return (
        F.when(known, rho_cos * F.cos(sidereal)),
        F.when(known, rho_cos * F.sin(sidereal)),
        F.when(known & longitude.isNotNull() & rho_cos.isNotNull(), rho_sin),
    )
