"""Where an orbit puts its object at a given time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.functions.ephemeris import Vector, add, angle, julian_date, length, sun, to_equator

ORBIT_COLUMNS = ["a", "e", "i", "Node", "Peri", "M", "n", "Epoch"]
# From the start below, this many Newton steps reach double precision for every e < 1.
NEWTON_STEPS = 7


def predicts_position() -> Column:
    """True for orbit records with all elements and a closed orbit."""
    known = F.lit(True)
    for c in ORBIT_COLUMNS:
        known = known & F.col(c).isNotNull()
    return F.coalesce(known & (F.col("a") > 0) & (F.col("e") >= 0) & (F.col("e") < 1), F.lit(False))


def with_heliocentric(df: DataFrame, ts: str = "ts", out: str = "helio") -> DataFrame:
    """Add the two-body position at epoch seconds ``ts``: a struct ``x, y, z`` on ecliptic axes, in au.

    ``df`` has the orbit's columns (a, e, i, Node, Peri, M, n, Epoch). The
    result is null where :func:`predicts_position` is false.

    Kepler's equation ``E - e sin E = M`` is solved for M between 0 and pi by
    Newton's method; the sign comes back at the end. The start is the least of
    three upper bounds of E. There the curve is convex, so each step comes
    closer from above. Each step is a projection of its own: as one nested
    expression it would triple with every step. Spark would build just that to
    move a later filter on the result below the projections; it moves none
    below an ``explode``, which therefore gives the result, one row for each.
    """
    closed = predicts_position()
    anomaly = F.radians(F.pmod(F.col("M") + F.col("n") * (julian_date(ts) - F.col("Epoch")), F.lit(360.0)))
    df = df.withColumn("_ecc", F.when(closed, F.col("e"))).withColumn("_full", anomaly)
    df = df.withColumn("_mean", F.least(F.col("_full"), 2 * math.pi - F.col("_full")))
    e, m = F.col("_ecc"), F.col("_mean")
    df = df.withColumn("_anomaly", F.least(m + e, m / (1 - e), F.cbrt(math.pi**2 * m)))
    for _ in range(NEWTON_STEPS):
        df = df.withColumn("_anomaly", F.col("_anomaly") - (F.col("_anomaly") - e * F.sin("_anomaly") - m) / (1 - e * F.cos("_anomaly")))
    side = F.when(F.col("_full") > math.pi, F.lit(-1.0)).otherwise(F.lit(1.0))
    df = df.withColumn("_p", F.col("a") * (F.cos("_anomaly") - e))
    df = df.withColumn("_q", side * F.col("a") * F.sqrt(1 - e * e) * F.sin("_anomaly"))
    to_perihelion, ahead = orbit_axes()
    x, y, z = (F.col("_p") * p + F.col("_q") * q for p, q in zip(to_perihelion, ahead, strict=True))
    position = F.when(F.col("_p").isNotNull(), F.struct(x.alias("x"), y.alias("y"), z.alias("z")))
    return df.withColumn(out, F.explode(F.array(position))).drop("_ecc", "_full", "_mean", "_anomaly", "_p", "_q")


def orbit_axes() -> tuple[Vector, Vector]:
    """Unit vectors towards the perihelion and 90 degrees ahead of it in the orbital plane, on ecliptic axes."""
    w, o, i = F.radians("Peri"), F.radians("Node"), F.radians("i")
    return (
        (F.cos(w) * F.cos(o) - F.sin(w) * F.cos(i) * F.sin(o), F.cos(w) * F.sin(o) + F.sin(w) * F.cos(i) * F.cos(o), F.sin(w) * F.sin(i)),
        (-F.sin(w) * F.cos(o) - F.cos(w) * F.cos(i) * F.sin(o), F.cos(w) * F.cos(i) * F.cos(o) - F.sin(w) * F.sin(o), F.cos(w) * F.sin(i)),
    )


def parts(struct: str) -> Vector:
    return F.col(f"{struct}.x"), F.col(f"{struct}.y"), F.col(f"{struct}.z")


def with_geocentric(df: DataFrame, ts: str = "ts", out: str = "geo") -> DataFrame:
    """Add ``helio`` (see above) and the position seen from the Earth's centre, on equatorial axes.

    Light time and parallax are left out.
    """
    df = with_heliocentric(df, ts).withColumn("_sun", F.struct(*(c.alias(n) for c, n in zip(sun(julian_date(ts)), "xyz", strict=True))))
    x, y, z = to_equator(add(parts("helio"), parts("_sun")))
    return df.withColumn(out, F.when(F.col("helio").isNotNull(), F.struct(x.alias("x"), y.alias("y"), z.alias("z")))).drop("_sun")


def right_ascension(v: Vector) -> Column:
    return F.pmod(F.degrees(F.atan2(v[1], v[0])), F.lit(360.0))


def declination(v: Vector) -> Column:
    return F.degrees(F.atan2(v[2], F.sqrt(v[0] * v[0] + v[1] * v[1])))


def absolute_magnitude(magnitude: Column, slope: Column) -> Column:
    """Magnitude at 1 au from Sun and Earth and full phase, of an object at ``helio`` and ``geo``.

    ``slope`` is the record's G (0.15 when null). Null where the formula has
    no finite value.
    """
    from_sun, from_earth = length(parts("helio")), length(parts("geo"))
    sunward = to_equator(parts("helio"))
    half_phase = F.tan(F.radians(angle(sunward, parts("geo")) / 2))
    g = F.coalesce(slope, F.lit(0.15))
    brightness = (1 - g) * F.exp(-3.33 * F.pow(half_phase, F.lit(0.63))) + g * F.exp(-1.87 * F.pow(half_phase, F.lit(1.22)))
    h = magnitude - 5 * F.log10(from_sun * from_earth) + 2.5 * F.log10(brightness)
    return F.when(~F.isnan(h) & (F.abs(h) != float("inf")), h)
