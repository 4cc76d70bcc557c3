"""Linking tracklets of one object across nights by their motion alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.functions.ephemeris import Vector, add, length
from firstlight.operators.ephemeris import parts

SECONDS_PER_DAY = 86400
#: Nights between two tracklets that are linked.
MOST_NIGHTS = 15
#: How far an object may leave a straight course (radians a day squared): nearly all slow and most fast ones.
BEND = 2.7e-4
#: The same once the course is bent evenly between both sightings (radians a day cubed).
TWIST = 2.5e-6
#: Width of sky cells, in radians.
CELL = 0.15


def _scaled(v: Vector, by: Column) -> Vector:
    return v[0] * by, v[1] * by, v[2] * by


def _minus(u: Vector, v: Vector) -> Vector:
    return add(u, _scaled(v, F.lit(-1.0)))


def _struct(v: Vector) -> Column:
    return F.struct(*(c.alias(n) for c, n in zip(v, "xyz", strict=True)))


def with_motion(tracklets: DataFrame) -> DataFrame:
    """Add ``day``, ``at`` and ``moves``: the middle time in days, the direction then, and its change per day.

    ``tracklets`` has ``first_ts, last_ts`` and the directions ``first`` and
    ``last`` at these times, structs ``x, y, z`` of any length.
    """
    unit = [_scaled(parts(c), 1 / length(parts(c))) for c in ("first", "last")]
    df = tracklets.withColumn("_one", _struct(unit[0])).withColumn("_two", _struct(unit[1]))
    days = (F.col("last_ts") - F.col("first_ts")) / SECONDS_PER_DAY
    return df.select(
        *tracklets.columns,
        ((F.col("first_ts") + F.col("last_ts")) / 2 / SECONDS_PER_DAY).alias("day"),
        _struct(_scaled(add(parts("_one"), parts("_two")), F.lit(0.5))).alias("at"),
        _struct(_scaled(_minus(parts("_two"), parts("_one")), 1 / days)).alias("moves"),
    )


def link_tracklets(tracklets: DataFrame, names: list[str]) -> DataFrame:
    """Pairs of tracklets that one object can have made: ``<name>_a`` and ``<name>_b`` for each of ``names``.

    ``tracklets`` is as for :func:`with_motion` and has the date ``night``. The
    tracklet of the earlier night looks ahead: for each of the next nights it
    enters the sky cells that it can have reached. The later one stands in the
    cell where it was seen, so each pair meets once, in an equi-join on night
    and cell. Both courses together must then agree closely.
    """
    moving = with_motion(tracklets).select(*names, "night", "day", "at", "moves")
    later = moving.select(
        *(F.col(n).alias(f"{n}_b") for n in names), F.unix_date("night").alias("due"), F.col("day").alias("day_b"), F.col("at").alias("at_b"),
        F.col("moves").alias("moves_b"), *(F.floor(F.col(f"at.{x}") / CELL).alias(f"cell_{x}") for x in "xyz"),
    )
    ahead = moving.withColumn("due", F.explode(F.sequence(F.unix_date("night") + 1, F.unix_date("night") + MOST_NIGHTS)))
    # To the middle of that night; half a day's motion and the bend decide how far around to look.
    ahead = ahead.withColumn("_days", F.col("due") + 0.5 - F.col("day"))
    ahead = ahead.withColumn("_reach", length(parts("moves")) / 2 + BEND * F.pow(F.col("_days") + 0.5, F.lit(2)))
    for x in "xyz":
        middle = F.col(f"at.{x}") + F.col(f"moves.{x}") * F.col("_days")
        cells = F.sequence(F.floor((middle - F.col("_reach")) / CELL), F.floor((middle + F.col("_reach")) / CELL))
        ahead = ahead.withColumn(f"cell_{x}", F.explode(cells))
    ahead = ahead.select(*(F.col(n).alias(f"{n}_a") for n in names), "due", "day", "at", "moves", "cell_x", "cell_y", "cell_z")

    met = ahead.join(later, ["due", "cell_x", "cell_y", "cell_z"])
    days = F.col("day_b") - F.col("day")
    span = F.greatest(days, F.lit(1.0))
    moved = _minus(parts("at_b"), parts("at"))
    straight = length(_minus(moved, _scaled(parts("moves"), days)))
    bent = length(_minus(moved, _scaled(add(parts("moves"), parts("moves_b")), days / 2)))
    linked = met.where((straight <= BEND * span * span) & (bent <= TWIST * span * span * span))
    return linked.select(*(f"{n}_a" for n in names), *(f"{n}_b" for n in names))
