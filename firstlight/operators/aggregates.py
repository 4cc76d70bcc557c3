"""Aggregations over decoded lines.

All aggregates here are decomposable (min, count, sum), so Spark computes a
partial aggregate in each task before the shuffle: an object or station that
holds a large share of the lines costs one row per task in the exchange, not
one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.functions.times import utc_weekday


def first_observations(lines: DataFrame, keys: Sequence[str] = ("id",), ts_col: str = "ts") -> DataFrame:
    """Earliest time per object: ``keys..., first_ts``.

    Only the earliest time is kept, not a row, so ties and repeated lines
    change nothing.
    """
    return lines.groupBy(*keys).agg(F.min(ts_col).alias("first_ts"))


def count_by_weekday(first_obs: DataFrame, ts_col: str = "first_ts") -> DataFrame:
    """Objects per UTC weekday of their first observation: ``weekday, count``.

    Weekdays without objects have no row.
    """
    return (
        first_obs.select(utc_weekday(ts_col).alias("weekday"))
        .groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def summarize_counts(histogram: DataFrame, col: str = "count") -> DataFrame:
    """One row of numeric statistics of a count column.

    ``count, mean, stddev`` (sample, null for one row), ``min, max``.
    """
    c = F.col(col)
    return histogram.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).cast("long").alias("min"),
        F.max(c).cast("long").alias("max"),
    )


def reconcile(first_obs: DataFrame, catalog: DataFrame, result: DataFrame) -> DataFrame:
    """One row of totals: ``observed, records, joined``.

    Each input is counted by its own global aggregate (one partial count per
    task); the three one-row results are stacked and summed rather than
    joined.
    """

    def one(df: DataFrame, name: str) -> DataFrame:
        n = F.count(F.lit(1))
        zero = F.lit(0).cast("long")
        cols = {k: (n if k == name else zero).alias(k) for k in ("observed", "records", "joined")}
        return df.agg(cols["observed"], cols["records"], cols["joined"])

    stacked = one(first_obs, "observed").unionByName(one(catalog, "records")).unionByName(one(result, "joined"))
    return stacked.agg(*(F.sum(k).cast("long").alias(k) for k in ("observed", "records", "joined")))
