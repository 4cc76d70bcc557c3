"""Keeping first observations current by merging increments instead of recomputing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _takes(label: int) -> Column:
    """Whether the increment's time replaces the table's: it is earlier, or as early and received before."""
    earlier = (F.col("inc_ts") < F.col("first_ts")) | ((F.col("inc_ts") == F.col("first_ts")) & (F.col("set_in") > label))
    return F.col("inc_ts").isNotNull() & (F.col("first_ts").isNull() | earlier)


def changed_first_times(current: DataFrame, increment: DataFrame, label: int) -> DataFrame:
    """The rows of ``increment`` that merging it would put into ``current``."""
    inc = increment.select("id", F.col("first_ts").alias("inc_ts"))
    return inc.join(current, on="id", how="left").where(_takes(label)).select("id", F.col("inc_ts").alias("first_ts"))


def merge_first_times(current: DataFrame, increment: DataFrame, label: int) -> DataFrame:
    """Upsert ``increment`` (``id, first_ts``) into ``current`` (``id, first_ts, set_in``).

    New ids are inserted; an existing id takes an earlier time and then
    records ``label`` in ``set_in``, which is the least label that brought the
    time. So increments give the same table in any order and however often
    they are merged. Both sides hold one row per object, so the full outer
    join carries no line-level skew.
    """
    inc = increment.select("id", F.col("first_ts").alias("inc_ts"))
    take = _takes(label)
    return current.join(inc, on="id", how="full_outer").select(
        "id",
        F.when(take, F.col("inc_ts")).otherwise(F.col("first_ts")).alias("first_ts"),
        F.when(take, F.lit(label)).otherwise(F.col("set_in")).cast("int").alias("set_in"),
    )
