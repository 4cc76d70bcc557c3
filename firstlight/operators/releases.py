"""Releases of the discovery tables and what changes between them."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstlight.functions.ids import decode_valid_id
from firstlight.functions.lines import LAYOUTS
from firstlight.operators.catalog import join_catalog
from firstlight.operators.decode import usable_lines
from firstlight.operators.feed import as_merged_catalog, upsert_catalog


def _received_before(moment: datetime.datetime | None, column: str) -> Column:
    return F.lit(True) if moment is None else F.col(column) < F.lit(moment)


def discovery_releases(
    logs: DataFrame, catalog: DataFrame, accepted_feed: DataFrame, moments: list[datetime.datetime | None]
) -> list[DataFrame]:
    """The discovery tables of both logs, with ``layout``, as they stood at each moment (None: now).

    A release takes the lines received and the orbits republished before its
    moment. The logs are read once for all releases: each object keeps one
    first time per moment.
    """
    firsts = [F.min(F.when(_received_before(m, "received_at"), F.col("ts"))).alias(f"first_{i}") for i, m in enumerate(moments)]
    objects = usable_lines(logs).groupBy("layout", "packed_id").agg(*firsts).withColumn("id", decode_valid_id("packed_id"))
    base = as_merged_catalog(catalog)
    out = []
    for i, moment in enumerate(moments):
        orbits = upsert_catalog(base, accepted_feed.where(_received_before(moment, "published_at")))
        first = objects.where(F.col(f"first_{i}").isNotNull()).select("layout", "id", F.col(f"first_{i}").alias("first_ts"))
        tables = [join_catalog(first.where(F.col("layout") == x), orbits).select(F.lit(x).alias("layout"), "*") for x in LAYOUTS]
        out.append(tables[0].unionByName(tables[1]))
    return out


def table_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """``change`` (removed or added) and the columns of both tables: their difference as multisets.

    The old table without the removed rows, plus the added ones, is the new
    table, repeats included; nulls are equal.
    """
    signed = old.select("*", F.lit(-1).alias("_n")).unionByName(new.select("*", F.lit(1).alias("_n")))
    net = signed.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") < 0, "removed").otherwise("added")
    copies = F.explode(F.sequence(F.lit(1), F.abs("_n").cast("int")))
    return net.withColumn("_copy", copies).select(change.alias("change"), *old.columns)
