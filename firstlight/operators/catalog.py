"""Orbit catalog operators: keys, previews and the discovery join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstlight.functions.catalog import catalog_key
from firstlight.functions.times import iso_text

# Orbital elements the discovery table copies from the catalog, in order.
ELEMENT_COLUMNS = ["a", "e", "i", "Epoch", "H", "G", "Node", "Peri"]
# Discovery table columns, in their written order.
DISCOVERY_COLUMNS = ["id", "Name", "FirstObs", *ELEMENT_COLUMNS]


def with_catalog_id(catalog: DataFrame, out: str = "id") -> DataFrame:
    """Key each record by its number, else by its principal designation."""
    return catalog.withColumn(out, catalog_key("Number", "Principal_desig"))


def with_arc_start_year(catalog: DataFrame, out: str = "year_firstObs") -> DataFrame:
    """The first four characters of ``Arc_years`` as text (null when it is null)."""
    return catalog.withColumn(out, F.substring("Arc_years", 1, 4))


def preview(keyed: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The ``n`` records with the smallest keys (code-point order, nulls last), ranked.

    ``orderBy(...).limit(n)`` plans as a per-task top-n merged on one task,
    so only ``n`` rows per task move; the rank is numbered on that small
    result.
    """
    top = keyed.orderBy(F.col(key).asc_nulls_last()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(key).asc_nulls_last()))
    return top.withColumn("rank", rank.cast("int"))


def join_catalog(first_obs: DataFrame, keyed: DataFrame, date_col: str = "FirstObs") -> DataFrame:
    """Inner-join first observations to keyed records on the exact string ``id``.

    ``first_obs`` holds ``id, first_ts`` and ``keyed`` the records with their
    ``id``. Unmatched and null keys drop out; a key held by two records gives
    two rows. Both sides hold one row per object or record, so the join
    carries no line-level skew; adaptive execution picks broadcast or
    sort-merge from the measured sizes.
    """
    joined = first_obs.join(keyed, on="id", how="inner")
    cols = [F.col("id"), F.col("Name"), iso_text("first_ts").alias(date_col), *(F.col(c) for c in ELEMENT_COLUMNS)]
    return joined.select(*cols)
