"""Connected designations: which catalog designations name the same object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.functions.catalog import catalog_key
from firstlight.workspace import checkpointed


def designation_edges(catalog: DataFrame) -> DataFrame:
    """Undirected links ``src, dst`` between designations of one record.

    Each record's designations (key, ``Principal_desig``, ``Other_desigs``;
    non-null, non-empty) are linked to the smallest of them: a star per
    record joins the same designations as linking every pair, with one edge
    per designation instead of a quadratic number.
    """
    names = F.array_compact(
        F.array_union(
            F.array(catalog_key(), F.col("Principal_desig")),
            F.coalesce(F.col("Other_desigs"), F.array().cast("array<string>")),
        )
    )
    names = F.filter(names, lambda x: x != F.lit(""))
    per_record = catalog.select(F.array_distinct(names).alias("names")).where(F.size("names") > 0).distinct()
    star = per_record.select(F.array_min("names").alias("hub"), F.explode("names").alias("name"))
    return star.select(F.col("name").alias("src"), F.col("hub").alias("dst")).unionByName(
        star.select(F.col("hub").alias("src"), F.col("name").alias("dst"))
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component``: the smallest vertex of each connected set.

    Label propagation with pointer jumping: each round every vertex takes
    the least label among itself and its neighbours, then the label of its
    label. All steps are joins and partial aggregates; each round's labels
    are checkpointed to the shared folder to cut lineage, and the loop ends
    when a round changes no label. Pointer jumping roughly halves the
    remaining distance each round, so long chains converge in few rounds.
    """
    edges = checkpointed(edges)
    labels = (
        edges.select(F.col("src").alias("vertex"), F.col("dst").alias("nb"))
        .groupBy("vertex")
        .agg(F.min("nb").alias("label"))
    )
    labels = checkpointed(labels.select("vertex", F.least("vertex", "label").alias("label")))
    while True:
        spread = (
            edges.join(labels.withColumnRenamed("vertex", "src"), on="src")
            .select(F.col("dst").alias("vertex"), "label")
            .unionByName(labels)
            .groupBy("vertex")
            .agg(F.min("label").alias("label"))
        )
        hop = spread.alias("s").join(
            spread.select(F.col("vertex").alias("lv"), F.col("label").alias("ll")).alias("j"),
            F.col("s.label") == F.col("j.lv"),
            "left",
        )
        updated = checkpointed(
            hop.select(F.col("s.vertex").alias("vertex"), F.least("s.label", F.coalesce("j.ll", "s.label")).alias("label"))
        )
        changed = (
            updated.join(labels.withColumnRenamed("label", "old"), on="vertex")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def designation_components(catalog: DataFrame) -> DataFrame:
    """``designation, component, size`` for every designation the catalog links."""
    comps = connected_components(designation_edges(catalog))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, on="component").select(
        F.col("vertex").alias("designation"), "component", "size"
    )
