"""Neighbour rows within a key, with a key spread over many partitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from firstlight.operators.sequence import with_neighbour


def test_neighbours_match_a_window_even_for_a_hot_key(spark):
    # Made-up rows: key "hot" holds most of them, so range partitions split it.
    rows = [("hot", i, i * 7 % 13) for i in range(3000)]
    rows += [(f"k{j}", i, j + i) for j in range(40) for i in range(3)]
    rows += [(None, 1, 5), (None, 2, 6)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_neighbour(df, ["k"], ["t"], ["v"], "p")
        got = with_neighbour(got, ["k"], ["t"], ["v"], "n", following=True)
        parts = df.repartitionByRange(F.col("k"), F.col("t")).select(F.spark_partition_id()).distinct().count()
        assert parts > 4
        w = Window.partitionBy("k").orderBy("t")
        want = df.select("k", "t", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"))
        got_rows = sorted((r["k"] or "", r["t"], r["p"] and r["p"]["v"], r["n"] and r["n"]["v"]) for r in got.collect())
        want_rows = sorted((r["k"] or "", r["t"], r["p"], r["n"]) for r in want.collect())
        assert got_rows == want_rows
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
