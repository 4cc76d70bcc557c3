"""Previous and next rows within a key, without putting a key in one task.

A window partitioned by key holds every row of a key in one task, so a key
with a large share of the rows makes one straggler. Here the rows are
range-partitioned on the whole sort order instead (key, then order
columns): Spark samples the data to cut balanced ranges, so a hot key
spreads over several partitions. The neighbour of a row is then found
inside its partition; only the first row of each partition looks at the
last row of the partition before it, taken from a table with one row per
partition (bounded by the partition count, and broadcast).

The range-partitioned rows are checkpointed once, so every branch of the
plan sees the same partitions; that costs one write of the input to the
shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from firstlight.workspace import checkpointed


def _sort_cols(keys: Sequence[str], order: Sequence[str], descending: bool) -> list[Column]:
    cols = [F.col(k).asc() for k in keys]
    cols += [F.col(o).desc() if descending else F.col(o).asc() for o in order]
    return cols


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    out: str,
    following: bool = False,
) -> DataFrame:
    """Add ``out``: a struct of the ``carry`` columns of the previous row of the same key.

    With ``following=True`` it is the next row instead. ``order`` must make
    rows of a key unique, so that previous and next are well defined. The
    struct is null for the first (last) row of a key.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    sort = _sort_cols(keys, order, following)
    # Range bounds are sampled from the input; a checkpoint fixes one set of
    # partitions (written to the shared checkpoint folder) so that the rows
    # and the partition tails below are cut the same way.
    ranged = checkpointed(df.repartitionByRange(*sort).withColumn("_part", F.spark_partition_id()))
    record = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(c) for c in carry])
    inside = Window.partitionBy("_part").orderBy(*sort)
    staged = (
        ranged.withColumn("_rec", record)
        .withColumn("_prev", F.lag("_rec").over(inside))
        .withColumn("_rn", F.row_number().over(inside))
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_part")))
    )
    # The last row of each non-empty partition, then for each partition the
    # last row of the partition before it: one row per partition.
    tails = staged.where(F.col("_rn") == F.col("_n")).select("_part", "_rec")
    edges = tails.select("_part", F.lag("_rec").over(Window.orderBy("_part")).alias("_edge"))
    joined = staged.join(F.broadcast(edges), on="_part", how="left")
    prev = F.when(F.col("_rn") == 1, F.col("_edge")).otherwise(F.col("_prev"))
    same_key = F.lit(True)
    for i, k in enumerate(keys):
        same_key = same_key & prev[f"_k{i}"].eqNullSafe(F.col(k))
    carried = F.when(prev.isNotNull() & same_key, F.struct(*[prev[c].alias(c) for c in carry]))
    return joined.withColumn(out, carried).drop("_part", "_rec", "_prev", "_rn", "_n", "_edge")
