"""Exact copies: frequent texts are settled before the shuffle, the rest in it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstlight.llm.text import saved, unused_name

#: Digests that may hold more than this share of the rows are handled on their own; at most 1/share of them exist.
HEAVY_SHARE = 0.001


def text_digest(text: Column | str = "text") -> Column:
    """SHA-256 of a text with each run of white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _groups(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def heavy_groups(digests: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """``digest, keep_id, group_size`` of every digest with more than ``share`` of the rows.

    One pass finds the candidates with the counters of Misra and Gries (at
    most 1/share of them, with false positives); a second counts them exactly.
    Each task sends one row a candidate. All groups returned fit in a broadcast.
    """
    found = digests.stat.freqItems(["digest"], share).first()[0] or []
    # As an Arrow table, since rows given as a list need Python workers of their own in every executor.
    candidates = digests.sparkSession.createDataFrame(pa.table({"digest": pa.array(found, pa.string())}))
    least = share * digests.count()
    exact = _groups(digests.join(F.broadcast(candidates), "digest", "left_semi"))
    return saved(exact.where(F.col("group_size") > least), "heavy-copies")


def copy_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row.

    Of equal texts the row with the smallest ``doc_id`` stays; rows that repeat
    this id as well all count as kept here (``drop_copies`` leaves one). A null
    id comes after all others. Null texts are equal to empty ones.
    """
    digests = saved(documents.select("doc_id", text_digest().alias("digest")), "digests")
    heavy = heavy_groups(digests)
    light = digests.join(F.broadcast(heavy), "digest", "left_anti")
    return (
        digests.join(F.broadcast(heavy), "digest")
        .unionByName(light.join(_groups(light), "digest"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each text: that with the smallest ``doc_id``.

    Copies of frequent texts are dropped where they are read; only their
    winners and the other rows are shuffled.
    """
    digest, keep, rank = (unused_name(documents, n) for n in ("digest", "keep", "rank"))
    heavy = heavy_groups(saved(documents.select("doc_id", text_digest().alias("digest")), "digests"))
    winners = heavy.select(F.col("digest").alias(digest), F.col("keep_id").alias(keep))
    left = (
        documents.withColumn(digest, text_digest())
        .join(F.broadcast(winners), digest, "left")
        .where(F.col(keep).isNull() | (F.col("doc_id") == F.col(keep)))
    )
    first = Window.partitionBy(digest).orderBy(F.col("doc_id").asc_nulls_last())
    return left.withColumn(rank, F.row_number().over(first)).where(F.col(rank) == 1).select(documents.columns)


COPY_GROUPS_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER g AS keep_id,
       count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept,
       text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
