"""Near-duplicate vectors: random hyperplanes propose groups, exact cosines decide.

Which side of a random plane a vector lies on is one bit; vectors at a small
angle agree in most bits. Several tables each take some of the bits as a key,
and vectors with an equal key in any table meet. A longer signature travels
along and rules out most of those that meet by chance. What remains connects
vectors into loose groups, and inside a group every pair is compared exactly.
Whole vectors therefore travel only for groups, not for every table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.components import connected_components
from firstlight.llm.text import saved, unused_name

SIMILARITY = 0.95
#: Share of the pairs just at the similarity that meet in a table; closer pairs meet more often.
RECALL = 0.99
#: Vectors that share a key by chance.
KEY_VECTORS = 512
LEAST_KEY_BITS = 8
#: Bits of the signature, in words of 64.
SIGNATURE_WORDS = 4
#: Vectors within this many bits of another are represented by it when keys are compared.
RADIUS = 16
#: Vectors on one side of an exact comparison.
BLOCK = 8192
SEED = 20_011


def tables_and_bits(vectors: int) -> tuple[int, int]:
    """How many tables and bits a key for this many vectors, so that keys stay selective and recall holds."""
    bits = max(LEAST_KEY_BITS, math.ceil(math.log2(max(vectors, 1) / KEY_VECTORS)))
    agree = (1 - math.acos(SIMILARITY) / math.pi) ** bits
    return math.ceil(math.log(1 - RECALL) / math.log(1 - agree)), bits


def most_differing_bits() -> int:
    """Signature bits that may differ at the similarity: the mean and four standard deviations."""
    n, p = 64 * SIGNATURE_WORDS, math.acos(SIMILARITY) / math.pi
    return math.ceil(n * p + 4 * math.sqrt(n * p * (1 - p)))


def matrix(vectors: list | pd.Series | np.ndarray) -> np.ndarray:
    """Vectors as rows of unit length in double precision; unusable ones (see below) are zero rows.

    Shorter vectors are filled up with zeros.
    """
    lengths = np.array([0 if v is None else len(v) for v in vectors], np.int64)
    out = np.zeros((len(lengths), max(lengths.max(initial=0), 1)))
    filled = np.arange(out.shape[1]) < lengths[:, None]
    if filled.any():
        out[filled] = np.concatenate([np.asarray(v, np.float64) for v in vectors if v is not None and len(v)])
    out[~np.isfinite(out).all(1)] = 0
    some = out.any(1)
    # By the largest component first, so that squares neither overflow nor vanish.
    out[some] /= np.abs(out[some]).max(1, keepdims=True)
    out[some] /= np.linalg.norm(out[some], axis=1, keepdims=True)
    return out


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(1, dtype=np.int64)


def meetings(key: np.ndarray, node: np.ndarray, signature: np.ndarray, radius: np.ndarray, compare: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that belong together, and which rows still stand for others.

    In every key at once, the first row left is compared with all others
    left. Those within ``RADIUS`` bits are joined to it and need no further
    comparison, which makes groups of copies cheap. With ``compare``, looser
    pairs are returned as well. ``radius`` grows for rows that represent others.
    """
    left = np.argsort(key, kind="stable")
    pairs, stays = [np.zeros((0, 2), node.dtype)], np.ones(len(key), bool)
    limit = most_differing_bits()
    while len(left):
        first = np.flatnonzero(np.concatenate(([True], key[left[1:]] != key[left[:-1]])))
        hub = np.repeat(left[first], np.diff(np.append(first, len(left))))
        others = np.ones(len(left), bool)
        others[first] = False
        left, hub = left[others], hub[others]
        bits = differing(signature[left], signature[hub])
        close = (bits <= RADIUS) & (radius[left] == 0)
        loose = ~close & (bits <= limit + radius[left] + radius[hub]) if compare else np.zeros(0, np.int64)
        stays[left[close]] = False
        radius[hub[close]] = RADIUS
        for some in (close, loose):
            pairs.append(np.stack((node[hub[some]], node[left[some]]), 1))
        left = left[~close]
    return np.concatenate(pairs), stays


def likely_links(vectors: DataFrame, n_tables: int, bits: int) -> DataFrame:
    """``src, dst``: links that connect all vectors that may be near duplicates.

    Each batch first joins its own copies, so that a large group of them sends
    few rows to the task of its key.
    """
    words = [f"s{i}" for i in range(SIGNATURE_WORDS)]
    names = ["key", "node", "radius", *words, "dst"]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("vector").to_numpy(zero_copy_only=False))
            some = x.any(1)
            x, node = x[some], batch.column("node").to_numpy(zero_copy_only=False)[some].astype(np.int64)
            planes = np.random.default_rng(SEED).standard_normal((x.shape[1], max(n_tables * bits, 64 * SIGNATURE_WORDS)))
            side = x @ planes > 0
            signature = np.packbits(side[:, : 64 * SIGNATURE_WORDS], axis=1).view(np.uint64)
            for t in range(n_tables):
                key = side[:, t * bits : (t + 1) * bits] @ (1 << np.arange(bits)) + (t << bits)
                radius = np.zeros(len(node), np.int64)
                pairs, stays = meetings(key, node, signature, radius, compare=False)
                none = pa.nulls(len(pairs), pa.int64())
                yield pa.RecordBatch.from_arrays([none, pa.array(pairs[:, 0]), *[none] * (1 + len(words)), pa.array(pairs[:, 1])], names)
                columns = [key, node, radius, *signature.view(np.int64).T]
                yield pa.RecordBatch.from_arrays([*(pa.array(c[stays]) for c in columns), pa.nulls(int(stays.sum()), pa.int64())], names)

    def met(rows: pd.DataFrame) -> pd.DataFrame:
        signature = np.ascontiguousarray(rows[words].to_numpy()).view(np.uint64)
        pairs, _ = meetings(rows["key"].to_numpy(), rows["node"].to_numpy(), signature, rows["radius"].to_numpy().copy(), compare=True)
        return pd.DataFrame(np.unique(pairs, axis=0), columns=["src", "dst"])

    rows = saved(vectors.mapInArrow(keyed, ", ".join(f"{n} bigint" for n in names)), "vector-keys")
    keys = rows.where("key IS NOT NULL").drop("dst")
    calls = max(1, math.ceil(keys.count() / 200_000))
    loose = keys.groupBy(F.pmod(F.xxhash64("key"), F.lit(calls)).alias("call")).applyInPandas(lambda r: met(r), "src bigint, dst bigint")
    return rows.where("key IS NULL").select(F.col("node").alias("src"), "dst").unionByName(loose)


def exact_links(x: np.ndarray, node: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which rows of ``one`` and ``two`` (indices of unit vectors) are near duplicates of each other.

    Symmetric over all rows; no node is linked with itself.
    """
    out = np.zeros((len(x), len(x)), bool)
    for i in range(0, len(one), 1024):
        some = one[i : i + 1024]
        near = (x[some] @ x[two].T >= SIMILARITY) & (node[some, None] != node[two])
        out[np.ix_(some, two)] |= near
        out[np.ix_(two, some)] |= near.T
    return out


def least_reached(linked: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The least node that links reach from each row; ``linked`` is symmetric."""
    root = np.full(len(node), -1)
    for i in np.argsort(node, kind="stable"):
        if root[i] < 0:
            new = np.array([i])
            while len(new):
                root[new] = i
                new = np.flatnonzero(linked[new].any(0) & (root < 0))
    return node[root]


def compared_groups(members: DataFrame) -> DataFrame:
    """``node, links, reached`` from exact comparisons of all pairs in each ``group`` of ``node, vector``.

    A group above ``BLOCK`` vectors is compared block by block, in tasks of
    their own; its nodes have one row for each.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.struct("group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    dealt = dealt.select("node", "vector", (F.col("block") > F.least("block", "other")).alias("second"), (F.col("block") == F.col("other")).alias("within"), F.xxhash64(cell).alias("cell"))
    calls = max(1, math.ceil(members.count() / BLOCK))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in rows.groupby("cell", sort=False):
            node, x, second = r["node"].to_numpy(), matrix(r["vector"]), r["second"].to_numpy()
            one, two = (np.arange(len(node)),) * 2 if r["within"].all() else (np.flatnonzero(~second), np.flatnonzero(second))
            linked = exact_links(x, node, one, two)
            out.append((node, linked.sum(1), least_reached(linked, node)))
        return pd.DataFrame(dict(zip(["node", "links", "reached"], map(np.concatenate, zip(*out, strict=True)), strict=True)))

    call = F.pmod(F.col("cell"), F.lit(calls))
    return dealt.groupBy(call.alias("call")).applyInPandas(lambda r: compare(r), "node bigint, links bigint, reached bigint")


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """All columns but the vector, with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least 0.95,
    ``component_id`` is the least id that links reach, and ``kept`` tells
    whether that is the row's own. Vectors that are null, empty or zero, or
    that hold a null, NaN or infinite component, link with nothing; so do rows
    without an id. Rows that share an id count as one node with the links of
    all. Columns of the input that clash with the new ones are left out.
    """
    named = vectors.select(F.col(id_column).cast("bigint").alias("node"), F.col(vector_column).alias("vector")).where("node IS NOT NULL")
    links = likely_links(named, *tables_and_bits(named.count()))
    groups = saved(connected_components(links).select("node", F.col("component").alias("group")), "vector-groups")
    found = saved(compared_groups(named.join(groups, "node")), "vector-links")
    components = connected_components(found.select(F.col("node").alias("src"), F.col("reached").alias("dst")))
    found = found.groupBy("node").agg(F.sum("links").alias("n_links")).join(components, "node", "left")
    result = ["n_links", "component_id", "kept"]
    node = unused_name(vectors, "node")
    found = found.select(F.col("node").alias(node), "n_links", F.col("component").alias("component_id"))
    rest = vectors.drop(vector_column, *result).withColumn(node, F.col(id_column).cast("bigint"))
    out = rest.join(found, node, "left").drop(node)
    out = out.withColumn("n_links", F.coalesce("n_links", F.lit(0))).withColumn("component_id", F.coalesce("component_id", id_column))
    return out.withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
