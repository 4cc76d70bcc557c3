"""Near duplicates: documents whose sets of word shingles are alike, joined exactly.

Two documents link when their sets have a Jaccard similarity of at least 0.75,
and groups are what links connect. The join filters by adaptive prefixes.
Shingles have one global order, rare ones first. If two sets share enough,
their first ``size - needed + m`` shingles share at least ``m``. Each document
chooses its own ``m``: where many others are expected in the lists of its
prefix, a longer prefix and more shared shingles cost less than the checks.

A large group of near copies would give a quadratic number of pairs. So the
documents that share a prefix shingle are first compared with one hub, the
one with the most common text; most of them link to it and need no
comparison with each other. Only those that don't are compared with all
others around the hub, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.text import Texts, mix, saved, slices, small_side, window_hashes
from firstlight.operators.graph import connected_components

SHINGLE_WORDS = 5
#: Similarity in percent.
SIMILARITY = 75
#: Shingles that a task counts at a time.
COUNTED_AT_ONCE = 1 << 22
#: Frequent shingles sent to every task (16 bytes each). They set an order only; any order gives the same links.
MOST_FREQUENT = 1_000_000
#: Largest number of shared shingles that a document may ask for.
MOST_MATCHES = 8
#: Cost of a full comparison against that of reading one entry of a list.
CHECK_COST = 20
#: Documents of one hub compared with as many others in one call.
BLOCK = 1000


def shingles(texts: Texts) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; fewer than five words make one shingle."""
    words = texts.words(lower=True)
    windows = window_hashes(words.hashes, SHINGLE_WORDS)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(windows[a : b - SHINGLE_WORDS + 1])
        else:
            yield window_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def read_sets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Digests of all shingle sets and counts of common shingles, from one pass over the texts.

    The first table is ``doc_id, n_shingles, a, b``; equal sets have equal
    sizes and digests. The second is ``shingle, n``: how many documents have
    it, without copies. Tasks count a few million shingles at a time and leave
    out those that only one document among them has.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}
        size = 0
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                found = []
                for s in shingles(texts):
                    digest = (len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64))
                    found.append(digest)
                    if digest not in held:
                        held[digest], size = s, size + len(s)
                n, a, b = (pa.array(np.array(x).astype(np.int64)) for x in zip(*found, strict=True))
                none = pa.nulls(len(found), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(found)), n, a, b, none, none], names)
                if size >= COUNTED_AT_ONCE:
                    yield counted(held, batch.schema.field("doc_id").type)
                    held, size = {}, 0
        if held:
            yield counted(held, batch.schema.field("doc_id").type)

    def counted(held: dict[tuple, np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(list(held.values())), return_counts=True)
        shingle, n = shingle[n > 1], n[n > 1]
        none = pa.nulls(len(n), pa.int64())
        return pa.RecordBatch.from_arrays([pa.nulls(len(n), id_type), none, none, none, pa.array(shingle.view(np.int64)), pa.array(n)], names)

    names = ["doc_id", "n_shingles", "a", "b", "shingle", "n"]
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_shingles bigint, a bigint, b bigint, shingle bigint, n bigint"
    both = saved(documents.select("doc_id", "text").mapInArrow(rows, schema), "set-digests")
    common = both.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    return both.where("n_shingles IS NOT NULL").select(names[:4]), saved(common, "common-shingles")


def most_frequent(common: DataFrame, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the most frequent shingles, ``most`` of them or fewer."""
    level = F.floor(4 * F.log2("n"))
    total, least = 0, None
    for r in common.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("shingles")).orderBy(F.desc("level")).collect():
        total += r["shingles"]
        if total > most:
            break
        least = r["level"]
    rows = common.where(level >= least if least is not None else F.lit(False)).toArrow()
    hashes, counts = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def needed(size: int) -> int:
    """Shingles that a document of ``size`` must share with any that it links to."""
    return -(-SIMILARITY * size // 100)


class Order:
    """The global order of shingles: by frequency class, then by hash."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        # The last entry stands for all shingles that are not frequent.
        self.hashes, self.counts = hashes, np.append(counts, 0)
        self.classes = np.minimum(np.log2(1 + self.counts) * 2, 63).astype(np.uint64) << np.uint64(58)

    def ranked(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shingles as numbers that sort in the global order, sorted, and how frequent each is."""
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        at[~known] = len(self.hashes)
        ranks = self.classes[at] | (hashes >> np.uint64(6))
        order = np.argsort(ranks)
        return ranks[order], self.counts[at[order]]


def cheapest_matches(frequencies: np.ndarray) -> int:
    """How many shared shingles cost least for a document; ``frequencies`` are in the global order."""
    need = needed(len(frequencies))
    m = np.arange(1, min(MOST_MATCHES, need) + 1)
    listed = np.cumsum(frequencies)[len(frequencies) - need + m - 1]
    return int(m[np.argmin(listed * (1 + CHECK_COST / m) + m)])


def parities(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle flips one bit, of two bits for each or more.

    Shingles that two sets share flip the same bits. So the bitmaps differ in no
    more bits than there are shingles in just one of the sets. A bitmap folded
    in half is the one of half the size.
    """
    bits = 64 << max(0, math.ceil(math.log2(len(hashes) / 32)))
    flips = np.bincount((hashes & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).view(np.int64)


def ranked_sets(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray], prefix_only: bool) -> DataFrame:
    """``node, size, common, matches, prefix, shingles, parities`` of each document that has words.

    ``common`` tells how frequent its shingles are, ``prefix`` how many of them
    are looked up. ``shingles`` is sorted; with ``prefix_only`` it ends there,
    and only then are there ``parities``.
    """
    order = documents.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, none = Order(*order.value), np.zeros(0, np.int64)
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                index, out = [], []
                for i, s in enumerate(shingles(texts)):
                    if len(s):
                        ranked, frequencies = ranks.ranked(s)
                        m = cheapest_matches(frequencies)
                        prefix = len(s) - needed(len(s)) + m
                        common = float((ranked >> np.uint64(58)).mean())
                        index.append(at + i)
                        sets = (ranked[:prefix].view(np.int64), parities(s)) if prefix_only else (ranked.view(np.int64), none)
                        out.append((len(s), common, m, prefix, *sets))
                if out:
                    size, common, m, prefix, *sets = zip(*out, strict=True)
                    lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, x)]).astype(np.int32), np.concatenate(x)) for x in sets]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(index)), pa.array(size, pa.int32()), pa.array(common), pa.array(m, pa.int32()), pa.array(prefix, pa.int32()), *lists],
                        ["node", "size", "common", "matches", "prefix", "shingles", "parities"],
                    )

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", "text").mapInArrow(
        rows, f"node {kind}, size int, common double, matches int, prefix int, shingles array<bigint>, parities array<bigint>"
    )


class _Lists:
    """For each shingle the documents of a block that have it."""

    def __init__(self, sets: list[np.ndarray]):
        shingle = np.concatenate(sets)
        order = np.argsort(shingle, kind="stable")
        self.shingle, self.n = shingle[order], len(sets)
        self.owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]

    def shared(self, shingles: np.ndarray) -> np.ndarray:
        """How many of these shingles each document has."""
        a, b = np.searchsorted(self.shingle, shingles, "left"), np.searchsorted(self.shingle, shingles, "right")
        a, n = a[b > a], (b - a)[b > a]
        at = np.arange(n.sum()) + np.repeat(a - (np.cumsum(n) - n), n)
        return np.bincount(self.owner[at], minlength=self.n)


class _Parities:
    """The parity bitmaps of a block's documents, folded to the size that a comparison needs."""

    def __init__(self, bitmaps: list[np.ndarray]):
        self.bitmaps, self.words = bitmaps, np.array([len(b) for b in bitmaps])
        self.folded: dict[int, np.ndarray] = {}

    def _of_size(self, words: int) -> np.ndarray:
        if words not in self.folded:
            out = np.zeros((len(self.bitmaps), words), np.int64)
            for size in np.unique(self.words[self.words >= words]):
                some = np.flatnonzero(self.words == size)
                out[some] = np.bitwise_xor.reduce(np.stack([self.bitmaps[i] for i in some]).reshape(len(some), -1, words), axis=1)
            self.folded[words] = out
        return self.folded[words]

    def differing(self, bitmap: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """In how many bits the bitmaps of these rows differ from this one."""
        out = np.zeros(len(rows), np.int64)
        words = np.minimum(self.words[rows], len(bitmap))
        for size in np.unique(words):
            some = words == size
            own = np.bitwise_xor.reduce(bitmap.reshape(-1, size), axis=0)
            out[some] = np.bitwise_count((self._of_size(int(size))[rows[some]] ^ own).view(np.uint64)).sum(1, dtype=np.int64)
        return out


@dataclass
class Side:
    """The documents on one side of a cell, column by column."""

    node: np.ndarray
    size: np.ndarray
    matches: np.ndarray
    prefix: np.ndarray
    shingles: np.ndarray
    parities: np.ndarray
    component: np.ndarray
    row: np.ndarray


def likely_partners(left: Side, right: Side) -> Iterator[tuple[int, np.ndarray]]:
    """Which documents on the right each one on the left may link to.

    Sizes must allow it, the prefixes must share as many shingles as the less
    demanding of the two asks for, the parities (where there are any) must not
    differ too much, and no link may connect the two already (the caller may
    join components on the way).
    """
    bitmaps = _Parities(list(right.parities))
    lists = _Lists([s[:p] for s, p in zip(right.shingles, right.prefix, strict=True)])
    for i, (n, m, p, s) in enumerate(zip(left.size, left.matches, left.prefix, left.shingles, strict=True)):
        likely = lists.shared(s[:p]) >= np.minimum(right.matches, m)
        if likely.any():
            likely &= (100 * np.minimum(right.size, n) >= SIMILARITY * np.maximum(right.size, n)) & (right.component != left.component[i])
            rows = np.flatnonzero(likely)
            if len(rows) and len(left.parities[i]):
                # Of two sets that link, this share at most of all their shingles is in one of them only.
                most = (right.size[rows] + n) * (100 - SIMILARITY) // (100 + SIMILARITY)
                likely[rows[bitmaps.differing(left.parities[i], rows) > most]] = False
            if likely.any():
                yield i, likely


def cell_candidates(left: Side, right: Side) -> np.ndarray:
    """The rows of a cell that may link to one on the other side."""
    chosen, met = np.zeros(len(left.row), bool), np.zeros(len(right.row), bool)
    for i, likely in likely_partners(left, right):
        chosen[i] = True
        met |= likely
    return np.concatenate((left.row[chosen], right.row[met]))


def cell_links(left: Side, right: Side) -> list[tuple]:
    """Links between the two sides of a cell: enough to connect all that link."""
    out, whole = [], None
    for i, likely in likely_partners(left, right):
        whole = whole or _Lists(list(right.shingles))
        both = whole.shared(left.shingles[i])
        linked = np.flatnonzero(likely & (100 * both >= SIMILARITY * (right.size + left.size[i] - both)))
        for c, j in zip(*np.unique(right.component[linked], return_index=True), strict=True):
            out.append((left.node[i], right.node[linked[j]]))
            right.component[right.component == c] = left.component[i]
            left.component[left.component == c] = left.component[i]
    return out


def each_cell(rows: pd.DataFrame) -> Iterator[tuple[Side, Side]]:
    """The two sides of each cell that has both; ``row`` is the place in ``rows``."""
    order = np.lexsort((~rows["is_left"].to_numpy(), pd.factorize(rows["cell"])[0]))
    cell, is_left = rows["cell"].to_numpy()[order], rows["is_left"].to_numpy()[order]
    columns = [rows[c].to_numpy()[order] for c in ("node", "size", "matches", "prefix", "shingles", "parities")]
    component = pd.factorize(rows["component"])[0][order]
    edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        mid = a + int(is_left[a:b].sum())
        if a < mid < b:
            yield tuple(Side(*(c[i:j] for c in columns), component[i:j].copy(), order[i:j]) for i, j in ((a, mid), (mid, b)))


def by_cell(cells: DataFrame, sets: DataFrame, links: bool) -> DataFrame:
    """Links within each cell of ``cell, node, component, is_left``, or else the rows that are likely to have any.

    A cell has about ``2 * BLOCK`` rows at most; small ones share a call.
    """
    calls, columns = max(1, math.ceil(cells.count() / (2 * BLOCK))), cells.columns

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([x for sides in each_cell(rows) for x in cell_links(*sides)], columns=["src", "dst"])

    def likely(rows: pd.DataFrame) -> pd.DataFrame:
        found = [cell_candidates(*sides) for sides in each_cell(rows)]
        return rows.iloc[np.concatenate([np.zeros(0, int), *found])][columns]

    dealt = small_side(cells, 1_000_000).join(sets, "node").withColumn("call", F.pmod(F.xxhash64("cell"), F.lit(calls)))
    kind = dict(cells.dtypes)["node"]
    return dealt.groupBy("call").applyInPandas(linked, f"src {kind}, dst {kind}") if links else dealt.groupBy("call").applyInPandas(likely, cells.schema)


def _components(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return connected_components(both).withColumnRenamed("vertex", "node")


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def hub_members(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[DataFrame, DataFrame]:
    """``hub, hub_size, node, size, block`` and the looked-up shingles of each node.

    A shingle that several documents look up leads all of them to one hub, the
    document with the most common shingles among them. Shingles of a single
    document, most of all, are left out.
    """
    prefixes = saved(ranked_sets(documents, frequent, prefix_only=True), "prefixes")
    listed = prefixes.select("node", "size", "common", "matches", F.explode("shingles").alias("shingle"))
    shared = saved(listed.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    listed = saved(listed.join(small_side(shared, 3_000_000), "shingle"), "shared-prefixes")
    hubs = listed.groupBy("shingle").agg(F.max(F.struct("common", "node", "size")).alias("hub"))
    members = listed.join(hubs, "shingle").select(F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size"), "node", "size").distinct()
    sizes = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) * 1.25 / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).drop("blocks")
    lists = listed.groupBy("node", "size", "matches").agg(F.collect_list("shingle").alias("shingles"))
    lists = lists.withColumn("prefix", F.size("shingles")).join(prefixes.select("node", "parities"), "node")
    return saved(members, "hub-members"), saved(lists, "prefix-lists")


def links_of(documents: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``src, dst``: links that connect all documents that are near duplicates, directly or by others."""
    members, lists = hub_members(documents, frequent)

    def sets(nodes: DataFrame) -> DataFrame:
        wanted = small_side(nodes.select(F.col("node").alias("doc_id")).distinct(), 1_000_000)
        return ranked_sets(documents.join(wanted, "doc_id", "left_semi"), frequent, prefix_only=False)

    def side(rows: DataFrame, node: str, component: str, is_left: bool, *cell: str) -> DataFrame:
        return rows.select(
            F.concat_ws(":", "hub", *cell).alias("cell"), F.col(node).alias("node"), F.col(component).alias("component"), F.lit(is_left).alias("is_left")
        )

    # Each hub with the documents around it that are of its size.
    close = members.where((F.col("node") != F.col("hub")) & (100 * F.least("size", "hub_size") >= SIMILARITY * F.greatest("size", "hub_size")))
    centres = side(close.select("hub", "block").distinct(), "hub", "hub", True, "block")
    stars = saved(centres.unionByName(side(close, "node", "node", False, "block")), "hub-cells")
    stars = saved(by_cell(stars, lists, links=False), "likely-hub-cells")
    to_hubs = saved(by_cell(stars, sets(stars), links=True), "hub-links")

    # Those that no link connects with their hub, with all others around it.
    around = saved(_labelled(members, _components(to_hubs)), "labelled-members")
    centre = around.where(F.col("node") == F.col("hub")).select("hub", F.col("component").alias("centre"))
    apart = around.join(centre, "hub").where(F.col("component") != F.col("centre"))
    blocks = around.select("hub", F.col("block").alias("other")).distinct()
    left = side(apart.join(blocks, "hub"), "node", "component", True, "block", "other")
    right = around.withColumnRenamed("block", "other").join(apart.select("hub", "block").distinct(), "hub")
    pairs = saved(left.unionByName(side(right, "node", "component", False, "block", "other")), "cells")
    likely = saved(by_cell(pairs, lists, links=False), "likely-cells")
    return to_hubs.unionByName(saved(by_cell(likely, sets(likely), links=True), "other-links"))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Null texts and texts without words have no shingles and no links.
    Rows that share an id count as one document with the links of all; a row
    without an id gets the component of an equal text, or null.
    """
    digests, common = read_sets(documents)
    same = ["n_shingles", "a", "b"]
    classes = digests.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("node"))
    classes = saved(classes, "shingle-classes")
    copies = digests.select("doc_id").distinct().join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_anti")
    single = documents.where(F.col("doc_id").isNotNull()).join(small_side(copies, 1_000_000), "doc_id", "left_anti")
    components = _components(links_of(single, most_frequent(common)))
    return (
        digests.join(_labelled(classes, components), same, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` without those that have a near duplicate with a smaller ``doc_id``."""
    groups = near_duplicate_groups(documents)
    dropped = saved(groups.where(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct(), "near-duplicates")
    return documents.join(small_side(dropped, 1_000_000), "doc_id", "left_anti").select(documents.columns)
