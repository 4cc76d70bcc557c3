"""Passages that stand in several places: all but the first are removed, word by word.

A passage repeats if 20 consecutive words do. Places that may repeat are
found by anchors: of the eight-word phrases in each window, the one with the
least hash, which is the same wherever the window stands. Recurring windows
are then confirmed word for word: their texts are compiled into Aho-Corasick
automata, one for each shard of anchors, and the passages of all documents
around these anchors stream through the automaton of their shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from firstlight.llm.exact_copies import text_digest
from firstlight.llm.text import Texts, saved, slices, small_side, window_hashes

WINDOW = 20
ANCHOR_WORDS = 8
#: Windows compiled into one automaton; with this many it takes about 100 MB.
SHARD_WINDOWS = 20_000
#: Rows of one shard that stream through one copy of its automaton.
SHARD_PASSAGES = 20_000


def anchors(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each window: its hash, the window's first word and the anchor's first word.

    ``bounds`` are those of the texts in ``hashes``; windows lie within one text.
    """
    phrases = window_hashes(hashes, ANCHOR_WORDS)
    n = max(0, len(hashes) - WINDOW + 1)
    least, at = phrases[:n].copy(), np.arange(n)
    for i in range(1, WINDOW - ANCHOR_WORDS + 1 if n else 0):
        less = phrases[i : i + n] < least
        least[less] = phrases[i : i + n][less]
        at[less] = np.flatnonzero(less) + i
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(owner[:n] == owner[WINDOW - 1 :]) if n else np.zeros(0, int)
    return least[inside], inside, at[inside]


def recurring_anchors(documents: DataFrame) -> DataFrame:
    """``anchor``: hashes of the anchors that stand in two places or more."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, texts in slices(b.column("text")):
                words = texts.words()
                anchor, _, at = anchors(words.hashes, words.bounds)
                anchor = anchor[np.diff(at, prepend=-1) != 0]
                yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64))], ["anchor"])

    return documents.select("text").mapInArrow(rows, "anchor bigint").groupBy("anchor").count().where("count > 1").select("anchor")


PASSAGES = "anchor bigint, doc_id {id}, start bigint, n_words int, passage_hash bigint, passage string"


def recurring_passages(documents: DataFrame, most_rows: int = 4_000_000) -> DataFrame:
    """The passages around recurring anchors: ``anchor, doc_id, start, n_words, passage_hash, passage``.

    A passage has all windows of one anchor in one place, so each window is in
    one passage; ``start`` is its first word. Up to ``most_rows`` anchors are
    sent to every task (32 MB); more are joined.
    """
    kind = dict(documents.dtypes)["doc_id"]
    found = saved(recurring_anchors(documents), "recurring-anchors")
    few = found.limit(most_rows + 1).count() <= most_rows
    known = documents.sparkSession.sparkContext.broadcast(np.sort(found.toArrow()["anchor"].to_numpy()) if few else None)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, texts in slices(b.column("text")):
                yield from passages(b.column("doc_id").slice(at, len(texts)), texts, known.value)

    table = documents.select("doc_id", "text").mapInArrow(rows, PASSAGES.format(id=kind))
    return table if few else table.join(found, "anchor", "left_semi")


def passages(doc_ids: pa.Array, texts: Texts, known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """The passages of some texts; only those around ``known`` anchors (sorted), if given."""
    words = texts.words()
    anchor, window, at = anchors(words.hashes, words.bounds)
    anchor = anchor.view(np.int64)
    if known is not None:
        i = np.minimum(np.searchsorted(known, anchor), max(0, len(known) - 1))
        keep = known[i] == anchor if len(known) else np.zeros(len(anchor), bool)
        anchor, window, at = anchor[keep], window[keep], at[keep]
    if not len(anchor):
        return
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(window, prepend=-1) != 1))
    last = np.append(first[1:], len(anchor)) - 1
    a, b = window[first], window[last] + WINDOW
    doc = np.searchsorted(words.bounds, a, "right") - 1
    raw = texts.data.tobytes()
    text = [b" ".join(raw[i:j].split()) for i, j in zip(words.starts[a].tolist(), words.ends[b - 1].tolist(), strict=True)]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(anchor[first]),
            doc_ids.take(pa.array(doc)),
            pa.array(a - words.bounds[doc], pa.int64()),
            pa.array(b - a, pa.int32()),
            pa.array([xxh3_64_intdigest(t) for t in text], pa.uint64()).view(pa.int64()),
            pa.array([t.decode() for t in text]),
        ],
        ["anchor", "doc_id", "start", "n_words", "passage_hash", "passage"],
    )


def repeats_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Words of the passages covered by a window that stands earlier, as ``no_id, doc_id, first, last``.

    Rows marked ``no_id`` have any value as ``doc_id``: pandas would turn a
    column of integers with a null into floats.

    ``originals`` are the windows of a passage that recur and stand there
    first; they make the automaton. Rows marked ``search`` stream through it.
    """
    numbers: dict[str, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    with_originals = rows[rows["originals"].notna()]
    for none, doc, start, text, at in with_originals[["no_id", "doc_id", "start", "passage", "originals"]].itertuples(index=False):
        words = [numbers.setdefault(w, len(numbers) + 1) for w in text.split(" ")]
        for i in at:
            automaton.add_word(tuple(words[i : i + WINDOW]), (none, doc, start + i))
    automaton.make_automaton()
    out = []
    for none, doc, start, text in rows.loc[rows["search"], ["no_id", "doc_id", "start", "passage"]].itertuples(index=False) if numbers else ():
        first = last = None
        for end, origin in automaton.iter(tuple(numbers.get(w, 0) for w in text.split(" "))):
            at = start + end - WINDOW + 1
            if origin != (none, doc, at):
                if last is not None and at > last:
                    out.append((none, doc, first, last))
                    first = None
                first, last = at if first is None else first, at + WINDOW
        if last is not None:
            out.append((none, doc, first, last))
    return pd.DataFrame(out, columns=["no_id", "doc_id", "first", "last"])


def repeated_words(documents: DataFrame) -> DataFrame:
    """``doc_id, first, last``: runs of words (end exclusive) that repeat an earlier passage.

    Of equal passages only the first streams through an automaton; the others
    repeat it as a whole.
    """
    kind = dict(documents.dtypes)["doc_id"]
    found, same = recurring_passages(documents), ["anchor", "passage_hash"]
    first = found.groupBy(same).agg(F.min(F.struct("doc_id", "start", "passage")).alias("first"))
    distinct = saved(first.select(*same, "first.*"), "distinct-passages")
    places = found.select(*same, F.col("doc_id").alias("doc"), F.col("start").alias("first"), "n_words")
    copies = places.join(distinct.drop("passage"), same).where(~(F.col("doc").eqNullSafe(F.col("doc_id")) & (F.col("first") == F.col("start"))))
    copies = copies.select(F.col("doc").alias("doc_id"), "first", (F.col("first") + F.col("n_words")).alias("last"))

    words = F.split("passage", " ")
    hashes = F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))
    windows = distinct.withColumn("words", words).select("anchor", "doc_id", "start", F.posexplode(hashes).alias("at", "window"))
    place = F.struct("doc_id", (F.col("start") + F.col("at")).alias("word"), "start", "at")
    recurring = windows.groupBy("anchor", "window").agg(F.min(place).alias("place"), F.count(F.lit(1)).alias("n")).where("n > 1")
    originals = recurring.groupBy("anchor", "place.doc_id", "place.start").agg(F.collect_list("place.at").alias("originals"))
    originals = saved(originals, "original-windows")
    shards = max(1, math.ceil((originals.agg(F.sum(F.size("originals"))).first()[0] or 0) / SHARD_WINDOWS))
    shared = originals.select("anchor").distinct()
    # A null id is a place too.
    at = originals.select(F.col("anchor").alias("of"), F.col("doc_id").alias("doc"), F.col("start").alias("word"), "originals")
    here = (F.col("anchor") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("start") == F.col("word"))
    rows = distinct.join(shared, "anchor", "left_semi").join(at, here, "left")
    rows = rows.select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int").alias("shard"), "doc_id", "start", "passage", "originals")
    # Frequent anchors have many passages, so a shard's are dealt to several copies of its automaton.
    size = distinct.select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).cast("int").alias("shard")).groupBy("shard").count()
    size = F.broadcast(saved(size.select("shard", F.ceil(F.col("count") / SHARD_PASSAGES).cast("int").alias("copies")), "automaton-copies"))
    own = F.pmod(F.xxhash64("doc_id", "start"), F.col("copies")).cast("int")
    every = F.when(F.col("originals").isNotNull(), F.sequence(F.lit(0), F.col("copies") - 1)).otherwise(F.array("own"))
    dealt = rows.join(size, "shard").withColumn("own", own).withColumn("copy", F.explode(every)).withColumn("search", F.col("copy") == F.col("own"))
    some_id = F.coalesce("doc_id", F.lit("0").cast(kind)).alias("doc_id")
    dealt = dealt.select("shard", "copy", F.col("doc_id").isNull().alias("no_id"), some_id, "start", "passage", "originals", "search")
    parts = dealt.groupBy("shard", "copy").applyInPandas(repeats_in_shard, f"no_id boolean, doc_id {kind}, first bigint, last bigint")
    return copies.unionByName(parts.select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "first", "last"))


def whole_copies(documents: DataFrame) -> DataFrame:
    """``doc_id`` of documents that have the words of an earlier one, and no text of their own."""
    digests = saved(documents.select("doc_id", text_digest(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))).alias("digest")), "word-digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    return saved(digests.select("doc_id").distinct().join(first, "doc_id", "left_anti").where(F.col("doc_id").isNotNull()), "whole-copies")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: every row without the words that repeat an earlier passage.

    Earlier means a smaller ``doc_id`` or, in one document, an earlier word.
    The words left are joined by single spaces. Null texts have no words. A
    null id comes first; rows that share an id are one place, so passages that
    repeat only between them stay.
    """
    kind = dict(documents.dtypes)["doc_id"]
    whole = small_side(whole_copies(documents), 1_000_000)
    single = documents.join(whole, "doc_id", "left_anti")
    # A whole copy repeats all of its words, if they fill a window.
    all_words = whole.select("doc_id", F.lit(0).cast("long").alias("first"), F.lit(1 << 62).alias("last"))
    runs = repeated_words(single).unionByName(all_words).groupBy(F.col("doc_id").alias("repeated")).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    joined = documents.select("doc_id", "text").join(runs, F.col("doc_id").eqNullSafe(F.col("repeated")), "left").select("doc_id", "text", "runs")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total, removed, left = [], [], []
            for text, runs in zip(b.column("text"), b.column("runs"), strict=True):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), bool)
                for run in (runs.as_py() or ()) if len(words) >= WINDOW else ():
                    keep[run["first"] : run["last"]] = False
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                left.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return joined.mapInArrow(rows, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
