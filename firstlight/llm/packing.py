"""Packing of documents into token sequences of equal length with little padding."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.encoding import byte_level_encoder
from firstlight.llm.text import RUN_BYTES, saved

SEQUENCE_LENGTH = 2048
END_ID = 1
#: Pieces packed together by one call; more waste less but need more memory.
GROUP_PIECES = 20_000

PIECES = "doc_id {id}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def text_runs(column: pa.Array, most_bytes: int = RUN_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Texts of a column in runs of about ``most_bytes``; null counts as empty."""
    at, run, size = 0, [], 0
    for i, text in enumerate(column):
        text = text.as_py() or ""
        if run and size + len(text) > most_bytes:
            yield at, run
            at, run, size = i, [], 0
        run.append(text)
        size += len(text)
    if run:
        yield at, run


def with_end_ids(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document; returns all ids and the bounds of the documents."""
    bounds = np.concatenate(([0], np.cumsum(counts + 1)))
    out = np.full(bounds[-1], end_id, np.dtype("<u4"))
    keep = np.ones(len(out), bool)
    keep[bounds[1:] - 1] = False
    out[keep] = ids
    return out, bounds


def document_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, with ``end_id`` after them, cut every ``length`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        for b in batches:
            for at, texts in text_runs(b.column("text")):
                ids, bounds = with_end_ids(*encode(texts), end_id)
                size = np.diff(bounds)
                pieces = -(-size // length)
                doc = np.repeat(np.arange(len(texts)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
                n = np.minimum(length, size[doc] - start)
                first = bounds[doc] + start
                crc = [zlib.crc32(ids[i:j]) for i, j in zip(first.tolist(), (first + n).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [b.column("doc_id").take(pa.array(doc + at)), *(pa.array(x, pa.int64()) for x in (start, n, crc, size[doc]))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )
        encode.task_ends()

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES.format(id=dict(documents.dtypes)["doc_id"]))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length; longer ones are placed first.

    The leaves of a tournament tree hold the room left in each bin and every
    inner node the most of those below it, so the first bin with enough room
    is found from the root in as many steps as the tree is high.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, length: int = SEQUENCE_LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands.

    Pieces are dealt at random (but repeatably) into groups of about
    ``group_pieces``, and each group is packed on its own by first-fit
    decreasing. Sequence ids are unique, not consecutive.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), length)
        return rows.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    schema = ", ".join(f"{c} {t}" for c, t in pieces.dtypes) + ", sequence_id bigint, offset bigint"
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(packed, schema)


def pack_documents(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document: its ids' place in the document and in a sequence.

    Null texts count as empty and take one id, the end. Repeated rows are
    packed one by one. Columns other than ``doc_id`` and ``text`` are not read.
    """
    return pack(saved(document_pieces(documents, tokenizer, length, end_id), "pieces"), length)
