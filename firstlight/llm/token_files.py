"""Token ids as Arrow stream files of equal-length sequences.

Each file holds record batches of two fixed-size-list columns, ``ids`` and
``mask`` (true for ids, false for padding). All batches but the last have the
same number of sequences, so a mapped file gives any sequence without a copy.
A second file beside it lists its documents in order with their lengths.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstlight.llm.encoding import byte_level_encoder
from firstlight.llm.packing import text_runs, with_end_ids
from firstlight.llm.text import saved
from firstlight.workspace import fresh_folder

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
END_ID = 2

FILES = "path string, first_doc_id {id}, documents bigint, tokens bigint"


class TokenFile:
    """Random access to the sequences of one file; local files are mapped, not read."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
        self.batches = pa.ipc.open_stream(source).read_all().to_batches()
        self.rows = self.batches[0].num_rows if self.batches else 0

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def ids(self, i: int) -> np.ndarray:
        """The ids of sequence ``i``, padding included."""
        return self._values("ids", i).to_numpy(zero_copy_only=True)

    def mask(self, i: int) -> pa.Array:
        """Which ids of sequence ``i`` are no padding."""
        return self._values("mask", i)

    def _values(self, column: str, i: int) -> pa.Array:
        lists = self.batches[i // self.rows].column(column)
        n, i = lists.type.list_size, i % self.rows
        return lists.values.slice((lists.offset + i) * n, n)

    def tokens(self) -> Iterator[np.ndarray]:
        """All ids without padding, batch by batch."""
        for b in self.batches:
            ids, mask = (b.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask"))
            yield ids[mask]


def _write(folder: str, name: str, encoded: Iterator[tuple[np.ndarray, np.ndarray, pa.Array]], length: int, kind: pa.DataType):
    """Write one file and its list of documents; returns path, first document, documents and tokens."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    schema = pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length)})
    rest, size, first, documents, tokens = [], 0, None, 0, 0
    step = length * BATCH_SEQUENCES

    def batch(ids: np.ndarray) -> pa.RecordBatch:
        padded = np.zeros(-(-len(ids) // length) * length, kind.to_pandas_dtype())
        padded[: len(ids)] = ids
        mask = pa.array(np.arange(len(padded)) < len(ids))
        return pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(padded), length), pa.FixedSizeListArray.from_arrays(mask, length)], schema=schema
        )

    listed = None
    with (
        system.open_output_stream(f"{root}/{name}.arrow") as out,
        system.open_output_stream(f"{root}/{name}.documents.arrow") as names,
        pa.ipc.new_stream(out, schema) as sequences,
    ):
        for ids, counts, doc_ids in encoded:
            row = pa.RecordBatch.from_arrays([doc_ids, pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])
            if listed is None:
                listed, first = pa.ipc.new_stream(names, row.schema), doc_ids[0].as_py()
            listed.write_batch(row)
            rest, size = [*rest, ids], size + len(ids)
            documents, tokens = documents + len(counts), tokens + len(ids)
            if size >= step:
                ids = np.concatenate(rest)
                for i in range(0, size - step + 1, step):
                    sequences.write_batch(batch(ids[i : i + step]))
                rest, size = [ids[size - size % step :]], size % step
        if size:
            sequences.write_batch(batch(np.concatenate(rest)))
        if listed is not None:
            listed.close()
    return f"{folder}/{name}.arrow", first, documents, tokens


def write_token_files(
    documents: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Write the ids of all documents in order of ``doc_id``; returns the list of files.

    Every attempt of a task writes files of its own name, and only files in the
    returned list belong to the result, so lost executors and repeated tasks
    leave nothing half-written in it. Ids take 16 bits each, or 32 where the
    tokenizer has larger ones. ``folder`` must be one that all executors reach.
    Null texts count as empty; null ids come first; rows that share an id
    follow each other by text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)

        def encoded():
            for b in batches:
                for at, texts in text_runs(b.column("text")):
                    ids, bounds = with_end_ids(*encode(texts), end_id)
                    yield ids, np.diff(bounds), b.column("doc_id").slice(at, len(texts))

        name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        width = pa.uint16() if max(encode.largest_id, end_id) < 1 << 16 else pa.uint32()
        path, first, n, tokens = _write(folder, name, encoded(), length, width)
        if n:
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "first_doc_id": first, "documents": n, "tokens": tokens}],
                pa.schema({"path": pa.string(), "first_doc_id": kind, "documents": pa.int64(), "tokens": pa.int64()}),
            )

    id_type = dict(documents.dtypes)["doc_id"]
    kind = pa.string() if id_type == "string" else pa.int64() if id_type == "bigint" else pa.int32()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return saved(ordered.mapInArrow(write, FILES.format(id=id_type)), "token-file-list")


def read_documents(files: DataFrame) -> DataFrame:
    """One row for each document in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that
    of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(*(b.column(c).to_pylist() for c in ("path", "start")), strict=True):
                system, name = fs.FileSystem.from_uri(path.removesuffix(".arrow") + ".documents.arrow")
                with system.open_input_stream(name) as source:
                    listed = pa.ipc.open_stream(source).read_all().combine_chunks()
                counts = listed.column("n_tokens").to_numpy()
                bounds = np.concatenate(([0], np.cumsum(counts)))
                yield pa.RecordBatch.from_arrays(
                    [
                        listed.column("doc_id").combine_chunks(),
                        *(pa.array(x, pa.int64()) for x in (start + bounds[:-1], counts, _checksums(TokenFile(path), bounds))),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    before = Window.orderBy(F.col("first_doc_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    kind = dict(files.dtypes)["first_doc_id"]
    return placed.repartition("path").mapInArrow(read, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _checksums(file: TokenFile, bounds: np.ndarray) -> np.ndarray:
    """CRC-32 of the ids between consecutive bounds."""
    out, at, doc = np.zeros(len(bounds) - 1, np.int64), 0, 0
    for ids in file.tokens():
        ids = ids.astype("<u4")
        end = at + len(ids)
        while doc < len(out):
            stop = min(int(bounds[doc + 1]), end)
            out[doc] = zlib.crc32(ids[max(int(bounds[doc]), at) - at : stop - at], int(out[doc]))
            if bounds[doc + 1] > end:
                break
            doc += 1
        at = end
    return out


def token_table(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents to new token files and return what the files hold of each."""
    folder = fresh_folder(documents.sparkSession, "tokens")
    return read_documents(write_token_files(documents, tokenizer, folder))
