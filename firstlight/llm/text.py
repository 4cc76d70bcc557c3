"""Words, hashes and shared Spark helpers of the corpus operators.

Texts arrive as Arrow string columns; words are found and hashed for a whole
column at once with numpy, without a Python object per word. A word is a run
of bytes that are not ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.workspace import fresh_folder

#: Bytes of text handled at once; a longer text is handled alone.
RUN_BYTES = 1 << 21
#: Bytes hashed, looked up or counted at once; numpy temporaries take about forty times as much.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _CODES[_LOWER]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(n, base & _MASK, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Texts:
    """The UTF-8 bytes of several texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hashes of byte spans; equal bytes give equal hashes wherever they stand.

        The spans are in ascending order and don't overlap. A piece of the
        bytes adds its share to each span that it touches.
        """
        powers, inverse = _powers(SLICE_BYTES)
        out = np.zeros(len(starts), np.uint64)
        for at in range(0, len(self.data), SLICE_BYTES):
            piece = self.data[at : at + SLICE_BYTES]
            codes = (_LOWER_CODES if lower else _CODES)[piece]
            codes *= powers[: len(piece)]
            prefix = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(codes, out=prefix[1:])
            touched = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(piece)))
            first, end = starts[touched] - at, np.minimum(ends[touched] - at, len(piece))
            inside = np.maximum(first, 0)
            shift = inverse[inside]
            if len(first) and first[0] < 0:  # begun in an earlier piece
                shift[0] = pow(_BASE, -int(first[0]), 1 << 64)
            out[touched] += (prefix[end] - prefix[inside]) * shift
        return mix(out)

    def words(self, lower: bool = False) -> Words:
        """All words of all texts with their hashes; ``lower`` ignores ASCII case."""
        inside = ~lookup(SPACES, self.data)
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return Words(starts, ends, self.hashes(starts, ends, lower), np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    """Byte spans and hashes of words; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def lookup(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """``table[data]`` of bytes, piece by piece, since numpy widens them to eight bytes each."""
    out = np.empty(len(data), table.dtype)
    for at in range(0, len(data), SLICE_BYTES):
        out[at : at + SLICE_BYTES] = table[data[at : at + SLICE_BYTES]]
    return out


def running_count(flags: np.ndarray) -> np.ndarray:
    """How many of the flags before each place are set, and of all at the end."""
    out = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, dtype=np.int32, out=out[1:])
    return out


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width if n else 0):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Texts]]:
    """A string column as runs of texts of about ``RUN_BYTES``, each with its first row.

    Nulls count as empty. A longer text makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + RUN_BYTES, "right")) - 1)
        yield i, Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def totals(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive bounds."""
    before = np.zeros(len(bounds), np.int64)
    for at in range(0, len(flags), SLICE_BYTES):
        counted = np.concatenate(([0], np.cumsum(flags[at : at + SLICE_BYTES], dtype=np.int64)))
        before += counted[np.clip(bounds - at, 0, len(counted) - 1)]
    return np.diff(before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared one and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has few rows, else as it is (Spark shuffles both sides)."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` doesn't have."""
    return f"{name}_{uuid.uuid4().hex[:8]}"
