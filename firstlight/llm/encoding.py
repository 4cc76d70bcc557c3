"""Text to token ids with the ``tokenizers`` library, each distinct word encoded once.

Both supported kinds of tokenizer (byte-level BPE that splits on white space,
and pieces that begin at a space) never form a token across a space that
follows a non-space character. A text is cut there (but not before its last character); the library encodes each
distinct chunk, and the ids of a text are gathered from those of its chunks.
Byte-level BPE also begins a token at a line break and at a mark after a letter,
so such texts are cut there too: more chunks are then equal.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress, count

import numpy as np
import pyarrow as pa

from firstlight.llm.text import SPACES, lookup

#: Distinct chunks remembered by one Python worker; with this many, it takes about 200 MB.
MAX_CHUNKS = 1_000_000
#: Chunks that the library is given as one text.
RUN_CHUNKS = 500

#: A space after white space; it begins with the space, which is searched for much faster than any white space.
_SPACE_AFTER_SPACE = re.compile(r" (?<=\s )")
_CUT = re.compile(r"(?<=\S) (?!\Z)")
#: A chunk of byte-level BPE that begins with its only white space.
_WORD = re.compile(r"[ \n]\S+")
#: Common marks after a word.
_MARKS = ".,;:!?*#$%&)\""

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def chunks(text: str) -> list[str]:
    """A text cut before each space that follows a non-space character and isn't the last; the space is left out."""
    irregular = text[:1] == " " or text[-1:] == " " or _SPACE_AFTER_SPACE.search(text)
    return _CUT.split(text) if irregular else text.split(" ")


def bytes_in(*values: int | range) -> np.ndarray:
    """A table of all bytes that tells which are among ``values``."""
    table = np.zeros(256, bool)
    for v in values:
        table[v] = True
    return table


_BREAKS = bytes_in(0x20, 0x0A)
_ALNUM = bytes_in(range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B))
#: First bytes of two-byte letters, and last bytes of the few other characters (such as the sign of multiplication) that share them.
_LETTER_FIRST, _NO_LETTER_LAST = bytes_in(range(0xC3, 0xCB), 0xD0, 0xD1), bytes_in(0x97, 0xB7)
#: The last two bytes of white space outside ASCII; few other characters end so, and after these a text is merely not cut.
_WIDE_SPACE = bytes_in(0xC2, 0x80, 0x81, 0x9A), bytes_in(range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF)


def byte_level_cuts(data: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where byte-level BPE begins a token whatever stands around them.

    These are a space or line break after a character that isn't white space,
    and one of the ``marks`` (a table of bytes) after a letter or digit.
    """
    at = np.flatnonzero(lookup(_BREAKS | marks, data))
    at = at[at > 0]
    last, before = data[at - 1], data[np.maximum(at - 2, 0)]
    solid = ~SPACES[last] & ~(_WIDE_SPACE[0][before] & _WIDE_SPACE[1][last])
    letter = _ALNUM[last] | _LETTER_FIRST[before] & (last >= 0x80) & ~_NO_LETTER_LAST[last]
    return at[np.where(_BREAKS[data[at]], solid, letter)]


def gathered(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``ids`` with these starts and lengths, in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return ids[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class _ChunkNumbers(dict):
    """The number of each chunk; an unknown one takes the next number and is put into ``new``, after ``space``."""

    def __init__(self, numbers: Iterator[int], new: list[str] | list[bytes], space: str | bytes):
        self.numbers, self.new, self.space = numbers, new, space

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = next(self.numbers)
        self.new.append(self.space + chunk)
        return number


class ChunkEncoder:
    """Token ids of texts from a function that encodes a list of chunks.

    ``encode`` returns the ids of all chunks in a row and the number of ids of
    each. The first chunk of a text is passed as it is, others after ``space``
    (nothing, where ``encode`` puts a space before every chunk itself).
    ``largest_id`` is that of the vocabulary, where known.
    """

    def __init__(self, encode: Encode, space: str | bytes = " ", largest_id: int | None = None):
        self.encode, self.space, self.largest_id = encode, space, largest_id
        self._forget()

    def task_ends(self) -> None:
        """Give the memory back: the worker may go on with tasks that don't encode."""
        self._forget()

    def _forget(self) -> None:
        self.new: list[str] = []
        numbers = count()
        self.index = _ChunkNumbers(numbers, self.new, self.space)
        self.first = _ChunkNumbers(numbers, self.new, "")
        self.ids, self.used = np.zeros(1 << 16, np.uint16), 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int32)
        self.known = 0

    def _learn(self) -> None:
        """Encode the new chunks."""
        ids, lengths = self.encode(self.new)
        if len(ids) and ids.max() > np.iinfo(self.ids.dtype).max:
            self.ids = self.ids.astype(np.uint32)
        first, self.known = self.known, self.known + len(self.new)
        while self.known > len(self.starts):
            self.starts = np.concatenate((self.starts, np.zeros_like(self.starts)))
            self.lengths = np.concatenate((self.lengths, np.zeros_like(self.lengths)))
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
        self.ids[self.used : self.used + len(ids)] = ids
        self.lengths[first : self.known] = lengths
        self.starts[first : self.known] = self.used + np.cumsum(lengths) - lengths
        self.used += len(ids)
        self.new.clear()

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the number of ids of each text."""
        if self.known > MAX_CHUNKS:
            self._forget()
        chunk, counts = self._numbers(texts)
        if self.new:
            self._learn()
        lengths = self.lengths[chunk].astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(lengths)))[np.concatenate(([0], np.cumsum(counts)))]
        return gathered(self.ids, self.starts[chunk], lengths), np.diff(bounds)

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all chunks in a row and how many each text has."""
        at, counts = [], np.zeros(len(texts), np.int64)
        number = self.index.__getitem__
        for t, text in enumerate(texts):
            if not text:
                continue
            head, *rest = chunks(text)
            at.append(self.first[head])
            at.extend(map(number, rest))
            counts[t] = 1 + len(rest)
        return np.array(at, np.int64), counts


class ByteLevelEncoder(ChunkEncoder):
    """Cuts texts for byte-level BPE. Equal chunks of many texts are found at once, so each is looked up once."""

    def __init__(self, encode: Encode, marks: str, largest_id: int | None = None):
        super().__init__(encode, b"", largest_id)
        self.marks = bytes_in(*marks.encode())

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        column = pa.array(texts, pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64, len(texts) + 1)
        if not bounds[-1]:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        data = np.frombuffer(column.buffers()[2], np.uint8, bounds[-1])
        edge = np.zeros(len(data) + 1, bool)
        edge[byte_level_cuts(data, self.marks)] = edge[bounds] = True
        starts = np.flatnonzero(edge)
        chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), column.buffers()[2]])
        found = chunks.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        return numbers[found.indices.to_numpy()], np.diff(np.searchsorted(starts, bounds))


def encoded_apart(tokenizer) -> Encode:
    """Encode chunks in one call of the library, with the ids counted by chunk."""

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        out = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        return np.array(out.ids, np.int64), np.bincount(np.array(out.word_ids, np.int64), minlength=len(new))

    return encode


def encoded_together(tokenizer, marks: str, apart: Encode, plain: re.Pattern, space: str = "") -> Encode:
    """Encode many chunks as one text, which takes the library less time than each on its own.

    ``space`` is put between chunks, unless they begin with one. ``marks`` are how
    the vocabulary writes white space, so a token that begins with one begins a chunk.
    Chunks that aren't ``plain``, such as those with more spaces, are left to ``apart``.
    """
    vocabulary = tokenizer.get_vocab()
    begins = np.zeros(max(vocabulary.values()) + 1, bool)
    begins[[i for token, i in vocabulary.items() if token.startswith(tuple(marks))]] = True

    def encode(new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chosen_rows = np.array([plain.fullmatch(c) is not None for c in new], bool)
        chosen, others = list(compress(new, chosen_rows)), list(compress(new, ~chosen_rows))
        runs = [chosen[i : i + RUN_CHUNKS] for i in range(0, len(chosen), RUN_CHUNKS)]
        found = [apart(others)] if others else []
        for run, out in zip(runs, tokenizer.encode_batch_fast([space.join(r) for r in runs], add_special_tokens=False), strict=True):
            ids = np.array(out.ids, np.int64)
            first = np.flatnonzero(begins[ids])
            found.append((ids, np.diff(first, append=len(ids))) if len(first) == len(run) else apart(run))
        ids, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        if not others:
            return ids, counts
        order = np.argsort(chosen_rows, kind="stable")
        starts, lengths = np.zeros_like(counts), np.zeros_like(counts)
        starts[order], lengths[order] = np.cumsum(counts) - counts, counts
        return gathered(ids, starts, lengths), lengths

    return encode


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ChunkEncoder:
    """The encoder of a byte-level BPE file (``tokenizer.json``); one for each Python worker.

    The name of a special token in a text gives its id, as when the library
    encodes the whole text; texts are not cut at marks that such names have.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    whole = encoded_together(tokenizer, "ĠĊ", encoded_apart(tokenizer), _WORD)
    names = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
    marks = "".join(m for m in _MARKS if m not in names)
    return ByteLevelEncoder(lambda new: whole([c.decode() for c in new]), marks, max(tokenizer.get_vocab().values()))
