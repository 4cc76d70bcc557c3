"""Groups spelling variants: words that differ by one letter, led by the more frequent form.

The vocabulary stands in FM-indexes, one pair for each part of it: one index
of the words and one of the words reversed, so that a search can extend a
match to either side. One error lies in one half of a word; the other half then
matches exactly. So each word is searched twice, from either end: first an exact
half, then the rest with one error, by narrowing an interval of suffix ranks.

Words that match on an exact half share their first or last letters, and by
these the vocabulary is dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.text import Texts, saved, slices

SHORTEST = 5
LEAST_COUNT = 3
#: A form must be this many times as frequent as the word it leads.
MORE_FREQUENT = 2
#: Letters at either end by which words are dealt; the shorter half of the shortest word.
END_LETTERS = SHORTEST // 2
#: Words in one index.
INDEXED_WORDS = 200_000
#: Words searched for at once; the letters tried for each of them take memory.
SEARCHED_WORDS = 10_000
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 1_000_000
#: Counts of runs of texts that are held at least before equal words are added up.
HELD_COUNTS = 250_000

_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes are letters (A-Z, a-z and U+00C0 to U+00FF), and where runs of them start and end."""
    data = texts.data
    lead = data == 0xC3
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")) | lead
    letter[1:] |= lead[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.bounds] = True
    before, after = np.concatenate(([False], letter[:-1])), np.concatenate((letter[1:], [False]))
    return letter, np.flatnonzero(letter & (~before | edge[:-1])), np.flatnonzero(letter & (~after | edge[1:])) + 1


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs in all texts, with A-Z in lower case."""

    def together(parts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        most = HELD_COUNTS
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                letter, starts, ends = letter_runs(texts)
                offsets = np.concatenate(([0], np.cumsum(ends - starts)))
                words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(_UPPER[texts.data[letter]])])
                found = pc.value_counts(words)
                held.append(pa.table({"word": found.field("values"), "n": found.field("counts")}))
                if sum(map(len, held)) > most:
                    held = [together(held)]
                    if len(held[0]) > COUNTED_WORDS:
                        yield from out(held.pop())
                    most = max(HELD_COUNTS, 2 * sum(map(len, held)))
        if held:
            yield from out(together(held))
        held.clear()
        pa.default_memory_pool().release_unused()  # the worker may go on with other tasks

    def out(table: pa.Table) -> list[pa.RecordBatch]:
        return table.set_column(0, "word", table["word"].cast(pa.large_string()).cast(pa.string())).to_batches(100_000)

    return documents.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words in one array of Latin-1 letters, each behind a 0."""

    def __init__(self, words: list[bytes]):
        self.letters = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        self.ends = np.flatnonzero(self.letters == 0)[1:]
        self.lengths = np.diff(self.ends, prepend=0) - 1


class Index:
    """An FM-index over distinct sorted words.

    Delimiters rank by their place. As the words are sorted, the rank of the
    delimiter before a word is the word's number, so nothing has to be located.
    """

    def __init__(self, words: list[bytes]):
        text = Words(words).letters
        n, count = len(text), len(words) + 1
        rank = text.astype(np.int64) + count
        rank[text == 0] = np.arange(count)
        step, classes = 1, 0
        # Ranks of suffixes by their first 1, 2, 4, ... letters, until all differ.
        while classes < n:
            pair = rank * (n + 256)
            pair[:-step] += rank[step:]
            values, rank = np.unique(pair, return_inverse=True)
            classes, step = len(values), 2 * step
        start = np.empty(n, np.int64)
        start[rank] = np.arange(n)
        self.before = text[start - 1].copy()
        self.before[0] = 255  # nothing stands before the first delimiter
        order = np.argsort(self.before, kind="stable")
        self.n, self.count = n, count
        self.places = self.before[order] * np.int64(n) + order
        self.alphabet = np.unique(text)[1:]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of suffixes with one more letter in front, from intervals of those without it."""
        base = letter * np.int64(self.n)
        shift = letter > 0
        return np.searchsorted(self.places, base + low) + shift, np.searchsorted(self.places, base + high) + shift

    def one_more(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter in front of each interval: which interval, the letter and the new ranks."""
        size = high - low
        few = np.flatnonzero(size <= len(self.alphabet))
        item = np.repeat(few, size[few])
        row = np.arange(len(item)) + np.repeat(low[few] - (np.cumsum(size[few]) - size[few]), size[few])
        many = np.repeat(np.flatnonzero(size > len(self.alphabet)), len(self.alphabet))
        letter = np.concatenate((self.before[row], np.resize(self.alphabet, len(many))))
        item, low, high = np.concatenate((item, many)), np.concatenate((row, low[many])), np.concatenate((row + 1, high[many]))
        some = (letter > 0) & (letter < 255)
        item, letter = item[some], letter[some]
        low, high = self.extend(letter, low[some], high[some])
        some = high > low
        return item[some], letter[some], low[some], high[some]


def one_error(index: Index, queries: Words, query: np.ndarray, exact: np.ndarray, may_drop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the index that match each ``query`` but for one letter before its last ``exact`` ones.

    The letter is replaced or, where ``may_drop`` allows, missing in the
    indexed word. Returns the query, the word and whether a letter is missing.
    """
    place = queries.ends[query] - 1  # of the next letter, from the end
    border = queries.ends - exact
    low, high = np.zeros(len(query), np.int64), np.full(len(query), index.count)
    kind = np.zeros(len(query), np.int8)  # 0: no error yet, 1: replaced, 2: missing
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int8))]
    while len(query):
        letter = queries.letters[place]
        open_ = np.flatnonzero((kind == 0) & (place < border[query]))
        dropped = open_[may_drop[place[open_]]]
        item, other, new_low, new_high = index.one_more(low[open_], high[open_])
        differs = other != letter[open_[item]]
        replaced = open_[item[differs]]

        next_low, next_high = index.extend(letter, low, high)
        on = next_high > next_low
        query = np.concatenate((query[on], query[dropped], query[replaced]))
        place = np.concatenate((place[on], place[dropped], place[replaced])) - 1
        kind = np.concatenate((kind[on], np.full(len(dropped), 2, np.int8), np.full(len(replaced), 1, np.int8)))
        low = np.concatenate((next_low[on], low[dropped], new_low[differs]))
        high = np.concatenate((next_high[on], high[dropped], new_high[differs]))

        done = queries.letters[place] == 0
        if done.any():
            ended = done & (kind > 0)
            word, end = index.extend(np.zeros(int(ended.sum()), np.uint8), low[ended], high[ended])
            whole = end > word
            found.append((query[ended][whole], word[whole], kind[ended][whole]))
            query, place, kind, low, high = (x[~done] for x in (query, place, kind, low, high))
    query, word, kind = map(np.concatenate, zip(*found, strict=True))
    return query, word, kind == 2


def near_words(words: np.ndarray, indexed: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (both ways) of rows whose words differ by one letter in their first half, or in the last one.

    Only rows that are ``indexed`` are found; all are searched for. Between
    equal letters only the first counts as missing, so no pair is found twice.
    """
    spelled = [w.encode("latin-1") for w in words]
    turned = [w[::-1] for w in spelled] if backwards else spelled
    order = np.array(sorted(np.flatnonzero(indexed).tolist(), key=turned.__getitem__), np.int64)
    if not len(order):
        return order, order
    queries = Words(turned)
    near = 1 if backwards else -1
    may_drop = queries.letters != np.roll(queries.letters, -near)
    half = queries.lengths // 2
    exact = half if backwards else queries.lengths - half
    index, rows = Index([turned[i] for i in order]), np.arange(len(words))
    found = [one_error(index, queries, rows[i : i + SEARCHED_WORDS], exact, may_drop) for i in range(0, len(rows), SEARCHED_WORDS)]
    query, word, missing = map(np.concatenate, zip(*found, strict=True))
    word = order[word]
    return np.concatenate((query, word[missing])), np.concatenate((word, query[missing]))


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``word, n`` that differ by one letter, each pair once each way.

    Very many words with the same end are split over several indexes, and each
    of these is searched for all of them.
    """
    ends = F.array(
        F.struct(F.lit(False).alias("backwards"), F.right("word", F.lit(END_LETTERS)).alias("end")),
        F.struct(F.lit(True).alias("backwards"), F.left("word", F.lit(END_LETTERS)).alias("end")),
    )
    dealt = vocabulary.select("word", "n", F.explode(ends).alias("e")).select("word", "n", "e.*")
    sizes = dealt.groupBy("backwards", "end").agg(F.ceil(F.count(F.lit(1)) / INDEXED_WORDS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    dealt = dealt.join(sizes, ["backwards", "end"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("indexed", own == F.col("part")).drop("parts")

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        one, two = near_words(word, rows["indexed"].to_numpy(), bool(rows["backwards"].iloc[0]))
        return pd.DataFrame({"word": word[one], "near": word[two], "near_n": n[two]})

    return dealt.groupBy("backwards", "end", "part").applyInPandas(lambda r: pairs(r), "word string, near string, near_n bigint")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last of the forms that lead on from each word.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so few rounds reach the end of any chain.
    """
    now = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = saved(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of the ``text`` column.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in
    lower case; null texts have none. Those of five letters or more that occur
    at least three times count. ``n_near`` counts the words that differ from
    ``word`` by one letter inserted, deleted or replaced. The most frequent of
    them (of equal ones the first in code-point order) is its ``form``, if it is
    at least twice as frequent. ``root`` is the last form that leads on from it.
    """
    counts = word_counts(documents).where((F.length("word") >= SHORTEST) & (F.col("n") >= LEAST_COUNT))
    vocabulary = saved(counts, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_pairs(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    leads = -F.col("best.less") >= MORE_FREQUENT * F.col("n")
    judged = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")
    )
    judged = saved(judged, "near-words")
    last = roots(judged.where("form IS NOT NULL"))
    return judged.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
