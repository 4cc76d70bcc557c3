"""Document rules judged together with the record of the host they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlight.llm.text import (
    SPACES,
    Texts,
    lookup,
    mix,
    saved,
    slices,
    small_side,
    totals,
    unused_name,
    window_hashes,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CODE_POINTS = (np.arange(256) & 0xC0) != 0x80


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of those are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text, as ``MEASURES`` names them.

    Words in repeated windows count once each; a line repeats an earlier one
    if it has a word and the same bytes.
    """
    words, data = texts.words(), texts.data
    n = np.diff(words.bounds)
    out = {
        "n_words": n,
        "word_chars": totals(lookup(_CODE_POINTS & ~SPACES, data), texts.bounds),
        "n_symbols": totals(lookup(_SYMBOLS, data), texts.bounds),
    }

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((texts.bounds[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((breaks, texts.bounds[1:])), kind="stable")
    # A break that ends a text opens one more, empty line at the next text's start.
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    owner = np.searchsorted(texts.bounds, starts, "right") - 1
    lines = texts.hashes(starts, ends)
    later = _repeats(mix(lines + owner.astype(np.uint64)))[1]
    out["n_dup_lines"] = np.bincount(owner[later], minlength=len(texts))

    owner = words.text_of()
    windows = window_hashes(words.hashes, REPEAT_WINDOW)
    at = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :]) if len(windows) else np.zeros(0, int)
    at = at[_repeats(mix(windows[at] + owner[at].astype(np.uint64)))[0]]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = totals(np.cumsum(cover[:-1]) > 0, words.bounds)
    return out


def fails(m: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each text breaks a rule of its own: too short or too repetitive."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def measured(documents: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id, host``, the measures and ``base_failed`` of every row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, texts in slices(b.column("text")):
                m = measure(texts)
                part = b.slice(at, len(texts))
                columns = [part.column("doc_id"), part.column("host"), *(pa.array(m[c], pa.int64()) for c in MEASURES)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(fails(m))], ["doc_id", "host", *MEASURES, "base_failed"]
                )

    kinds = dict(documents.dtypes)
    schema = f"doc_id {kinds['doc_id']}, host string, {', '.join(f'{c} bigint' for c in MEASURES)}, base_failed boolean"
    return documents.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(rows, schema)


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, host_documents, host_failure_rate``: each host's rate, shrunk to what hosts are like.

    The prior is a beta distribution with the mean and spread of the hosts'
    own rates (moments, hosts weighted by their documents). If hosts differ
    little, each stays near the average; if they differ much, each keeps its
    own rate. Documents without a host count as one host.
    """
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_documents"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    size, failed = F.col("host_documents").cast("double"), F.col("failed").cast("double")
    s = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum(size).alias("n"),
        F.sum(size * size).alias("n2"),
        F.sum(failed).alias("failed"),
        F.sum(failed * failed / size).alias("own"),
    ).first()
    n = s["n"] or 1.0
    mean = min(max((s["failed"] or 0.0) / n, 1e-4), 1 - 1e-4)
    within = mean * (1 - mean)
    extra = (s["own"] or 0.0) - n * mean * mean - within * (s["hosts"] - 1)
    most = within * (n - (s["n2"] or 0.0) / n - (s["hosts"] - 1))
    # The share of the variance that lies between hosts.
    between = min(max(extra / most if most > 0 else 0.0, 1e-3), 0.99)
    weight = 1 / between - 1
    return hosts.select(
        "host", "host_documents", ((F.col("failed") + weight * mean) / (F.col("host_documents") + weight)).alias("host_failure_rate")
    )


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The measures and verdict of every row: ``kept`` if it and its host pass.

    A host fails if more than half of its documents are expected to break a
    rule. Null texts count as empty (and fail); repeated rows are judged one
    by one; other columns are not read.
    """
    judged = saved(measured(documents, host), "quality")
    rates = small_side(host_rates(judged)).withColumnRenamed("host", "rated")
    return (
        judged.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= MAX_HOST_FAILURE_RATE))
        .select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_documents", "host_failure_rate")
    )


def keep_good_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns."""
    names = documents.columns
    # Spark may find the column under another case.
    text = names.index("text") if "text" in names else [c.lower() for c in names].index("text")

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, texts in slices(b.column(text)):
                yield b.slice(at, len(texts)).filter(pa.array(~fails(measure(texts))))

    rates = host_rates(saved(measured(documents, host).select("host", "base_failed"), "quality"))
    bad = rates.where(F.col("host_failure_rate") > MAX_HOST_FAILURE_RATE).select(F.col("host").alias(unused_name(documents, "host")))
    good = documents.mapInArrow(passing, documents.schema)
    return good.join(small_side(bad), good[host].cast("string").eqNullSafe(bad[bad.columns[0]]), "left_anti")
