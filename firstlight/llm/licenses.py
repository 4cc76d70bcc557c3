"""License notices: set-similarity join of text blocks with license templates, in built-in functions only."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words from one block's start to the next; a block has twice as many, so it holds any run of up to BLOCK_STEP + 1.
BLOCK_STEP = 64


@dataclass(frozen=True)
class Template:
    """A license text. ``phrase``: its words must stand consecutively, and each place counts."""

    label: str
    text: str
    phrase: bool = False


PHRASES = [
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
]

#: Opening sentences and usual notices of common licenses.
NOTICES = [
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Share of a template's distinct words that a passage must have.
CONTAINMENT = 0.9
#: Length of such a passage, in lengths of the template: words scattered over a long text aren't a notice.
STRETCH = 1.5


def words(text: Column | str = "text") -> Column:
    """Lower-case words: runs of ASCII letters, digits and all characters beyond ASCII."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def word_counts(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of the templates stands in all documents."""
    found = documents.select(F.explode(words()).alias("word")).where(F.col("word").isin(vocabulary))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def rare_first(words: set[str], counts: dict[str, int]) -> list[str]:
    """The one order of words that all templates and blocks share."""
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def passage_length(template: Template) -> int:
    """How many consecutive words may hold the template's."""
    n = len(template.text.split())
    return n if template.phrase else math.ceil(STRETCH * n)


def prefix_index(templates: list[Template], counts: dict[str, int], containment: float) -> list[tuple]:
    """A row for each template and each word of its prefix.

    A block with enough words of a template has at least one of its
    ``size - needed + 1`` rarest, so only those are looked up.
    """
    rows = []
    for i, t in enumerate(templates):
        order = rare_first(set(t.text.split()), counts)
        need = len(order) if t.phrase else math.ceil(containment * len(order) - 1e-9)
        prefix = order[: len(order) - need + 1]
        rows += [(w, i, t.label, order, need, passage_length(t), t.text.split() if t.phrase else None) for w in prefix]
    return rows


def matching_blocks(documents: DataFrame, templates: list[Template], containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id, copy, start, template, label, score, places`` of every block that meets a template.

    A block meets a phrase if the words stand in a row, and another template
    if a passage of ``passage_length`` words has enough of its words; ``score``
    is the greatest share in one passage. Only phrases and passages that start
    in the first half of the block count, so each is found in one block.
    ``copy`` is a hash of the text, which tells apart rows that share an id;
    ``start`` is the block's first word, ``places`` are the starts of a phrase.
    """
    if any(passage_length(t) > BLOCK_STEP + 1 for t in templates):
        raise ValueError(f"the passage of a template can have {BLOCK_STEP + 1} words at most")
    vocabulary = {w for t in templates for w in t.text.split()}
    counts = word_counts(documents, sorted(vocabulary))
    index = prefix_index(templates, counts, containment)
    rare = sorted({row[0] for row in index})
    table = documents.sparkSession.createDataFrame(
        index, "word string, template int, label string, tokens array<string>, need int, length int, phrase array<string>"
    )
    text = documents.select("doc_id", F.xxhash64("text").alias("copy"), words().alias("all")).where(F.arrays_overlap("all", _strings(rare)))
    starts = F.sequence(F.lit(0), F.size("all") - 1, F.lit(BLOCK_STEP))
    blocks = text.select(
        "doc_id", "copy", F.explode(F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice("all", s + 1, 2 * BLOCK_STEP).alias("words")))).alias("block")
    ).select("doc_id", "copy", "block.*")
    # The block's words of any template, rare ones first.
    known = F.array_intersect(_strings(rare_first(vocabulary, counts)), F.col("words"))
    candidates = (
        blocks.withColumn("known", known)
        .withColumn("word", F.explode(F.array_intersect("known", _strings(rare))))
        .join(F.broadcast(table), "word")
        # Position: this word and those after it in the common order must be enough.
        .where(F.size("known") - F.array_position("known", F.col("word")) + 1 >= F.col("need"))
        .withColumn("shared", F.array_intersect("tokens", "known"))
        # A block that shares several words of the prefix counts at the first.
        .where((F.size("shared") >= F.col("need")) & (F.element_at("shared", 1) == F.col("word")))
    )
    offsets = F.sequence(F.lit(0), F.least(F.size("words"), F.lit(BLOCK_STEP)) - 1)
    passage = lambda i: F.slice("words", i + 1, F.col("length"))
    places = F.filter(offsets, lambda i: passage(i) == F.col("phrase"))
    # The best passage starts with one of the template's words.
    openings = F.filter(offsets, lambda i: F.array_contains("shared", F.element_at("words", i + 1)))
    most = F.array_max(F.transform(openings, lambda i: F.size(F.array_intersect("shared", passage(i)))))
    return (
        candidates.withColumn("places", F.when(F.col("phrase").isNotNull(), F.transform(places, lambda i: i + F.col("start"))))
        .withColumn("most", F.when(F.col("phrase").isNull(), most).when(F.size("places") > 0, F.size("tokens")))
        .where(F.col("most") >= F.col("need"))
        .select("doc_id", "copy", "start", "template", "label", (F.col("most") / F.size("tokens")).alias("score"), "places")
    )


def scan_licenses(documents: DataFrame, phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES) -> DataFrame:
    """Places of license phrases and labels of license texts in every row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the
    phrases; ``labels`` has those of the notices too and ``score`` is the
    greatest share of a template found in one passage. Null texts count as empty.
    """
    found = matching_blocks(documents, [*phrases, *notices]).distinct()
    labels = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    by_text = found.groupBy(F.col("doc_id").alias("found_id"), F.col("copy").alias("found_copy")).agg(
        F.sum(F.when(F.col("places").isNotNull(), F.size("places"))).cast("long").alias("n_base"),
        F.min(F.array_min("places")).cast("long").alias("first_word"),
        F.max(F.array_max("places")).cast("long").alias("last_word"),
        labels(F.when(F.col("places").isNotNull(), F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("score").alias("score"),
    )
    rows = documents.select("doc_id", F.xxhash64("text").alias("copy"), F.size(words()).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("copy") == F.col("found_copy"))
    empty = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return rows.join(by_text, same, "left").select(
        "doc_id",
        "n_words",
        *(F.coalesce(c, F.lit(empty[c])).alias(c) if c in empty else F.col(c) for c in by_text.columns[2:]),
    )
