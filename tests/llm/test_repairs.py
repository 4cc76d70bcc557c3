"""Conversation repair and spelling variants on small tables. All turns and texts are made up."""

from __future__ import annotations

import tracemalloc

import numpy as np

from firstlight.llm.conversations import judge_conversations, repaired_turns
from firstlight.llm.spelling import near_words, spelling_variants

TURNS = "conv_id bigint, turn int, role string, text string, fault string"


def _repair(spark, rows):
    turns = spark.createDataFrame(rows, TURNS)
    judged = judge_conversations(turns).cache()
    repaired = {}
    for r in repaired_turns(turns, judged).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    return {r["conv_id"]: tuple(r[1:]) for r in judged.collect()}, repaired


def test_each_kind_of_fault(spark):
    rows = [
        (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hello?", None), (1, 2, "assistant", "Hello.", None),
        (2, 0, "user", "One?", None), (2, 1, "user", "Two.", None),  # the second is the answer
        (3, 0, "user", "Here?", None), (3, 1, "user", "Here?", None), (3, 4, "assistant", "Yes. ", None), (3, 5, "user", " \n", None),
        (4, None, None, None, None),
        (5, 7, "assistant", "Nobody asked.", None),
        (6, 0, "user", "Cut o", None), (6, 1, "assistant", "What?", None),
        (None, 0, "user", "Whose?", None), (None, 1, "assistant", "Nobody's.", None),
    ]
    judged, repaired = _repair(spark, rows)
    assert judged == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 0, 0, 0, 1, 1, "KR"),
        3: (2, 1, 1, 0, 1, 4, "KDKD"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 0, 0, 2, "D"),
        6: (0, 0, 0, 1, 0, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    assert repaired[2] == [("user", "One?"), ("assistant", "Two.")]
    assert repaired[3] == [("user", "Here?"), ("assistant", "Yes. ")]
    assert set(repaired) == {1, 2, 3, None}


def test_one_long_conversation_in_stretches(spark, monkeypatch):
    monkeypatch.setattr("firstlight.llm.conversations.STRETCH", 64)
    rows = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(1001) if i != 500]
    judged, repaired = _repair(spark, rows)
    # One turn is missing and the last has no answer: the cheapest way is one pair less.
    gaps, _, _, _, illegal, cost, audit = judged[9]
    assert (gaps, illegal, cost, len(audit)) == (1, 1, 4, 1000) and audit.count("D") == 2
    assert [r for r, _ in repaired[9]] == ["user", "assistant"] * 499


def test_no_turns(spark):
    assert _repair(spark, []) == ({}, {})


def _variants(spark, texts):
    documents = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    return {r["word"]: tuple(r[1:]) for r in spelling_variants(documents).collect()}


def test_variants_of_each_kind(spark):
    texts = [None, "", "Kitten " * 12, "kiten, sitten; kittens! " * 3, "kitte " * 6, "ünder Ünder " * 3, "cat cats " * 9, "once", "x" * 300_000 + " "]
    got = _variants(spark, texts * 1)
    assert got == {
        "kitten": (None, "kitten", 12, 4, None),
        "kiten": ("kitten", "kitten", 3, 1, 12),
        "sitten": ("kitten", "kitten", 3, 1, 12),
        "kittens": ("kitten", "kitten", 3, 1, 12),
        "kitte": ("kitten", "kitten", 6, 1, 12),
        "ünder": (None, "ünder", 3, 1, None),
        "Ünder": (None, "Ünder", 3, 1, None),
    }


def test_variants_follow_to_the_root_and_ties(spark):
    texts = ["aaaaab " * 3, "aaaabb " * 6, "aaabbb " * 12, "aabbbb " * 24, "ccccc " * 3, "ccccd ccccb " * 8]
    got = _variants(spark, texts)
    assert {w: v[1] for w, v in got.items() if w[0] == "a"} == dict.fromkeys(["aaaaab", "aaaabb", "aaabbb", "aabbbb"], "aabbbb")
    assert got["ccccc"] == ("ccccb", "ccccb", 3, 2, 8)
    assert _variants(spark, []) == {}


def test_many_words_are_searched_for_in_little_memory():
    letters = np.random.default_rng(5).integers(97, 105, (40_000, 7), np.uint8)
    words = np.array(sorted({"of" + row.tobytes().decode() for row in letters}), object)
    tracemalloc.start()
    one, two = near_words(words, np.ones(len(words), bool), True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(one) and (one != two).all()
    assert peak < 50 << 20
