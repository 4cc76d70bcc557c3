"""Packed id decoding and packing."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstlight.functions.ids import decode_packed_id, pack_id
from firstlight.operators.decode import normalize_ids

PROVISIONAL_AND_SURVEY = [
    ("J95X00A", "1995 XA"),
    ("J95X01L", "1995 XL1"),
    ("J95F13B", "1995 FB13"),
    ("J98SA8Q", "1998 SQ108"),
    ("J98SC7V", "1998 SV127"),
    ("J98SG2S", "1998 SS162"),
    ("K99AJ3Z", "2099 AZ193"),
    ("K08Aa0A", "2008 AA360"),
    ("K07Tf8A", "2007 TA418"),
    ("PLS2040", "2040 P-L"),
    ("T1S3138", "3138 T-1"),
    ("T2S1010", "1010 T-2"),
    ("T3S4101", "4101 T-3"),
]
NUMBERED = [
    ("00001", "1"),
    ("00100", "100"),
    ("99999", "99999"),
    ("A0000", "100000"),
    ("Z9999", "359999"),
    ("a0000", "360000"),
    ("z9999", "619999"),
]
INVALID = ["", "     ", "       ", "00000", "0001P", "~0000", "J95O010", "k10B05c", "PLS12 4", "0043\r", None]


def test_decode_known_ids(spark):
    df = spark.createDataFrame(PROVISIONAL_AND_SURVEY + NUMBERED, "packed_id string, expected string")
    got = normalize_ids(df).select("id", "expected").collect()
    assert all(r["id"] == r["expected"] for r in got)


def test_invalid_ids_give_null(spark):
    df = spark.createDataFrame([(v,) for v in INVALID], "packed_id string")
    assert [r["id"] for r in normalize_ids(df).collect()] == [None] * len(INVALID)


def test_invalid_ids_fail_when_asked(spark):
    df = spark.createDataFrame([("~0000",)], "packed_id string")
    with pytest.raises(Exception, match="undecodable id"):
        normalize_ids(df, on_error="fail").select("id").collect()


def test_pack_known_ids(spark):
    df = spark.createDataFrame(PROVISIONAL_AND_SURVEY + NUMBERED, "packed string, id string")
    got = df.select("packed", pack_id("id").alias("p")).collect()
    assert all(r["packed"] == r["p"] for r in got)


def test_pack_rejects_other_forms(spark):
    others = ["0", "620000", "0433", "1799 AA", "2100 AA", "1995 XA0", "1995 XA620", "2040 P-X", "A/2017 U1", ""]
    df = spark.createDataFrame([(v,) for v in others], "id string")
    assert [r["p"] for r in df.select(pack_id("id").alias("p")).collect()] == [None] * len(others)


_letter = st.sampled_from("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_provisional = st.builds(
    lambda y, a, b, c: f"{y} {a}{b}" + (str(c) if c else ""),
    st.integers(1800, 2099),
    _letter,
    _letter,
    st.integers(0, 619),
)
_survey = st.builds(lambda n, s: f"{n:04d} {s}", st.integers(0, 9999), st.sampled_from(["P-L", "T-1", "T-2", "T-3"]))
_number = st.integers(1, 619999).map(str)


@settings(max_examples=1, deadline=None, derandomize=True)
@given(st.lists(st.one_of(_provisional, _survey, _number), min_size=200, max_size=200))
def test_pack_then_decode_round_trips(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    back = df.select("id", decode_packed_id(pack_id("id")).alias("back")).collect()
    assert [r["back"] for r in back] == [r["id"] for r in back]


def test_packed_kind(spark):
    from firstlight.functions.ids import packed_kind

    df = spark.createDataFrame([("00433",), ("K10B05C",), ("PLS2040",), ("~0000",)], "p string")
    assert [r[0] for r in df.select(packed_kind("p")).collect()] == ["numbered", "provisional", "survey", None]
