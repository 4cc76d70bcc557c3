"""Decoding checked against a plain-Python decoder on generated fields.

The strategies mix well-formed ids and dates with near misses (wrong case,
blanks, impossible days, stray characters, carriage returns, short lines).
"""

from __future__ import annotations

import calendar
import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from firstlight.operators.decode import decode_lines

DIGITS62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def py_id(p: str):
    if re.fullmatch(r"[0-9A-Za-z][0-9]{4}", p) and p != "00000":
        return str(DIGITS62.index(p[0]) * 10000 + int(p[1:]))
    if re.fullmatch(r"[A-Z][0-9]{2}[A-Z][0-9A-Za-z][0-9][A-Z]", p):
        cycle = DIGITS62.index(p[4]) * 10 + int(p[5])
        return f"{DIGITS62.index(p[0])}{p[1:3]} {p[3]}{p[6]}" + (str(cycle) if cycle else "")
    if re.fullmatch(r"(PL|T[123])S[0-9]{4}", p):
        return f"{p[3:7]} {p[0]}-{p[1]}"
    return None


def py_ts(d: str):
    if not re.fullmatch(r"[0-9]{4} [0-9]{2} [0-9]{2}[. ][0-9 ]{0,5}", d):
        return None
    y, m, day = int(d[0:4]), int(d[5:7]), int(d[8:10])
    if not 1 <= m <= 12 or not 1 <= day <= calendar.monthrange(y, m)[1]:
        return None
    days = (datetime.date(y, m, day) - datetime.date(1970, 1, 1)).days
    f = int(d[11:].ljust(5).replace(" ", "0"))
    return days * 86400 + (f * 864 + 500) // 1000


_c62 = st.sampled_from(DIGITS62)
_up = st.sampled_from("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_dig = st.sampled_from("0123456789")
_noise = st.sampled_from(list(" ~-*\r\t.é") + list(DIGITS62))
_numbered = st.tuples(_c62, _dig, _dig, _dig, _dig).map("".join)
_provisional = st.tuples(_up, _dig, _dig, _up, _c62, _dig, _up).map("".join)
_survey = st.tuples(st.sampled_from(["PL", "T1", "T2", "T3", "T4", "PK"]), st.just("S"), _dig, _dig, _dig, _dig).map("".join)
_junk = st.text(alphabet=_noise, min_size=0, max_size=8)
_ids = st.one_of(_numbered, _provisional, _survey, _junk, _numbered.map(str.lower), _provisional.map(lambda s: s[:6] + " "))

_date = st.builds(
    lambda y, m, d, sep, frac: f"{y:04d} {m:02d} {d:02d}{sep}{frac}",
    st.integers(1, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from([".", " ", "-", ","]),
    st.text(alphabet=st.sampled_from("0123456789 x-\r"), min_size=0, max_size=6),
)


@settings(max_examples=2, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(_ids, _date, st.booleans()), min_size=300, max_size=300))
def test_unnumbered_layout_matches_python(spark, rows):
    lines = []
    for pid, date, pad in rows:
        pid7 = (pid + " " * 7)[:7] if len(pid) <= 7 else pid[:7]
        line = "     " + pid7 + "   " + date
        lines.append(line.ljust(80) if pad else line)
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = decode_lines(df, "unnumbered").select("value", "id", "ts").collect()
    for r in got:
        v = r["value"]
        assert r["id"] == py_id(v[5:12]), v
        assert r["ts"] == py_ts(v[15:31]), v


@settings(max_examples=2, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(_ids, _date), min_size=300, max_size=300))
def test_numbered_layout_matches_python(spark, rows):
    lines = [((pid + " " * 5)[:5] if len(pid) <= 5 else pid[:5]) + " " * 10 + date for pid, date in rows]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = decode_lines(df, "numbered").select("value", "id", "ts").collect()
    for r in got:
        v = r["value"]
        assert r["id"] == py_id(v[0:5]), v
        assert r["ts"] == py_ts(v[15:31]), v
