"""Sky positions and tracklet motion against a plain-Python computation."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from firstlight.functions.positions import dec_degrees, ra_degrees
from firstlight.plans import activity


def _ra(text):
    f = text[32:44]
    try:
        h, m, s = int(f[0:2]), int(f[3:5]), float(f[6:12].strip())
    except ValueError:
        return None
    if f[2] != " " or f[5] != " " or h >= 24 or m >= 60 or s >= 60:
        return None
    return (h + m / 60 + s / 3600) * 15


def _dec(text):
    f = text[44:56]
    if len(f) < 12 or f[0] not in "+-" or f[3] != " " or f[6] != " ":
        return None
    try:
        d, m, s = int(f[1:3]), int(f[4:6]), float(f[7:12].strip())
    except ValueError:
        return None
    deg = d + m / 60 + s / 3600
    if m >= 60 or s >= 60 or deg > 90:
        return None
    return -deg if f[0] == "-" else deg


def test_position_fields(spark):
    # Made-up lines: a CCD line, an older line with fewer decimals, and a satellite second line.
    rows = [
        "05107         C2010 11 29.37971915 34 59.643-18 19 41.51         21.2 G      L76",
        "00007         A1921 05 13.027   01 57 14.19 -14 52 11.4           8.1 c      125",
        "05107         s2006 02 23.3565641 + 2425.8875 + 4237.9379 + 5909.3547 V      954",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "value string")
    got = df.select(ra_degrees("value").alias("ra"), dec_degrees("value").alias("dec")).collect()
    assert got[0]["ra"] == pytest.approx((15 + 34 / 60 + 59.643 / 3600) * 15)
    assert got[0]["dec"] == pytest.approx(-(18 + 19 / 60 + 41.51 / 3600))
    assert got[1]["dec"] == pytest.approx(-(14 + 52 / 60 + 11.4 / 3600))
    assert got[2]["ra"] is None and got[2]["dec"] is None


def test_tracklet_motion_matches_python(spark, sf001):
    got = activity.tracklet_motion(spark, sf001).toPandas()
    from firstlight.operators.decode import usable_lines
    from firstlight.sources.tables import ArchiveTables

    lines = usable_lines(ArchiveTables(spark, sf001).logs(), readable=True).select("layout", "id", "value", "ts").toPandas()
    lines = lines[lines.value.str[14:15] != "X"]
    lines["station"] = [v[77:80] if len(v) >= 80 else None for v in lines.value]
    lines["ra"] = [_ra(v) for v in lines.value]
    lines["dec"] = [_dec(v) for v in lines.value]
    lines = lines[lines.ra.notna() & lines.dec.notna()]
    lines["night"] = [pd.Timestamp(0, unit="s") + pd.Timedelta(days=math.floor(t / 86400)) for t in lines.ts]
    expected = {}
    for key, g in lines.groupby(["layout", "id", "station", "night"], dropna=False):
        if g.ts.nunique() < 2:
            continue
        start = g[g.ts == g.ts.min()].sort_values(["ra", "dec"]).iloc[0]
        end = g[g.ts == g.ts.max()].sort_values(["ra", "dec"]).iloc[-1]
        a, b = start, end
        d1, d2 = math.radians(a.dec), math.radians(b.dec)
        hav = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin(math.radians(b.ra - a.ra) / 2) ** 2
        arc = math.degrees(2 * math.asin(math.sqrt(min(hav, 1.0)))) * 3600
        expected[(key[0], key[1], key[2], key[3].date())] = (g.ts.nunique(), arc, arc / ((b.ts - a.ts) / 60))
    assert len(got) == len(expected)
    for r in got.itertuples():
        times, arc, rate = expected[(r.layout, r.id, r.station, r.night)]
        assert r.times == times
        assert r.arc_arcsec == pytest.approx(arc, rel=1e-9, abs=1e-6)
        assert r.rate_arcsec_per_min == pytest.approx(rate, rel=1e-9, abs=1e-6)
