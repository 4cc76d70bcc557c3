"""Predicted positions, visibility and similar orbits against plain Python."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from firstlight.operators.ephemeris import parts, with_heliocentric
from firstlight.operators.orbits import similar_orbits
from firstlight.plans import ephemerides
from firstlight.sources.catalog import CATALOG_SCHEMA
from tests.conftest import data_dir, duck_for
from firstlight.plans.sql import CATALOG_KEYED, DECODED_LINES


def _kepler(mean: float, e: float) -> float:
    """Eccentric anomaly by bisection."""
    low, high = mean - 1.0, mean + 1.0
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if mid - e * math.sin(mid) < mean else (low, mid)
    return (low + high) / 2


def _helio(r: dict, ts: float) -> tuple[float, float, float]:
    mean = math.radians((r["M"] + r["n"] * (ts / 86400 + 2440587.5 - r["Epoch"])) % 360)
    big_e = _kepler(mean, r["e"])
    true = math.atan2(math.sqrt(1 - r["e"] ** 2) * math.sin(big_e), math.cos(big_e) - r["e"])
    radius = r["a"] * (1 - r["e"] * math.cos(big_e))
    u, node, i = true + math.radians(r["Peri"]), math.radians(r["Node"]), math.radians(r["i"])
    return (
        radius * (math.cos(node) * math.cos(u) - math.sin(node) * math.sin(u) * math.cos(i)),
        radius * (math.sin(node) * math.cos(u) + math.cos(node) * math.sin(u) * math.cos(i)),
        radius * math.sin(u) * math.sin(i),
    )


def _sun(ts: float) -> tuple[float, float, float]:
    d = ts / 86400 + 2440587.5 - 2451545
    g = math.radians(357.529 + 0.98560028 * d)
    lon = math.radians(280.459 + 0.98560911 * d + 1.915 * math.sin(g) + 0.02 * math.sin(2 * g))
    dist = 1.00014 - 0.01671 * math.cos(g) - 0.00014 * math.cos(2 * g)
    return dist * math.cos(lon), dist * math.sin(lon), 0.0


def _equator(v):
    t = math.radians(23.4393)
    return v[0], v[1] * math.cos(t) - v[2] * math.sin(t), v[1] * math.sin(t) + v[2] * math.cos(t)


def _angle(u, v) -> float:
    u, v = ([x / math.hypot(*w) for x in w] for w in (u, v))
    return math.degrees(2 * math.asin(min(1.0, math.dist(u, v) / 2)))


def _observed(line: str):
    h, m, s = line[32:34], line[35:37], line[38:44]
    ra = math.radians(15 * (int(h) + int(m) / 60 + float(s) / 3600))
    dec = math.radians(int(line[45:47]) + int(line[48:50]) / 60 + float(line[51:56]) / 3600)
    dec = -dec if line[44] == "-" else dec
    return math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec)


def test_positions_of_all_eccentricities(spark):
    eccentricities = [0.0, 0.1, 0.5, 0.9, 0.99, 0.999999, 1 - 1e-12]
    anomalies = [0.0, 1e-9, 1e-4, 0.5, 90.0, 179.999, 180.0, 180.001, 359.9999]
    rows = [(2.5, e, 12.0, 80.0, 30.0, m, 0.25, 2440587.5) for e, m in itertools.product(eccentricities, anomalies)]
    df = spark.createDataFrame(rows, "a double, e double, i double, Node double, Peri double, M double, n double, Epoch double")
    got = with_heliocentric(df.withColumn("ts", F.lit(0))).select("e", "M", *parts("helio")).collect()
    assert len(got) == len(rows)
    for e, m, x, y, z in got:
        expected = _helio({"a": 2.5, "e": e, "i": 12.0, "Node": 80.0, "Peri": 30.0, "M": m, "n": 0.25, "Epoch": 2440587.5}, 0)
        assert (x, y, z) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_separations_match_python(spark, snapshot):
    folder = os.path.join(data_dir(), snapshot)
    sql = f"""
    WITH {DECODED_LINES}, {CATALOG_KEYED}
    SELECT DISTINCT ON (u.layout, u.value, k.rid) u.layout, u.value, u.id, u.ts, k.* EXCLUDE (id)
    FROM usable u JOIN (SELECT row_number() OVER () AS rid, * FROM keyed) k ON k.id = u.id
    WHERE regexp_full_match(substr(value, 33, 12), '([01][0-9]|2[0-3])( [0-5][0-9]){{2}}([.][0-9]{{0,3}})? *')
      AND regexp_full_match(substr(value, 45, 12), '[+-][0-8][0-9]( [0-5][0-9]){{2}}([.][0-9]{{0,2}})? *')
    """
    expected = []
    for r in duck_for(folder).execute(sql).df().to_dict("records"):
        usable = not any(r[c] is None or math.isnan(r[c]) for c in ["a", "e", "i", "Node", "Peri", "M", "n", "Epoch"])
        angle = None
        if usable and r["a"] > 0 and 0 <= r["e"] < 1:
            seen = [x + y for x, y in zip(_helio(r, r["ts"]), _sun(r["ts"]), strict=True)]
            angle = _angle(_observed(r["value"]), _equator(seen))
        expected.append((r["layout"], r["value"], r["id"], -1.0 if angle is None else angle))
    got = [(*r[:3], -1.0 if r[3] is None else r[3]) for r in ephemerides.ephemeris_check(spark, folder).collect()]
    assert len(got) == len(expected) > 1000
    for g, x in zip(sorted(got), sorted(expected), strict=True):
        assert g[:3] == x[:3] and g[3] == pytest.approx(x[3], abs=1e-5)


def test_visibility_matches_python(spark, sf0001):
    stations = {r[0]: r[2:5] for r in duck_for(sf0001).execute("FROM stations").fetchall()}
    times = {(r[0], r[1]): r[2] for r in duck_for(sf0001).execute(f"WITH {DECODED_LINES} SELECT layout, value, ts FROM usable").fetchall()}
    rows = ephemerides.visibility_check(spark, sf0001).collect()
    assert len({(r["layout"], r["value"]) for r in rows}) == len(rows) > 1000
    assert {r["fault"] for r in rows} == {None, "daylight", "below_horizon"}
    for r in rows:
        place = stations.get(r["value"][77:80]) if len(r["value"]) >= 80 else None
        if place is None or None in place or place[1] == place[2] == 0:
            assert r["zenith"] is None and r["sun_zenith"] is None and r["fault"] is None
            continue
        ts = times[r["layout"], r["value"]]
        sidereal = math.radians((280.46061837 + 360.98564736629 * (ts / 86400 + 2440587.5 - 2451545) + place[0]) % 360)
        up = place[1] * math.cos(sidereal), place[1] * math.sin(sidereal), place[2]
        assert r["zenith"] == pytest.approx(_angle(up, _observed(r["value"])), abs=1e-5)
        assert r["sun_zenith"] == pytest.approx(_angle(up, _equator(_sun(ts))), abs=1e-5)
        assert r["fault"] == ("below_horizon" if r["zenith"] > 90 else "daylight" if r["sun_zenith"] < 90 else None)


def _orbit(number, a, e, i, node, peri):
    values = {"Number": number, "a": a, "e": e, "i": i, "Node": node, "Peri": peri}
    return tuple(values.get(f.name) for f in CATALOG_SCHEMA.fields)


def test_similar_orbits_match_all_pairs(spark):
    # Made-up orbits: clusters around a few centres, one repeated record, one without an element.
    rows, k = [], 0
    for c, (a, e, i) in enumerate([(2.4, 0.1, 3.0), (2.9, 0.2, 15.0), (1.5, 0.6, 60.0), (39.0, 0.25, 17.0)]):
        for j in range(40):
            k += 1
            rows.append(_orbit(f"({k})", a + 0.01 * math.sin(j), e + 0.03 * math.cos(3 * j), i + math.sin(5 * j), 40.0 * c + 2 * math.cos(j), 100.0 + 9 * math.sin(7 * j)))
    rows += [rows[0], _orbit("(999)", 2.4, None, 3.0, 0.0, 100.0), _orbit("(998)", 2.4, 1.2, 3.0, 0.0, 100.0)]

    def vectors(r):
        v = dict(zip((f.name for f in CATALOG_SCHEMA.fields), r, strict=True))
        i, node, w = (math.radians(v[c]) for c in ("i", "Node", "Peri"))
        size = math.sqrt(v["a"] * (1 - v["e"] ** 2))
        normal = math.sin(i) * math.sin(node), -math.sin(i) * math.cos(node), math.cos(i)
        to_node = math.cos(node), math.sin(node), 0.0
        up = -math.sin(node) * math.cos(i), math.cos(node) * math.cos(i), math.sin(i)
        return v["Number"][1:-1], [size * x for x in normal] + [v["e"] * size * (math.cos(w) * x + math.sin(w) * y) for x, y in zip(to_node, up, strict=True)]

    points = dict(vectors(r) for r in rows[:-2])
    expected = {}
    for (p, u), (q, v) in itertools.combinations(sorted(points.items()), 2):
        if math.dist(u, v) <= 0.05:
            expected[p, q] = math.dist(u, v)
    found = similar_orbits(spark.createDataFrame(rows, CATALOG_SCHEMA))
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in found.collect()}
    assert len(got) > 50 and got == pytest.approx(expected)


def test_similar_orbits_broadcast_no_side(spark):
    """Orbits are copied into neighbouring cells, so even a small catalog gives a side too large for one process."""
    rows = [_orbit(f"({k})", 2.4 + 0.001 * k, 0.1, 3.0, 80.0, 100.0) for k in range(1, 4)]
    found = similar_orbits(spark.createDataFrame(rows, CATALOG_SCHEMA))
    assert [(r["id_a"], r["id_b"]) for r in found.sort("id_a", "id_b").collect()] == [("1", "2"), ("1", "3"), ("2", "3")]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_tracklets_of_one_object_are_linked(spark, sf001, sf0001):
    for folder in (sf001, sf0001):
        links = ephemerides.tracklet_linking(spark, folder).collect()
        nights = duck_for(folder).execute(f"""
            WITH {DECODED_LINES}, {CATALOG_KEYED},
            known AS (SELECT id FROM keyed WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1 AND
                      bool_and(a > 0 AND e >= 0 AND e < 1 AND i + Node + Peri + M + n + Epoch IS NOT NULL))
            SELECT id, CASE WHEN length(value) >= 80 THEN substr(value, 78, 3) END, DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER)
            FROM usable SEMI JOIN known USING (id) WHERE layout = 'unnumbered'
            GROUP BY ALL HAVING min(ts) < max(ts)""").fetchall()
        by_object = {}
        for obj, station, night in nights:
            by_object.setdefault(obj, []).append((obj, station, night))
        true = {x + y for group in by_object.values() for x in group for y in group if 1 <= (y[2] - x[2]).days <= 15}
        found = [tuple(r) for r in links]
        assert len(set(found)) == len(found) and {x[:3] for x in found} | {x[3:] for x in found} <= set(nights)
        assert all(1 <= (x[5] - x[2]).days <= 15 for x in found)
        assert len(true - set(found)) <= max(1, 0.05 * len(true)) and len(set(found) - true) <= max(1, 0.05 * len(found))


def _records(folder):
    """Records with a key that predict positions, as dictionaries, repeats kept."""
    records = duck_for(folder).execute(f"WITH {CATALOG_KEYED} SELECT * FROM keyed WHERE id IS NOT NULL AND a > 0 AND e >= 0 AND e < 1 "
                                       "AND i + Node + Peri + M + n + Epoch IS NOT NULL").df()
    return records.astype(object).where(records.notna(), None).to_dict("records")


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_absolute_magnitudes_match_python(spark, snapshot):
    folder = os.path.join(data_dir(), snapshot)
    lines = {}
    for obj, ts, m in duck_for(folder).execute(f"""
            WITH {DECODED_LINES}, texts AS (SELECT DISTINCT layout, value, id, ts FROM usable)
            SELECT id, ts, CAST(trim(substr(value, 66, 5)) AS DOUBLE) FROM texts
            WHERE regexp_full_match(substr(value, 66, 5), '[ 0-9][0-9][.][0-9][0-9 ]')""").fetchall():
        lines.setdefault(obj, []).append((ts, m))
    expected = []
    for r in _records(folder):
        found = []
        for ts, m in lines.get(r["id"], []):
            helio = _helio(r, ts)
            geo = [x + y for x, y in zip(helio, _sun(ts), strict=True)]
            x, g = math.tan(math.radians(_angle(helio, geo) / 2)), 0.15 if r["G"] is None else r["G"]
            phase = (1 - g) * math.exp(-3.33 * x**0.63) + g * math.exp(-1.87 * x**1.22)
            found.append(m - 5 * math.log10(math.hypot(*helio) * math.hypot(*geo)) + 2.5 * math.log10(phase))
        if found:
            expected.append((r["id"], str(r["H"]), len(found), statistics.median(found)))
    got = [(r[0], str(r[1]), r[2], r[3]) for r in ephemerides.absolute_magnitudes(spark, folder).collect()]
    assert len(got) == len(expected) > 50
    for g, x in zip(sorted(got), sorted(expected), strict=True):
        assert g[:3] == x[:3] and g[3] == pytest.approx(x[3], abs=1e-6)


def test_animation_frames_match_python(spark, sf0001):
    firsts = duck_for(sf0001).execute(f"WITH {DECODED_LINES} SELECT layout, id, min(ts) FROM usable GROUP BY ALL").fetchall()
    by_id = {}
    for r in _records(sf0001):
        by_id.setdefault(r["id"], []).append(r)
    frames = [datetime.date(y, m, 1) for y in range(1880, 2027) for m in range(1, 13)] + [datetime.date(2027, 1, 1)]
    expected = []
    for _, obj, first in firsts:
        for r in by_id.get(obj, []):
            for frame in frames:
                ts = (frame - datetime.date(1970, 1, 1)).days * 86400
                if ts >= first:
                    expected.append((frame, obj, str(r["Name"]), str(r["H"]), (ts - first) // 86400, *_helio(r, ts)))
    got = sorted((r[0], r[1], str(r[2]), str(r[3]), *r[4:]) for r in ephemerides.discovery_animation(spark, sf0001).collect())
    assert len(got) == len(expected) > 1000
    for g, x in zip(got, sorted(expected), strict=True):
        assert g[:5] == x[:5] and g[5:] == pytest.approx(x[5:], abs=1e-7)
