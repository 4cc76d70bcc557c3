"""Catalog graph, clustering, classification and feed parsing against brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from firstlight.operators import feed, graph, orbits
from firstlight.plans import activity, catalog
from firstlight.sources.catalog import CATALOG_SCHEMA
from firstlight.sources.tables import ArchiveTables


def _union_find(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in records:
        names = [n for n in names if n]
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {v: find(v) for v in parent}
    sizes = pd.Series(comp).value_counts().to_dict()
    return {v: (c, sizes[c]) for v, c in comp.items()}


def _key(num, principal):
    if num is not None:
        return num[1:-1] if len(num) > 2 else ""
    return principal


def test_components_on_a_long_chain(spark):
    # Made-up records linking designations in a chain of 40, plus an isolated one and a repeat.
    rows = [(None, f"2000 A{i:03d}", [f"2000 A{i + 1:03d}"]) for i in range(40)]
    rows += [("(5)", "1999 ZZ", None), ("(5)", "1999 ZZ", None), (None, "", ["", None])]
    schema = "Number string, Principal_desig string, Other_desigs array<string>"
    df = spark.createDataFrame(rows, schema)
    got = {r["designation"]: (r["component"], r["size"]) for r in graph.designation_components(df).collect()}
    expected = _union_find([[_key(n, p), p, *(o or [])] for n, p, o in rows])
    assert got == expected


def test_components_match_union_find(spark, odd):
    cat = pd.read_parquet(f"{odd}/orbit_catalog.parquet")
    expected = _union_find(
        [[_key(r.Number, r.Principal_desig), r.Principal_desig, *(list(r.Other_desigs) if r.Other_desigs is not None else [])]
         for r in cat.itertuples()]
    )
    got = {r["designation"]: (r["component"], r["size"]) for r in catalog.designation_components(spark, odd).collect()}
    assert got == expected


def test_kmeans_matches_lloyd_in_numpy(spark, sf001):
    got = catalog.orbit_element_clusters(spark, sf001).orderBy("cluster").collect()
    cat = pd.read_parquet(f"{sf001}/orbit_catalog.parquet")
    pts = cat[cat.a.notna() & cat.e.notna() & cat.i.notna() & (cat.a < 6)]
    x = np.stack([pts.a.values, pts.e.values, np.sin(np.radians(pts.i.values))], 1)
    c = np.array(orbits.INNER_BELT_CENTRES, float)
    prev = None
    for _ in range(100):
        assign = ((x[:, None, :] - c[None, :, :]) ** 2).sum(2).argmin(1)
        if prev is not None and (assign == prev).all():
            break
        c = np.array([x[assign == k].mean(0) if (assign == k).any() else c[k] for k in range(len(c))])
        prev = assign
    members = np.bincount(assign, minlength=len(c))
    for r in got:
        k = r["cluster"]
        assert r["members"] == members[k]
        assert math.isclose(r["a"], c[k][0], abs_tol=1e-9) and math.isclose(r["s"], c[k][2], abs_tol=1e-9)


def test_classifier_predicts_every_unlabeled_record_and_scores_well(spark, sf001):
    t = ArchiveTables(spark, sf001)
    result = orbits.classify_orbit_types(t.catalog())
    assert result.holdout_rows > 0 and result.holdout_accuracy >= 0.9
    cat = t.catalog()
    unlabeled = cat.where("Orbit_type IS NULL AND a IS NOT NULL AND e IS NOT NULL AND i IS NOT NULL").count()
    preds = result.predictions
    assert preds.count() == unlabeled
    seen = {r[0] for r in cat.where("Orbit_type IS NOT NULL").select("Orbit_type").distinct().collect()}
    assert {r[0] for r in preds.select("predicted").distinct().collect()} <= seen


def test_feed_parsing_accepts_only_well_typed_objects(spark):
    # Made-up feed records covering each way a record can be rejected or accepted.
    records = [
        ('{"Number": "(433)", "a": 1.458, "Num_obs": 12, "Other_desigs": ["1898 DQ"]}', True),
        ('{"a": 2}', True),
        ("{}", True),
        ('{"Name": "caf\\u00e9", "Ref": "x"}', True),
        ('{"a": "2.4"}', False),
        ('{"Num_obs": 2.5}', False),
        ('{"Name": 5}', False),
        ('{"Other_desigs": [1]}', False),
        ("null", False),
        ("[]", False),
        ("", False),
        ('{"Number": "(4', False),
        ("42", False),
        ('{"a": "NaN"}', False),
        ('{"a": "Infinity"}', False),
        ('{"a": 1} x', False),
        ('{"a": 1},{"b": 2}', False),
    ]
    df = spark.createDataFrame(
        [("f.json", i + 1, None, r) for i, (r, _) in enumerate(records)],
        "feed_file string, line_no int, published_at timestamp, record string",
    )
    parsed = feed.parse_feed(df)
    accepted = {r["line_no"] for r in parsed.accepted.collect()}
    assert accepted == {i + 1 for i, (_, ok) in enumerate(records) if ok}
    assert parsed.rejected.count() == len(records) - len(accepted)
    assert parsed.accepted.columns[3:] == [f.name for f in CATALOG_SCHEMA.fields]
    cafe = parsed.accepted.where("line_no = 4").first()
    assert cafe["Name"] == "café"


def test_upsert_keeps_latest_and_is_idempotent(spark, sf001):
    t = ArchiveTables(spark, sf001)
    parsed = feed.parse_feed(t.feed())
    merged = feed.upsert_catalog(feed.as_merged_catalog(t.catalog()), parsed.accepted)
    again = feed.upsert_catalog(merged, parsed.accepted)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, again.collect()))
    feed_keys = feed.latest_records(parsed.accepted).select("id")
    per_key = merged.join(feed_keys, "id").groupBy("id").count()
    assert per_key.where("count <> 1").count() == 0


def test_approximate_distinct_counts_within_bounds(spark, sf001):
    from firstlight.functions.times import utc_year
    from firstlight.operators.decode import usable_lines

    approx = {(r["layout"], r["year"]): r["objects"] for r in activity.approx_distinct_objects_per_year(spark, sf001).collect()}
    exact_df = usable_lines(ArchiveTables(spark, sf001).logs()).groupBy("layout", utc_year("ts").alias("year")).agg(
        F.count_distinct("packed_id").alias("n")
    )
    exact = {(r["layout"], r["year"]): r["n"] for r in exact_df.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_approximate_quantiles_are_occurring_counts_near_the_rank(spark, sf001):
    from firstlight.operators.decode import usable_lines

    counts = usable_lines(ArchiveTables(spark, sf001).logs()).groupBy("layout", "packed_id").count().toPandas()
    for r in activity.approx_lines_per_object_quantiles(spark, sf001).collect():
        values = sorted(counts[counts.layout == r["layout"]]["count"])
        n = len(values)
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_sample_is_a_seeded_sub_multiset(spark, sf001):
    full = ArchiveTables(spark, sf001).numbered()
    n = full.count()
    a = activity.sample_observation_lines(spark, sf001)
    rows = a.collect()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert sorted(map(repr, rows)) == sorted(map(repr, activity.sample_observation_lines(spark, sf001).collect()))
    counts = full.groupBy(*full.columns).count()
    sampled = a.groupBy(*a.columns).count().withColumnRenamed("count", "s")
    assert sampled.join(counts, on=full.columns, how="left").where("count IS NULL OR s > count").count() == 0


def test_merged_catalog_versions(spark, sf001, scratch):
    import os

    from firstlight.sources import versions

    t = ArchiveTables(spark, sf001)
    root = os.path.join(scratch, "merged")
    catalog.start_merged_catalog(t.catalog(), root)
    assert catalog.merge_feed_into_catalog(spark, t.feed(), root) == 1
    assert catalog.merge_feed_into_catalog(spark, t.feed(), root) == 2
    v1 = sorted(map(repr, versions.read_version(spark, root, 1).collect()))
    v2 = sorted(map(repr, versions.read_version(spark, root, 2).collect()))
    assert v1 == v2
    assert versions.read_version(spark, root, 0).count() == t.catalog().count()
