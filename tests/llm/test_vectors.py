"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from firstlight.llm import vector_duplicates
from firstlight.llm.components import connected_components


def _expected(rows):
    x = {i: np.asarray(v, float) for i, v, _ in rows if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    links = {i: set() for i, _, _ in rows}
    for a, b in itertools.combinations(x, 2):
        if x[a] @ x[b] / np.linalg.norm(x[a]) / np.linalg.norm(x[b]) >= 0.95:
            links[a].add(b)
            links[b].add(a)
    out = {}
    for i in links:
        reached, new = {i}, [i]
        while new:
            new = [k for j in new for k in links[j] if k not in reached]
            reached.update(new)
        out[i] = (len(links[i]), min(reached), min(reached) == i)
    return out


@pytest.mark.parametrize("block", [vector_duplicates.BLOCK, 50])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = [rng.standard_normal(24) for _ in range(300)]
    rows += [rows[0] + 0.06 * rng.standard_normal(24) for _ in range(200)]  # a large group of near copies
    rows += [rows[k] + 0.1 * rng.standard_normal(24) for k in range(1, 40)]
    rows += [rows[5] * 1e-30, rows[5] * 3, [0.0] * 24, [float("nan")] * 24, [float("inf"), *[1.0] * 23], [None, *[1.0] * 23], None, []]
    ids = rng.permutation(len(rows)) * 7
    rows = [(int(i), None if v is None else [None if x is None else float(x) for x in v], "a") for i, v in zip(ids, rows, strict=True)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, kept string").repartition(5)
    out = vector_duplicates.near_duplicate_vectors(df)
    assert out.columns == ["vec_id", "n_links", "component_id", "kept"]
    got = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert got == _expected(rows)


def test_no_vectors_repeated_and_missing_ids(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    got = sorted(map(tuple, vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (None, 0, None, True)]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 164)]
    star = [(7, i) for i in range(200, 260)]
    found = connected_components(spark.createDataFrame([*chain, *star, (3, 3), (9, 8), (8, 9)], "src bigint, dst bigint"))
    assert dict(map(tuple, found.collect())) == {**{i: 100 for i in range(100, 165)}, **{i: 7 for i in (7, *range(200, 260))}, 9: 8, 8: 8}
