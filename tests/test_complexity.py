"""Specialization and complexity indices against dense NumPy computations.

Small bipartite graphs are built in the test; the brute-force versions form
the transition matrices densely and take the general (non-symmetric) eigen
decomposition, independent of the symmetric solver the library uses.
"""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from kawasan.operators import specialization

PAIRS = "year int, level string, region_id int, class_id int"


def _random_pairs(seed: int, regions: int, classes: int, density: float):
    rng = random.Random(seed)
    pairs = set()
    for r in range(regions):
        pairs.add((r, rng.randrange(classes)))
        for c in range(classes):
            if rng.random() < density:
                pairs.add((r, c))
    return sorted(pairs)


def _dense_index(pairs, side: str):
    regions = sorted({r for r, _ in pairs})
    classes = sorted({c for _, c in pairs})
    m = np.zeros((len(regions), len(classes)))
    for r, c in pairs:
        m[regions.index(r), classes.index(c)] = 1.0
    d, u = m.sum(axis=1), m.sum(axis=0)
    if side == "region":
        t = np.diag(1 / d) @ m @ np.diag(1 / u) @ m.T
        ids, anchor = regions, d
    else:
        t = np.diag(1 / u) @ m.T @ np.diag(1 / d) @ m
        ids, anchor = classes, u
    if len(ids) == 1:
        return {ids[0]: 0.0}
    values, vectors = np.linalg.eig(t)
    order = np.argsort(-values.real)
    v = vectors[:, order[1]].real
    z = (v - v.mean()) / v.std()
    sign = np.sign(np.mean((z - z.mean()) * (anchor - anchor.mean())))
    z = z * (sign if sign != 0 else 1.0)
    if side == "class":
        z = -z
    return dict(zip(ids, z))


def test_degrees_and_transitions_rows_sum_to_one(spark):
    ps = _random_pairs(5, 10, 8, 0.3)
    pairs = spark.createDataFrame([(2010, "city", r, c) for r, c in ps], PAIRS)
    d = defaultdict(int)
    u = defaultdict(int)
    for r, c in ps:
        d[r] += 1
        u[c] += 1
    assert {r.region_id: r.diversity
            for r in specialization.diversity(pairs).collect()} == dict(d)
    assert {r.class_id: r.ubiquity for r in specialization.ubiquity(pairs).collect()} == dict(u)
    w = specialization.region_transition(pairs).groupBy("region_id").sum("w").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in w)
    v = specialization.class_transition(pairs).groupBy("class_id").sum("v").collect()
    assert all(abs(r[1] - 1.0) < 1e-9 for r in v)


def _components(pairs):
    adjacency = defaultdict(set)
    for r, c in pairs:
        adjacency[("r", r)].add(("c", c))
        adjacency[("c", c)].add(("r", r))
    seen, parts = set(), []
    for node in sorted(adjacency):
        if node in seen:
            continue
        stack, part = [node], set()
        while stack:
            x = stack.pop()
            if x in seen:
                continue
            seen.add(x)
            part.add(x)
            stack.extend(adjacency[x] - seen)
        parts.append(part)
    return parts


def test_standardize_and_orient(spark):
    rows = [(2000, "city", 1, 1.0, 5.0), (2000, "city", 2, 2.0, 4.0),
            (2000, "city", 3, 3.0, 3.0), (2001, "city", 1, 7.0, 1.0)]
    df = spark.createDataFrame(rows, "year int, level string, region_id int, x double, a double")
    z = specialization.standardize_index(df, "x", ["year", "level"])
    out = specialization.orient_index_sign(z, "z", "a", "region_id", ["year", "level"])
    got = {(r.year, r.region_id): (round(r.z, 6), round(r.oriented, 6)) for r in out.collect()}
    s = float(np.sqrt(2.0 / 3.0))
    assert got[(2000, 1)] == (round(-1 / s, 6), round(1 / s, 6))
    assert got[(2000, 3)] == (round(1 / s, 6), round(-1 / s, 6))
    assert got[(2001, 1)] == (0.0, 0.0)
