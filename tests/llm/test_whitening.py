"""Whitening against a direct computation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from kawasan.llm.whitening import whiten


def made_up_vectors(count: int, size: int) -> list[list[float]]:
    mixing = np.random.default_rng(2).normal(size=(size, size))
    return (np.random.default_rng(1).normal(size=(count, size)) @ mixing).tolist()


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors_equal_a_direct_computation(spark, weigh_copies):
    vectors = made_up_vectors(300, 6)
    vectors += [vectors[0]] * 150 + [vectors[1]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "old") for i, v in enumerate(vectors + odd)],
                                  "vec_id long, embedding array<double>, component string").selectExpr("*", "vec_id key_a", "1 `a.b`")
    rows = whiten(table, components=4, weigh_copies=weigh_copies).collect()
    assert len(rows) == 4 * len(vectors)

    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    counts = Counter(map(tuple, x))
    fit = np.array(list(counts))
    weight = np.array(list(counts.values())) if weigh_copies else np.ones(len(fit), int)
    n, sums = weight.sum(), weight @ fit
    centred = fit - sums / n
    variance, axes = np.linalg.eigh((centred * weight[:, None]).T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes / np.sqrt(variance)
    signs = {}
    for row in rows:
        place = row.component - 1
        value = expected[row.vec_id, place]
        sign = signs.setdefault(place, np.sign(value * row.whitened))
        assert row.whitened == pytest.approx(sign * value, abs=1e-8)
        assert row.explained == pytest.approx(variance[place] / variance.sum(), rel=1e-9)
        assert row.n == n and row.identity_error < 1e-9
        assert row.deviation == sum(int(d) ** 2 for d in n * x[row.vec_id] - sums)
        assert row.key_a == row.vec_id and row["a.b"] == 1


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect() == []
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((row.vec_id, row.component, abs(row.whitened)) for row in line) == [(1, 1, 1.0), (2, 1, 1.0)]
