"""Classes a region could grow into, against a count over all pairs."""

from __future__ import annotations

import random

import pytest

from kawasan.operators.specialization import diversification_opportunities


def test_opportunities_equal_a_count_over_all_pairs(spark):
    random.seed(3)
    pairs = {(year, level, region, kind) for year in (2001, 2002, 2004) for level in ("city", "island")
             for region in range(6) for kind in range(7) if random.random() < 0.35}
    pairs |= {(2001, "island", 9, 99)}
    table = spark.createDataFrame(sorted(pairs), "year int, level string, region_id int, class_id int")
    want = {}
    for year, level in {p[:2] for p in pairs}:
        held = {}
        for *_, region, kind in (p for p in pairs if p[:2] == (year, level)):
            held.setdefault(kind, set()).add(region)

        def near(a, b):
            return len(held[a] & held[b]) / max(len(held[a]), len(held[b]))

        later = any(p[:2] == (year + 1, level) for p in pairs)
        for region in set().union(*held.values()):
            for kind in held:
                if region not in held[kind]:
                    whole = sum(near(kind, other) for other in held if other != kind)
                    own = sum(near(kind, other) for other in held if other != kind and region in held[other])
                    want[year, level, region, kind] = (own / whole if whole else None,
                                                       (year + 1, level, region, kind) in pairs if later else None)
    rows = diversification_opportunities(table).collect()
    assert len(rows) == len(want)
    for *key, density, entered in rows:
        expected = want[tuple(key)]
        assert entered == expected[1]
        assert density == (None if expected[0] is None else pytest.approx(expected[0]))
