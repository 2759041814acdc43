"""Name matching and the province scoreboard, against plain Python over all pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache

import pytest
from kawasan.plans import pipeline, queries
from kawasan.sources.tables import read_table
ADDRESSES = [
    "Jl. Merdeka 1, Kota Bandung, Jawa Barat", "Jl. Merdeka 2, Bandungg, Jawa Barat", "Gedung A, Surabya",
    "Jl. Raya, Kab. Bogor, Indonesia", "Depok", "", None, "a, , ,", "Jl. Raya, Semarang, Semarang", "X, Yogyakarta, Sleman"]


@pytest.fixture(scope="module")
def regions(spark, sf_small):
    return sorted(read_table(spark, sf_small, "region_names").collect(), key=lambda r: r.ord)


def test_addresses_are_split_once_for_all_steps_of_name_matching(spark, sf_small):
    table = spark.createDataFrame([(a,) for a in ADDRESSES], "address string")
    found = pipeline.resolve.city_name_matches(table, read_table(spark, sf_small, "region_names"))
    assert "split(" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_scoreboard_counts_each_located_record_once(spark, sf_small):
    landed = pipeline.Landed.read(spark, sf_small)
    want, nation = defaultdict(set), Counter()
    for r in queries.resolve_registry_regions(spark, sf_small).where("city is not null").collect():
        want[r.year, r.province, {"ptn": "patents", "trd": "trademarks"}[r.dimension]].add(r.application_id)
    for r in queries.map_institution(spark, sf_small).where("province is not null").collect():
        want[r.year, r.province, "publications"]
    for (year, _, kind), found in want.items():
        nation[year, kind] += len(found)
    rows = pipeline.province_scoreboard(landed).collect()
    assert {(r.year, r.province) for r in rows} == {key[:2] for key in want}
    for r in rows:
        for kind in ("patents", "trademarks"):
            n = len(want.get((r.year, r.province, kind), ()))
            assert r[kind] == n
            assert r[f"{kind}_share"] == (pytest.approx(n / nation[r.year, kind]) if nation[r.year, kind] else None)
        assert (r.publications > 0) == ((r.year, r.province, "publications") in want)
