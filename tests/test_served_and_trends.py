"""Labels of served reports, research complexity, growth and citations, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kawasan import LEVELS
from kawasan.operators import specialization, totals, trends
from kawasan.plans import pipeline, queries


@pytest.fixture(scope="module")
def labels(spark, sf_small):
    nodes = pipeline.Landed.read(spark, sf_small).encoder_nodes
    return {(n.kind, n.id): n.label for n in nodes.collect()}


def test_research_complexity_scores_each_specialized_member_once(spark, sf_small, labels, tmp_path):
    rows = queries.labelled_complexity_report(spark, sf_small, str(tmp_path / "out")).collect()
    landed = pipeline.Landed.read(spark, sf_small)
    resolved = pipeline.resolve_publications(landed.publication_lines, landed)
    facts = pipeline.publication_facts(resolved, landed.encoder_nodes)
    pairs = specialization.specialization_matrix(totals.regional_totals(facts)).collect()
    want = {(p.year, p.level, side, p[f"{side}_id"]) for p in pairs for side in ("region", "class")}
    assert len(rows) == len(want) and {(r.year, r.level, r.side, r.id) for r in rows} == want
    for r in rows:
        assert r.label == labels[r.level if r.side == "region" else "kri_class2", r.id]
        assert (r.value is None) == (r.status == "degenerate")


def test_growth_splits_into_national_mix_and_own_part(spark):
    cells = {(2001, 1, 1): 4, (2001, 1, 2): 6, (2001, 2, 1): 10, (2002, 1, 1): 9, (2002, 2, 1): 5,
             (2002, 3, 3): 8, (2004, 1, 1): 1}
    given = spark.createDataFrame([(y, "city", r, f"R{r}", c, n) for (y, r, c), n in cells.items()],
                                  "year int, level string, region_id int, region string, class_id int, total int")
    got = trends.growth_decomposition(given.withColumn("total", F.col("total").cast("decimal(13,2)"))).collect()
    found = {r.region_id: (float(r.before), float(r.after), r.nation_pace, r.class_pace) for r in got}
    # From 2001 to 2002 the nation goes from 20 to 22, class 1 from 14 to 14, class 2 from 6 to 0.
    assert {r.year for r in got} == {2002} and len(got) == 3
    assert found[1] == pytest.approx((10, 9, 11, 4))
    assert found[2] == pytest.approx((10, 5, 11, 10))
    assert found[3] == pytest.approx((0, 8, 0, 0))


def test_growth_over_landed_lines_adds_up(spark, sf_small):
    sums = defaultdict(lambda: [0.0, 0.0])
    for r in queries.growth_decomposition(spark, sf_small).collect():
        sums[r.year, r.level][0] += r.nation_pace
        sums[r.year, r.level][1] += float(r.after)
    assert sums and all(pace == pytest.approx(after) for pace, after in sums.values())


def test_citation_impact_equals_plain_counting(spark, odd_dir):
    records = pipeline.publications.aggregate_publication_records(
        pipeline.Landed.read(spark, odd_dir).publication_lines)
    papers = {tuple(v for k, v in r.asDict().items() if k != "dept_id"): r for r in records.collect()}

    def cited(row):
        text = (row.citations or "").strip()
        return int(text) if text.isascii() and text.isdigit() and int(text) < 2**31 else 0

    own, year = defaultdict(list), defaultdict(list)
    for row in papers.values():
        own[row.afil_id].append(row)
        year[row.year].append(cited(row))
    got = {r.afil_id: r for r in queries.citation_impact(spark, odd_dir).collect()}
    assert got.keys() == own.keys()
    for afil, rows in own.items():
        counts = sorted(map(cited, rows), reverse=True)
        expected = math.fsum(sum(year[r.year]) / len(year[r.year]) for r in rows)
        r = got[afil]
        assert (r.papers, r.citations) == (len(rows), sum(counts))
        assert r.h_index == sum(c >= i for i, c in enumerate(counts, 1))
        assert r.q1_papers == sum(row.quartile == "Q1" for row in rows)
        assert r.expected == pytest.approx(expected)
        assert r.impact == (pytest.approx(sum(counts) / expected) if expected else None)
