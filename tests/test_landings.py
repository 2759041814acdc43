"""Crawl backlog, status history and the labelled publication report, each against plain Python."""

from __future__ import annotations

import calendar
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kawasan.plans import pipeline, queries
from kawasan.operators.records import KEYWORD_PREFIXES
from kawasan.sources.tables import read_table

HITS = {"ptn": "patent_hits", "trd": "trademark_hits"}


def test_backlog_lists_unanswered_and_short_requests(spark, odd_dir):
    answers, landed = {}, defaultdict(set)
    for r in read_table(spark, odd_dir, "registry_responses").collect():
        key = (r.dimension, r.keyword, r.date_from, r.date_to)
        answers[key] = max(answers.get(key, (r.landed_at, r.response_id, r.total_value)),
                           (r.landed_at, r.response_id, r.total_value))
    for dimension, table in HITS.items():
        for h in read_table(spark, odd_dir, table).select("response_id", "id").collect():
            landed[dimension, h.response_id].add(h.id)
    want = set()
    for dimension, prefixes in KEYWORD_PREFIXES.items():
        for keyword, year, month in ((f"{p}{y}", y, m) for p in prefixes
                                     for y in range(2000, 2019) for m in range(1, 13)):
            last = 28 if month == 2 else calendar.monthrange(year, month)[1]
            window = (f"{year}-{month:02}-01", f"{year}-{month:02}-{last}")
            answer = answers.get((dimension, keyword, *window))
            if answer is None:
                want.add((dimension, year, keyword, *window, "missing", None, None))
            elif len(landed[dimension, answer[1]]) < answer[2]:
                want.add((dimension, year, keyword, *window, "incomplete", answer[2],
                          len(landed[dimension, answer[1]])))
    got = [tuple(r) for r in queries.registry_crawl_backlog(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_status_history_follows_the_landing_order(spark, odd_dir):
    hits = defaultdict(list)
    for dimension, table in HITS.items():
        for h in read_table(spark, odd_dir, table).collect():
            hits[dimension, h.id].append((h.landed_at, h.hit_id, h.status_permohonan))
    want = set()
    for application, landings in hits.items():
        versions = []
        for at, _, status in sorted(landings):
            if versions and versions[-1][0] == status:
                versions[-1][2] += 1
            else:
                versions.append([status, at, 1])
        ends = [v[1] for v in versions[1:]] + [None]
        want |= {(*application, i, v[0], v[1], end, v[2])
                 for i, (v, end) in enumerate(zip(versions, ends), 1)}
    got = [tuple(r) for r in queries.application_status_history(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_labelled_report_counts_each_mapped_publication_at_every_level(spark, sf_small):
    landed = pipeline.Landed.read(spark, sf_small)
    labels = {(n.kind, n.id): n.label for n in landed.encoder_nodes.collect()}
    resolved = pipeline.resolve_publications(landed.publication_lines, landed)
    want = Counter((r.year, r["class"], r.city) for r in
                   resolved.where(F.col("outcome") == "mapped").collect())
    rows = queries.labelled_publication_report(spark, sf_small).collect()
    got, per_level = Counter(), Counter()
    for r in rows:
        assert r.region == labels[r.level, r.region_id]
        assert r["class"] == labels["kri_class2", r.class_id]
        assert r.base_class == labels["kri_base", r.base_id]
        per_level[r.year, r.level] += r.total
        if r.level == "city":
            got[r.year, r.region] += r.total
    by_city = Counter()
    for (year, _, city), n in want.items():
        by_city[year, city] += n
    assert rows and all(got[key] <= by_city[key] for key in got)
    for year in {r.year for r in rows}:
        assert len({per_level[year, level] for level in pipeline.LEVELS}) == 1
