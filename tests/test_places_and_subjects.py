"""Resolution accuracy, co-invention and subject classes, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from kawasan.functions.address import FOREIGN_TERMS, extract_postal_code
from kawasan.operators.subjects import classify_subjects
from kawasan.plans import pipeline, queries
from kawasan.sources.tables import read_table


def test_most_known_places_are_found_and_labels_take_no_part(spark, sf_medium):
    judged = queries.resolution_accuracy(spark, sf_medium).cache()
    rows = judged.collect()
    assert len(rows) == read_table(spark, sf_medium, "labelled_addresses").count()
    for row in rows:
        assert (row.city is None) == (row.method is None)
        assert row.correct == ((row.city, row.province) == (row.true_city, row.true_province))
    methods = Counter(row.method for row in rows)
    assert {"postal", "name", "geocode"} <= set(methods)
    right = sum(row.correct for row in rows)
    assert right >= 0.75 * len(rows) and right >= 0.85 * (len(rows) - methods[None])
    summary = {r.method: (r.addresses, r.resolved, r.correct) for r in pipeline.accuracy_by_method(judged).collect()}
    assert summary[None] == (len(rows), len(rows) - methods[None], right)
    assert summary["none"] == (methods[None], 0, 0)


def test_only_the_first_postal_code_counts_under_the_strict_rule(spark):
    texts = ["Depok,16424x Bogor 40111", "Depok 16424", "Depok (16424) 40111", "Depok 164245 40111", "Depok\n16424\n", None, ""]
    table = spark.createDataFrame([(t,) for t in texts], "address string")
    codes = [tuple(r) for r in table.select(extract_postal_code(F.col("address")), extract_postal_code(F.col("address"), True)).collect()]
    assert codes == [("16424", None), ("16424", "16424"), ("16424", "16424"), ("40111", "40111"), ("16424", "16424"),
                     (None, None), (None, None)]


def test_provinces_of_shared_patents_equal_a_plain_count(spark, odd_dir):
    def rows(name, *order):
        return read_table(spark, odd_dir, name).orderBy(*order).collect()

    listed, ranges = {}, []
    for r in rows("postal_codes", "ord"):
        for code in r.postal_codes or ():
            listed.setdefault(code, r.province)
    for r in rows("region_names", "ord"):
        if r.postal_range and re.fullmatch(r"\s*\d+\s*-\s*\d+\s*", r.postal_range):
            low, high = map(int, r.postal_range.split("-"))
            ranges.append((low, high, r.province))

    def province(address):
        text = re.sub("[\n\r\t]", ", ", address or "")
        code = re.search(r"[\s,\-.(]([0-9]{5})(?![0-9])(.?)", text, re.S)
        if not code or any(term.lower() in text.lower() for term in FOREIGN_TERMS):
            return None
        if code[1] in listed:
            return listed[code[1]]
        strict = not code[2] or re.fullmatch(r"[\s,\-.)]", code[2])
        return next((p for low, high, p in ranges if strict and low <= int(code[1]) <= high), None)

    years = {r.response_id: int(r.keyword[-4:]) for r in rows("registry_responses", "response_id")}
    latest = {hit.id: hit for hit in rows("patent_hits", "landed_at", "hit_id")}
    want = Counter()
    for hit in latest.values():
        places = {province(i.alamat_inventor) for i in hit.inventor or () if i and i.nationality == "ID"} - {None}
        if hit.response_id in years:
            want.update((years[hit.response_id], a, b) for a, b in combinations(sorted(places), 2))
    got = {tuple(r)[:3]: r.patents for r in queries.co_invention_links(spark, odd_dir).collect()}
    assert want and got == dict(want)


def test_subjects_are_learned_without_the_row_itself(spark, sf_medium):
    publications = read_table(spark, sf_medium, "subject_publications")
    found = {r.pub_id: r for r in classify_subjects(publications).collect()}
    known = [r for r in found.values() if r["class"] is not None]
    names = {r["class"] for r in known}
    assert len(found) == publications.count() and all(r.predicted in names for r in found.values())
    assert sum(r.predicted == r["class"] for r in known) >= 0.5 * len(known)

    titles = defaultdict(list)
    for r in publications.where("class is not null").collect():
        titles[r.title].append(r.pub_id)
    chosen = [*sorted(titles, key=lambda t: (-len(titles[t]), t))[:3], "-"]
    other = F.when(F.col("title").isin(chosen) & F.col("class").isNotNull(), sorted(names)[-1]).otherwise(F.col("class"))
    for title in chosen[:2]:
        changed = publications.withColumn("class", F.when(F.col("title") == title, other).otherwise(F.col("class")))
        again = {r.pub_id: r.predicted for r in classify_subjects(changed).collect()}
        assert all(again[i] == found[i].predicted for i in titles[title])


def test_publications_without_any_class_stay_unclassified(spark):
    table = spark.createDataFrame([(1, "Some title", None, None)], "pub_id long, title string, publisher string, class string")
    assert classify_subjects(table).first().predicted is None
    one = spark.createDataFrame([(1, "-", None, "K1"), (2, "", "x", None)], table.schema)
    assert {r.predicted for r in classify_subjects(one).collect()} == {"K1"}
