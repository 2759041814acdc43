"""End-to-end jobs on the smallest table folder: reports, slice replacement,
serving reads and the streaming versions."""

from __future__ import annotations

import os
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import canonical_rows, spark_rows
from kawasan import LEVELS
from kawasan.operators import records
from kawasan.plans import pipeline
from kawasan.sources import registry
from kawasan.streaming.records import start_trademark_records


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    return pipeline.Landed.read(spark, sf_small)


@pytest.fixture(scope="module")
def facts(landed):
    return pipeline.all_facts(landed).cache()


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(root, name)
                out[path] = os.stat(path).st_mtime_ns
    return out


def test_count_report_matches_sums_over_facts(facts):
    report = pipeline.count_report(facts).collect()
    rows = facts.collect()
    national = defaultdict(Decimal)
    city = defaultdict(Decimal)
    for f in rows:
        national[(f.dimension, f.year, f.base_id)] += f.weight
        if f.city is not None:
            city[(f.dimension, f.year, f.city)] += f.weight
    assert report, "the smallest folder must give some report rows"
    for doc in report:
        for entry in doc.national:
            assert entry.total == national[(doc.dimension, doc.year, entry.base_id)]
        for tree in doc.city:
            assert tree.total == city[(doc.dimension, doc.year, tree.region_id)]
            assert tree.total == sum(b.total for b in tree.classes)
            for base in tree.classes:
                assert base.total == sum(d.total for d in base.detail)
        ids = [t.region_id for t in doc.city]
        assert ids == sorted(ids)
    assert {(d.dimension, d.year) for d in report} == \
        {(k[0], k[1]) for k in national}


def test_both_reports_start_from_facts_that_are_summed_once(spark, landed, tmp_path, monkeypatch):
    seen = []
    for name in ("count_report", "complexity_report"):
        report = getattr(pipeline, name)
        monkeypatch.setattr(pipeline, name, lambda facts, report=report: seen.append(facts) or report(facts))
    pipeline.run_slices(landed, str(tmp_path / "count"), str(tmp_path / "complexity"))
    assert len(seen) == 2
    for facts in seen:
        assert facts.count() == facts.drop("weight").distinct().count() > 0


def test_run_slices_replaces_only_the_requested_slice(spark, landed, tmp_path):
    counts, complexity = str(tmp_path / "count"), str(tmp_path / "complexity")
    pipeline.run_slices(landed, counts, complexity)
    before_rows = spark_rows(spark.read.parquet(counts))
    stored = spark.read.parquet(counts).select("dimension", "year").distinct().collect()
    target = sorted((r.dimension, r.year) for r in stored)[0]
    before = _files(counts)
    pipeline.run_slices(landed, counts, complexity, slices=[target])
    after = _files(counts)
    prefix = os.path.join(counts, f"dimension={target[0]}", f"year={target[1]}")
    untouched = {p: t for p, t in before.items() if not p.startswith(prefix)}
    assert all(after.get(p) == t for p, t in untouched.items())
    assert any(p.startswith(prefix) for p in after)
    assert not any(p.startswith(prefix) for p in set(after) & set(before))
    assert spark_rows(spark.read.parquet(counts)) == before_rows
    levels = (spark.read.parquet(complexity)
              .where((F.col("dimension") == target[0]) & (F.col("year") == target[1]))
              .select("level").collect())
    assert sorted(r.level for r in levels) == sorted(LEVELS)


def test_served_reports_read_one_slice(spark, landed, tmp_path):
    counts, complexity = str(tmp_path / "count"), str(tmp_path / "complexity")
    pipeline.run_slices(landed, counts, complexity)
    year = spark.read.parquet(counts).where("dimension = 'trd'").agg(F.max("year")).first()[0]
    served = pipeline.get_visualization(spark, counts, year, "trademark").collect()
    assert len(served) == 1 and served[0].year == year
    analysis = pipeline.get_analysis(spark, complexity, year, "trademark").collect()
    assert sorted(r.level for r in analysis) == sorted(LEVELS)
    assert pipeline.get_visualization(spark, counts, 1800, "patent").count() == 0
    with pytest.raises(ValueError):
        pipeline.get_visualization(spark, counts, year, "design")


def test_trademark_record_stream_equals_batch(spark, landed, tmp_path):
    landing = tmp_path / "landing"
    hits = landed.trademark_hits
    # Land the hits in three batches, with one batch landed twice.
    for i in range(3):
        hits.where(F.pmod("hit_id", F.lit(3)) == i).write.parquet(str(landing / f"part{i}"))
    hits.where(F.pmod("hit_id", F.lit(3)) == 0).write.parquet(str(landing / "again"))
    flat = tmp_path / "flat"
    os.makedirs(flat)
    for root, _, names in os.walk(landing):
        for name in names:
            if name.endswith(".parquet"):
                os.link(os.path.join(root, name),
                        flat / f"{os.path.basename(root)}-{name}")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    query = start_trademark_records(spark, str(flat), landed.registry_responses, sink, ckpt,
                                    max_files_per_trigger=1)
    query.awaitTermination()
    streamed = spark.read.parquet(sink)
    batch = records.aggregate_registry_records(hits, landed.registry_responses,
                                               registry.TRADEMARK)
    assert spark_rows(streamed) == spark_rows(batch.select(*streamed.columns))
    assert streamed.count() == streamed.distinct().count()


def test_refresh_stream_final_state_equals_full_run(spark, landed, tmp_path):
    from kawasan.streaming.refresh import LandingFolder, refresh_reports

    full_counts, full_complexity = str(tmp_path / "fc"), str(tmp_path / "fx")
    pipeline.run_slices(landed, full_counts, full_complexity, with_listings=True)
    names = ("patent_hits", "trademark_hits", "publication_lines", "registry_responses",
             "listing_pages")
    paths = {name: str(tmp_path / f"land-{name}") for name in names}
    counts, complexity = str(tmp_path / "c"), str(tmp_path / "x")

    def land(name, rows):
        rows.repartition(2).write.mode("append").parquet(paths[name])

    def run():
        def load():
            return replace(landed, **{name: spark.read.parquet(paths[name]) for name in names})
        refresh_reports(spark, *(LandingFolder(paths[name]) for name in names[:4]), load,
                        counts, complexity, str(tmp_path / "ckpt"),
                        listings=LandingFolder(paths["listing_pages"])).awaitTermination()
        return spark.read.parquet(counts).count()

    # All hits land first, with a few of the responses; a restarted stream gets the rest.
    early = F.pmod("response_id", F.lit(10)) == 0
    for name in names[:3]:
        land(name, getattr(landed, name))
    land("registry_responses", landed.registry_responses.where(early))
    land("listing_pages", landed.listing_pages.limit(0))
    first = run()
    land("registry_responses", landed.registry_responses.where(~early))
    land("listing_pages", landed.listing_pages)
    assert first < run()
    assert spark_rows(spark.read.parquet(counts)) == spark_rows(spark.read.parquet(full_counts))
    got = canonical_rows([tuple(r) for r in spark.read.parquet(complexity).collect()])
    want = canonical_rows([tuple(r) for r in spark.read.parquet(full_complexity).collect()])
    assert got == want


def test_resolution_coverage_counts_every_kept_record(spark, landed):
    resolved = pipeline.resolve_registry_regions(pipeline.aggregate_registry(landed), landed)
    rows = resolved.select("dimension", "year", "outcome", "method").collect()
    want = defaultdict(int)
    for r in rows:
        want[(r.dimension, r.year, r.method if r.outcome == "mapped" else "failed")] += 1
    got = pipeline.resolution_coverage(resolved).collect()
    assert {(g.dimension, g.year, g.method): g.records for g in got} == dict(want)
    per_slice = defaultdict(float)
    for g in got:
        per_slice[(g.dimension, g.year)] += g.share
    assert all(abs(v - 1.0) < 1e-9 for v in per_slice.values())


def test_quarantined_lines_are_those_of_other_field_counts(spark, sf_small):
    from kawasan.plans import queries

    lines = spark.read.parquet(os.path.join(sf_small, "publication_lines.parquet")).collect()
    want = sorted(r.line_id for r in lines
                  if r.line.strip() and len(r.line.strip().split("\t")) not in (3, 4))
    got = sorted(r.line_id for r in queries.quarantined_publication_lines(spark, sf_small)
                 .collect())
    assert got == want


def test_scrape_writes_one_raw_file_per_target_that_round_trips(spark, landed, tmp_path):
    from kawasan.sources import listings, stage

    rows = listings.scrape_listing_publications(landed.listing_targets, landed.listing_pages)
    folder = str(tmp_path / "raw")
    listings.write_raw_publication_files(rows, folder)
    written = sorted(d for d in os.listdir(folder) if d.startswith("file="))
    want = sorted({f"file=raw_pub_{r.afil_id}" + (f"_{r.dept_id}" if r.dept_id else "") + ".csv"
                   for r in rows.collect()})
    assert written == want and written
    back = stage.read_stage_tsv(spark, folder)
    fields = ["title", "indexer", "quartile", "citations"]
    as_text = rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in fields])
    got = back.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in fields])
    assert spark_rows(got) == spark_rows(as_text)
    ids = stage.path_lineage(back).select("afil_id", "dept_id")
    assert spark_rows(ids) == spark_rows(rows.select("afil_id", "dept_id").distinct())


def test_listing_publications_join_the_end_to_end_facts(spark, landed):
    plain = pipeline.all_facts(landed).where("dimension = 'pub'").count()
    scraped = pipeline.scraped_publication_lines(landed)
    with_pages = pipeline.all_facts(landed, with_listings=True).where("dimension = 'pub'").count()
    assert scraped.count() > 0
    assert with_pages >= plain
