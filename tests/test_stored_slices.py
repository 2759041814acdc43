"""What jobs store: tables by slice, reruns that replace, runs limited to a slice."""

from __future__ import annotations

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from kawasan.plans import pipeline, queries
from kawasan.sources import stage
from kawasan.sources.tables import table_glob
from kawasan.streaming.records import landed_stream, start_trademark_records

WRITERS = {
    "land_raw_responses": "", "land_registry_responses": "", "aggregate_patent_records": "",
    "aggregate_trademark_records": "", "aggregate_publication_records": "records",
    "resolve_publication_regions": "", "split_by_outcome": "",
}


def _files(folder):
    return {os.path.join(root, name) for root, _, names in os.walk(folder)
            for name in names if name.startswith("part-")}


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_job_stores_its_rows_and_a_rerun_does_not_double_them(spark, sf_small, tmp_path, name):
    path = str(tmp_path / "out")
    first = spark_rows(getattr(queries, name)(spark, sf_small, path))
    before = _files(os.path.join(path, WRITERS[name]))
    again = getattr(queries, name)(spark, sf_small, path)
    assert first and before and spark_rows(again) == first
    assert not before & _files(os.path.join(path, WRITERS[name]))


def test_storing_one_slice_leaves_the_others_alone(spark, tmp_path):
    path = str(tmp_path / "out")
    rows = spark.createDataFrame([("ptn", 2001, "a"), ("ptn", 2002, "b"), ("trd", 2001, None)],
                                 "dimension string, year int, value string")
    stage.store_slices(rows, path, ["dimension", "year"])
    before = _files(path)
    changed = rows.where("year = 2002").withColumn("value", F.lit("c"))
    stored = stage.store_slices(changed, path, ["dimension", "year"])
    assert sorted(map(tuple, stored.collect()), key=str) == [
        ("ptn", 2001, "a"), ("ptn", 2002, "c"), ("trd", 2001, None)]
    assert {f for f in before if "year=2001" in f} <= _files(path)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_a_rerun_that_finds_no_records_empties_its_slice(spark, tmp_path, fmt):
    path = str(tmp_path / "out")
    rows = spark.createDataFrame(
        [("ptn", 2001, "kept", "a"), ("ptn", 2002, "kept", "b"), ("trd", 2001, "kept", None)],
        "dimension string, year int, outcome string, value string")
    covered = rows.where("year = 2002 or dimension = 'trd'")

    def stored():
        return sorted(map(tuple, stage.read_slices(spark, path, rows.schema, fmt).collect()))

    assert stage.write_stage(rows, path, fmt).count() == 3
    written = stage.write_stage(rows.where("dimension = 'trd'"), path, fmt, covered).collect()
    assert [tuple(r) for r in written] == [("trd", 2001, "kept", 1)]
    assert stored() == [("ptn", 2001, "kept", "a"), ("trd", 2001, "kept", None)]
    stage.write_stage(rows.where("year = 2002"), path, fmt, covered)
    assert stored() == [("ptn", 2001, "kept", "a"), ("ptn", 2002, "kept", "b")]


def test_storing_no_rows_gives_an_empty_table(spark, tmp_path):
    rows = spark.createDataFrame([], "dimension string, year int, value string")
    stored = stage.store_slices(rows, str(tmp_path / "out"), ["dimension", "year"])
    assert stored.columns == rows.columns and stored.count() == 0


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    return pipeline.Landed.read(spark, sf_small)


def test_a_job_drops_the_old_rows_of_a_year_without_hits(spark, sf_small, tmp_path):
    path, changed = str(tmp_path / "out"), tmp_path / "changed"
    before = queries.aggregate_patent_records(spark, sf_small, path).groupBy("year").count().collect()
    year = min(r.year for r in before)
    responses = spark.read.parquet(os.path.join(sf_small, "registry_responses.parquet"))
    gone = responses.where(F.right("keyword", F.lit(4)).cast("int") == year).select("response_id")
    hits = spark.read.parquet(os.path.join(sf_small, "patent_hits.parquet"))
    responses.write.parquet(str(changed / "registry_responses.parquet"))
    hits.join(gone, "response_id", "left_anti").write.parquet(str(changed / "patent_hits.parquet"))
    after = queries.aggregate_patent_records(spark, str(changed), path).groupBy("year").count().collect()
    assert {r.year for r in after} == {r.year for r in before} - {year}


def test_a_slice_run_resolves_only_its_own_addresses(spark, landed, monkeypatch):
    everything = pipeline.aggregate_registry(landed)
    target = everything.groupBy("dimension", "year").count().orderBy(
        F.desc("count"), "dimension", "year").first()
    wanted = (F.col("dimension") == target.dimension) & (F.col("year") == target.year)
    seen = []
    resolve_all = pipeline.resolve_addresses

    def watched(addresses, *args):
        seen.append(addresses.count())
        return resolve_all(addresses, *args)

    monkeypatch.setattr(pipeline, "resolve_addresses", watched)
    part = pipeline.all_facts(landed, slices=[(target.dimension, target.year)])
    full = pipeline.all_facts(landed)
    assert spark_rows(part) == spark_rows(full.where(wanted))
    own = everything.where(wanted).select("address").distinct().count()
    assert 0 < seen[0] <= own < seen[1]


def test_a_slice_without_facts_loses_its_old_report(spark, landed, tmp_path):
    counts, complexity = str(tmp_path / "count"), str(tmp_path / "complexity")
    stored, _ = pipeline.run_slices(landed, counts, complexity)
    before = {(r.dimension, r.year): r.national for r in stored.collect()}
    gone = next(s for s in sorted(before) if s[0] == "trd")
    year = F.right("keyword", F.lit(4)).cast("int")
    emptied = landed.registry_responses.where((F.col("dimension") == "trd") & (year == gone[1]))
    hits = landed.trademark_hits.join(emptied.select("response_id"), "response_id", "left_anti")
    stored, analysis = pipeline.run_slices(dataclasses.replace(landed, trademark_hits=hits),
                                           counts, complexity)
    after = {(r.dimension, r.year): r.national for r in stored.collect()}
    assert before[gone] and not after[gone]
    assert {k: v for k, v in after.items() if k != gone} == \
        {k: v for k, v in before.items() if k != gone}
    left = analysis.where((F.col("dimension") == "trd") & (F.col("year") == gone[1])).collect()
    assert all(r.kci is None and r.ipci is None for r in left)


def test_record_stream_restarts_on_a_table_stored_as_a_folder(spark, landed, tmp_path):
    table = str(tmp_path / "trademark_hits.parquet")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    half = F.pmod("hit_id", F.lit(2))

    def run():
        start_trademark_records(spark, table_glob(str(tmp_path), "trademark_hits"),
                                landed.registry_responses, sink, checkpoint).awaitTermination()
        return spark.read.parquet(sink)

    landed.trademark_hits.where(half == 0).repartition(3).write.parquet(table)
    first = run().count()
    landed.trademark_hits.repartition(2).write.mode("append").parquet(table)
    streamed = run()
    whole = pipeline.aggregate_registry(landed).where("dimension = 'trd'")
    assert 0 < first < streamed.count()
    assert spark_rows(streamed) == spark_rows(whole.select(*streamed.columns))


def test_hits_wait_for_responses_that_land_later(spark, landed, tmp_path):
    folder, sink, checkpoint = (str(tmp_path / name) for name in ("responses", "sink", "checkpoint"))
    hits = str(tmp_path / "hits")
    landed.trademark_hits.write.parquet(hits)
    early = F.pmod("response_id", F.lit(2)) == 0

    def run():
        responses = landed_stream(spark, folder, landed.registry_responses.schema)
        start_trademark_records(spark, hits, responses, sink, checkpoint).awaitTermination()
        return spark.read.parquet(sink)

    landed.registry_responses.where(early).write.parquet(folder)
    first = run().count()
    landed.registry_responses.where(~early).write.mode("append").parquet(folder)
    streamed = run()
    whole = pipeline.aggregate_registry(landed).where("dimension = 'trd'")
    assert 0 < first < streamed.count()
    assert spark_rows(streamed) == spark_rows(whole.select(*streamed.columns))
