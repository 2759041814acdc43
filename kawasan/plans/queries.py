"""Named jobs over a folder of landed tables: each takes (spark, base_dir).

``base_dir`` holds one Parquet table per landed input (``patent_hits.parquet``
and so on).  Every job reads whole tables and returns a DataFrame; jobs that
store results write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kawasan.functions import address as fa
from kawasan.functions import records as fr
from kawasan.operators import (coinvention, encode, filters, landings, publications, records,
                               resolve, subjects, trends)
from kawasan.plans import pipeline
from kawasan.session import materialize, scratch_dir
from kawasan.sources import dictionaries, listings, registry, stage
from kawasan.sources.tables import read_table, table_glob

SLICE = ["dimension", "year"]


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def _landed(spark, base_dir) -> pipeline.Landed:
    return pipeline.Landed.read(spark, base_dir)


def _run_folder(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, f"{name}-{uuid.uuid4().hex}")


def chosen_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dimension, hit_id, address) for every hit of both tables; address may be null."""
    ptn = _t(spark, base_dir, "patent_hits")
    trd = _t(spark, base_dir, "trademark_hits")
    return (ptn.select(F.lit(registry.PATENT).alias("dimension"), "hit_id",
                       records.chosen_address(ptn, registry.PATENT).alias("address"))
            .unionByName(trd.select(F.lit(registry.TRADEMARK).alias("dimension"), "hit_id",
                                    records.chosen_address(trd, registry.TRADEMARK)
                                    .alias("address"))))


def _domestic(spark, base_dir):
    return filters.drop_foreign_addresses(chosen_addresses(spark, base_dir))


# --- sources -----------------------------------------------------------------

def scan_registry_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry.scan_registry_hits(_t(spark, base_dir, "patent_hits"), registry.PATENT)


def extract_listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.extract_listing_rows(_t(spark, base_dir, "listing_pages"))


def listing_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.listing_page_counts(_t(spark, base_dir, "listing_pages"))


def scan_stage_tsv(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage.scan_stage_tsv(_t(spark, base_dir, "publication_lines"))


def path_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage.path_lineage(_t(spark, base_dir, "publication_lines"))


def scan_dictionaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return dictionaries.scan_dictionaries(_t(spark, base_dir, "institutions"),
                                          _t(spark, base_dir, "departments"),
                                          _t(spark, base_dir, "postal_codes"))


def _answered_slices(spark: SparkSession, base_dir: str, *dimensions: str) -> DataFrame:
    """The (dimension, year) slices that registry responses cover, with records or without."""
    responses = _t(spark, base_dir, "registry_responses").where(F.col("dimension").isin(*dimensions))
    return responses.select("dimension", registry.keyword_year(F.col("keyword")).alias("year"))


def land_raw_responses(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Responses that carry records, landed as JSON by slice and read back."""
    kept = registry.land_raw_responses(_t(spark, base_dir, "registry_responses"),
                                       _t(spark, base_dir, "patent_hits"),
                                       _t(spark, base_dir, "trademark_hits"))
    return stage.store_slices(kept, path or _run_folder(spark, "raw-responses"), SLICE, "json",
                              _answered_slices(spark, base_dir, registry.PATENT, registry.TRADEMARK))


def land_registry_responses(spark: SparkSession, base_dir: str,
                            path: str | None = None) -> DataFrame:
    """Hits of the responses that carry records, landed by slice and read back."""
    hits = registry.land_registry_responses(_t(spark, base_dir, "registry_responses"),
                                            _t(spark, base_dir, "patent_hits"),
                                            _t(spark, base_dir, "trademark_hits"))
    return stage.store_slices(hits, path or _run_folder(spark, "landed-hits"), SLICE,
                              covered=_answered_slices(spark, base_dir, registry.PATENT, registry.TRADEMARK))


def registry_crawl_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned registry requests that are unanswered or only partly landed."""
    return landings.registry_crawl_backlog(_t(spark, base_dir, "registry_responses"),
                                           _t(spark, base_dir, "patent_hits"),
                                           _t(spark, base_dir, "trademark_hits"))


def application_status_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each application's status over time, one row per unchanged stretch."""
    return landings.application_status_history(_t(spark, base_dir, "patent_hits"),
                                               _t(spark, base_dir, "trademark_hits"))


def _hits(spark, base_dir):
    return _t(spark, base_dir, "patent_hits"), _t(spark, base_dir, "trademark_hits")


def write_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregated registry records of both dimensions written to stage folders."""
    recs = pipeline.aggregate_registry(_landed(spark, base_dir))
    covered = _answered_slices(spark, base_dir, registry.PATENT, registry.TRADEMARK)
    outcome = F.lit("aggregated")
    return stage.write_stage(recs.withColumn("outcome", outcome), _run_folder(spark, "stage"),
                             covered=covered.withColumn("outcome", outcome))


# --- records -----------------------------------------------------------------

def patent_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.patent_records(_t(spark, base_dir, "patent_hits"))


def trademark_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.trademark_records(_t(spark, base_dir, "trademark_hits"))


def _both_records(spark, base_dir):
    return records.both_records(_t(spark, base_dir, "patent_hits"),
                                _t(spark, base_dir, "trademark_hits"))


def filter_complete_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return (records.filter_complete_records(_both_records(spark, base_dir))
            .select("dimension", "hit_id", "application_id", "certificate_id", "classes",
                    "address"))


def dedupe_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.dedupe_records(_both_records(spark, base_dir))


def aggregate_patent_records(spark: SparkSession, base_dir: str,
                             path: str | None = None) -> DataFrame:
    """Distinct complete patent records, stored by slice and read back."""
    recs = records.aggregate_registry_records(_t(spark, base_dir, "patent_hits"),
                                              _t(spark, base_dir, "registry_responses"),
                                              registry.PATENT)
    return stage.store_slices(recs, path or _run_folder(spark, "patent-records"), SLICE,
                              covered=_answered_slices(spark, base_dir, registry.PATENT))


def aggregate_trademark_records(spark: SparkSession, base_dir: str,
                                path: str | None = None) -> DataFrame:
    """Distinct complete trademark records, stored by slice and read back."""
    recs = records.aggregate_registry_records(_t(spark, base_dir, "trademark_hits"),
                                              _t(spark, base_dir, "registry_responses"),
                                              registry.TRADEMARK)
    return stage.store_slices(recs, path or _run_folder(spark, "trademark-records"), SLICE,
                              covered=_answered_slices(spark, base_dir, registry.TRADEMARK))


def select_registry_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.select_registry_slice(_t(spark, base_dir, "patent_hits"), registry.PATENT)


def pick_domestic_address(spark: SparkSession, base_dir: str) -> DataFrame:
    return chosen_addresses(spark, base_dir)


def patent_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "patent_hits").select(
        "hit_id", fr.patent_classes(F.col("ipc")).alias("classes"))


def trademark_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "trademark_hits").select(
        "hit_id", fr.trademark_classes(F.col("t_class")).alias("classes"))


# --- publications --------------------------------------------------------------

def repair_publication_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return publications.repair_publication_rows(_t(spark, base_dir, "publication_lines")) \
        .drop("file_name")


def parse_indexer(spark: SparkSession, base_dir: str) -> DataFrame:
    ok = (publications.repair_publication_rows(_t(spark, base_dir, "publication_lines"))
          .where(F.col("status") == "ok"))
    idx = fr.parse_indexer(F.col("indexer"))
    return ok.select("line_id", idx["publisher"].alias("publisher"), idx["date"].alias("date"),
                     idx["type"].alias("type"), idx["year"].alias("year"))


def publications_for_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return publications.publications_for_year(_t(spark, base_dir, "publication_lines"))


def aggregate_publication_records(spark: SparkSession, base_dir: str,
                                  path: str | None = None) -> DataFrame:
    """Distinct publication records, stored by year and read back.  Malformed
    lines are stored beside them, whole, instead of failing the job."""
    path = path or _run_folder(spark, "publications")
    lines = _t(spark, base_dir, "publication_lines")
    (publications.quarantined_lines(lines).write.mode("overwrite")
     .parquet(os.path.join(path, "quarantine")))
    return stage.store_slices(publications.aggregate_publication_records(lines),
                              os.path.join(path, "records"), ["year"])


def quarantined_publication_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw publication lines rejected as malformed (a field count other than
    three or four), kept whole for inspection."""
    return publications.quarantined_lines(_t(spark, base_dir, "publication_lines")).select(
        "line_id", "file_name", "line_no", "line")


def select_listing_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.select_listing_targets(_t(spark, base_dir, "listing_targets"),
                                           _t(spark, base_dir, "listing_pages"))


def scrape_listing_publications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows cut from the listed targets' pages; also writes one raw publication
    file per target (named by its ids) under a fresh run folder."""
    rows = materialize(listings.scrape_listing_publications(
        _t(spark, base_dir, "listing_targets"), _t(spark, base_dir, "listing_pages")))
    listings.write_raw_publication_files(rows, _run_folder(spark, "raw-publications"))
    return rows


def _publications(spark, base_dir):
    return publications.aggregate_publication_records(_t(spark, base_dir, "publication_lines"))


def map_institution(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _publications(spark, base_dir)
    return (resolve.map_institution(recs, _t(spark, base_dir, "institutions"))
            .select("afil_id", "dept_id", "title", "year", "city", "province"))


def map_department(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = _publications(spark, base_dir).where(F.col("dept_id").isNotNull())
    return (resolve.map_department(recs, _t(spark, base_dir, "departments"))
            .select("afil_id", "dept_id", "title", "year", "class"))


def _published_years(spark, base_dir):
    """The years that landed publication lines cover."""
    return publications.publication_rows(_t(spark, base_dir, "publication_lines")).select("year")


def resolve_publication_regions(spark: SparkSession, base_dir: str,
                                path: str | None = None) -> DataFrame:
    """Publications with their place and subject, stored as one table of mapped
    and one of failed records by year, and read back together."""
    landed = _landed(spark, base_dir)
    out = pipeline.resolve_publications(landed.publication_lines, landed).select(
        *publications.PUBLICATION_COLUMNS, "city", "province", "class", "outcome")
    outcomes = F.explode(F.array(F.lit("mapped"), F.lit("failed"))).alias("outcome")
    return stage.store_slices(out, path or _run_folder(spark, "resolved-publications"),
                              ["outcome", "year"],
                              covered=_published_years(spark, base_dir).select("year", outcomes))


# --- addresses -----------------------------------------------------------------

def clean_address(spark: SparkSession, base_dir: str) -> DataFrame:
    chosen = chosen_addresses(spark, base_dir).where(F.col("address").isNotNull())
    return chosen.select("dimension", "hit_id",
                         fa.clean_address(F.col("address")).alias("address"))


def drop_foreign_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return _domestic(spark, base_dir)


def drop_blank_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.drop_blank_addresses(chosen_addresses(spark, base_dir))


def extract_postal_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return chosen_addresses(spark, base_dir).select(
        "dimension", "hit_id", fa.extract_postal_code(F.col("address")).alias("postal_code"))


def address_tail_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return chosen_addresses(spark, base_dir).select(
        "dimension", "hit_id",
        F.posexplode(fa.tail_segments(F.col("address"))).alias("pos", "segment")) \
        .withColumn("pos", F.col("pos").cast("int"))


def address_suffix_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return chosen_addresses(spark, base_dir).select(
        "dimension", "hit_id",
        F.posexplode(fa.suffix_queries(F.col("address"))).alias("rank", "query")) \
        .withColumn("rank", F.col("rank").cast("int"))


def filter_geocode_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_geocode_hits(_t(spark, base_dir, "geocode_hits")).select(
        "hit_id", "query", "hit_rank", "display_name", "lat", "lon", "type")


def fuzzy_pair_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of distinct address tail segments against region name variants,
    for every pair that can pass the name threshold (others provably cannot)."""
    segments = address_tail_segments(spark, base_dir).select(F.col("segment").alias("text"))
    names = resolve.region_name_variants(_t(spark, base_dir, "region_names")).select("name")
    scored = resolve.score_against_names(segments, names.distinct(), resolve.NAME_THRESHOLD)
    return scored.select(F.col("text").alias("segment"), "name", "score").distinct()


# --- resolution ------------------------------------------------------------------

def resolve_by_postal_code(spark: SparkSession, base_dir: str) -> DataFrame:
    return (resolve.resolve_by_postal_code(chosen_addresses(spark, base_dir),
                                           _t(spark, base_dir, "postal_codes"))
            .select("dimension", "hit_id", "postal_code", "city", "province"))


def resolve_by_postal_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return (resolve.resolve_by_postal_range(chosen_addresses(spark, base_dir),
                                            _t(spark, base_dir, "region_names"))
            .select("dimension", "hit_id", "postal_code", "city", "province"))


def split_by_outcome(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Domestic addresses resolved by postal code, stored as one table of mapped
    and one of unmapped rows, and read back together."""
    resolved = resolve.resolve_by_postal_code(_domestic(spark, base_dir),
                                              _t(spark, base_dir, "postal_codes"))
    tagged = (resolve.split_by_outcome(resolved)
              .select("dimension", "hit_id", "outcome", "city", "province"))
    return stage.store_slices(tagged, path or _run_folder(spark, "by-outcome"), ["outcome"])


def union_resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve.resolve_postal_tiers(_domestic(spark, base_dir),
                                        _t(spark, base_dir, "postal_codes"),
                                        _t(spark, base_dir, "region_names"))


def resolve_by_city_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return (resolve.resolve_by_city_name(materialize(_domestic(spark, base_dir)),
                                         _t(spark, base_dir, "region_names"))
            .select("dimension", "hit_id", "city", "province", "score"))


def resolve_by_geocode(spark: SparkSession, base_dir: str) -> DataFrame:
    return (resolve.resolve_by_geocode(_domestic(spark, base_dir),
                                       _t(spark, base_dir, "geocode_hits"),
                                       _t(spark, base_dir, "postal_codes"))
            .select("dimension", "hit_id", "city", "province", "geo_city", "geo_province"))


def resolve_registry_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    landed = _landed(spark, base_dir)
    return pipeline.resolve_registry_regions(pipeline.aggregate_registry(landed), landed)


def province_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each province's patents, trademarks and publications of a year, with national shares."""
    return pipeline.province_scoreboard(_landed(spark, base_dir))


def resolution_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per slice and tier: how many kept registry records the tier mapped (or
    that failed every tier) and their share of the slice."""
    landed = _landed(spark, base_dir)
    resolved = pipeline.resolve_registry_regions(pipeline.aggregate_registry(landed), landed)
    return pipeline.resolution_coverage(resolved)


def resolution_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place found for each address whose place is known, and whether it is right."""
    landed = replace(_landed(spark, base_dir), geocode_hits=_t(spark, base_dir, "address_geocodes"))
    judged = pipeline.resolution_accuracy(_t(spark, base_dir, "labelled_addresses"), landed)
    method = F.when(F.col("method") == "city_name", "name").otherwise(F.col("method"))
    return judged.withColumn("method", method)


def classify_publication_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    """A subject class for every publication, learned from the classified ones."""
    return subjects.classify_subjects(_t(spark, base_dir, "subject_publications"))


def co_invention_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patents per year with inventors in both of two provinces."""
    return coinvention.co_invention_links(*(_t(spark, base_dir, name) for name in (
        "patent_hits", "registry_responses", "postal_codes", "region_names")))


# --- encoding --------------------------------------------------------------------

def encode_region(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = _t(spark, base_dir, "institutions").select("city", "province").distinct()
    return encode.encode_region(pairs, _t(spark, base_dir, "encoder_nodes")).select(
        "city", "province", *encode.REGION_ID_COLUMNS)


def encode_patent_class(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = patent_classes(spark, base_dir).select(
        "hit_id", F.explode("classes").alias("class"))
    return encode.encode_patent_class(rows, _t(spark, base_dir, "encoder_nodes")).select(
        "hit_id", "class", "id_base_class", "id_detail_class")


def encode_trademark_class(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = trademark_classes(spark, base_dir).select(
        "hit_id", F.posexplode("classes").alias("pos", "class"))
    return encode.encode_trademark_class(rows, _t(spark, base_dir, "encoder_nodes")).select(
        "hit_id", F.col("pos").cast("int").alias("pos"), "class", "id_base_class",
        "id_detail_class")


def encode_publication_class(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _t(spark, base_dir, "departments").select("class").distinct()
    return encode.encode_publication_class(rows, _t(spark, base_dir, "encoder_nodes")).select(
        "class", "id_base_class", "id_detail_class")


def decode_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode.decode_labels(_t(spark, base_dir, "encoder_nodes"))


# --- reports -----------------------------------------------------------------------

def _facts(spark, base_dir):
    return pipeline.all_facts(_landed(spark, base_dir))


def count_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count reports of every landed slice, stored by slice and read back."""
    return pipeline.store_and_read(pipeline.count_report(_facts(spark, base_dir)),
                                   _run_folder(spark, "count-report"))


def complexity_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complexity reports of every landed slice, stored by slice and read back."""
    return pipeline.store_and_read(pipeline.complexity_report(_facts(spark, base_dir)),
                                   _run_folder(spark, "complexity-report"))


def labelled_publication_report(spark: SparkSession, base_dir: str,
                                path: str | None = None) -> DataFrame:
    """How much each region published in each subject class, with readable
    labels, stored by year and read back."""
    report = pipeline.labelled_publication_report(_landed(spark, base_dir))
    return stage.store_slices(report, path or _run_folder(spark, "publication-report"), ["year"],
                              covered=_published_years(spark, base_dir))


def labelled_complexity_report(spark: SparkSession, base_dir: str,
                               path: str | None = None) -> DataFrame:
    """How complex each region's research and each subject class is, with
    readable labels, stored by year and read back."""
    report = pipeline.labelled_complexity_report(_landed(spark, base_dir))
    return stage.store_slices(report, path or _run_folder(spark, "research-complexity"), ["year"],
                              covered=_published_years(spark, base_dir))


def growth_decomposition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's yearly change in publications: national growth, mix of classes, own part."""
    return trends.growth_decomposition(
        materialize(pipeline.labelled_publication_report(_landed(spark, base_dir))))


def citation_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each institution's publications are cited, also against their years' papers."""
    return trends.citation_impact(_publications(spark, base_dir))


def run_all_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both reports for all landed slices; returns the stored complexity rows."""
    folder = _run_folder(spark, "reports")
    counts, complexity = os.path.join(folder, "count"), os.path.join(folder, "complexity")
    return pipeline.run_slices(_landed(spark, base_dir), counts, complexity,
                               with_listings=True)[1]


def replace_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store patent count reports, then recompute and replace the latest year
    alone, from that year's records; other years' files are left untouched."""
    landed = _landed(spark, base_dir)
    path = _run_folder(spark, "replace-report")
    patents = pipeline.landed_slices(landed, dimension=registry.PATENT)
    report = pipeline.count_report(pipeline.all_facts(landed, slices=patents))
    stored = pipeline.store_and_read(report, path)
    latest = stored.agg(F.max("year")).first()[0]
    if latest is not None:
        facts = pipeline.all_facts(landed, slices=[(registry.PATENT, latest)])
        stored = pipeline.store_and_read(pipeline.count_report(facts), path)
    return stored


def _latest_reports(spark, base_dir, writer, reader, label):
    """Each dimension's latest report, computed for that year alone, stored and served."""
    path = _run_folder(spark, "served-report")
    landed = _landed(spark, base_dir)
    years = {name: [] for name in pipeline.DIMENSION_NAMES}
    names = {dimension: name for name, dimension in pipeline.DIMENSION_NAMES.items()}
    for dimension, year in pipeline.landed_slices(landed):
        years[names[dimension]].append(year)
    latest = {}
    while pending := {name: left.pop() for name, left in years.items() if left and name not in latest}:
        slices = [(pipeline.DIMENSION_NAMES[name], year) for name, year in pending.items()]
        stored = pipeline.store_and_read(writer(pipeline.all_facts(landed, slices=slices)), path)
        found = {tuple(row) for row in stored.select(*SLICE).distinct().collect()}
        # A latest year without usable records has no report; the year before is next.
        latest |= {name: year for name, year in pending.items()
                   if (pipeline.DIMENSION_NAMES[name], year) in found}
    if not latest:
        return label(writer(pipeline.all_facts(landed, slices=[])), landed.encoder_nodes)
    served = [reader(spark, path, year, name, landed.encoder_nodes) for name, year in latest.items()]
    return reduce(DataFrame.unionByName, served)


# --- streaming -----------------------------------------------------------------------

def stream_trademark_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed trademark hits to de-duplicated records; read the sink."""
    from kawasan.streaming.records import landed_stream, start_trademark_records
    folder = _run_folder(spark, "trademark-stream")
    sink = os.path.join(folder, "records")
    query = start_trademark_records(spark, table_glob(base_dir, "trademark_hits"),
                                    landed_stream(spark, table_glob(base_dir, "registry_responses"),
                                                  _t(spark, base_dir, "registry_responses").schema),
                                    sink, os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(sink)


def refresh_reports_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the refresh stream over the landed tables; read the complexity reports."""
    from kawasan.streaming.refresh import LandingFolder, refresh_reports
    folder = _run_folder(spark, "refresh-stream")
    counts, complexity = os.path.join(folder, "count"), os.path.join(folder, "complexity")
    query = refresh_reports(
        spark,
        LandingFolder(table_glob(base_dir, "patent_hits")),
        LandingFolder(table_glob(base_dir, "trademark_hits")),
        LandingFolder(table_glob(base_dir, "publication_lines")),
        LandingFolder(table_glob(base_dir, "registry_responses")),
        lambda: _landed(spark, base_dir),
        counts, complexity, os.path.join(folder, "checkpoint"),
        listings=LandingFolder(table_glob(base_dir, "listing_pages")))
    query.awaitTermination()
    return spark.read.parquet(complexity)
