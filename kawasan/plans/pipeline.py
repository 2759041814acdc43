"""End-to-end jobs: landed data to resolved records, facts and both reports.

Slices (dimension, year) are columns throughout, so one plan computes any
number of slices; the stored reports are partitioned by slice and replaced
slice by slice.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kawasan import LEVELS
from kawasan.functions.address import clean_address
from kawasan.operators import complexity, encode, publications, records, resolve, specialization, totals
from kawasan.operators.filters import drop_foreign_addresses
from kawasan.plans import reports
from kawasan.sources import listings, registry, stage
from kawasan.session import materialize
from kawasan.sources.tables import read_table, small

KEYS = ("dimension", "year")
PUBLICATION = "pub"
RESOLVED_COLUMNS = ["dimension", "year", *records.RECORD_COLUMNS, "city", "province",
                    "method", "outcome"]


@dataclass
class Landed:
    """The landed tables and dictionaries one run reads."""

    registry_responses: DataFrame
    patent_hits: DataFrame
    trademark_hits: DataFrame
    publication_lines: DataFrame
    geocode_hits: DataFrame
    institutions: DataFrame
    departments: DataFrame
    postal_codes: DataFrame
    region_names: DataFrame
    encoder_nodes: DataFrame
    listing_pages: DataFrame | None = None
    listing_targets: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "Landed":
        names = ["registry_responses", "patent_hits", "trademark_hits", "publication_lines",
                 "geocode_hits", "institutions", "departments", "postal_codes",
                 "region_names", "encoder_nodes", "listing_pages", "listing_targets"]
        return cls(**{n: read_table(spark, base_dir, n) for n in names})


@dataclass
class ResolveOptions:
    """Switches for the address tiers.

    The default runs postal code, city name and geocoder postcode tiers.  The
    postal-range tier and matching of geocoded (city, province) names are
    optional; ``threshold`` is the mean fuzzy score a name match must exceed.
    """

    postal_range: bool = False
    city_province: bool = False
    threshold: float = resolve.NAME_THRESHOLD


def _years(slices, dimension: str) -> list[int] | None:
    """The years that ``slices`` name for a dimension; None stands for all."""
    return None if slices is None else sorted({y for d, y in slices if d == dimension})


def aggregate_registry(landed: Landed, slices=None) -> DataFrame:
    """Distinct complete registry records of both dimensions, per slice.

    ``slices`` limits the work to some (dimension, year) pairs: the hits of all
    other requests are left out before any record is built.
    """
    def aggregated(hits: DataFrame, dimension: str) -> DataFrame:
        responses, years = landed.registry_responses, _years(slices, dimension)
        if years is not None:
            responses = responses.where(registry.keyword_year(F.col("keyword")).isin(years))
        return records.aggregate_registry_records(hits, responses, dimension)

    return (aggregated(landed.patent_hits, registry.PATENT)
            .unionByName(aggregated(landed.trademark_hits, registry.TRADEMARK)))


def resolve_addresses(addresses: DataFrame, landed: Landed,
                      options: ResolveOptions | None = None) -> DataFrame:
    """(address, city, province, method) for each distinct address a tier maps.

    Tiers run cheapest first and each sees only the addresses earlier tiers
    left: postal code, postal range (optional), city name, geocoder postcode,
    and geocoded names (optional).
    """
    options = options or ResolveOptions()
    tier = materialize(resolve.resolve_by_postal_code(addresses, landed.postal_codes))
    mapped = [tier.where(F.col("city").isNotNull())
              .select("address", "city", "province", F.lit("postal").alias("method"))]
    rest = tier.where(F.col("city").isNull()).select("address")
    if options.postal_range:
        ranged = resolve.resolve_by_postal_range(rest, landed.region_names)
        mapped.append(ranged.where(F.col("city").isNotNull())
                      .select("address", "city", "province", F.lit("range").alias("method")))
        rest = ranged.where(F.col("city").isNull()).select("address")
    rated = resolve.rate_city_names(rest, landed.region_names, options.threshold)
    mapped.append(rated.where(F.col("score").isNotNull())
                  .select("address", "city", "province", F.lit("city_name").alias("method")))
    rest = rated.where(F.col("score").isNull()).select("address")
    geo = materialize(resolve.geocode_matches(rest, landed.geocode_hits, landed.postal_codes))
    mapped.append(geo.where(F.col("city").isNotNull())
                  .select("address", "city", "province", F.lit("geocode").alias("method")))
    if options.city_province:
        pending = geo.where(F.col("city").isNull() & F.col("geo_city").isNotNull())
        matched = resolve.resolve_by_city_province(pending, landed.region_names, options.threshold)
        mapped.append(pending.join(matched, ["geo_city", "geo_province"])
                      .select("address", "city", "province",
                              F.lit("city_province").alias("method")))
    return resolve.union_resolved(*mapped)


def resolution_accuracy(labelled: DataFrame, landed: Landed,
                        options: ResolveOptions | None = None) -> DataFrame:
    """Each labelled address with the place that resolution finds for it.

    Only the address takes part in resolution.  ``method`` is the tier that
    decided, null if none did; ``correct`` compares city and province with the
    labels.  Stored geocoder answers that repeat a query and rank count once.
    """
    hits = landed.geocode_hits
    hit = F.struct(*(c for c in hits.columns if c not in ("query", "hit_rank")))
    hits = hits.groupBy("query", "hit_rank").agg(F.min_by(hit, "hit_id").alias("hit")).select("query", "hit_rank", "hit.*")
    cleaned = materialize(labelled.select("address_id", F.col("city").alias("true_city"), F.col("province").alias("true_province"),
                                          clean_address(F.col("address")).alias("address")))
    addresses = drop_foreign_addresses(cleaned.select("address").distinct())
    found = resolve_addresses(addresses, replace(landed, geocode_hits=hits), options)
    right = (F.col("city") == F.col("true_city")) & (F.col("province") == F.col("true_province"))
    return (cleaned.join(found, "address", "left")
            .select("address_id", "true_city", "true_province", "city", "province", "method",
                    F.coalesce(right, F.lit(False)).alias("correct")))


def accuracy_by_method(judged: DataFrame) -> DataFrame:
    """Addresses, and how many are resolved and right, per tier; null for all
    addresses together, and ``none`` for the unresolved ones."""
    return (judged.rollup(F.coalesce("method", F.lit("none")).alias("method"))
            .agg(F.count("*").alias("addresses"), F.count("city").alias("resolved"), F.count_if("correct").alias("correct")))


def resolve_registry_regions(recs: DataFrame, landed: Landed,
                             options: ResolveOptions | None = None) -> DataFrame:
    """Clean addresses, drop foreign ones and resolve the rest through the tiers.

    Every kept record appears once with ``outcome`` 'mapped' (and the tier in
    ``method``) or 'failed'.  Resolution runs on distinct cleaned addresses;
    the cleaned records are materialized, as the result needs them again.
    """
    cleaned = materialize(drop_foreign_addresses(
        recs.withColumn("address", clean_address(F.col("address")))))
    addresses = cleaned.select("address").distinct()
    found = resolve_addresses(addresses, landed, options)
    out = cleaned.join(found, "address", "left")
    outcome = F.when(F.col("city").isNotNull(), "mapped").otherwise("failed")
    return out.withColumn("outcome", outcome).select(*RESOLVED_COLUMNS)


def resolution_coverage(resolved: DataFrame) -> DataFrame:
    """(dimension, year, method, records, share): records each tier mapped per
    slice, with ``method`` 'failed' for records no tier mapped.  Counts are
    partial aggregates, so the shuffle carries one row per slice and tier."""
    method = F.when(F.col("outcome") == "mapped", F.col("method")).otherwise(F.lit("failed"))
    counts = (resolved.groupBy(*KEYS, method.alias("method"))
              .agg(F.count(F.lit(1)).alias("records")))
    total = F.sum("records").over(Window.partitionBy(*KEYS))
    return counts.withColumn("share", F.col("records") / total)


def scraped_publication_lines(landed: Landed) -> DataFrame:
    """Publications cut from the listed targets' landed pages, shaped as raw
    publication lines (file name from the target's ids, fields joined by tab),
    so they pass through the same repair and parsing as landed raw files."""
    rows = listings.scrape_listing_publications(landed.listing_targets, landed.listing_pages)
    fields = [F.coalesce(F.col(c), F.lit("")) for c in
              ("title", "indexer", "quartile", "citations")]
    return rows.select(F.lit(None).cast("bigint").alias("line_id"),
                       listings.raw_file_name(F.col("afil_id"), F.col("dept_id"))
                       .alias("file_name"),
                       F.col("position").alias("line_no"),
                       F.concat_ws("\t", *fields).alias("line"))


def resolve_publications(lines: DataFrame, landed: Landed, years=None) -> DataFrame:
    """Publication records with city, province, class and outcome."""
    recs = publications.aggregate_publication_records(lines, years)
    return resolve.resolve_publication_regions(recs, landed.institutions, landed.departments)


def registry_facts(resolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fact rows of mapped registry records: weights, class ids, region ids."""
    mapped = resolved.where(F.col("outcome") == "mapped")
    weighted = totals.fractional_class_weights(
        mapped.select("dimension", "year", "city", "province", "classes"), "classes", "class")
    return _facts(weighted, nodes)


def publication_facts(resolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fact rows of mapped publications: one class each, weight 1."""
    mapped = resolved.where(F.col("outcome") == "mapped")
    weighted = totals.fractional_class_weights(
        mapped.select(F.lit(PUBLICATION).alias("dimension"), "year", "city", "province",
                      F.array("class").alias("classes")), "classes", "class")
    return _facts(weighted, nodes)


def _facts(weighted: DataFrame, nodes: DataFrame) -> DataFrame:
    codes = F.broadcast(encode.class_codes(nodes))
    coded = weighted.join(codes, (weighted.dimension == codes.dimension)
                          & (weighted["class"] == codes.code)).drop(codes.dimension)
    located = encode.encode_region(coded, nodes)
    return located.select(
        "dimension", "year",
        F.col("id_base_class").alias("base_id"), F.col("id_detail_class").alias("class_id"),
        *[F.col(f"id_{level}").alias(level) for level in LEVELS], "weight")


def all_facts(landed: Landed, options: ResolveOptions | None = None,
              slices=None, with_listings: bool = False) -> DataFrame:
    """Facts of the given (dimension, year) slices (None: every landed slice).

    Records of other slices are left out before resolution, so refreshing one
    slice costs one slice.  With ``with_listings``, publications cut from the listed targets' landed pages
    join the landed raw publication lines.
    """
    resolved = resolve_registry_regions(aggregate_registry(landed, slices), landed, options)
    pubs = resolve_publications(publication_lines(landed, with_listings), landed,
                                _years(slices, PUBLICATION))
    return registry_facts(resolved, landed.encoder_nodes).unionByName(
        publication_facts(pubs, landed.encoder_nodes))


def publication_lines(landed: Landed, with_listings: bool = False) -> DataFrame:
    """Landed raw publication lines, and those cut from listing pages if asked for."""
    lines = landed.publication_lines.select("line_id", "file_name", "line_no", "line")
    if with_listings and landed.listing_pages is not None and landed.listing_targets is not None:
        lines = lines.unionByName(scraped_publication_lines(landed))
    return lines


def landed_slices(landed: Landed, with_listings: bool = False,
                  dimension: str | None = None) -> list[tuple[str, int]]:
    """Every (dimension, year) that the landed data covers, with or without
    usable records: three dimensions times the years, a short list.  Asked for
    one ``dimension``, only its tables are read."""
    requests = landed.registry_responses.select(
        "dimension", registry.keyword_year(F.col("keyword")).alias("year"))
    papers = (publications.publication_rows(publication_lines(landed, with_listings))
              .select(F.lit(PUBLICATION).alias("dimension"), "year"))
    found = requests.unionByName(papers).where(F.col("year").isNotNull())
    if dimension is not None:
        found = found.where(F.col("dimension") == dimension)
    return sorted((r["dimension"], r["year"]) for r in found.distinct().collect())


def count_report(facts: DataFrame) -> DataFrame:
    """Count report rows per slice (national totals and five region trees)."""
    return reports.visualization_report(facts, KEYS)


def labelled_publication_report(landed: Landed) -> DataFrame:
    """Publications per year, region (at five levels) and subject class, with the
    labels of regions and classes beside their ids."""
    nodes = landed.encoder_nodes
    resolved = resolve_publications(publication_lines(landed), landed)
    report = totals.regional_totals(publication_facts(resolved, nodes), ["year"])

    def labels(kind: str, id_column: str, name: str) -> DataFrame:
        return small(nodes.where(F.col("kind") == kind)
                     .select(F.col("id").alias(id_column), F.col("label").alias(name)))

    regions = small(nodes.where(F.col("kind").isin(list(LEVELS)))
                    .select(F.col("kind").alias("level"), F.col("id").alias("region_id"),
                            F.col("label").alias("region")))
    return (report.join(regions, ["level", "region_id"])
            .join(labels("kri_base", "base_id", "base_class"), "base_id")
            .join(labels("kri_class2", "class_id", "class"), "class_id")
            .select("year", "level", "region_id", "region", "base_id", "base_class",
                    "class_id", "class", F.col("total").cast("decimal(13,2)").alias("total")))


def labelled_complexity_report(landed: Landed) -> DataFrame:
    """Complexity of each region's research and of each subject class, per year
    and level, with labels.  ``side`` tells regions from classes."""
    nodes = landed.encoder_nodes
    resolved = resolve_publications(publication_lines(landed), landed)
    pairs = materialize(specialization.specialization_matrix(
        totals.regional_totals(publication_facts(resolved, nodes), ["year"]), ["year"]))

    def scored(index: DataFrame, side: str, kind, value: str) -> DataFrame:
        return index.select("year", "level", F.lit(side).alias("side"), kind.alias("kind"),
                            F.col(f"{side}_id").alias("id"), F.col(value).alias("value"), "status")

    scores = scored(complexity.kci(pairs), "region", F.col("level"), "kci").unionByName(
        scored(complexity.ipci(pairs), "class", F.lit("kri_class2"), "ipci"))
    return (scores.join(small(nodes.select("kind", "id", "label")), ["kind", "id"])
            .select("year", "level", "side", F.col("id").cast("int").alias("id"), "label", "value", "status"))


def province_scoreboard(landed: Landed) -> DataFrame:
    """Patents, trademarks and publications of each province and year side by
    side, each with its share of the nation's located ones.

    An application landed with several states counts once per province, and so
    does a paper that an institution lists under several departments.
    """
    registered = resolve_registry_regions(aggregate_registry(landed), landed).where("city is not null")
    papers = resolve.map_institution(
        publications.aggregate_publication_records(publication_lines(landed)), landed.institutions)
    place = ["year", "province"]
    kinds = {registry.PATENT: "patents", registry.TRADEMARK: "trademarks", PUBLICATION: "publications"}
    counts = (registered.select(*KEYS, "province", "application_id").distinct()
              .groupBy(*KEYS, "province").agg(F.count("*").alias("n"))
              .unionByName(papers.where("province is not null").drop("dept_id", "city").distinct()
                           .groupBy(*place).agg(F.count("*").alias("n"))
                           .withColumn("dimension", F.lit(PUBLICATION))))
    board = counts.groupBy(*place).agg(*[
        F.sum(F.when(F.col("dimension") == dimension, F.col("n")).otherwise(0)).alias(name)
        for dimension, name in kinds.items()])
    nation = Window.partitionBy("year")
    shares = [F.try_divide(F.col(name), F.sum(name).over(nation)).alias(f"{name}_share")
              for name in kinds.values()]
    return board.select(*place, *kinds.values(), *shares)


def complexity_report(facts: DataFrame) -> DataFrame:
    """Complexity report rows per (slice, level)."""
    pairs = materialize(
        specialization.specialization_matrix(totals.regional_totals(facts, KEYS), KEYS))
    return reports.analysis_report(pairs, KEYS)


def write_report(report: DataFrame, path: str, keys=KEYS) -> None:
    """Store report rows partitioned by slice, replacing only the slices written."""
    stage.replace_slices(report, path, keys)


def store_and_read(report: DataFrame, path: str, keys=KEYS) -> DataFrame:
    """Store a report by slice (replacing only its slices) and read it back
    with the report's own column order."""
    return stage.store_slices(report, path, keys)


def stored_slices(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """The slices that a report folder holds; none if there is no such folder."""
    try:
        stored = spark.read.schema("dimension string, year int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [(r["dimension"], r["year"]) for r in stored.distinct().collect()]


def with_requested_slices(report: DataFrame, slices: DataFrame,
                          levels: bool = False) -> DataFrame:
    """Add an empty row for each requested slice the report lacks, so that
    storing it replaces that slice's old report too."""
    wanted = slices.select(*KEYS).distinct()
    if levels:
        wanted = wanted.select(*KEYS, F.explode(F.array(*[F.lit(lv) for lv in LEVELS]))
                               .alias("level"))
        keys = [*KEYS, "level"]
    else:
        keys = list(KEYS)
    missing = wanted.join(report.select(*keys), keys, "left_anti")
    filler = missing
    for field in report.schema.fields:
        if field.name not in keys:
            filler = filler.withColumn(field.name, F.lit(None).cast(field.dataType))
    return report.unionByName(filler.select(*report.columns))


def run_slices(landed: Landed, count_path: str, complexity_path: str,
               slices: list[tuple[str, int]] | None = None,
               options: ResolveOptions | None = None,
               with_listings: bool = False) -> tuple[DataFrame, DataFrame]:
    """Compute both reports for the given slices (None: all landed slices) and
    replace exactly those slices' stored reports.

    A slice that has a stored report but no facts any more gets an empty one.
    Facts are summed once for both reports, to a size that the dictionaries
    bound.  Sums and reports are materialized, so each is computed once.
    ``with_listings`` adds the publications of the listed targets' landed pages.
    Returns the two stored report tables.
    """
    spark = landed.encoder_nodes.sparkSession
    sums = totals.fine_totals(all_facts(landed, options, slices, with_listings), KEYS)
    facts = materialize(sums.withColumnRenamed("total", "weight"))
    stored = {*stored_slices(spark, count_path), *stored_slices(spark, complexity_path)}
    if stored:
        stored &= set(landed_slices(landed, with_listings) if slices is None else slices)
    covered = [*stored, *((r["dimension"], r["year"])
                          for r in facts.select(*KEYS).distinct().collect())]
    wanted = spark.createDataFrame(covered, "dimension string, year int")
    counts = with_requested_slices(materialize(count_report(facts)), wanted)
    complexity = with_requested_slices(materialize(complexity_report(facts)), wanted, levels=True)
    return store_and_read(counts, count_path), store_and_read(complexity, complexity_path)


DIMENSION_NAMES = {"patent": "ptn", "trademark": "trd", "publication": "pub"}


def _stored_report(spark: SparkSession, path: str, year: int, dimension_name: str) -> DataFrame:
    if dimension_name not in DIMENSION_NAMES:
        raise ValueError(f"unknown dimension {dimension_name!r}; "
                         f"expected one of {sorted(DIMENSION_NAMES)}")
    stored = spark.read.parquet(path)
    return stored.where((F.col("dimension") == DIMENSION_NAMES[dimension_name])
                        & (F.col("year") == year))


def get_visualization(spark: SparkSession, path: str, year: int, dimension_name: str,
                      nodes: DataFrame | None = None) -> DataFrame:
    """The stored count report of one slice (partition-pruned read; empty if
    absent).  ``dimension_name`` is patent, trademark or publication.  With the
    encoder's ``nodes``, every region and class carries its label."""
    report = _stored_report(spark, path, year, dimension_name)
    return report if nodes is None else reports.label_visualization(report, nodes)


def get_analysis(spark: SparkSession, path: str, year: int, dimension_name: str,
                 nodes: DataFrame | None = None) -> DataFrame:
    """The stored complexity report rows of one slice, one per level; with the
    encoder's ``nodes``, every region and class carries its label."""
    report = _stored_report(spark, path, year, dimension_name)
    return report if nodes is None else reports.label_analysis(report, nodes)
