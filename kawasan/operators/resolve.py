"""Resolving free-text addresses and institution ids to (city, province).

Registry addresses pass through tiers, cheapest first: the postal code, a
postal range (optional), fuzzy matching of the address tail against region
names, and stored geocoder answers.  Each tier sees only what earlier ones left
unmapped.  Tiers that do real work per address run on distinct addresses and
are joined back, so an address repeated across many records (a prolific
applicant) is resolved once; the join back is a plain equi-join that adaptive
execution splits when one address is hot.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kawasan.functions.address import MAX_TAIL_SEGMENTS, extract_postal_code, suffix_queries, tail_segments
from kawasan.functions.fuzzy import fuzzy_score, fuzzy_score_above, least_ratio, names_within_reach
from kawasan.functions.geocode import SETTLEMENT_TYPES, inside_country, to_number
from kawasan.session import materialize
from kawasan.sources.dictionaries import (department_members, first_postal_region,
                                          institution_members)
from kawasan.sources.tables import built_once, small

NAME_THRESHOLD = 88.0
MAX_POSTAL_CODE = 99_999


# --- postal code tiers -------------------------------------------------------

def resolve_by_postal_code(df: DataFrame, postal_codes: DataFrame,
                           address_col: str = "address") -> DataFrame:
    """Add ``postal_code`` and the (city, province) of the first dictionary entry
    listing it.  No code, or an unknown one, gives null city and province."""
    lookup = small(first_postal_region(postal_codes))
    coded = df.withColumn("postal_code", extract_postal_code(F.col(address_col)))
    return coded.join(lookup, "postal_code", "left")


def postal_range_lookup(region_names: DataFrame) -> DataFrame:
    """(code, city, province) of the first region whose ``lo-hi`` range holds it.

    Ranges are expanded to their five-digit codes (at most 100,000 per range),
    so the lookup becomes an equi-join; unparseable or reversed ranges are
    ignored.  ``city`` is the official city name.
    """
    bounds = F.split(F.col("postal_range"), "-")
    lo = F.trim(F.try_element_at(bounds, F.lit(1))).try_cast("int")
    hi = F.trim(F.try_element_at(bounds, F.lit(2))).try_cast("int")
    ranges = (region_names
              .select("ord", F.col("city_official").alias("city"), "province",
                      F.greatest(lo, F.lit(0)).alias("lo"),
                      F.least(hi, F.lit(MAX_POSTAL_CODE)).alias("hi"),
                      (F.size(bounds) == 2).alias("well_formed"))
              .where(F.col("well_formed") & F.col("lo").isNotNull() & F.col("hi").isNotNull()
                     & (F.col("lo") <= F.col("hi"))))
    codes = ranges.select("ord", "city", "province",
                          F.explode(F.sequence("lo", "hi")).alias("code"))
    return (codes.groupBy("code")
            .agg(F.min_by(F.struct("city", "province"), "ord").alias("r"))
            .select("code", "r.city", "r.province"))


def resolve_by_postal_range(df: DataFrame, region_names: DataFrame,
                            address_col: str = "address") -> DataFrame:
    """Add the strict-rule ``postal_code`` and the first region whose inclusive
    range holds it; no match leaves city and province null."""
    lookup = small(postal_range_lookup(region_names))
    coded = df.withColumn("postal_code", extract_postal_code(F.col(address_col), strict=True))
    return (coded.join(lookup, coded.postal_code.try_cast("int") == lookup.code, "left")
            .drop("code"))


def split_by_outcome(resolved: DataFrame) -> DataFrame:
    """Tag rows ``mapped`` when a city was found, else ``unmapped``."""
    return resolved.withColumn(
        "outcome", F.when(F.col("city").isNotNull(), "mapped").otherwise("unmapped"))


def union_resolved(*tiers: DataFrame) -> DataFrame:
    """Bag union of the mapped rows of each tier (no de-duplication)."""
    out = tiers[0]
    for tier in tiers[1:]:
        out = out.unionByName(tier)
    return out


def resolve_postal_tiers(df: DataFrame, postal_codes: DataFrame, region_names: DataFrame,
                         key_cols=("dimension", "hit_id"),
                         address_col: str = "address") -> DataFrame:
    """Postal code first, then postal range on what it left; mapped rows only,
    with ``method`` 'postal' or 'range'."""
    keys = list(key_cols)
    first = resolve_by_postal_code(df, postal_codes, address_col)
    mapped = (first.where(F.col("city").isNotNull())
              .select(*keys, "city", "province", F.lit("postal").alias("method")))
    rest = first.where(F.col("city").isNull()).select(*df.columns)
    second = resolve_by_postal_range(rest, region_names, address_col)
    ranged = (second.where(F.col("city").isNotNull())
              .select(*keys, "city", "province", F.lit("range").alias("method")))
    return union_resolved(mapped, ranged)


# --- name similarity -----------------------------------------------------------

def region_name_variants(region_names: DataFrame) -> DataFrame:
    """(ord, city, province, name) for each region's short, official and alias
    names, lower-cased; ``city`` is the official name used for encoding."""
    names = F.array(F.lower("city"), F.lower("city_official"), F.lower("city_alias"))
    return (region_names
            .select("ord", F.col("city_official").alias("city"), "province",
                    F.explode(names).alias("name"))
            .where(F.col("name").isNotNull())
            .distinct())


def candidate_pairs(texts: DataFrame, names: DataFrame, threshold: float,
                    partitions: int | None = None) -> DataFrame:
    """Distinct (text, name) pairs whose mean score may exceed ``threshold``.

    The names are a dictionary and go to every task.  The distinct texts are
    spread over ``partitions`` tasks, and only pairs that share enough
    characters to pass the exact bound ``may_exceed`` become rows.
    """
    if least_ratio(threshold) <= 0:
        raise ValueError("name threshold below 75 does not bound the candidate pairs")
    known = sorted(r.name for r in names.select("name").where(F.col("name").isNotNull()).distinct().collect())

    def find(batches):
        reach = names_within_reach(known, threshold)
        for batch in batches:
            text, name = reach(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(known, pa.string()).take(pa.array(name))], ["text", "name"])

    n = partitions or int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = texts.select("text").where(F.col("text").isNotNull()).distinct()
    # Dealt in turn: dealing by text would be merged with the step that finds the distinct
    # texts, whose few megabytes then go to one or two tasks.
    return distinct.repartition(n).mapInArrow(find, "text string, name string")


def score_against_names(texts: DataFrame, names: DataFrame, threshold: float,
                        partitions: int | None = None, only_above: bool = False) -> DataFrame:
    """Fuzzy scores of distinct texts against dictionary names.

    ``texts`` has a ``text`` column; ``names`` has ``name`` plus any dictionary
    columns, which are kept.  Only the pairs of ``candidate_pairs`` are scored,
    each distinct pair once, spread over ``partitions`` tasks; pairs left out
    provably score at most ``threshold``.  With ``only_above``, so are all other
    pairs that do, most of them before their costlier scores are computed.
    """
    score = fuzzy_score_above(threshold) if only_above else fuzzy_score
    scored = (candidate_pairs(texts, names, threshold, partitions)
              .withColumn("score", score(F.col("text"), F.col("name"))))
    if only_above:
        scored = scored.where(F.col("score") > threshold)
    return scored.join(small(names), "name").select("text", *names.columns, "score")


def city_name_matches(addresses: DataFrame, region_names: DataFrame,
                      threshold: float = NAME_THRESHOLD) -> DataFrame:
    """The rows of ``rate_city_names`` that found a region."""
    return rate_city_names(addresses, region_names, threshold).where(F.col("score").isNotNull())


def rate_city_names(addresses: DataFrame, region_names: DataFrame,
                    threshold: float = NAME_THRESHOLD) -> DataFrame:
    """Each distinct address with its best region by its tail segments, or nulls.

    Segments are scored against every name variant; a region's rating is its
    best variant.  The winner has the highest rating, then the rightmost
    segment, then the first dictionary entry, and counts only above
    ``threshold``.  A segment equal to a name scores 100 and can never be
    beaten, so addresses with an exact match skip the scorer.  They are found
    by lookups beside the address, without a shuffle, and stored for all uses.
    """
    names = small(region_name_variants(region_names))
    first = small(names.groupBy("name").agg(F.min_by(F.struct("city", "province"), "ord").alias("region")))
    looked_up = addresses.select("address", tail_segments(F.col("address")).alias("segments"))
    for i in range(MAX_TAIL_SEGMENTS):
        named = first.select(F.col("name").alias(f"name{i}"), F.col("region").alias(f"region{i}"))
        looked_up = looked_up.join(named, F.get("segments", F.lit(i)) == F.col(f"name{i}"), "left")
    exact = F.coalesce(*[F.col(f"region{i}") for i in range(MAX_TAIL_SEGMENTS)])
    looked_up = materialize(looked_up.select(
        "address", exact.alias("region"), F.when(exact.isNull(), F.col("segments")).alias("segments")))

    unnamed = looked_up.where(F.col("region").isNull())
    segments = unnamed.select("address", F.posexplode("segments").alias("pos", "text"))
    region = F.struct("city", "province", "score")
    rated = materialize(score_against_names(segments.select("text"), names, threshold, only_above=True)
                        .groupBy("text").agg(F.max_by(region, F.struct(F.col("score"), -F.col("ord"))).alias("r")))
    best = (segments.join(small(rated), "text").groupBy("address")
            .agg(F.max_by("r", F.struct(F.col("r.score"), -F.col("pos"))).alias("r")))
    return (looked_up.where(F.col("region").isNotNull())
            .select("address", "region.city", "region.province", F.lit(100.0).alias("score"))
            .unionByName(unnamed.select("address").join(best, "address", "left")
                         .select("address", "r.city", "r.province", "r.score")))


def resolve_by_city_name(df: DataFrame, region_names: DataFrame,
                         address_col: str = "address",
                         threshold: float = NAME_THRESHOLD) -> DataFrame:
    """Add (city, province, score) from the best name match above ``threshold``.

    Unmatched rows keep null city and province.
    """
    addresses = (df.select(F.col(address_col).alias("address"))
                 .where(F.col("address").isNotNull()).distinct())
    best = city_name_matches(addresses, region_names, threshold)
    return df.join(best.withColumnRenamed("address", address_col), address_col, "left")


def resolve_by_city_province(pairs: DataFrame, region_names: DataFrame,
                             threshold: float = NAME_THRESHOLD) -> DataFrame:
    """Match geocoded (geo_city, geo_province) pairs to regions.

    A region's rating is the mean of the city-name and province-name scores on
    lower-cased text; the best rating above ``threshold`` wins, ties going to
    the first dictionary entry.  Returns one row per matched distinct pair.
    """
    regions = region_names.select("ord", F.col("city_official").alias("city"), "province",
                                  F.lower("city").alias("name"),
                                  F.lower("province").alias("province_name"))
    distinct = (pairs.select("geo_city", "geo_province")
                .where(F.col("geo_city").isNotNull() & F.col("geo_province").isNotNull())
                .distinct()
                .withColumn("city_text", F.lower("geo_city"))
                .withColumn("province_text", F.lower("geo_province")))
    # A mean of two scores above t needs each above 2t - 100.
    part_threshold = 2 * threshold - 100
    city_scores = score_against_names(
        distinct.select(F.col("city_text").alias("text")),
        small(regions.select("ord", "city", "province", "name", "province_name")),
        part_threshold)
    province_pairs = (distinct.join(city_scores, distinct.city_text == city_scores.text)
                      .select("geo_city", "geo_province", "province_text", "ord", "city",
                              "province", "province_name",
                              F.col("score").alias("city_score")))
    p_pairs = province_pairs.select(F.col("province_text").alias("a"),
                                    F.col("province_name").alias("b")).distinct()
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p_scored = (p_pairs.repartition(n, "a", "b")
                .withColumn("province_score", fuzzy_score(F.col("a"), F.col("b"))))
    rated = (province_pairs
             .join(p_scored, (province_pairs.province_text == p_scored.a)
                   & (province_pairs.province_name == p_scored.b))
             .withColumn("score", (F.col("city_score") + F.col("province_score")) / 2))
    order = F.struct(F.col("score"), -F.col("ord"))
    best = (rated.groupBy("geo_city", "geo_province")
            .agg(F.max_by(F.struct("city", "province", "score"), order).alias("b"))
            .select("geo_city", "geo_province", "b.city", "b.province", "b.score"))
    return best.where(F.col("score") > threshold)


# --- stored geocoder answers ------------------------------------------------------

def geocode_hit_kinds(geocode_hits: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Classify each stored hit for the geocoder tier.

    A usable hit lies in the country box and has at least three name parts.
    ``postal``: its postcode part is a known dictionary code (decisive, maps).
    ``named``: a settlement type with a city name (decisive, does not map).
    ``cut``: a three-part name with an unknown numeric middle part; it and the
    rest of that query's hits are ignored.  ``plain``: usable, not decisive.
    """
    lookup = small(first_postal_region(postal_codes)
                   .withColumnRenamed("city", "postal_city")
                   .withColumnRenamed("province", "postal_province"))
    parts = F.col("parts")
    n = F.size(parts)
    second_last = F.try_element_at(parts, F.lit(-2))
    parsed = built_once(
        geocode_hits.select("query", "hit_rank", "type", "display_name", to_number(F.col("lat")).alias("lat"),
                            to_number(F.col("lon")).alias("lon"), F.split("display_name", ", ").alias("parts")),
        "lat", "lon", "parts")
    base = (parsed
            .where(inside_country(F.col("lat"), F.col("lon"), F.col("display_name")) & (n >= 3))
            .select("query", "hit_rank", "type", n.alias("n"), second_last.alias("second_last"),
                    F.try_element_at(parts, F.lit(-3)).alias("p3"),
                    F.when(n >= 4, F.try_element_at(parts, F.lit(-4))).alias("p4")))
    joined = base.join(lookup, base.second_last == lookup.postal_code, "left")
    numeric = F.col("second_last").rlike(r"(?U)^\d")
    known = numeric & F.col("second_last").rlike(r"(?U)^\d{5}") & F.col("postal_city").isNotNull()
    geo_city = F.when(numeric, F.col("p4")).otherwise(F.col("p3"))
    geo_province = F.when(numeric, F.col("p3")).otherwise(F.col("second_last"))
    named = (F.col("type").isin(SETTLEMENT_TYPES) & geo_city.isNotNull() & (geo_city != ""))
    kind = (F.when(known, "postal")
            .when(numeric & (F.col("n") == 3), "cut")
            .when(named, "named")
            .otherwise("plain"))
    return joined.select(
        "query", "hit_rank", kind.alias("kind"),
        F.when(known, F.col("postal_city")).alias("postal_city"),
        F.when(known, F.col("postal_province")).alias("postal_province"),
        F.when(~known, geo_city).alias("geo_city"),
        F.when(~known, geo_province).alias("geo_province"))


def geocode_query_answers(geocode_hits: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Per query: its first decisive hit and its last usable hit before any cut.

    The hits of one query are few, so a window over them finds the cut while
    the stored answers are read and parsed once.
    """
    cut_rank = F.min(F.when(F.col("kind") == "cut", F.col("hit_rank"))).over(Window.partitionBy("query"))
    live = (geocode_hit_kinds(geocode_hits, postal_codes).where(F.col("query").isNotNull())
            .withColumn("cut_rank", cut_rank)
            .where(F.col("cut_rank").isNull() | (F.col("hit_rank") < F.col("cut_rank"))))
    decisive = F.col("kind").isin("postal", "named")
    answer = F.struct("kind", "postal_city", "postal_province", "geo_city", "geo_province")
    return (live.groupBy("query")
            .agg(F.min_by(F.when(decisive, answer), F.when(decisive, F.col("hit_rank")))
                 .alias("first"),
                 F.max_by(F.struct("geo_city", "geo_province"),
                          F.when(F.col("geo_city").isNotNull() | (F.col("kind") == "plain"),
                                 F.col("hit_rank"))).alias("last")))


def geocode_matches(addresses: DataFrame, geocode_hits: DataFrame,
                    postal_codes: DataFrame) -> DataFrame:
    """Per distinct address, the geocoder answer of its suffix queries.

    Queries are tried longest first; the first decisive hit decides.  Only a
    hit with a known postcode maps the address; a named hit leaves the geocoded
    (geo_city, geo_province) for name matching.  Without a decisive hit, the
    last usable hit's names are kept.
    """
    queries = addresses.select("address", F.posexplode(suffix_queries(F.col("address")))
                               .alias("qrank", "query"))
    answers = geocode_query_answers(geocode_hits, postal_codes)
    joined = queries.join(answers, "query")
    decided = F.col("first").isNotNull()
    result = (joined.groupBy("address")
              .agg(F.min_by("first", F.when(decided, F.col("qrank"))).alias("first"),
                   F.max_by("last", F.when(F.col("last.geo_city").isNotNull(), F.col("qrank")))
                   .alias("last")))
    mapped = F.col("first.kind") == "postal"
    return result.select(
        "address",
        F.when(mapped, F.col("first.postal_city")).alias("city"),
        F.when(mapped, F.col("first.postal_province")).alias("province"),
        F.when(~F.coalesce(mapped, F.lit(False)), F.coalesce("first.geo_city", "last.geo_city")).alias("geo_city"),
        F.when(~F.coalesce(mapped, F.lit(False)), F.coalesce("first.geo_province", "last.geo_province"))
        .alias("geo_province"))


def resolve_by_geocode(df: DataFrame, geocode_hits: DataFrame, postal_codes: DataFrame,
                       address_col: str = "address") -> DataFrame:
    """Add (city, province) mapped by a geocoder postcode, plus the geocoded names."""
    addresses = (df.select(F.col(address_col).alias("address"))
                 .where(F.col("address").isNotNull()).distinct())
    found = geocode_matches(addresses, geocode_hits, postal_codes)
    return df.join(found.withColumnRenamed("address", address_col), address_col, "left")


# --- publications ------------------------------------------------------------------

def map_institution(records: DataFrame, institutions: DataFrame) -> DataFrame:
    """Add city and province by institution id.

    Universities (dept_id not null) match the university lists, others the
    non-university lists.  An id listed twice fans out; a miss keeps the record
    with nulls.
    """
    members = small(institution_members(institutions).drop("ord"))
    keyed = records.withColumn("is_university", F.col("dept_id").isNotNull())
    return keyed.join(members, ["is_university", "afil_id"], "left").drop("is_university")


def map_department(records: DataFrame, departments: DataFrame) -> DataFrame:
    """Add the subject class by department id; repeats fan out, misses keep null."""
    members = small(department_members(departments).drop("ord"))
    return records.join(members, "dept_id", "left")


def resolve_publication_regions(records: DataFrame, institutions: DataFrame,
                                departments: DataFrame) -> DataFrame:
    """City, province and class for publication records, with an outcome.

    A university record with a city and a class is ``mapped``; everything else
    is ``failed`` and keeps whatever city and province it got.  Records of
    other institutions get no class.
    """
    located = map_institution(records, institutions)
    uni = map_department(located.where(F.col("dept_id").isNotNull()), departments)
    other = (located.where(F.col("dept_id").isNull())
             .withColumn("class", F.lit(None).cast("string")))
    both = uni.unionByName(other)
    mapped = F.col("dept_id").isNotNull() & F.col("city").isNotNull() & F.col("class").isNotNull()
    return both.withColumn("outcome", F.when(mapped, "mapped").otherwise("failed"))
