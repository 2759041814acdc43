"""Provinces whose inventors share patents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.functions.records import DOMESTIC_CODE, line_breaks_to_commas
from kawasan.operators.filters import drop_foreign_addresses
from kawasan.operators.resolve import resolve_postal_tiers
from kawasan.sources.registry import keyword_year
from kawasan.sources.tables import small


def latest_patents(patent_hits: DataFrame, responses: DataFrame) -> DataFrame:
    """(id, year, inventor) of each patent, by the hit that landed last."""
    latest = patent_hits.groupBy("id").agg(
        F.max_by(F.struct("response_id", "inventor"), F.struct("landed_at", "hit_id")).alias("hit"))
    years = small(responses.select("response_id", keyword_year(F.col("keyword")).alias("year")))
    return latest.select("id", "hit.*").join(years, "response_id").select("id", "year", "inventor")


def co_invention_links(patent_hits: DataFrame, responses: DataFrame, postal_codes: DataFrame,
                       region_names: DataFrame) -> DataFrame:
    """Patents per year and pair of provinces with at least one inventor in each.

    Only domestic inventors count, and those whose address holds a postal code of
    a known region.  Distinct addresses are resolved once.  A patent's provinces
    are a set, so pairs are formed within one short array and not by a join.
    """
    inventors = (latest_patents(patent_hits, responses)
                 .select("id", "year", F.explode("inventor").alias("person"))
                 .where(F.col("person.nationality") == DOMESTIC_CODE)
                 .select("id", "year", line_breaks_to_commas(F.col("person.alamat_inventor")).alias("address")))
    addresses = drop_foreign_addresses(inventors.select("address").where("address is not null").distinct())
    placed = resolve_postal_tiers(addresses, postal_codes, region_names, ["address"]).select("address", "province")
    patents = (inventors.join(placed, "address").where("province is not null")
               .groupBy("id", "year").agg(F.array_sort(F.collect_set("province")).alias("provinces")))
    pairs = F.flatten(F.transform("provinces", lambda a, i: F.transform(
        F.slice("provinces", i + 2, F.size("provinces")), lambda b: F.struct(a.alias("province_a"), b.alias("province_b")))))
    return (patents.select("year", F.explode(pairs).alias("pair"))
            .groupBy("year", "pair.province_a", "pair.province_b").agg(F.count("*").alias("patents")))
