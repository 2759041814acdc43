"""Registry records: projection, completeness filter, de-duplication, slicing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kawasan.functions import records as rf
from kawasan.sources import registry
from kawasan.sources.tables import built_once, small

RECORD_COLUMNS = ["application_id", "certificate_id", "status", "date_begin", "date_end",
                  "classes", "address"]

# Request keyword prefixes per dimension; a slice's keywords are each prefix
# followed by the year.
KEYWORD_PREFIXES = {
    registry.PATENT: ["PID", "P00", "S00", "W00", "P22"],
    registry.TRADEMARK: ["DID", "D00", "J00", "K00", "M00", "R00", "V00", "D22"],
}


def chosen_address(hits: DataFrame, dimension: str) -> F.Column:
    """The chosen domestic address column for a hit table of ``dimension``."""
    if dimension == registry.PATENT:
        return rf.patent_address(F.col("owner"), F.col("inventor"))
    return rf.trademark_address(F.col("owner"))


def class_codes(dimension: str) -> F.Column:
    if dimension == registry.PATENT:
        return rf.patent_classes(F.col("ipc"))
    return rf.trademark_classes(F.col("t_class"))


def registry_records(hits: DataFrame, dimension: str, *keep: str) -> DataFrame:
    """Project each hit to a registry record; no row is dropped, nulls stay."""
    return hits.select(
        "hit_id", *keep,
        F.col("id").alias("application_id"),
        F.col(registry.CERTIFICATE_FIELD[dimension]).alias("certificate_id"),
        F.col("status_permohonan").alias("status"),
        F.col("tanggal_dimulai_perlindungan").alias("date_begin"),
        F.col("tanggal_berakhir_perlindungan").alias("date_end"),
        class_codes(dimension).alias("classes"),
        chosen_address(hits, dimension).alias("address"))


def patent_records(hits: DataFrame, *keep: str) -> DataFrame:
    return registry_records(hits, registry.PATENT, *keep)


def trademark_records(hits: DataFrame, *keep: str) -> DataFrame:
    return registry_records(hits, registry.TRADEMARK, *keep)


def both_records(patent_hits: DataFrame, trademark_hits: DataFrame, *keep: str) -> DataFrame:
    """Records of both hit tables with a ``dimension`` column."""
    return (patent_records(patent_hits, *keep)
            .select(F.lit(registry.PATENT).alias("dimension"), "*")
            .unionByName(trademark_records(trademark_hits, *keep)
                         .select(F.lit(registry.TRADEMARK).alias("dimension"), "*")))


def stored_records(spark: SparkSession, path: str) -> DataFrame:
    """Registry records of all hits in stored response documents, with their slice."""
    keep = ["response_id", "hit_id", "application_id", "certificate_id", "status", "date_begin", "date_end", "classes", "address"]
    found = [registry_records(registry.read_response_files(spark, path, d), d, "dimension", "year", "response_id")
             for d in registry.DIMENSIONS]
    return found[0].unionByName(found[1]).select("dimension", "year", *keep)


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Keep records with a certificate, an address and at least one class.

    Empty strings count as missing; white space is not trimmed first, so a
    blank address counts as present.  Status is never tested.
    """
    present = (lambda c: F.col(c).isNotNull() & (F.col(c) != ""))
    return built_once(records, "address", "classes").where(
        present("certificate_id") & present("address")
        & (F.coalesce(F.size("classes"), F.lit(0)) > 0))


def dedupe_records(records: DataFrame, columns=None) -> DataFrame:
    """One row per distinct whole record with ``n``, the copies collapsed.

    Nulls compare equal; rows differing in status or class order stay apart.
    Copies are counted by a partial aggregate before the shuffle, so a record
    landed many times never crowds one task.
    """
    cols = columns or ["dimension", *RECORD_COLUMNS]
    return records.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def aggregate_registry_records(hits: DataFrame, responses: DataFrame,
                               dimension: str) -> DataFrame:
    """Landed hits to distinct complete registry records per slice.

    The slice year comes from the keyword of the hit's response.  Responses are
    one row per request, broadcast after a size check.  Hits of other responses
    are left out before their records are built.
    """
    years = small(responses.select("response_id",
                                   registry.keyword_year(F.col("keyword")).alias("year")))
    recs = filter_complete_records(registry_records(hits.join(years, "response_id"), dimension, "year"))
    return recs.select(F.lit(dimension).alias("dimension"), "year", *RECORD_COLUMNS).distinct()


def select_registry_slice(hits: DataFrame, dimension: str, years=None,
                          leap_day: bool = False) -> DataFrame:
    """Hits a slice's request plan would return, with keyword and month.

    A hit matches when its application id starts with a keyword (prefix plus
    year) and the first ten characters of its protection start, as a date, lie
    in one of the year's twelve monthly windows.  February's window ends on the
    28th unless ``leap_day`` is set.  ``years`` limits the slices (None: any).
    """
    prefixes = KEYWORD_PREFIXES[dimension]
    app = F.col("id")
    year_text = F.substring(app, 4, 4)
    day = F.try_to_date(F.left(F.col("tanggal_dimulai_perlindungan"), F.lit(10)), "yyyy-MM-dd")
    year_ok = year_text.rlike("^[0-9]{4}$") & (F.year(day) == year_text.try_cast("int"))
    if years is not None:
        year_ok = year_ok & year_text.try_cast("int").isin(list(years))
    excluded_leap = (F.month(day) == 2) & (F.dayofmonth(day) == 29)
    in_window = day.isNotNull() & (F.lit(leap_day) | ~excluded_leap)
    return (hits.where(F.left(app, F.lit(3)).isin(prefixes) & year_ok & in_window)
            .select("hit_id", app.alias("application_id"),
                    F.left(app, F.lit(7)).alias("keyword"),
                    F.month(day).alias("month")))
