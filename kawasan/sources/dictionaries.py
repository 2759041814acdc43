"""Dictionaries: flattened member keys, first-match lookups and JSON loading.

Dictionaries are ordered lists where the first matching entry wins; ``ord`` is
an entry's position in its source file, so "first" is always ``min_by(ord)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_dictionary(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load a JSON array dictionary whole-file and number its entries by position.

    ``schema`` is the DDL of one entry.  Dictionary files are small reference
    files, so each is read as one text value and parsed with ``from_json``.
    """
    text = spark.read.text(path, wholetext=True)
    entries = text.select(F.from_json("value", f"array<struct<{schema}>>").alias("a"))
    return entries.select(F.posexplode("a").alias("ord", "e")).select(
        F.col("ord").cast("int"), "e.*")


def _members(df: DataFrame, name: str, list_col: str, city=True, klass=False) -> DataFrame:
    return df.select(
        F.lit(name).alias("dictionary"), "ord",
        F.posexplode(list_col).alias("member_pos", "key"),
        (F.col("city") if city else F.lit(None).cast("string")).alias("city"),
        (F.col("province") if city else F.lit(None).cast("string")).alias("province"),
        (F.col("class") if klass else F.lit(None).cast("string")).alias("class"))


def scan_dictionaries(institutions: DataFrame, departments: DataFrame,
                      postal_codes: DataFrame) -> DataFrame:
    """One row per (dictionary, entry, member) with the member key as text."""
    return (_members(institutions, "university", "university")
            .unionByName(_members(institutions, "non_university", "non_university"))
            .unionByName(_members(departments, "department", "department", city=False, klass=True))
            .unionByName(_members(postal_codes, "postal", "postal_codes"))
            .select("dictionary", F.col("ord").cast("int"), F.col("member_pos").cast("int"),
                    "key", "city", "province", "class"))


def first_postal_region(postal_codes: DataFrame) -> DataFrame:
    """(postal_code, city, province) of the first entry listing each code."""
    members = postal_codes.select("ord", "city", "province",
                                  F.explode("postal_codes").alias("postal_code"))
    return (members.groupBy("postal_code")
            .agg(F.min_by(F.struct("city", "province"), "ord").alias("r"))
            .select("postal_code", "r.city", "r.province"))


def institution_members(institutions: DataFrame) -> DataFrame:
    """(is_university, afil_id, city, province, ord) per listed institution id.

    An id listed under several cities yields one row per listing.
    """
    uni = institutions.select(F.lit(True).alias("is_university"),
                              F.explode("university").alias("afil_id"), "city", "province", "ord")
    other = institutions.select(F.lit(False).alias("is_university"),
                                F.explode("non_university").alias("afil_id"),
                                "city", "province", "ord")
    return uni.unionByName(other)


def department_members(departments: DataFrame) -> DataFrame:
    """(dept_id, class, ord) per listed department id."""
    return departments.select(F.explode("department").alias("dept_id"), "class", "ord")
