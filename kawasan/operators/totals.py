"""Fractional counts: facts, national totals, regional totals and region trees.

A fact is one (record, class) pair with the record's region ids at every level
and a weight of ``1 / n`` for a record listing ``n`` classes.  Totals are exact
decimal sums.  Every function takes ``keys``: the slice columns (for example
``("dimension", "year")``) that lead every grouping, so any number of slices
is computed in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan import LEVELS
from kawasan.functions.weights import fractional_weight

TOTAL_TYPE = "decimal(13,2)"


def fractional_class_weights(records: DataFrame, classes_col: str = "classes",
                             class_col: str = "class") -> DataFrame:
    """One row per listed class with weight ``round(1/n, 2)``.

    ``n`` is the array size, so repeated and unknown classes dilute the others
    (three classes give 0.33 each and sum to 0.99).  Records with an empty or
    null array give no rows.  Other columns are kept.
    """
    others = [c for c in records.columns if c != classes_col]
    return (records
            .where(F.size(classes_col) > 0)
            .select(*others, F.explode(classes_col).alias(class_col),
                    fractional_weight(F.size(classes_col)).alias("weight")))


def fine_totals(facts: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Sum weights at the finest grain (all region ids, base and detail class).

    The partial aggregate runs before the shuffle, so the exchanged data is
    bounded by regions x classes per slice, not by the record count.
    """
    grain = [*keys, *LEVELS, "base_id", "class_id"]
    return facts.groupBy(*grain).agg(F.sum("weight").alias("total"))


def regional_totals(facts: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Summed weight per (keys, level, region_id, base_id, class_id).

    The finest-grain totals are expanded once into the five region levels and
    summed again; a fact lacking a region id at a level is not counted there.
    """
    return regional_from_fine(fine_totals(facts, keys), keys)


def regional_from_fine(fine: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """``regional_totals`` from the output of ``fine_totals``."""
    keys = list(keys)
    levels = F.array(*[F.struct(F.lit(level).alias("level"),
                                F.col(level).cast("int").alias("region_id"))
                       for level in LEVELS])
    expanded = fine.select(*keys, F.inline(levels), "base_id", "class_id", "total")
    return (expanded
            .where(F.col("region_id").isNotNull())
            .groupBy(*keys, "level", "region_id", "base_id", "class_id")
            .agg(F.sum("total").cast(TOTAL_TYPE).alias("total")))


def national_totals(facts: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Summed weight per (keys, base_id) over all facts."""
    return national_from_fine(fine_totals(facts, keys), keys)


def national_from_fine(fine: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """``national_totals`` from the output of ``fine_totals``."""
    return (fine.groupBy(*keys, "base_id")
            .agg(F.sum("total").cast(TOTAL_TYPE).alias("total")))


def nested_region_totals(regional: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Each region's tree: base classes with totals, detail classes under them.

    Input is ``regional_totals``.  Arrays are sorted by id; each node's total is
    the exact sum of its children.  One group holds one region's classes, which
    the class dictionary bounds.
    """
    keys = list(keys)
    by_base = (regional
               .groupBy(*keys, "level", "region_id", "base_id")
               .agg(F.sum("total").cast(TOTAL_TYPE).alias("total"),
                    F.array_sort(F.collect_list(F.struct("class_id", "total")))
                    .alias("detail")))
    return (by_base
            .groupBy(*keys, "level", "region_id")
            .agg(F.sum("total").cast(TOTAL_TYPE).alias("total"),
                 F.array_sort(F.collect_list(F.struct("base_id", "total", "detail")))
                 .alias("classes")))
