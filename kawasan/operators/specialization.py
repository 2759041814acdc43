"""Revealed comparative advantage (Balassa, 1965) and the specialization graph.

All functions work on the sparse region x class matrix of one group per
``(keys..., level)``.  The matrix is bounded by the region and class
dictionaries, not by the number of records, so windows over a whole group and
self-joins on a class or region stay small at any data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUM_TYPE = "decimal(18,2)"
COVARIANCE_EPSILON = 1e-12


def _group(keys: Sequence[str]) -> list[str]:
    return [*keys, "level"]


def region_class_cells(regional: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """X(g, r, c): regional totals summed over base class, with the marginals.

    Adds ``x_region`` = X(r), ``x_class`` = X(c) and ``grand`` = the group's grand
    total rounded half-to-even to an integer, all as exact decimals.
    """
    g = _group(keys)
    cells = (regional.groupBy(*g, "region_id", "class_id")
             .agg(F.sum("total").cast(SUM_TYPE).alias("x"))
             .where(F.col("x") > 0))
    return (cells
            .withColumn("x_region", F.sum("x").over(Window.partitionBy(*g, "region_id"))
                        .cast(SUM_TYPE))
            .withColumn("x_class", F.sum("x").over(Window.partitionBy(*g, "class_id"))
                        .cast(SUM_TYPE))
            .withColumn("grand", F.bround(F.sum("x").over(Window.partitionBy(*g)), 0)
                        .cast("decimal(18,0)")))


def region_class_matrix(regional: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Each cell's weight, its region's and class's totals, and the class share."""
    cells = region_class_cells(regional, keys)
    return cells.select(
        *_group(keys), "region_id", "class_id",
        F.col("x").cast("double").alias("x"),
        F.col("x_region").cast("double").alias("x_region"),
        F.col("x_class").cast("double").alias("x_class"),
        F.try_divide(F.col("x_class").cast("double"), F.col("grand").cast("double"))
        .alias("share"))


def rca(regional: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """RCA(r, c) = X(r,c) * T / (X(r) * X(c)); null when the denominator is 0."""
    cells = region_class_cells(regional, keys)
    num = F.col("x").cast("double") * F.col("grand").cast("double")
    den = F.col("x_region").cast("double") * F.col("x_class").cast("double")
    return cells.select(*_group(keys), "region_id", "class_id",
                        F.try_divide(num, den).alias("rca"))


def _decimal_literal(value) -> Column:
    if isinstance(value, int):
        return F.lit(value).cast("decimal(10,0)")
    return F.lit(repr(float(value))).cast("decimal(12,6)")


def specialization_matrix(regional: DataFrame, keys: Sequence[str] = ("year",),
                          cutoff=1) -> DataFrame:
    """Pairs (g, r, c) with RCA strictly above ``cutoff``.

    The test is X(r,c) * T > cutoff * X(r) * X(c) by exact decimal
    cross-multiplication, so no float noise decides a borderline cell.
    """
    cells = region_class_cells(regional, keys)
    left = F.col("x") * F.col("grand")
    right = _decimal_literal(cutoff) * F.col("x_region") * F.col("x_class")
    return cells.where(left > right).select(*_group(keys), "region_id", "class_id")


def diversity(pairs: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """d(r): the number of classes each region specializes in."""
    return (pairs.groupBy(*_group(keys), "region_id")
            .agg(F.count(F.lit(1)).alias("diversity")))


def ubiquity(pairs: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """u(c): the number of regions specializing in each class."""
    return (pairs.groupBy(*_group(keys), "class_id")
            .agg(F.count(F.lit(1)).alias("ubiquity")))


def with_degrees(pairs: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Specialization pairs with d(r) and u(c) attached (windows, no joins)."""
    g = _group(keys)
    return (pairs
            .withColumn("diversity", F.count(F.lit(1)).over(Window.partitionBy(*g, "region_id")))
            .withColumn("ubiquity", F.count(F.lit(1)).over(Window.partitionBy(*g, "class_id"))))


def region_transition(pairs: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """W(r, r2) = sum over shared classes c of 1 / (d(r) * u(c)); rows sum to 1.

    A self-join of the edge list on the class.  It emits sum over c of u(c)^2
    rows per group, which the dictionaries bound.
    """
    g = _group(keys)
    edges = with_degrees(pairs, keys)
    left = edges.select(*g, "region_id", "class_id", "diversity", "ubiquity")
    right = edges.select(*g, "class_id", F.col("region_id").alias("region_id2"))
    return (left.join(right, [*g, "class_id"])
            .groupBy(*g, "region_id", "region_id2")
            .agg(F.sum(F.lit(1.0) / (F.col("diversity") * F.col("ubiquity"))).alias("w")))


def class_transition(pairs: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """V(c, c2) = sum over shared regions r of 1 / (u(c) * d(r)); rows sum to 1."""
    g = _group(keys)
    edges = with_degrees(pairs, keys)
    left = edges.select(*g, "region_id", "class_id", "diversity", "ubiquity")
    right = edges.select(*g, "region_id", F.col("class_id").alias("class_id2"))
    return (left.join(right, [*g, "region_id"])
            .groupBy(*g, "class_id", "class_id2")
            .agg(F.sum(F.lit(1.0) / (F.col("ubiquity") * F.col("diversity"))).alias("v")))


def class_proximity(pairs: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """How related two different classes are: the regions specialized in both, over
    the larger number of regions specialized in either.  Unrelated pairs are left out."""
    g = _group(keys)
    edges = with_degrees(pairs, keys)
    left = edges.select(*g, "region_id", "class_id", "ubiquity")
    right = edges.select(*g, "region_id", F.col("class_id").alias("class_id2"), F.col("ubiquity").alias("ubiquity2"))
    return (left.join(right, [*g, "region_id"]).where("class_id != class_id2")
            .groupBy(*g, "class_id", "class_id2", "ubiquity", "ubiquity2").agg(F.count(F.lit(1)).alias("both"))
            .select(*g, "class_id", "class_id2", (F.col("both") / F.greatest("ubiquity", "ubiquity2")).alias("proximity")))


def diversification_opportunities(pairs: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """The classes each region lacks, and how near they are to those it has.

    ``density`` is the proximity of the missing class to the region's classes as a
    share of its proximity to all classes, null if it is related to none.
    ``entered`` tells whether the region specializes in the class a year later,
    null if that year has no pairs at the level.  Rows are region-class pairs
    within one group, which the dictionaries bound.  ``pairs`` is read several
    times, so it should be a stored table; ``keys`` must hold ``year``.
    """
    g = _group(keys)
    near = class_proximity(pairs, keys)
    whole = near.groupBy(*g, "class_id").agg(F.sum("proximity").alias("whole"))
    own = (pairs.withColumnRenamed("class_id", "class_id2").join(near, [*g, "class_id2"])
           .groupBy(*g, "region_id", "class_id").agg(F.sum("proximity").alias("own")))
    grid = (pairs.select(*g, "region_id").distinct().join(pairs.select(*g, "class_id").distinct(), g)
            .join(pairs, [*g, "region_id", "class_id"], "left_anti"))
    earlier = F.col("year") - 1
    later = pairs.withColumn("year", earlier)
    return (grid.join(own, [*g, "region_id", "class_id"], "left").join(whole, [*g, "class_id"], "left")
            .join(later.select(*g, "region_id", "class_id", F.lit(True).alias("found")), [*g, "region_id", "class_id"], "left")
            .join(later.select(*g, F.lit(False).alias("known")).distinct(), g, "left")
            .select(*g, "region_id", "class_id",
                    (F.coalesce("own", F.lit(0.0)) / F.nullif("whole", F.lit(0.0))).alias("density"),
                    F.coalesce("found", "known").alias("entered")))


def standardize_index(df: DataFrame, value_col: str, group: Sequence[str],
                      out_col: str = "z") -> DataFrame:
    """Z-score ``value_col`` within ``group`` with the population deviation.

    A group whose deviation is 0 (one member, or all equal) gets 0.0.  Null
    values stay null and are ignored by the statistics.
    """
    w = Window.partitionBy(*group)
    value = F.col(value_col).cast("double")
    mean = F.avg(value).over(w)
    std = F.stddev_pop(value).over(w)
    z = F.when(value.isNull(), F.lit(None).cast("double")) \
        .when(std == 0, F.lit(0.0)).otherwise((value - mean) / std)
    return df.withColumn(out_col, z)


def orient_index_sign(df: DataFrame, index_col: str, anchor_col: str, id_col: str,
                      group: Sequence[str], out_col: str = "oriented") -> DataFrame:
    """Multiply an index by the sign of its population covariance with an anchor.

    When the covariance is within 1e-12 of zero (a constant anchor, or no
    correlation), the sign is chosen so that the entry with the highest id among
    non-zero entries is positive.  An all-zero index stays zero.
    """
    w = Window.partitionBy(*group)
    index = F.col(index_col)
    cov = F.covar_pop(index, F.col(anchor_col).cast("double")).over(w)
    nonzero_id = F.when(index != 0, F.col(id_col))
    last_nonzero = F.max_by(F.when(index != 0, index), nonzero_id).over(w)
    fallback = F.when(last_nonzero < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    sign = F.when(F.abs(cov) <= COVARIANCE_EPSILON, fallback).otherwise(F.signum(cov))
    return df.withColumn(out_col, index * sign)


def round_index(col: Column) -> Column:
    """Round half-to-even to two places and show -0.0 as 0.0."""
    rounded = F.bround(col, 2)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)
