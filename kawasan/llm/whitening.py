"""Whitening of embeddings: projection on uncorrelated axes of unit variance.

Vectors are held as whole numbers, so that equal vectors are equal bit by bit
and their number, sums and deviations are exact.  Equal vectors are grouped
first; the covariance is fitted on the distinct ones, each weighted by one or by
its copies, and each is whitened once and joined back to its rows.
"""

from __future__ import annotations

from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kawasan.llm.batches import column, without
from kawasan.llm.copies import join_contents
from kawasan.session import checkpoint_dir

COMPONENTS = 16
# Vector entries become floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
NEW = ["component", "n", "deviation", "whitened", "explained", "identity_error"]


def whole_numbers(vector: Column) -> Column:
    """The entries as whole numbers; null for a vector with a missing or non-finite entry."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0),
                  F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def content_key() -> list[Column]:
    """128 bits that stand for a vector."""
    return [F.xxhash64("x").alias("key_a"), F.xxhash64(F.lit(1), "x").alias("key_b")]


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def vector_sums(distinct: DataFrame) -> tuple[int, list[int]]:
    """The total weight, and the weighted sum of each dimension."""
    def add(batches):
        total = 0
        for batch in batches:
            weight = batch.column(1).to_numpy()
            total = total + np.append(weight @ matrix(batch.column(0)), weight.sum()) if len(batch) else total
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "part"])

    sums = distinct.select("x", "weight").mapInArrow(add, "place int, part long") \
        .groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    totals = [int(row.total) for row in sums]
    return (totals[-1], totals[:-1]) if totals else (0, [])


def covariance(vectors: DataFrame, centre, n: int, size: int) -> np.ndarray:
    """The weighted covariance of (vector, weight) rows; ``centre`` makes a batch of vectors centred.

    Each task adds up one matrix, and Spark adds the matrices cell by cell.
    """
    def add(batches):
        total = np.zeros((size, size))
        for batch in batches:
            centred = centre(matrix(batch.column(0)))
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total))], ["line", "cells"])

    cells = vectors.mapInArrow(add, "line int, cells array<double>").select("line", F.posexplode("cells").alias("place", "part")) \
        .groupBy("line", "place").agg(F.sum("part").alias("total")).collect()
    out = np.zeros((size, size))
    for line, place, total in cells:
        out[line, place] = total / n
    return out


def principal_axes(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances and unit axes in falling order, without those of no variance."""
    variance, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variance, kind="stable")[:components]
    order = order[variance[order] > len(variance) * np.finfo(float).eps * max(variance.max(), 0)]
    return variance[order], axes[:, order]


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS,
           weigh_copies: bool = False) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Adds ``component``, ``n`` (weight of the fit), ``deviation`` (squared distance
    from the mean, times n squared; null beyond 64 bits), ``whitened`` (the
    coordinate), ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference between the covariance of all whitened
    vectors and the identity).  Other columns are kept, but for ``vector`` and
    those named like a new one.

    Rows whose vector is null, empty or holds null or non-finite entries are left
    out, and so are vectors of another length than the most frequent one (the
    shorter if tied).  Each distinct vector counts once in the fit, or as often
    as it occurs with ``weigh_copies``.  Axes without variance give no component,
    so equal vectors only, or an empty table, give no rows.
    """
    spark = vectors.sparkSession
    store = f"{checkpoint_dir(spark)}/whitening-{uuid4().hex}"
    kept = without(vectors, [vector, *NEW])
    rows = vectors.select(F.struct(*(column(c) for c in kept)).alias("document"), whole_numbers(column(vector)).alias("x")) \
        .where("x is not null")
    rows.groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{store}/distinct")
    distinct = spark.read.parquet(f"{store}/distinct")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("copies"))
    usual = lengths.orderBy(F.desc("copies"), "length").first()
    size = usual.length if usual else 0
    distinct = distinct.where(F.size("x") == size) \
        .withColumn("weight", F.col("copies") if weigh_copies else F.lit(1).cast("long"))

    n, sums = vector_sums(distinct)
    sums = np.array(sums, np.int64)
    centre = lambda x: (n * x - sums) / n
    spread = covariance(distinct.select("x", "weight"), centre, n, size) if n else np.zeros((1, 1))
    variance, axes = principal_axes(spread, components)
    scaled = axes / np.sqrt(variance)

    def project(batches):
        for batch in batches:
            x = matrix(batch.column(0))
            apart = n * x - sums
            exact = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((apart * apart).sum(axis=1), mask=~exact)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], deviation, pa.array(list(centre(x) @ scaled), pa.list_(pa.float64()))],
                ["key_a", "key_b", "copies", "weight", "deviation", "coordinates"])

    distinct.select("x", *content_key(), "copies", "weight").mapInArrow(
        project, "key_a long, key_b long, copies long, weight long, deviation long, coordinates array<double>") \
        .write.parquet(f"{store}/whitened")
    whitened = spark.read.parquet(f"{store}/whitened")
    count = len(variance)
    check = covariance(whitened.select("coordinates", "weight"), lambda x: x, n, count) if count else np.zeros((0, 0))
    error = float(np.abs(check - np.eye(count)).max(initial=0))

    shares = F.array(*(F.lit(float(v)) for v in variance / np.trace(spread))) if count else F.array().cast("array<double>")
    found = join_contents(rows.select("document", *content_key()), whitened.drop("weight"), ["key_a", "key_b"])
    return found.select("document", "deviation", F.posexplode("coordinates").alias("place", "whitened")).select(
        "document.*", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
