"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node that is not the smallest of its component.

    ``links`` has two id columns.  Each round points nodes at the smallest
    node near them, first among larger neighbours and then among smaller ones,
    until every component is a star around its smallest node.  Rounds grow with
    the logarithm of the longest chain, and links only shrink in number.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges = materialize(edges)
    state = None
    while (found := fingerprint(edges)) != state:
        state = found
        both = edges.union(edges.select("root", "node"))
        low = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        far = both.join(low, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        far = far.where("node > root").distinct()
        low = far.groupBy("node").agg(F.min("root").alias("low"))
        near = far.join(low, "node").select(F.explode(F.array(
            F.struct(F.col("node"), F.col("low").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("edge"))
        edges = materialize(near.select("edge.*").where("node > root").distinct())
    return edges


def fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
