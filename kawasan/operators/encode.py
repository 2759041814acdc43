"""Encoding regions and classes to dictionary ids, and decoding ids to labels.

The encoder dictionary is one node table: ``kind``, a zero-based ``id`` within
the kind, a ``label`` and the parent's id.  Region nodes form the branching
hierarchy city -> province -> dev_econ -> dev_main plus province -> island; the
class kinds form base -> detail trees.  Every lookup table built here is
bounded by the dictionary and broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.sources.tables import small

# Parent kind of each kind that has one.
PARENT_KIND = {
    "city": "province",
    "province": "dev_econ",
    "dev_econ": "dev_main",
    "ncl_class1": "ncl_base",
    "kri_class1": "kri_base",
    "kri_class2": "kri_class1",
}

REGION_ID_COLUMNS = ["id_city", "id_province", "id_island", "id_dev_econ", "id_dev_main"]


def _kind(nodes: DataFrame, kind: str) -> DataFrame:
    return nodes.where(F.col("kind") == kind)


def _first_by_label(nodes: DataFrame, kind: str) -> DataFrame:
    """(label, id, parent_id, island_id) of the lowest-id node per label."""
    return (_kind(nodes, kind).groupBy("label")
            .agg(F.min_by(F.struct("id", "parent_id", "island_id"), "id").alias("n"))
            .select("label", "n.id", "n.parent_id", "n.island_id"))


def region_hierarchy(nodes: DataFrame) -> DataFrame:
    """One row per city label: the first city of that name and its ancestors.

    Columns: city, province (the parent's label), and the five level ids.
    Rows lacking an island or a dev_main are kept here with nulls.
    """
    city = _first_by_label(nodes, "city").select(
        F.col("label").alias("city"), F.col("id").alias("id_city"),
        F.col("parent_id").alias("id_province"))
    province = _kind(nodes, "province").select(
        F.col("id").alias("id_province"), F.col("label").alias("province"),
        F.col("island_id").alias("id_island"), F.col("parent_id").alias("id_dev_econ"))
    econ = _kind(nodes, "dev_econ").select(
        F.col("id").alias("id_dev_econ"), F.col("parent_id").alias("id_dev_main"))
    return (city.join(province, "id_province", "left")
            .join(econ, "id_dev_econ", "left")
            .select("city", "province", *REGION_ID_COLUMNS))


def encode_region(df: DataFrame, nodes: DataFrame, city_col: str = "city",
                  province_col: str = "province") -> DataFrame:
    """Add the five region ids for (city, province); unresolved rows are dropped.

    The first city node carrying the exact name is used; if its province's
    label differs, the row is dropped (a second city of that name is never
    tried).  Rows lacking an island or a dev_main are dropped.
    """
    hierarchy = small(region_hierarchy(nodes)
                      .where(F.col("id_island").isNotNull() & F.col("id_dev_main").isNotNull())
                      .withColumnRenamed("city", "_city")
                      .withColumnRenamed("province", "_province"))
    cond = ((df[city_col] == hierarchy["_city"]) & (df[province_col] == hierarchy["_province"]))
    return df.join(hierarchy, cond).drop("_city", "_province")


def patent_class_codes(nodes: DataFrame) -> DataFrame:
    """(code, id_base_class, id_detail_class): detail by the whole code, base by
    its first character, looked up independently."""
    detail = _first_by_label(nodes, "ipc_class2").select(
        F.col("label").alias("code"), F.col("id").alias("id_detail_class"))
    base = _first_by_label(nodes, "ipc_base").select(
        F.col("label").alias("base_label"), F.col("id").alias("id_base_class"))
    return (detail.join(base, F.left(detail.code, F.lit(1)) == base.base_label)
            .select("code", "id_base_class", "id_detail_class"))


def trademark_class_codes(nodes: DataFrame) -> DataFrame:
    """(code, id_base_class, id_detail_class): detail by the exact number, base
    its parent."""
    return (_first_by_label(nodes, "ncl_class1")
            .where(F.col("parent_id").isNotNull())
            .select(F.col("label").alias("code"), F.col("parent_id").alias("id_base_class"),
                    F.col("id").alias("id_detail_class")))


def publication_class_codes(nodes: DataFrame) -> DataFrame:
    """(code, id_base_class, id_detail_class): detail by the exact subject class,
    base its grandparent."""
    detail = _first_by_label(nodes, "kri_class2").select(
        F.col("label").alias("code"), F.col("id").alias("id_detail_class"),
        F.col("parent_id").alias("middle"))
    middle = _kind(nodes, "kri_class1").select(
        F.col("id").alias("middle"), F.col("parent_id").alias("id_base_class"))
    return (detail.join(middle, "middle")
            .where(F.col("id_base_class").isNotNull())
            .select("code", "id_base_class", "id_detail_class"))


def class_codes(nodes: DataFrame) -> DataFrame:
    """All class code lookups with their dimension (ptn, trd, pub)."""
    return (patent_class_codes(nodes).select(F.lit("ptn").alias("dimension"), "*")
            .unionByName(trademark_class_codes(nodes).select(F.lit("trd").alias("dimension"), "*"))
            .unionByName(publication_class_codes(nodes).select(F.lit("pub").alias("dimension"), "*")))


def _encode_with(df: DataFrame, codes: DataFrame, class_col: str) -> DataFrame:
    lookup = small(codes.withColumnRenamed("code", "_code"))
    return df.join(lookup, df[class_col] == lookup["_code"]).drop("_code")


def encode_patent_class(df: DataFrame, nodes: DataFrame, class_col: str = "class") -> DataFrame:
    return _encode_with(df, patent_class_codes(nodes), class_col)


def encode_trademark_class(df: DataFrame, nodes: DataFrame, class_col: str = "class") -> DataFrame:
    return _encode_with(df, trademark_class_codes(nodes), class_col)


def encode_publication_class(df: DataFrame, nodes: DataFrame,
                             class_col: str = "class") -> DataFrame:
    return _encode_with(df, publication_class_codes(nodes), class_col)


def decode_labels(nodes: DataFrame) -> DataFrame:
    """Each node of a kind with a parent, with its parent's label.

    A null parent id gives a null label; an id missing from the parent kind
    raises an error and fails the job.
    """
    mapping = nodes.sparkSession.createDataFrame(
        list(PARENT_KIND.items()), "kind string, parent_kind string")
    children = nodes.join(F.broadcast(mapping), "kind")
    parents = small(nodes.select(F.col("kind").alias("parent_kind"),
                                 F.col("id").alias("parent_id"),
                                 F.col("label").alias("parent_label")))
    joined = children.join(parents, ["parent_kind", "parent_id"], "left")
    missing = F.col("parent_id").isNotNull() & F.col("parent_label").isNull()
    message = F.concat(F.lit("unknown parent id "), F.col("parent_id").cast("string"),
                       F.lit(" for "), F.col("kind"), F.lit(" "), F.col("id").cast("string"))
    label = F.when(missing, F.raise_error(message).cast("string")).otherwise(F.col("parent_label"))
    return joined.select("kind", "id", "label", label.alias("parent_label"))
