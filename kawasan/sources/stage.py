"""Stage files: headerless, unquoted TSV records, file-name lineage, stage writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kawasan.session import materialize

RAW_PUBLICATION_FIELDS = ("title", "indexer", "quartile", "citations")

RAW_PUBLICATION_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in RAW_PUBLICATION_FIELDS])

TSV_OPTIONS = {
    "sep": "\t", "header": "false", "quote": "", "escape": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "", "mode": "PERMISSIVE",
}


def read_stage_tsv(spark: SparkSession, path: str,
                   schema: T.StructType = RAW_PUBLICATION_SCHEMA) -> DataFrame:
    """Read headerless, unquoted TSV stage files with a declared all-text schema.

    No quoting or escaping is applied and no types are inferred, so numeric
    looking text stays text.  ``file_name`` is the source file's name or, where
    each raw file is a folder ``file=<name>`` of parts, that name.
    """
    rows = spark.read.schema(schema).options(**TSV_OPTIONS).csv(path)
    if "file" in rows.columns:
        return rows.withColumnRenamed("file", "file_name")
    return rows.withColumn("file_name", F.col("_metadata.file_name"))


def split_tsv_line(line: Column, fields=RAW_PUBLICATION_FIELDS) -> list[Column]:
    """The k-th tab-separated piece of a line per field; null if absent.

    An empty line gives nulls; pieces beyond the fields are ignored.
    """
    pieces = F.split(line, "\t")
    return [F.when(line != "", F.try_element_at(pieces, F.lit(i + 1))).alias(name)
            for i, name in enumerate(fields)]


def scan_stage_tsv(lines: DataFrame) -> DataFrame:
    """Landed publication lines as four raw text fields."""
    return lines.select("line_id", *split_tsv_line(F.col("line")))


def lineage(file_name: Column) -> tuple[Column, Column]:
    """(afil_id, dept_id) from ``raw_pub_<afil>_<dept>.csv`` or ``raw_pub_<afil>.csv``.

    The trailing ``.csv`` is removed and the name split on ``_``; when the
    second-to-last piece is not ``pub`` the file belongs to a university
    department.
    """
    base = F.regexp_replace(file_name, r"\.csv$", "")
    # As the argument of a function, the name is split once and not for every use.
    ids = F.transform(F.array(F.split(base, "_")), _lineage_ids)[0]
    return ids["afil_id"], ids["dept_id"]


def _lineage_ids(pieces: Column) -> Column:
    last = F.try_element_at(pieces, F.lit(-1))
    before = F.try_element_at(pieces, F.lit(-2))
    department = before.isNotNull() & (before != "pub")
    return F.struct(F.when(department, before).otherwise(last).alias("afil_id"),
                    F.when(department, last).alias("dept_id"))


def path_lineage(lines: DataFrame) -> DataFrame:
    """One row per distinct file name with its institution and department ids."""
    afil, dept = lineage(F.col("file_name"))
    return (lines.select("file_name").distinct()
            .select("file_name", afil.alias("afil_id"), dept.alias("dept_id"),
                    dept.isNotNull().alias("is_university")))


# Marks the one row that stands for a slice which a run left without records.
EMPTIED = "slice_emptied"


def replace_slices(rows: DataFrame, path: str, keys, fmt: str = "parquet",
                   covered: DataFrame | None = None) -> None:
    """Write rows to one folder per slice (the values of ``keys``).

    Dynamic partition overwrite replaces the slices present in ``rows`` and
    leaves all others as they are, so a rerun never doubles a slice.  ``covered``
    names all slices that the run covered: those without rows lose their old ones
    and hold a single marked row, which ``read_slices`` leaves out.
    """
    if covered is not None:
        rows = materialize(rows)
        gone = (covered.select(*keys).dropna().distinct()
                .join(rows.select(*keys).distinct(), list(keys), "left_anti"))
        rows = rows.unionByName(gone.withColumn(EMPTIED, F.lit(True)), allowMissingColumns=True)
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys)
     .format(fmt).save(path))


def read_slices(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet") -> DataFrame:
    """The rows of all stored slices, in the column order of ``schema``."""
    marked = T.StructType([*schema.fields, T.StructField(EMPTIED, T.BooleanType())])
    stored = spark.read.schema(marked).format(fmt).load(path)
    return stored.where(F.col(EMPTIED).isNull()).select(*schema.names)


def store_slices(rows: DataFrame, path: str, keys, fmt: str = "parquet",
                 covered: DataFrame | None = None) -> DataFrame:
    """``replace_slices``, then the stored table in the column order of ``rows``."""
    replace_slices(rows, path, keys, fmt, covered)
    return read_slices(rows.sparkSession, path, rows.schema, fmt)


def write_stage(records: DataFrame, path: str, fmt: str = "parquet",
                covered: DataFrame | None = None) -> DataFrame:
    """Write records to folders per (dimension, year, outcome), replacing reruns.

    Only the partitions present in ``records`` or named by ``covered`` are
    replaced.  Nulls are written as real nulls.  Returns one row per partition
    with records and their number.
    The records are materialized first, so the write and the count share them.
    """
    keys = ["dimension", "year", "outcome"]
    kept = materialize(records)
    replace_slices(kept, path, keys, fmt, covered)
    return kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
