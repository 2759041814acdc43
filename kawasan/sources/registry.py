"""Registry search responses and their hits: schemas, scans and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kawasan.sources.tables import small

PATENT = "ptn"
TRADEMARK = "trd"
DIMENSIONS = (PATENT, TRADEMARK)

_PATENT_SOURCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("nomor_sertifikat", T.StringType()),
    T.StructField("status_permohonan", T.StringType()),
    T.StructField("tanggal_dimulai_perlindungan", T.StringType()),
    T.StructField("tanggal_berakhir_perlindungan", T.StringType()),
    T.StructField("owner", T.ArrayType(T.StructType([
        T.StructField("nama_pemegang", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("country", T.StructType([T.StructField("code", T.StringType())])),
        T.StructField("alamat_pemegang", T.StringType())]))),
    T.StructField("inventor", T.ArrayType(T.StructType([
        T.StructField("nama_inventor", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("alamat_inventor", T.StringType())]))),
    T.StructField("ipc", T.ArrayType(T.StructType([T.StructField("ipc_full", T.StringType())]))),
])

_TRADEMARK_SOURCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("nomor_pendaftaran", T.StringType()),
    T.StructField("status_permohonan", T.StringType()),
    T.StructField("tanggal_dimulai_perlindungan", T.StringType()),
    T.StructField("tanggal_berakhir_perlindungan", T.StringType()),
    T.StructField("owner", T.ArrayType(T.StructType([
        T.StructField("tm_owner_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("tm_owner_address", T.StringType())]))),
    T.StructField("t_class", T.ArrayType(T.StructType([T.StructField("class_no", T.StringType())]))),
])

SOURCE_SCHEMAS = {PATENT: _PATENT_SOURCE, TRADEMARK: _TRADEMARK_SOURCE}
CERTIFICATE_FIELD = {PATENT: "nomor_sertifikat", TRADEMARK: "nomor_pendaftaran"}
HIT_TABLE = {PATENT: "patent_hits", TRADEMARK: "trademark_hits"}


def response_file_schema(dimension: str) -> T.StructType:
    """Schema of one landed response document: ``total`` and ``hits[]._source``."""
    source = T.StructType([T.StructField("response_id", T.LongType()), *SOURCE_SCHEMAS[dimension].fields])
    return T.StructType([
        T.StructField("total", T.StructType([T.StructField("value", T.LongType())])),
        T.StructField("hits", T.ArrayType(T.StructType([
            T.StructField("_id", T.LongType()), T.StructField("_source", source)]))),
    ])


def write_response_files(documents: DataFrame, path: str) -> None:
    """Store response documents as JSON Lines, in a folder per dimension and year.

    ``documents`` has ``dimension``, ``year`` and the fields of the document.  A
    slice that is written again replaces its documents; others stay.  Nulls are
    left out of the JSON text and read back as nulls.
    """
    (documents.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dimension", "year").json(path))


def read_response_files(spark: SparkSession, path: str, dimension: str,
                        multi_line: bool = False) -> DataFrame:
    """Read stored response documents with a declared schema; one row per hit.

    Returns ``dimension``, ``year``, ``hit_id`` and the fields of the hit's source.
    ``multi_line`` reads one pretty-printed document per file.
    """
    schema = T.StructType([*response_file_schema(dimension).fields,
                           T.StructField("dimension", T.StringType()), T.StructField("year", T.IntegerType())])
    docs = spark.read.schema(schema).option("multiLine", multi_line).json(path).where(F.col("dimension") == dimension)
    return (docs.select("dimension", "year", F.explode("hits").alias("hit"))
            .select("dimension", "year", F.col("hit._id").alias("hit_id"), "hit._source.*"))


def scan_registry_hits(hits: DataFrame, dimension: str) -> DataFrame:
    """Registry hit rows as stored: ids, certificate, status and protection dates.

    All rows are kept, repeats included; text is neither trimmed nor re-cased.
    """
    return hits.select(
        "hit_id", "response_id",
        F.col("id").alias("application_id"),
        F.col(CERTIFICATE_FIELD[dimension]).alias("certificate_id"),
        F.col("status_permohonan").alias("status"),
        F.col("tanggal_dimulai_perlindungan").alias("date_begin"),
        F.col("tanggal_berakhir_perlindungan").alias("date_end"))


def keyword_year(keyword) -> F.Column:
    """The year of a request keyword: its last four characters as an integer."""
    return F.right(keyword, F.lit(4)).try_cast("int")


def response_slices(responses: DataFrame) -> DataFrame:
    """(response_id, dimension, year) of every response that carries records."""
    return (responses.where(F.col("total_value") > 0)
            .select("response_id", "dimension", keyword_year(F.col("keyword")).alias("year")))


def tagged_hits(patent_hits: DataFrame, trademark_hits: DataFrame, *columns: str) -> DataFrame:
    """Both hit tables as one, with a ``dimension`` column."""
    cols = ["hit_id", "response_id", *columns]
    return (patent_hits.select(F.lit(PATENT).alias("dimension"), *cols)
            .unionByName(trademark_hits.select(F.lit(TRADEMARK).alias("dimension"), *cols)))


def land_raw_responses(responses: DataFrame, patent_hits: DataFrame,
                       trademark_hits: DataFrame) -> DataFrame:
    """Responses with records, with their slice year and landed hit count.

    Hits are counted per (dimension, response) with a map-side partial
    aggregate, so a response with many hits never lands in one task whole.
    """
    counts = (tagged_hits(patent_hits, trademark_hits)
              .groupBy("dimension", "response_id")
              .agg(F.count(F.lit(1)).alias("hits")))
    kept = (responses.where(F.col("total_value") > 0)
            .select("response_id", "dimension",
                    keyword_year(F.col("keyword")).alias("year"), "keyword", "total_value"))
    return (kept.join(counts, ["dimension", "response_id"], "left")
            .select("response_id", "dimension", "year", "keyword", "total_value",
                    F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


def land_registry_responses(responses: DataFrame, patent_hits: DataFrame,
                            trademark_hits: DataFrame) -> DataFrame:
    """One row per landed hit whose response carries records, with its slice.

    Hits of unknown or empty responses are dropped; repeats stay.  The
    responses side is one row per request, so it is broadcast after a size
    check and the hit tables are never shuffled.
    """
    slices = small(response_slices(responses))
    hits = tagged_hits(patent_hits, trademark_hits, F.col("id").alias("application_id"))
    return (hits.join(slices, ["dimension", "response_id"])
            .select("dimension", "year", "response_id", "hit_id", "application_id"))
