"""De-duplicated trademark records maintained from a stream of landed hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kawasan.operators import records
from kawasan.sources import registry
from kawasan.sources.tables import small


def landed_stream(spark: SparkSession, landing_dir: str, schema,
                  file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed Parquet files in ``landing_dir``.

    ``file_glob`` limits the stream to matching file names (for example one
    table's files in a shared landing folder).
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def landed_schema(spark: SparkSession, landing_dir: str, file_glob: str | None = None):
    """The schema of the files already landed (a stream needs it declared)."""
    reader = spark.read
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(landing_dir).schema


def trademark_record_stream(hits: DataFrame, responses: DataFrame) -> DataFrame:
    """Streaming registry records of landed trademark hits, de-duplicated.

    Each hit is projected and filtered as in batch; the slice year comes from its
    response.  Where ``responses`` is a stream too, a hit that lands before its
    response waits for it in the state store.  ``dropDuplicates`` keeps every
    distinct whole record there, so arrival order and late copies never change
    the result (no watermark may drop a late row's state).
    """
    years = responses.select("response_id", registry.keyword_year(F.col("keyword")).alias("year"))
    if not responses.isStreaming:
        years = small(years)
    recs = records.filter_complete_records(
        records.registry_records(hits, registry.TRADEMARK, "response_id"))
    cols = ["dimension", "year", *records.RECORD_COLUMNS]
    return (recs.join(years, "response_id")
            .select(F.lit(registry.TRADEMARK).alias("dimension"), "year", *records.RECORD_COLUMNS)
            .dropDuplicates(cols))


def start_trademark_records(spark: SparkSession, landing_dir: str, responses: DataFrame,
                            sink_dir: str, checkpoint_dir: str,
                            file_glob: str | None = None,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream writing new distinct records to a Parquet sink.

    ``responses`` is a table that is complete before its hits land, or a stream
    of responses (``landed_stream``) where it is not.
    The checkpoint holds the source offsets and the de-duplication state, and
    the file sink commits each batch exactly once, so a restart resumes
    without losing or doubling records.
    """
    hits = landed_stream(spark, landing_dir, landed_schema(spark, landing_dir, file_glob),
                         file_glob, max_files_per_trigger)
    writer = (trademark_record_stream(hits, responses).writeStream
              .format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink_dir)
