"""Keep stored reports current as landed data arrives.

RCA and complexity are not additive, so an arriving batch cannot be merged
into a stored report.  Instead each micro-batch only names the slices it
touches; those slices are recomputed in full from the landed tables and their
stored reports replaced.  Replacing a slice is idempotent, so a batch replayed
after a failure leaves the same state, and the final state equals a full run.

A hit's slice is known only from its response.  Responses are watched too, so
whichever of the two lands later has the slice recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kawasan.operators.publications import publication_rows
from kawasan.plans import pipeline
from kawasan.sources import registry
from kawasan.sources.tables import small
from kawasan.streaming.records import landed_schema, landed_stream


@dataclass
class LandingFolder:
    """A folder (and optional file-name glob) where one table's files land."""

    path: str
    file_glob: str | None = None


def arrivals(patent_hits: DataFrame, trademark_hits: DataFrame,
             publication_lines: DataFrame, responses: DataFrame) -> DataFrame:
    """(dimension, response_id, year) of each arriving row, from streams of the
    four tables.  The year of a hit is null, as only its response tells it."""
    hits = [rows.select(F.lit(dimension).alias("dimension"), "response_id",
                        F.lit(None).cast("int").alias("year"))
            for dimension, rows in ((registry.PATENT, patent_hits),
                                    (registry.TRADEMARK, trademark_hits))]
    answered = responses.select("dimension", "response_id",
                                registry.keyword_year(F.col("keyword")).alias("year"))
    papers = publication_rows(publication_lines).select(
        F.lit(pipeline.PUBLICATION).alias("dimension"),
        F.lit(None).cast(responses.schema["response_id"].dataType).alias("response_id"), "year")
    return hits[0].unionByName(hits[1]).unionByName(answered).unionByName(papers)


def touched_slices(batch: DataFrame, responses: DataFrame) -> list[tuple[str, int]]:
    """The slices of arrived rows by the responses landed so far: at most three
    dimensions times the years.  A hit still without a response names none."""
    known = small(responses.select("dimension", "response_id",
                                   registry.keyword_year(F.col("keyword")).alias("answered")))
    slices = (batch.distinct().join(known, ["dimension", "response_id"], "left")
              .select("dimension", F.coalesce("year", "answered").alias("year"))
              .where(F.col("year").isNotNull()).distinct())
    return sorted((r["dimension"], r["year"]) for r in slices.collect())


def refresh_reports(spark: SparkSession, patents: LandingFolder, trademarks: LandingFolder,
                    publications: LandingFolder, responses: LandingFolder,
                    load_landed: Callable[[], pipeline.Landed],
                    count_path: str, complexity_path: str, checkpoint_dir: str,
                    available_now: bool = True,
                    options: pipeline.ResolveOptions | None = None,
                    listings: LandingFolder | None = None) -> StreamingQuery:
    """Start the refresh stream.

    Each micro-batch collects its distinct touched slices, never the rows, and
    reruns those slices from ``load_landed()``, leaving all other slices out before
    resolution.  It must read the tables anew at each call.  Pass the folder of the
    listing pages as ``listings`` if full runs include their publications.
    """
    def stream(folder: LandingFolder) -> DataFrame:
        schema = landed_schema(spark, folder.path, folder.file_glob)
        return landed_stream(spark, folder.path, schema, folder.file_glob)

    lines = stream(publications)
    if listings is not None:
        lines = pipeline.publication_lines(
            replace(load_landed(), publication_lines=lines, listing_pages=stream(listings)), True)
    arrived = arrivals(stream(patents), stream(trademarks), lines, stream(responses))

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        landed = load_landed()
        wanted = touched_slices(batch, landed.registry_responses)
        if wanted:
            pipeline.run_slices(landed, count_path, complexity_path, wanted, options,
                                listings is not None)

    writer = (arrived.writeStream.foreachBatch(refresh)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
