"""What the landings themselves tell: requests still to fetch, and status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kawasan.operators.records import KEYWORD_PREFIXES
from kawasan.sources.registry import tagged_hits
from kawasan.sources.tables import small

REQUEST = ["dimension", "keyword", "date_from", "date_to"]


def request_plan(spark, first_year: int = 2000, last_year: int = 2018) -> DataFrame:
    """Every registry request of the crawl: keyword prefix and year, by month.

    Windows run from a month's first to its last day; February's always ends on
    the 28th, as the crawler asks for it.
    """
    prefixes = spark.createDataFrame(
        [(d, p) for d, listed in KEYWORD_PREFIXES.items() for p in listed],
        "dimension string, prefix string")
    months = (prefixes
              .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
              .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    start = F.make_date("year", "month", F.lit(1))
    end = F.when(F.col("month") == 2, F.date_add(start, 27)).otherwise(F.last_day(start))
    return months.select("dimension", "year",
                         F.concat("prefix", F.col("year").cast("string")).alias("keyword"),
                         F.date_format(start, "yyyy-MM-dd").alias("date_from"),
                         F.date_format(end, "yyyy-MM-dd").alias("date_to"))


def registry_crawl_backlog(responses: DataFrame, patent_hits: DataFrame,
                           trademark_hits: DataFrame) -> DataFrame:
    """Planned requests without an answer, or whose landed hits fall short of it.

    Of several answers to a request the latest counts.  Distinct applications are
    counted per response, so hits that landed twice do not hide missing ones.
    """
    latest = F.max_by(F.struct("response_id", F.col("total_value").alias("reported")),
                      F.struct("landed_at", "response_id"))
    answers = (responses.groupBy(*REQUEST).agg(latest.alias("answer"))
               .select(*REQUEST, "answer.*"))
    landed = (tagged_hits(patent_hits, trademark_hits, "id")
              .select("dimension", "response_id", "id").distinct()
              .groupBy("dimension", "response_id").agg(F.count("id").alias("landed")))
    checked = (small(request_plan(responses.sparkSession)).join(answers, REQUEST, "left")
               .join(landed, ["dimension", "response_id"], "left"))
    missing = F.col("response_id").isNull()
    found = F.when(~missing, F.coalesce("landed", F.lit(0)))
    return (checked.where(missing | (found < F.col("reported")))
            .select("dimension", "year", "keyword", "date_from", "date_to",
                    F.when(missing, "missing").otherwise("incomplete").alias("reason"),
                    "reported", found.cast("long").alias("landed")))


def application_status_history(patent_hits: DataFrame, trademark_hits: DataFrame) -> DataFrame:
    """One row per run of landings in which an application kept its status.

    Landings are put in order of their landing time, so late files change
    nothing.  The last version of an application has no ``valid_to``.
    """
    application = ["dimension", "application_id"]
    hits = tagged_hits(patent_hits, trademark_hits, F.col("id").alias("application_id"),
                       F.col("status_permohonan").alias("status"), "landed_at")
    landings = Window.partitionBy(*application).orderBy("landed_at", "hit_id")
    changed = ((F.row_number().over(landings) == 1)
               | ~F.lag("status").over(landings).eqNullSafe(F.col("status")))
    numbered = hits.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(
            landings.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    versions = (numbered.groupBy(*application, "version")
                .agg(F.min("status").alias("status"), F.min("landed_at").alias("valid_from"),
                     F.count(F.lit(1)).alias("landings")))
    following = F.lead("valid_from").over(Window.partitionBy(*application).orderBy("version"))
    return versions.select(*application, "version", "status", "valid_from",
                           following.alias("valid_to"), "landings")
