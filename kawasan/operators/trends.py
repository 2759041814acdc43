"""How publications grow and how they are cited."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kawasan.functions.text import strip
from kawasan.operators.totals import TOTAL_TYPE


def growth_decomposition(totals: DataFrame) -> DataFrame:
    """Each region's yearly change, split into national growth, mix and its own part.

    ``totals`` holds publications by (year, level, region_id, region, class_id).
    ``nation_pace`` is what the region would have with the nation's growth, and
    ``class_pace`` with the national growth of each of its classes.  Years whose
    level has no totals in the year before give no rows.  Windows range over
    totals, whose number the region and class dictionaries bound.
    """
    cell = ["year", "level", "region_id", "class_id"]
    zero = F.lit(0).cast(TOTAL_TYPE)
    now = totals.select(*cell, "region", zero.alias("before"), F.col("total").alias("after"))
    last = totals.select((F.col("year") + 1).alias("year"), *cell[1:], "region",
                         F.col("total").alias("before"), zero.alias("after"))
    cells = now.union(last).groupBy(*cell, "region").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))

    def pace(*group: str):
        over = Window.partitionBy("year", "level", *group)
        before, after = (F.sum(c).over(over).cast("double") for c in ("before", "after"))
        return F.when(before > 0, F.col("before").cast("double") * after / before)

    regions = (cells.withColumn("class_pace", F.coalesce(pace("class_id"), F.lit(0.0)))
               .groupBy("year", "level", "region_id", "region")
               .agg(*[F.sum(c).cast(TOTAL_TYPE).alias(c) for c in ("before", "after")],
                    F.sum("class_pace").alias("class_pace")))
    level = Window.partitionBy("year", "level")
    return (regions.withColumn("nation_pace", pace())
            .withColumn("continued", (F.sum("before").over(level) > 0) & (F.sum("after").over(level) > 0))
            .where("continued")
            .select("year", "level", "region_id", "region", "before", "after", "nation_pace", "class_pace"))


def citation_impact(records: DataFrame) -> DataFrame:
    """Citations of each institution's papers, also against papers of the same year.

    Records that differ only in the department are one paper.  A citation text
    that is no whole number counts as 0.  ``expected`` is what the papers would
    have with their years' mean citations, and ``impact`` the ratio to it.

    Papers are first counted by number of citations.  The h-index follows from
    those counts, so an institution with very many papers stays a small group.
    """
    text = strip(F.col("citations"))
    cited = F.coalesce(F.when(text.rlike("^[0-9]+$"), text.try_cast("int")), F.lit(0))
    papers = records.drop("dept_id").distinct()
    counts = (papers.groupBy("afil_id", "year", cited.alias("cited"))
              .agg(F.count("*").alias("papers"), F.count_if(F.col("quartile") == "Q1").alias("q1_papers")))
    citations = F.col("cited").cast("long") * F.col("papers")
    means = counts.groupBy("year").agg((F.sum(citations) / F.sum("papers")).alias("mean"))
    values = (counts.join(means, "year").groupBy("afil_id", "cited")
              .agg(F.sum("papers").alias("papers"), F.sum("q1_papers").alias("q1_papers"),
                   F.sum(F.col("papers") * F.col("mean")).alias("expected")))
    as_cited = F.sum("papers").over(Window.partitionBy("afil_id").orderBy(F.desc("cited")))
    return (values.withColumn("h", F.least(F.col("cited").cast("long"), as_cited))
            .groupBy("afil_id")
            .agg(F.sum("papers").alias("papers"), F.sum(citations).alias("citations"),
                 F.max("h").cast("int").alias("h_index"), F.sum("q1_papers").alias("q1_papers"),
                 F.sum("expected").alias("expected"))
            .withColumn("impact", F.when(F.col("expected") > 0, F.col("citations") / F.col("expected"))))
