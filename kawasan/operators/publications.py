"""Publication records from landed raw publication lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.functions.records import parse_indexer
from kawasan.functions.text import strip
from kawasan.sources.stage import lineage
from kawasan.sources.tables import built_once

PUBLICATION_COLUMNS = ["title", "type", "quartile", "citations", "publisher", "year",
                       "afil_id", "dept_id"]


def repair_publication_rows(lines: DataFrame) -> DataFrame:
    """Repair lines to four fields: title, indexer, quartile, citations.

    Lines are stripped and split on tab; empty lines are skipped.  Four pieces
    pass; three get the title ``-``; any other count is rejected with null
    fields, so a malformed line is quarantined instead of failing the job.
    """
    stripped = built_once(lines.select("line_id", "file_name", strip(F.col("line")).alias("text")), "text")
    split = built_once(stripped.where(F.col("text") != "")
                       .select("line_id", "file_name", F.split("text", "\t").alias("pieces")), "pieces")
    pieces = F.col("pieces")
    n = F.size(pieces)
    p = (lambda i: F.try_element_at(pieces, F.lit(i)))
    ok = (n == 3) | (n == 4)
    return split.select(
        "line_id", "file_name",
        F.when(n == 4, p(1)).when(n == 3, F.lit("-")).alias("title"),
        F.when(n == 4, p(2)).when(n == 3, p(1)).alias("indexer"),
        F.when(n == 4, p(3)).when(n == 3, p(2)).alias("quartile"),
        F.when(n == 4, p(4)).when(n == 3, p(3)).alias("citations"),
        F.when(ok, "ok").otherwise("rejected").alias("status"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The rejected lines, whole, for inspection."""
    text = strip(F.col("line"))
    return lines.where((text != "") & ~F.size(F.split(text, "\t")).isin(3, 4))


def publication_rows(lines: DataFrame) -> DataFrame:
    """Repaired lines with the indexer parsed and the file-name ids attached."""
    repaired = repair_publication_rows(lines).where(F.col("status") == "ok")
    afil, dept = lineage(F.col("file_name"))
    idx = F.col("parsed")
    return built_once(repaired.withColumn("parsed", parse_indexer(F.col("indexer"))), "parsed").select(
        "line_id", "title", idx["type"].alias("type"), "quartile", "citations",
        idx["publisher"].alias("publisher"), idx["year"].alias("year"),
        afil.alias("afil_id"), dept.alias("dept_id"), "indexer",
        idx["date"].alias("date"))


def publications_for_year(lines: DataFrame, years=None) -> DataFrame:
    """Publication records whose indexer year is in ``years`` (None: any year).

    A null year is never kept.  Lines without the digits of a requested year are
    left out before they are parsed; removing ``amp;`` may join digits.
    """
    if years is not None:
        digits = [F.col("line").contains(text) for text in ("amp;", *(str(abs(year)) for year in years))]
        lines = lines.where(reduce(or_, digits))
    rows = publication_rows(lines).where(F.col("year").isNotNull())
    if years is not None:
        rows = rows.where(F.col("year").isin(list(years)))
    return rows.select("line_id", *PUBLICATION_COLUMNS)


def aggregate_publication_records(lines: DataFrame, years=None) -> DataFrame:
    """Distinct whole publication records for the requested years."""
    return publications_for_year(lines, years).select(*PUBLICATION_COLUMNS).distinct()
