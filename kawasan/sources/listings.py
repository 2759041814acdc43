"""Publication listing pages: target list, page counts and row extraction.

Landed listing pages are HTML.  Fields are cut with regular expressions over
the page text: a field is the text from its opening tag to the next ``<``, so
nested markup cuts it short and entities stay escaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kawasan.functions.text import SPACE, strip
from kawasan.sources.tables import small

RECORDS_PER_PAGE = 10

_TITLE = r'<a\b[^>]*\bclass="(?:[^"]*\s)?paper-link(?:\s[^"]*)?"[^>]*>([^<]*)'
_CELL = r'<td\b[^>]*\bclass="index-val uk-text-center"[^>]*>([^<]*)'
_INDEXER = r'<dd\b[^>]*\bclass="(?:[^"]*\s)?indexed-by(?:\s[^"]*)?"[^>]*>([^<]*)'
_CAPTION = r"<caption\b[^>]*>([^<]*)"


def clean_indexer(raw) -> F.Column:
    """Strip, turn `` |`` into ``;``, each tab, LF, CR into ``, ``, collapse space."""
    text = F.replace(strip(raw), F.lit(" |"), F.lit(";"))
    text = F.regexp_replace(text, "[\t\n\r]", ", ")
    return F.regexp_replace(text, rf"(?U){SPACE}+", " ")


def extract_listing_rows(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per title: position, title, indexer, quartile, citations.

    Titles, indexers and the alternating quartile/citation cells are paired by
    position; a missing piece gives null.  ``keep`` names page columns to carry.
    """
    parsed = pages.select(
        "page_id", *keep,
        F.regexp_extract_all("html", F.lit(_TITLE), 1).alias("titles"),
        F.regexp_extract_all("html", F.lit(_CELL), 1).alias("cells"),
        F.transform(F.regexp_extract_all("html", F.lit(_INDEXER), 1), clean_indexer)
        .alias("indexers"))
    rows = parsed.select("page_id", *keep, "cells", "indexers",
                         F.posexplode("titles").alias("position", "title"))
    i = F.col("position")
    return rows.select(
        "page_id", *keep, i.cast("int").alias("position"), "title",
        F.try_element_at("indexers", i + 1).alias("indexer"),
        F.try_element_at("cells", i * 2 + 1).alias("quartile"),
        F.try_element_at("cells", i * 2 + 2).alias("citations"))


def listing_page_counts(pages: DataFrame) -> DataFrame:
    """Record count from the last caption and the pages it implies.

    The count is the integer after the first colon of the last caption's text;
    no caption, no colon or no integer gives 0 records and 0 pages.
    """
    captions = F.regexp_extract_all("html", F.lit(_CAPTION), 1)
    last = F.try_element_at(captions, F.lit(-1))
    after_colon = F.when(last.contains(":"),
                         strip(F.regexp_extract(last, r"(?s)^[^:]*:(.*)$", 1)))
    count = F.when(after_colon.rlike(r"^[+-]?[0-9]+$"), after_colon.try_cast("long"))
    records = F.coalesce(count, F.lit(0)).cast("long")
    return pages.select("page_id", records.alias("records"),
                        F.ceil(records / RECORDS_PER_PAGE).cast("long").alias("pages"))


def parse_listing_targets(targets: DataFrame) -> DataFrame:
    """Distinct (afil_id, dept_id, is_university) from the target lines.

    ``<dept>_<afil>`` is a university department, a lone ``<afil>`` another
    institution; empty lines and lines of three or more pieces are ignored.
    """
    pieces = F.split(strip(F.col("value")), "_")
    n = F.size(pieces)
    first = F.try_element_at(pieces, F.lit(1))
    second = F.try_element_at(pieces, F.lit(2))
    parsed = targets.select(
        F.when(n == 2, second).when(n == 1, first).alias("afil_id"),
        F.when(n == 2, first).alias("dept_id"),
        (n == 2).alias("is_university"),
        ((n == 2) | ((n == 1) & (first != ""))).alias("valid"))
    return parsed.where("valid").drop("valid").distinct()


def select_listing_targets(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed pages of the listed targets; dept_id null matches an institution.

    The target list is bounded by the institution dictionary and broadcast
    after a size check; the pages are filtered by a semi join.
    """
    return target_pages(targets, pages).select(
        "page_id", "afil_id", "dept_id", F.col("dept_id").isNotNull().alias("is_university"))


def target_pages(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """The landed pages of the listed targets, whole."""
    wanted = small(parse_listing_targets(targets))
    cond = ((pages.afil_id == wanted.afil_id)
            & pages.dept_id.eqNullSafe(wanted.dept_id))
    return pages.join(wanted, cond, "left_semi")


def scrape_listing_publications(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Raw publication rows cut from the landed pages of the listed targets."""
    rows = extract_listing_rows(target_pages(targets, pages), "afil_id", "dept_id")
    return rows.select("afil_id", "dept_id", "page_id", "position",
                       "title", "indexer", "quartile", "citations")


def raw_file_name(afil_id, dept_id) -> F.Column:
    """``raw_pub_<afil>_<dept>.csv`` for a department, ``raw_pub_<afil>.csv`` else."""
    return F.when(dept_id.isNull(), F.concat(F.lit("raw_pub_"), afil_id, F.lit(".csv"))) \
        .otherwise(F.concat(F.lit("raw_pub_"), afil_id, F.lit("_"), dept_id, F.lit(".csv")))


def write_raw_publication_files(rows: DataFrame, path: str) -> None:
    """Write one headerless, unquoted TSV folder per target, named by its ids.

    Each target gets its own folder of part files, so a target holding a large
    share of the pages is still written by many tasks.  A target without rows
    writes nothing; re-running replaces only the targets written again.
    """
    out = rows.select(raw_file_name(F.col("afil_id"), F.col("dept_id")).alias("file"),
                      "page_id", "position", "title", "indexer", "quartile", "citations")
    (out.sortWithinPartitions("file", "page_id", "position")
     .drop("page_id", "position")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file")
     .option("sep", "\t").option("quote", "").option("escape", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "")
     .csv(path))
