"""Removing passages of lines that appeared before, by winnowing line hashes.

A passage is a run of consecutive lines that together hold at least fifty
words.  For every line, the shortest such run ahead of it and behind it are its
windows; any repeated passage contains whole windows, in every copy the same
ones.  The smallest line hash of each window is its fingerprint:

1. Fingerprints that stand at one position only prove that their windows are
   unique, which clears almost all text after one narrow aggregation.
2. Windows around shared fingerprints are joined by fingerprint and content to
   their first occurrence in the collection.
3. The windows ahead and behind extend each match over all lines of the repeated
   passage; every occurrence but the first is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kawasan.llm.batches import column, without
from kawasan.session import materialize

WORDS = 50
ROW_KEY = ["row_id", "row_hash"]


def line_list(text: Column) -> Column:
    return F.split(text, "\n", -1)


def row_key(docs: DataFrame, id: str) -> list[Column]:
    """Identity of a document: its id and text, so exact row repeats are one document."""
    return [column(id).alias("row_id"), F.xxhash64(column("text")).alias("row_hash")]


def line_windows(docs: DataFrame, id: str, words: int) -> DataFrame:
    """Each line's windows: first and last line, fingerprint and content hash."""
    def entry(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r"))
        return F.struct(F.xxhash64(bare).alias("hash"), F.regexp_count(bare, F.lit(r"\S+")).alias("words"))

    entries = F.transform(line_list(column("text")), entry)
    texts = docs.where(column("text").isNotNull()).select(*row_key(docs, id), entries.alias("entries")) \
        .groupBy(*ROW_KEY).agg(F.first("entries").alias("entries"))
    lines = texts.select(
        *ROW_KEY, F.aggregate("entries", F.lit(0).cast("long"), lambda n, e: n + e["words"]).alias("total"),
        F.posexplode("entries").alias("line", "entry")).select("*", "entry.*").drop("entry").where("words > 0")
    document = Window.partitionBy(*ROW_KEY)
    lines = lines.withColumn("end", F.sum("words").over(document.orderBy("line"))) \
        .withColumn("start", F.col("end") - F.col("words"))
    here = F.struct("line", "hash")
    ahead = F.when(F.col("start") + words <= F.col("total"),
                   F.collect_list(here).over(document.orderBy("start").rangeBetween(0, words - 1)))
    behind = F.when(F.col("end") >= words,
                    F.collect_list(here).over(document.orderBy("end").rangeBetween(1 - words, 0)))
    runs = lines.select(*ROW_KEY, ahead.alias("ahead"), behind.alias("behind")) \
        .select(*ROW_KEY, F.explode(F.array_distinct(F.array("ahead", "behind"))).alias("run")).where("run is not null")
    hashes = F.col("run.hash")
    return runs.select(*ROW_KEY, F.get("run.line", F.lit(0)).alias("first"), F.element_at("run.line", -1).alias("last"),
                       F.array_min(hashes).alias("fingerprint"), F.xxhash64(hashes).alias("content"))


def repeated_runs(docs: DataFrame, id: str = "doc_id", words: int = WORDS) -> DataFrame:
    """Runs of lines that appeared before: the document, first and last line, and
    the id of the document where the run first stands (``origin``)."""
    windows = materialize(line_windows(docs, id, words))
    position = F.struct(*ROW_KEY, "first", "last")
    shared = windows.groupBy("fingerprint").agg(F.min(position).alias("low"), F.max(position).alias("high")) \
        .where("low < high").select("fingerprint")
    matched = windows.join(shared, "fingerprint", "left_semi")
    origin = matched.groupBy("fingerprint", "content").agg(F.min(position).alias("origin"), F.count("*").alias("copies")) \
        .where("copies > 1").drop("copies")
    same_document = F.col("row_id").eqNullSafe(F.col("origin.row_id")) & (F.col("row_hash") == F.col("origin.row_hash"))
    # A run that overlaps its own first occurrence is part of it.
    later = ~same_document | (F.col("first") > F.col("origin.last"))
    return matched.join(origin, ["fingerprint", "content"]).where(later) \
        .select(*ROW_KEY, "first", "last", F.col("origin.row_id").alias("origin"))


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", words: int = WORDS) -> DataFrame:
    """Delete every passage of ``words`` words or more that appeared before.

    Documents are ordered by id (null first; ties by text hash), and the first
    occurrence stays.  Lines are compared without white space at their ends;
    blank lines neither match nor break a passage.  Adds ``removed_lines``
    (positions from 0, in order) and ``origins`` (ids of the documents that hold
    the first occurrences); columns of those names are replaced.  A text that
    repeats as a whole becomes empty; null stays null; every row stays.
    """
    cuts = repeated_runs(docs, id, words).groupBy(*ROW_KEY).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))).alias("removed_lines"),
        F.array_sort(F.collect_set("origin")).alias("origins"))
    kept = without(docs, ["removed_lines", "origins"])
    keyed = docs.select(F.struct(*(column(c) for c in kept)).alias("document"), column("text").alias("text"), *row_key(docs, id))
    found = keyed.alias("d").join(cuts.alias("c"), F.col("d.row_id").eqNullSafe(F.col("c.row_id"))
                                  & (F.col("d.row_hash") == F.col("c.row_hash")), "left")
    lines = line_list(F.col("d.text"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed_lines"))
    text = F.when(F.col("removed_lines").isNull(), F.col("d.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    none = F.array()
    return found.select(
        *(text.alias(c) if c.lower() == "text" else F.col("document.`" + c.replace("`", "``") + "`") for c in kept),
        F.coalesce("removed_lines", none.cast("array<int>")).alias("removed_lines"),
        F.coalesce("origins", F.array().cast(cuts.schema["origins"].dataType)).alias("origins"))
