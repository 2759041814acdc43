"""Jobs over a folder of tables: each applies one operator to all documents.

``documents`` holds ``doc_id`` and ``text``; ``labels`` marks some of them for
quality and toxicity; ``benchmark`` holds test items.  Models learn from a fixed
part of the rows only, so that the rest (``held_out``) shows how well they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kawasan.llm import (bpe, decontamination, languages, licenses, near_duplicates, periodic_runs, quality, repeated_bytes,
                         repeated_lines, shards, toxicity, whitening)
from kawasan.sources.tables import read_table, small

TOXIC = 0.5
LABEL_ROWS = 2_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def fold(parts: int) -> Column:
    """A fixed pseudo-random part, from 0, for each document id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_texts(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Texts with one of the labels, without the fifth held out.

    Up to ``LABEL_ROWS`` labels (16 bytes each) are broadcast, so that no text is
    shuffled; more are joined by id.
    """
    marks = read_table(spark, folder, "labels").select("doc_id", F.col(label).alias("label")) \
        .where((fold(5) != 0) & F.col("label").isNotNull())
    return documents(spark, folder).join(small(marks, LABEL_ROWS), "doc_id").select("text", "label")


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that earlier documents hold."""
    return repeated_lines.remove_repeated_lines(documents(spark, folder))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    marked = decontamination.find_passages(documents(spark, folder), read_table(spark, folder, "benchmark"), ["doc_id"])
    return marked.select("doc_id", F.col("n_words").cast("long"), "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                         "contaminated", "hit_spans")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being good text."""
    docs = documents(spark, folder)
    model = quality.fit_quality(labelled_texts(spark, folder, "quality"), docs)
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= quality.ACCEPT).cast("int").alias("predicted"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return shards.assign_shards(read_table(spark, folder, "documents").select("doc_id"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text decoded from them."""
    ranks = bpe.read_ranks(spark)
    tokens = bpe.decode(bpe.encode(documents(spark, folder), ranks, ["doc_id"]), ranks)
    return bpe.with_id_digest(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document declares."""
    return licenses.find_licenses(documents(spark, folder), keep=["doc_id"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.find_near_duplicates(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = languages.fit_languages(docs.where(fold(4) != 2))
    return languages.identify_languages(docs.select("doc_id", "text"), model, ["doc_id"]).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic."""
    model = toxicity.fit_toxicity(labelled_texts(spark, folder, "toxic"))
    return toxicity.score_toxicity(documents(spark, folder), model, ["doc_id"]).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text: their number, the strongest one, and digests of
    all runs and of the text without repetitions."""
    found = periodic_runs.collapse_periodic_runs(docs, ["doc_id"])
    best = periodic_runs.strongest_run(F.col("runs"))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding on the sixteen strongest uncorrelated axes."""
    return whitening.whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere too, and a digest of the rest."""
    found = repeated_bytes.remove_repeated_bytes(documents(spark, folder))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", F.col("n_bytes").cast("long"), n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
