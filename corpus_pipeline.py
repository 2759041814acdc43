"""From collected documents to training tokens, in five stages.

Each stage is a function of (spark, docs, folder): ``docs`` is what the stage
before has kept, with the columns of the ``documents`` table, and ``folder``
holds the labels and benchmark items.  Every stage but the last returns documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kawasan.llm import bpe, decontamination, near_duplicates, quality, repeated_lines
from kawasan.llm.queries import labelled_texts
from kawasan.session import checkpoint_dir
from kawasan.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit_quality(labelled_texts(spark, folder, "quality"), docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages of lines that earlier documents hold, and documents of which no word is left."""
    return repeated_lines.remove_repeated_lines(docs).where(F.col("text").rlike(r"\S")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat benchmark items to a twentieth or more."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = bpe.read_ranks(spark)
    decoded = bpe.decode(bpe.encode(docs, ranks, ["doc_id"]), ranks)
    return decoded.select("doc_id", "token_ids", decoded.decoded.cast("string").alias("text"))


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    What each stage keeps is stored as a table in the shared checkpoint folder
    and read back, so a lost executor costs no more than the stage at work.
    """
    docs = read_table(spark, folder, "documents")
    store = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{store}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
