"""Subject classes of publications, learned from classified titles and publishers.

A naive Bayes model over hashed words.  Classified rows are dealt into folds by
their title; a row is judged by the counts of all other folds, so neither its own
class nor that of a paper listed again under the same title can reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words share this many counters, so the model's size depends on the number of
# classes only: a million counters of 8 bytes for each 64 classes.
BUCKETS = 16_384
FOLDS = 5
SMOOTHING = 0.02


def word_buckets(title: Column, publisher: Column) -> Column:
    """The counters of a title's words and of its publisher."""
    words = F.filter(F.split(F.lower(F.coalesce(title, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    source = F.array_compact(F.array(F.concat(F.lit("from "), F.lower(publisher))))
    return F.transform(F.concat(words, source), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def class_evidence(counts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probabilities of words by class, and of the classes, from counts."""
    words = np.log(counts + SMOOTHING) - np.log(counts.sum(axis=0) + SMOOTHING * BUCKETS)
    with np.errstate(divide="ignore"):
        return words.astype(np.float32), np.log(rows)


def classify_subjects(publications: DataFrame) -> DataFrame:
    """Add ``predicted``, the likeliest class of every publication, to pub_id and class.

    A row of unknown class is judged by all classified rows.  Ties go to the first
    class in order.  A class that no other title has cannot be predicted for its
    own row; if no other fold holds any class, the first class in order is given.
    Without any classified row ``predicted`` is null.
    """
    fold = F.when(F.col("class").isNotNull(), F.pmod(F.xxhash64("title"), F.lit(FOLDS)).cast("int")).otherwise(FOLDS)
    rows = publications.select("pub_id", "class", fold.alias("fold"), word_buckets(F.col("title"), F.col("publisher")).alias("words"))
    known = rows.where("class is not null")
    sizes = known.groupBy("fold", "class").count().collect()
    names = sorted({row["class"] for row in sizes})
    if not names:
        return rows.select("pub_id", "class", F.lit(None).cast("string").alias("predicted"))
    place = {name: i for i, name in enumerate(names)}
    held = np.zeros((FOLDS + 1, len(names)))
    counts = np.zeros((FOLDS + 1, BUCKETS, len(names)), np.float32)
    for row in sizes:
        held[row.fold, place[row["class"]]] = row["count"]
    for row in known.select("fold", "class", F.explode("words").alias("word")).groupBy("fold", "class", "word").count().toLocalIterator():
        counts[row.fold, row.word, place[row["class"]]] = row["count"]
    # The last, empty fold is left out for rows of unknown class: they see everything.
    models = [class_evidence(counts.sum(axis=0) - counts[f], held.sum(axis=0) - held[f]) for f in range(FOLDS + 1)]
    shared = publications.sparkSession.sparkContext.broadcast((names, models))

    def judge(batches):
        names, models = shared.value
        for batch in batches:
            best = []
            for fold, words in zip(batch.column(2).to_pylist(), batch.column(3)):
                evidence, prior = models[fold]
                best.append(names[int(np.argmax(prior + evidence[words.values.to_numpy()].sum(axis=0, dtype=float)))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(best, pa.string())], ["pub_id", "class", "predicted"])

    schema = rows.select("pub_id", "class", F.lit("").alias("predicted")).schema
    return rows.mapInArrow(judge, schema)
