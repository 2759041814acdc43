"""Near-duplicate documents by b-bit MinHash.

Texts are sets of five-word shingles, linked when they share three quarters of
their joint shingles.  Each set is reduced to the minima of many hash functions:

1. Texts with equal sets form a class, and only its first document goes on.
2. Minima are cut into bands; documents that agree in a whole band meet in a
   bucket.  All members are compared with the bucket's first document, so a
   large group of copies costs as many pairs as it has members.
3. Members that are still in different components are then compared with each
   other on their full sets, one block of texts with another.
4. A pair from the second step is first judged by the four low bits of its minima:
   the share that is equal, corrected for chance agreement, estimates the likeness.
   Pairs near or above the threshold are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kawasan.llm.batches import add_from_text, column
from kawasan.llm.components import connected_components
from kawasan.llm.copies import join_contents
from kawasan.llm.shingles import mix, shingle_sets
from kawasan.session import materialize

# Two sets at the threshold agree in none of the bands about twice in a million pairs.
BANDS, ROWS = 48, 5
MINIMA = BANDS * ROWS
# Sets are linked when 100 * shared shingles >= PERCENT * joint shingles.
PERCENT = 75
BITS = 4
# Texts of one bucket that are compared at once with as many others.
BLOCK = 64
# At the threshold the estimate has a standard error of 0.03; pairs are dropped
# only when it lies five such errors below.
ESTIMATE_MARGIN = 0.15

SCALE = (mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
SHIFT = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) << np.uint64(20)).astype(np.uint32)
BAND_NUMBER = np.arange(BANDS, dtype=np.uint64)
MINIMUM_NUMBER = np.arange(MINIMA, dtype=np.uint64) << np.uint64(32)
BAND_SCALE = mix(np.arange(1001, 1001 + ROWS, dtype=np.uint64)) | np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    out = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 256):
        np.minimum(out, (low[start:start + 256] * SCALE + SHIFT).min(axis=0), out=out)
    return out


def sketch(shingles: np.ndarray) -> tuple:
    """(set size, digest of the whole set, band keys, packed low bits of the minima)."""
    if not len(shingles):
        return 0, None, None, None
    low = minima(shingles).astype(np.uint64)
    keys = mix(low.reshape(BANDS, ROWS) @ BAND_SCALE + BAND_NUMBER)
    bits = (mix(low + MINIMUM_NUMBER) & np.uint64(15)).astype(np.uint8)
    return (len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
            keys.view(np.int64), (bits[::2] << 4 | bits[1::2]).view(np.int64))


def sketches(docs: DataFrame, id: str) -> DataFrame:
    def build():
        return lambda texts: list(zip(*map(sketch, shingle_sets(texts))))

    new = "n_shingles long, set_digest binary, bands array<long>, bits array<long>"
    return add_from_text(docs.select(column(id).alias("id"), column("text").alias("text")), build, new, ["id"])


def estimate(a: Column, b: Column) -> Column:
    """Likeness of two sets from their packed bits, corrected for chance agreement."""
    def differing(i: int) -> Column:
        bits = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    equal = 1 - sum((differing(i) for i in range(MINIMA * BITS // 64)), F.lit(0)) / MINIMA
    chance = 1 / 2**BITS
    return (equal - chance) / (1 - chance)


def may_link(a: str, b: str) -> Column:
    """Whether two sketches can belong to linked sets, by size and by estimate."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b)) & (
        estimate(F.col(f"{a}.bits"), F.col(f"{b}.bits")) >= PERCENT / 100 - ESTIMATE_MARGIN)


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def run(batches):
        for batch in batches:
            linked = []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                a, b = shingle_sets([text_a.as_py(), text_b.as_py()])
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(run, pairs.select("a", "b").schema)


def still_apart(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of buckets that no chain of links has joined into one component yet."""
    placed = crowded.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return materialize(placed.join(mixed.select("key"), "key"))


def blocks(members: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """The members of each bucket with their texts, in lists of about ``BLOCK``."""
    counts = members.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return members.join(counts, "key").join(texts, "id") \
        .groupBy("key", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")) \
        .agg(F.collect_list(F.struct("id", "root", "text")).alias(name)).drop("part")


def links_across(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """The links (a, b) between members of one bucket that are in different components.

    All but the members of a bucket's largest component are compared with every
    member, one block of texts with another, so that only links become rows.
    """
    largest = apart.groupBy("key", "root").agg(F.count("*").alias("members")) \
        .groupBy("key").agg(F.max_by("root", F.struct("members", "root")).alias("main"))
    few = apart.join(largest, "key").where("root != main").drop("main")
    schema = apart.select(F.col("id").alias("a"), F.col("id").alias("b")).schema

    def compare(batches):
        for batch in batches:
            found = []
            for row in range(len(batch)):
                some, every = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                sets = shingle_sets([member["text"] for member in every])
                sizes = np.array([len(s) for s in sets])
                values, place = np.unique(np.concatenate(sets), return_inverse=True)
                starts = np.cumsum(sizes) - sizes
                for member, own in zip(some, shingle_sets([member["text"] for member in some])):
                    shared = np.add.reduceat(np.isin(values, own, assume_unique=True)[place].astype(np.int64), starts)
                    for other in np.flatnonzero(100 * shared >= PERCENT * (len(own) + sizes - shared)).tolist():
                        if every[other]["root"] != member["root"]:
                            found.append(sorted((member["id"], every[other]["id"])))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["a", "b"])

    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(field.dataType) for field in schema]
    return blocks(few, texts, "some").join(blocks(apart, texts, "every"), "key").select("some", "every") \
        .mapInArrow(compare, schema).distinct()


def find_near_duplicates(docs: DataFrame, id: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links reach, and ``kept`` marks the
    document of that id.  Null, empty and blank texts have no shingles, are
    linked with nothing and kept.  A row without an id is kept, with a null
    component.  Rows that repeat an id count as one document: their links are
    joined, and each row is returned.
    """
    drawn = materialize(sketches(docs, id))
    filled = drawn.where("id is not null and n_shingles > 0")
    classes = materialize(filled.groupBy("set_digest").agg(F.min("id").alias("rep"), F.count("*").alias("copies")))
    first = classes.select(F.col("rep").alias("id"), "set_digest")
    reps = filled.join(first, ["id", "set_digest"], "left_semi").select("id", "bands")

    buckets = reps.select("id", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center < last")
    crowded = materialize(buckets.join(shared.select("key", "center"), "key"))

    involved = crowded.select("id").distinct()
    texts = materialize(docs.select(column(id).alias("id"), column("text").cast("string").cast("binary").alias("text"))
                        .join(involved, "id", "left_semi"))
    marks = materialize(drawn.select("id", "n_shingles", "bits").join(involved, "id", "left_semi"))

    spokes = crowded.where("id > center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    likely = spokes.join(marks.alias("x"), F.col("a") == F.col("x.id")) \
        .join(marks.alias("y"), F.col("b") == F.col("y.id")).where(may_link("x", "y")).select("a", "b")
    roots = connected_components(materialize(confirm(likely, texts)))

    more = materialize(links_across(still_apart(crowded, roots).select("key", "id", "root"), texts))
    if not more.isEmpty():
        roots = connected_components(roots.toDF("a", "b").union(more))

    blank = drawn.where("id is null or n_shingles = 0").select("id", "n_shingles", F.col("id").alias("rep"))
    found = join_contents(filled.select("id", "n_shingles", "set_digest"), classes, ["set_digest"]) \
        .select("id", "n_shingles", "rep").union(blank).join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.coalesce("root", "rep")
    return found.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id") -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    The document with the smallest id stays, with all rows that repeat its id;
    rows without an id, and texts without words, all stay as well.
    """
    dropped = find_near_duplicates(docs, id).where("not kept").select(column(id).alias("dropped")).distinct()
    same = F.col("document." + "`" + id.replace("`", "``") + "`") == F.col("dropped")
    return docs.select(F.struct(*(column(c) for c in docs.columns)).alias("document")).join(dropped, same, "left_anti") \
        .select("document.*")
