"""Removing byte strings that stand in the collection more than once.

Every string of ``length`` bytes that starts in two places is removed from both,
wherever it stands.  Positions are ranked by the bytes that follow them, first
over half the length and then over all of it, and leave as soon as their rank is
unique, as in suffix sorting by prefix doubling.  Three measures keep the sort
small:

1. A rank is a hash of the bytes it stands for, so it needs no global numbering.
2. Neighbouring positions go as one range while they can.  The range belongs to
   an anchor: the half-length string with the smallest hash in each of its
   windows, which is at the same place in every copy.
3. A range whose common bytes stand nowhere else holds no repeat; a range that
   stands elsewhere as a whole holds nothing else.  Only the few ranges between
   (at the ends of repeated passages) are split, in the end to single positions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kawasan.llm.batches import add_from_text, column, without
from kawasan.llm.shingles import BYTE_BASE, mix, powers
from kawasan.session import materialize

LENGTH = 400
# Positions in the ranges of the second and of the last step.
STEPS = 16, 1
# Positions of a text that are hashed at once.
CHUNK = 1 << 18
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
LOW = np.uint64((1 << 32) - 1)
# What tells one text from another: the id and a hash of the text.
ROW = ["row_id", "row_text"]
RANGE = "start int, stop int, anchor int, part long, whole long"
RANGE_FIELDS = ["start", "stop", "anchor", "part", "whole"]


class Ranks:
    """Hashes of any string within one piece of text."""

    def __init__(self, size: int):
        self.scale = powers(BYTE_BASE, size + 1)
        self.unscale = powers(pow(BYTE_BASE, -1, 1 << 64), size + 1)

    def read(self, piece: bytes) -> None:
        self.sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[np.frombuffer(piece, np.uint8)] * self.scale[:len(piece)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.unscale[start])

    def paired(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The rank of a string from the ranks of its two parts."""
        return mix(self.of(start, middle) * np.uint64(BYTE_BASE) + self.of(middle, end))


def anchored(ranks: Ranks, size: int, length: int) -> tuple[np.ndarray, ...]:
    """(start, stop, anchor) of the ranges of windows that share an anchor."""
    half = length // 2
    places = np.arange(size - half + 1)
    low = ranks.of(places, places + half) & ~LOW | places.astype(np.uint64)
    reach, width = 1, length - half + 1
    while reach < width:
        step = min(reach, width - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    anchor = (low & LOW).astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    return start, np.append(start[1:], len(anchor)) - 1, anchor[start]


def halves(ranks: Ranks, start: np.ndarray, stop: np.ndarray, length: int) -> np.ndarray:
    return ranks.paired(start, start + length // 2, stop + length)


def split(start: np.ndarray, stop: np.ndarray, anchor: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    """Cut ranges at multiples of ``step`` before their anchors: start, stop, anchor and first possible start."""
    first, last = (anchor - stop) // step, (anchor - start) // step
    count = last - first + 1
    source = np.repeat(np.arange(len(start)), count)
    cell = first[source] + np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    lowest = anchor[source] - cell * step - step + 1
    return np.maximum(start[source], lowest), np.minimum(stop[source], lowest + step - 1), anchor[source], lowest


def listed(parts: list[list[np.ndarray]], ends: list[int]) -> pa.ListArray:
    """One list of ranges for each text."""
    kinds = [np.int32] * 3 + [np.int64] * 2
    values = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64) for i in range(5)]
    arrays = [pa.array(v.view(k) if v.dtype == np.uint64 else v.astype(k)) for v, k in zip(values, kinds)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, RANGE_FIELDS))


def unpack(packed: pa.Scalar, size: pa.Scalar) -> bytes:
    return pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True)


def pack(texts: DataFrame, keep: list[str]) -> DataFrame:
    """The texts compressed, to be shuffled in this form."""
    def build():
        return lambda texts: ([pa.compress(t or b"", "zstd", asbytes=True) for t in texts], [len(t or b"") for t in texts])

    return add_from_text(texts, build, "packed binary, n_bytes int", keep)


def join_rows(texts: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join texts to one list per text; ids may be null."""
    others = lists.withColumnsRenamed({"row_id": "other_id", "row_text": "other_text"})
    return texts.join(others, F.col("row_id").eqNullSafe(F.col("other_id")) & (F.col("row_text") == F.col("other_text")), how) \
        .drop("other_id", "other_text")


def first_ranges(texts: DataFrame, length: int) -> DataFrame:
    """The ranges of every text."""
    def build():
        ranks = Ranks(CHUNK + length)

        def find(texts):
            parts, ends, count = [], [0], 0
            for text in texts:
                for base in range(0, len(text) - length + 1, CHUNK):
                    piece = text[base:base + CHUNK + length - 1]
                    ranks.read(piece)
                    start, stop, anchor = anchored(ranks, len(piece), length)
                    parts.append([start + base, stop + base, anchor + base,
                                  ranks.of(anchor, anchor + length // 2), halves(ranks, start, stop, length)])
                    count += len(start)
                ends.append(count)
            return (listed(parts, ends),)
        return find

    return add_from_text(texts.where(F.octet_length("text") >= length), build, f"ranges array<struct<{RANGE}>>", ROW) \
        .select(*ROW, F.inline("ranges"))


def judge(ranges: DataFrame) -> DataFrame:
    """Ranges that repeat as a whole (``repeated``) or must be split (``undecided``).

    Ranges with common bytes are split if one of them has no equal.  Of equal
    ranges only one is split, which speaks for all others.
    """
    place = F.xxhash64(*ROW, "start")
    groups = ranges.groupBy("part", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("speaker"))
    common = groups.groupBy("part").agg(F.count("speaker").alias("kinds"), F.min("copies").alias("fewest")) \
        .select("part", ((F.col("kinds") > 1) & (F.col("fewest") == 1)).alias("mixed"))
    shared = groups.join(common, "part").where("copies > 1 or mixed")
    return ranges.join(shared, ["part", "whole"]).select(
        *ROW, "start", "stop", "anchor", (F.col("copies") > 1).alias("repeated"),
        (F.col("mixed") & (place == F.col("speaker"))).alias("undecided")).where("repeated or undecided")


def grouped(ranges: DataFrame) -> DataFrame:
    """One row per text with its ranges."""
    return ranges.groupBy(*ROW).agg(F.sort_array(F.collect_list(F.struct("start", "stop", "anchor"))).alias("old"))


def excerpts(texts: DataFrame, undecided: DataFrame, length: int) -> DataFrame:
    """Compressed texts in which only the bytes of undecided ranges are left; the others are zero."""
    source = join_rows(pack(texts, ROW), grouped(undecided), "inner").select(*ROW, "n_bytes", "packed", "old")

    def blank(batches):
        for batch in batches:
            out = []
            for size, packed, old in zip(*batch.columns[2:]):
                text, left = unpack(packed, size), bytearray(size.as_py())
                start, stop, _ = (f.to_pylist() for f in old.values.flatten())
                for first, last in zip(start, stop):
                    left[first:last + length] = text[first:last + length]
                out.append(pa.compress(bytes(left), "zstd", asbytes=True))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.binary())], [*ROW, "n_bytes", "packed"])

    return source.mapInArrow(blank, source.drop("old").schema)


def split_ranges(texts: DataFrame, undecided: DataFrame, step: int, length: int) -> DataFrame:
    """The undecided ranges cut into ranges of at most ``step`` positions."""
    source = join_rows(texts, grouped(undecided), "inner").select(*ROW, "n_bytes", "packed", "old")

    def cut(batches):
        ranks = Ranks(CHUNK + length)
        for batch in batches:
            parts, ends, count = [], [0], 0
            for size, packed, old in zip(*batch.columns[2:]):
                text = unpack(packed, size)
                old = [f.to_numpy().astype(np.int64) for f in old.values.flatten()]
                for base in np.unique(old[0] // CHUNK * CHUNK).tolist():
                    ranks.read(text[base:base + CHUNK + length - 1])
                    here = old[0] // CHUNK * CHUNK == base
                    start, stop, anchor, lowest = split(*(f[here] - base for f in old), step)
                    parts.append([start + base, stop + base, anchor + base,
                                  ranks.of(lowest + step - 1, lowest + length), halves(ranks, start, stop, length)])
                    count += len(start)
                ends.append(count)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], listed(parts, ends)], [*ROW, "ranges"])

    schema = T.StructType([*source.select(*ROW).schema, T.StructField("ranges", T.ArrayType(T.StructType.fromDDL(RANGE)))])
    return source.mapInArrow(cut, schema).select(*ROW, F.inline("ranges"))


def repeated_ranges(texts: DataFrame, length: int) -> DataFrame:
    """Byte strings ``[start, end)`` of each text that repeat; they may overlap."""
    judged = materialize(judge(first_ranges(texts, length)))
    found = [judged]
    left = materialize(excerpts(texts, judged.where("undecided"), length))
    for step in STEPS:
        judged = materialize(judge(split_ranges(left, judged.where("undecided"), step, length)))
        found.append(judged)
    return reduce(DataFrame.union, found).where("repeated").select(*ROW, "start", (F.col("stop") + length).alias("end"))


def remove_repeated_bytes(docs: DataFrame, id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Cut every string of ``length`` bytes that also starts anywhere else.

    Replaces ``text`` by ``kept binary`` (the bytes left, in order; a cut may
    split a character) and adds ``n_bytes`` and ``removed`` (the cut runs of
    bytes ``[start, end)``, in order, apart from each other).  All occurrences
    go, the first one too, and occurrences may overlap.  Every row is a document
    of its own, so a text of ``length`` bytes that stands in two rows is cut as
    a whole.  Null counts as empty; shorter texts stay whole.  Ids may repeat or
    be null.  Other columns named like a new one are replaced.
    """
    text = column("text").cast("string")
    others = without(docs, ["text", "kept", "n_bytes", "removed"])
    texts = docs.select(column(id).alias("row_id"), F.hash(text).alias("row_text"), text.alias("text"),
                        F.struct(*(column(c) for c in others)).alias("document"))
    spans = repeated_ranges(texts.select(*ROW, "text"), length).groupBy(*ROW).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    source = join_rows(pack(texts, [*ROW, "document"]), spans, "left").select("document", "n_bytes", "packed", "spans")
    new = T.StructType.fromDDL("removed array<struct<start: int, end: int>>, kept binary")

    def cut(batches):
        for batch in batches:
            removed, kept = [], []
            for size, packed, spans in zip(*batch.columns[1:]):
                text, runs, rest, at = unpack(packed, size), [], [], 0
                if spans.is_valid:
                    start, end = (f.to_numpy() for f in spans.values.flatten())
                    end = np.maximum.accumulate(end)
                    first = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                    runs = list(zip(start[first].tolist(), end[np.append(first[1:], len(end)) - 1].tolist()))
                for start, end in runs:
                    rest.append(text[at:start])
                    at = end
                removed.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join([*rest, text[at:]]))
            spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(removed, spans_type), pa.array(kept, pa.binary())],
                                             ["document", "n_bytes", "removed", "kept"])

    schema = T.StructType([*source.schema.fields[:2], *new.fields])
    return source.mapInArrow(cut, schema).select("document.*", "n_bytes", "removed", "kept")
