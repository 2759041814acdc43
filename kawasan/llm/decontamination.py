"""Finding benchmark passages in training texts, and removing them.

Benchmark items are cut into windows of thirteen consecutive words (an item of
fewer words is one window).  The windows are broadcast as an exact lookup
table; each training text is scanned once, and every hit is verified word by
word.  A word is a run of letters, digits and non-ASCII characters, compared
without regard to ASCII case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kawasan.llm.batches import add_from_text, column, rows_where

WINDOW = 13
# Words of benchmark text that one broadcast lookup table may hold.  A larger
# benchmark is split into blocks, and the texts are scanned once per block.
BLOCK_WORDS = 2_000_000
# A text is contaminated when at least this share of its words is hit.
CONTAMINATED_SHARE = 20

# ASCII letters and digits in lower case; other ASCII characters become spaces;
# the bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    c if c > 127 or chr(c).isdigit() or chr(c).islower() else
    ord(chr(c).lower()) if c < 128 and chr(c).isupper() else 32
    for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class Windows:
    """An exact lookup of benchmark windows by their words."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            found = words(text)
            for word in found:
                self.vocabulary.setdefault(word, len(self.vocabulary))
            width = min(size, len(found))
            for start in range(len(found) - width + 1 if width else 0):
                self.items.setdefault(tuple(found[start:start + width]), set()).add(item)
        self.widths = sorted({len(window) for window in self.items})

    def hits(self, found: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, width, items) of each window that occurs in a text.

        Only stretches made wholly of benchmark words can hold a window.
        """
        known = np.fromiter((w in self.vocabulary for w in found), bool, len(found))
        if not known.any():
            return
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False]))))
        for begin, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            for width in self.widths:
                for start in range(begin, end - width + 1):
                    items = self.items.get(tuple(found[start:start + width]))
                    if items:
                        yield start, width, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of bounded size, read one at a time."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")) \
        .where("item_id is not null and text is not null")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (2 * block_words)
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(item, text.encode()) for item, text in part.collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                  window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mark the benchmark passages in every text.

    Adds ``n_words``, ``hit_spans`` (word positions ``[start, end)`` covered by
    passages, in order), ``n_hit`` (words covered), ``hit_items`` (ids of the
    items that occur, as sorted strings) and ``contaminated``.  A null or empty
    text has no words and is clean.  An empty benchmark hits nothing; items
    without id or words are ignored, and repeated items count once.
    """
    new = "n_words long, hit_spans array<struct<start: int, end: int>>, hit_items array<string>"
    out = docs
    blocks = 0
    for blocks, items in enumerate(benchmark_blocks(benchmark, block_words), 1):
        shared = docs.sparkSession.sparkContext.broadcast(Windows(items, window))

        def build(shared=shared):
            def scan(texts):
                lookup, sizes, spans, found_items = shared.value, [], [], []
                for text in texts:
                    found = words(text)
                    hits = list(lookup.hits(found))
                    sizes.append(len(found))
                    spans.append([{"start": a, "end": b} for a, b in
                                  merged([(start, start + width) for start, width, _ in hits])])
                    found_items.append(sorted(set().union(*(items for *_, items in hits))))
                return sizes, spans, found_items
            return scan

        if blocks == 1:
            carried = docs.columns if keep is None else [*keep, "text"]
            out = add_from_text(docs, build, new, carried)
            continue
        # The columns so far travel in one, so that none can clash with the new ones.
        before = out.select("text", F.struct(*(column(c) for c in out.columns)).alias("before"))
        out = add_from_text(before, build, new, ["before"])
        spans, items = F.concat("before.hit_spans", "hit_spans"), F.array_union("before.hit_items", "hit_items")
        names = before.schema["before"].dataType.names
        joined = {"hit_spans": spans, "hit_items": F.array_sort(items)}
        out = out.select(*(joined.get(c, F.col("before.`" + c.replace("`", "``") + "`")).alias(c) for c in names))
    if blocks > 1:
        out = out.withColumn("hit_spans", join_spans(F.col("hit_spans")))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    out = out.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words")))
    return out if keep is None or "text" in keep else out.drop("text")


def join_spans(spans: Column) -> Column:
    """Spans from several blocks as disjoint spans in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))) \
            .otherwise(F.concat(done, F.array(span)))

    empty = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(F.array_sort(spans), empty, add)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that consist of benchmark passages to a twentieth or more.

    All other documents, empty and null texts included, stay as they are.
    """
    return rows_where(docs, lambda rows: find_passages(rows, benchmark), ~F.col("contaminated"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                    block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut benchmark passages out of the texts and keep every document.

    What stands before, between and after the passages stays as it was; a text
    without passages is returned unchanged, null stays null.
    """
    for items in benchmark_blocks(benchmark, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(Windows(items, window))

        def build(shared=shared):
            def clean(text: bytes | None) -> str | None:
                if text is None:
                    return None
                spans = merged([(a, a + width) for a, width, _ in shared.value.hits(words(text))])
                # Mapping bytes one to one keeps every word at its place.
                places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))] if spans else []
                kept, at = [], 0
                for first, end in spans:
                    kept.append(text[at:places[first][0]])
                    at = places[end - 1][1]
                return b"".join([*kept, text[at:]]).decode()
            return lambda texts: ([clean(text) for text in texts],)

        docs = add_from_text(docs, build, "text string").select(*(column(c) for c in docs.columns))
    return docs
