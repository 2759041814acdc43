"""Byte-level BPE: texts to token ids by a public rank file, and back.

A text is cut by the split pattern into words (pieces).  Each distinct word of
a batch is encoded once: its bytes are folded by merging the neighbouring pair
of lowest rank until no pair has a rank.  Decoding looks up the bytes of the ids
and concatenates them, in Spark's own array functions.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kawasan.llm.batches import add_from_text

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded words that a task remembers between batches.
REMEMBERED_WORDS = 150_000


def read_ranks(spark: SparkSession, path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 bytes and rank.

    ``path`` defaults to the multilingual rank file in the folder that
    ``TOKENIZER_DIR`` names.  The file has a fixed size and is read once by the
    driver, so executors need no copy.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    if "://" in path:
        lines = [row.value.encode() for row in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: fold the lowest-ranked neighbouring pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > 400:
        return merge_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
    while pairs:
        lowest = min(pairs)
        if lowest == 1 << 60:
            break
        at = pairs.index(lowest)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], 1 << 60)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], 1 << 60)
    return [ranks[part] for part in parts]


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap and linked parts, for words of any length."""
    from heapq import heapify, heappop, heappush

    size = len(word)
    after, before, end = list(range(1, size + 1)), list(range(-1, size - 1)), list(range(1, size + 1))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(heap)
    alive = bytearray(b"\1") * size
    while heap:
        _, left, stop = heappop(heap)
        right = after[left] if alive[left] else size
        if right >= size or end[right] != stop:
            continue
        alive[right], end[left], after[left] = 0, stop, after[right]
        if after[left] < size:
            before[after[left]] = left
            grown = word[left:end[after[left]]]
            if grown in ranks:
                heappush(heap, (ranks[grown], left, left + len(grown)))
        if before[left] >= 0:
            grown = word[before[left]:stop]
            if grown in ranks:
                heappush(heap, (ranks[grown], before[left], stop))
    return [ranks[word[i:end[i]]] for i in range(size) if alive[i]]


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids array<int>``: the ids of every whole text.

    A null or empty text has no ids.  Special tokens in a text are ordinary
    text.  An input column named ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def build():
        import regex

        split, ranks, known = regex.compile(SPLIT_PATTERN).findall, shared.value, {}

        def run(texts):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            ids, ends = [], [0]
            for text in texts:
                for word in split(text.decode()) if text else ():
                    tokens = known.get(word)
                    if tokens is None:
                        tokens = known[word] = tuple(merge(word.encode(), ranks))
                    ids += tokens
                ends.append(len(ids))
            return (pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(ids, np.int32))),)
        return run

    return add_from_text(docs, build, "token_ids array<int>", keep)


def looked_up(ids: Column, pieces: list[bytes]) -> Column:
    """The joined pieces of bytes that the ids stand for."""
    # One text literal becomes an array once, when the query is planned.
    table = F.split(F.lit(",".join(piece.hex() for piece in pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), ""))


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded binary``: the concatenated bytes of ``token_ids``.

    No ids give empty bytes; an id above the highest rank is an error.
    """
    pieces = [b""] * (max(ranks.values(), default=0) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return tokens.withColumn("decoded", looked_up(F.col("token_ids"), pieces))


def with_id_digest(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``ids_sha256``: the digest of the ids as little-endian 32-bit integers."""
    numbers = [rank.to_bytes(4, "little") for rank in range(max(ranks.values(), default=0) + 1)]
    return tokens.withColumn("ids_sha256", F.sha2(looked_up(F.col("token_ids"), numbers), 256))
