"""Finding and collapsing stretches of words that repeat with a fixed period.

The words of many texts are laid out in one row of numbers.  At each dyadic scale
the row is cut into blocks, and the sum of squared differences between a block
and every place of the window after it is computed at once, as a convolution by
number-theoretic transform in whole numbers.  Where the sum is zero, the block
occurs again; its distance is a candidate period, which is then extended word by
word in both directions.

A run with period q holds a whole block of any scale up to q and the next
occurrence of that block, so the scale of q finds it.  Blocks with a word that
does not return within the window are left out beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kawasan.llm.batches import add_from_text

# A run repeats its period at least REPEATS times and has SHORTEST words or more.
REPEATS, SHORTEST = 4, 6
# A prime with roots of unity for every power of two up to 2**27.
PRIME, ROOT = 2013265921, 31
MODULUS = np.uint64(PRIME)
# Numbers transformed at once.
CELLS = 1 << 18
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def roots(size: int, inverse: bool) -> np.ndarray:
    """The powers of a primitive root of unity of order ``size``, half a turn of them."""
    base = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), PRIME)) % MODULUS))
    return out


def reduced(x: np.ndarray) -> np.ndarray:
    """Sums of two residues as residues; a negative number wraps to a large one."""
    return np.minimum(x, x - MODULUS)


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack((reduced(low + high), (low + MODULUS - high) * roots(2 * half, False) % MODULUS), axis=2)
        half //= 2
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * roots(2 * half, True) % MODULUS
        rows = np.stack((reduced(low + high), reduced(low + MODULUS - high)), axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % MODULUS


def recurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks that seem to occur again ``block`` to ``2 * block - 1`` words later.

    Words are folded to so few values that no sum of squares reaches the prime;
    equal words stay equal, so no recurrence is missed.
    """
    values = words % int(((PRIME - 1) // block) ** 0.5)
    found_starts, found_distances = [], []
    for first in range(0, len(starts), max(1, CELLS // (2 * block))):
        part = starts[first:first + max(1, CELLS // (2 * block))]
        pattern = values[part[:, None] + np.arange(block)]
        window = values[part[:, None] + np.arange(block, 3 * block - 1)]
        turned = np.zeros((len(part), 2 * block), np.uint64)
        turned[:, 0], turned[:, block + 1:] = pattern[:, 0], pattern[:, :0:-1]
        padded = np.zeros_like(turned)
        padded[:, :-1] = window
        products = restore(transform(turned) * transform(padded) % MODULUS)[:, :block].astype(np.int64)
        squares = np.cumsum(np.pad(window * window, ((0, 0), (1, 0))), axis=1)
        mismatch = (pattern * pattern).sum(axis=1)[:, None] + squares[:, block:] - squares[:, :block] - 2 * products
        row, shift = np.nonzero(mismatch == 0)
        found_starts.append(part[row])
        found_distances.append(shift + block)
    return (np.concatenate(found_starts), np.concatenate(found_distances)) if found_starts else (starts, starts)


def reach(words: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on, in steps of 1 or -1, equal those ``distance`` later."""
    done, width = 0, 32
    while True:
        here = words[at + done:at + done + width] if step > 0 else words[max(0, at - done - width + 1):at - done + 1][::-1]
        there = at + step * done + distance
        there = words[there:there + width] if step > 0 else words[max(distance, there - width + 1):there + 1][::-1]
        size = min(len(here), len(there))
        differs = np.flatnonzero(here[:size] != there[:size])
        if len(differs):
            return done + int(differs[0])
        done += size
        if size < width:
            return done
        width *= 2


def runs(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a row of numbers, by start and period.

    Numbers of 0 or more are words; every negative number stands once, between texts.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(size, size, np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    covered = np.zeros(size + 1, np.int64)
    found, block = [], 1
    while repeats * block <= size:
        starts = np.arange(0, size - 2 * block + 1, block)
        near = np.maximum.reduceat(again, starts)[:len(starts)] if block > 1 else again[starts]
        if block > 1:
            near[-1] = again[starts[-1]:starts[-1] + block].max()
        starts = starts[near < 2 * block]
        padded = np.concatenate((np.abs(words), np.zeros(3 * block, np.int64)))
        starts, distances = recurrences(padded, starts, block)
        # Inside a run of a shorter period, only multiples of that period recur.
        fresh = covered[starts] < starts + distances + block
        stretches: dict[int, tuple[int, int]] = {}
        for start, distance in zip(starts[fresh].tolist(), distances[fresh].tolist()):
            if start < stretches.get(distance, (0, 0))[1] - distance:
                continue
            ahead = reach(words, start, distance, 1)
            if ahead < block:
                continue
            begin = start - (reach(words, start - 1, distance, -1) if start else 0)
            end = start + ahead + distance
            stretches[distance] = begin, end
            if end - begin >= (repeats - 1) * distance:
                found.append((begin, end - begin, distance))
        for begin, length, _ in found:
            covered[begin:begin + length] = np.maximum(covered[begin:begin + length], begin + length)
        block *= 2
    return sorted((b, n, q) for b, n, q in found if n >= max(shortest, repeats * q))


def numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words as numbers, with a negative number after each text, and where each text starts."""
    known = pa.array([w for words in texts for w in words], pa.large_binary()).dictionary_encode().indices
    sizes = np.array([len(words) for words in texts])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    row = np.empty(starts[-1], np.int64)
    ends = starts[1:] - 1
    row[ends] = -1 - np.arange(len(ends))
    inside = np.ones(len(row), bool)
    inside[ends] = False
    row[inside] = known.to_numpy(zero_copy_only=False)
    return row, starts


def collapse_periodic_runs(docs: DataFrame, keep: list[str] | None = None, repeats: int = REPEATS,
                           shortest: int = SHORTEST) -> DataFrame:
    """Find every periodic run of words, and the text without its repetitions.

    Adds ``runs`` (by start, then period: number of the first word, length in
    words, and period) and ``collapsed`` (the words that are not in a run, or
    only among its first period, joined by one space).  A run is a longest
    stretch of at least ``shortest`` words in which each word equals the one a
    period before, and that holds its smallest period ``repeats`` times (3 or more).
    Words are runs of characters without ASCII white space.  Null, empty and
    blank texts have no runs and collapse to empty text.  ``keep`` names the
    columns to carry along (all by default); those named like a new one are replaced.
    """
    if repeats < 3:
        raise ValueError("a run must repeat its period at least three times")

    def build():
        def collapse(texts):
            split = [text.split() if text else [] for text in texts]
            row, starts = numbered(split)
            found = runs(row, repeats, shortest)
            kept = np.ones(len(row), bool)
            for start, length, period in found:
                kept[start + period:start + length] = False
            begin = np.array([start for start, *_ in found], np.int64)
            text = np.searchsorted(starts, begin, "right") - 1
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(begin - starts[text]), pa.array([n for _, n, _ in found], pa.int64()),
                                            pa.array([q for *_, q in found], pa.int64())], fields=list(RUN)))
            return lists, [b" ".join(w for w, k in zip(words, kept[start:start + len(words)].tolist()) if k).decode()
                           for words, start in zip(split, starts)]
        return collapse

    return add_from_text(docs, build, "runs array<struct<start: long, length: long, period: long>>, collapsed string", keep)


def strongest_run(runs: Column) -> Column:
    """The run with the most repetitions of its period; of equals, the first by start and period."""
    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, F.lit(0)), better)
