"""Hashed word shingles of texts, computed with array arithmetic.

Words are runs of bytes without white space, compared without regard to ASCII
case.  A shingle is five consecutive words; a text of fewer words is one
shingle.  Hashes have 64 bits and do not depend on the machine or process.
"""

from __future__ import annotations

import numpy as np

WORDS = 5
# Odd multipliers: of byte positions, of word positions, and of the final mix.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
MIX = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
# Bytes hashed at once, which bounds the working arrays for very long texts.
CHUNK_BYTES = 1 << 20


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POSITION = powers(BYTE_BASE, 4096)
WORD_WEIGHTS = powers(WORD_BASE, WORDS + 1)[1:]
TRUE = np.ones(1, bool)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * MIX[0]
    x = (x ^ (x >> np.uint64(33))) * MIX[1]
    return x ^ (x >> np.uint64(33))


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    out, first = [], 0
    while first < len(words):
        done = int(ends[first] - sizes[first])
        last = max(first + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, "right")))
        part = np.frombuffer(b"".join(words[first:last]), np.uint8).astype(np.uint64) + np.uint64(1)
        starts = ends[first:last] - sizes[first:last] - done
        within = np.arange(len(part)) - np.repeat(starts, sizes[first:last])
        longest = int(sizes[first:last].max())
        scale = POSITION if longest <= len(POSITION) else powers(BYTE_BASE, longest)
        out.append(np.add.reduceat(part * scale[within], starts))
        first = last
    return mix(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; none for a text without words."""
    split = [text.lower().split() if text else [] for text in texts]
    hashes = hash_words([word for words in split for word in words])
    whole = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for place, weight in enumerate(WORD_WEIGHTS):
        whole += hashes[place:place + len(whole)] * weight
    whole = mix(whole)
    out, at = [], 0
    for words in split:
        if len(words) >= WORDS:
            found = np.sort(whole[at:at + len(words) - WORDS + 1])
            out.append(found[np.concatenate((TRUE, found[1:] != found[:-1]))])
        elif words:
            short = (hashes[at:at + len(words)] * WORD_WEIGHTS[:len(words)]).sum(dtype=np.uint64)
            out.append(mix(np.array([short + np.uint64(len(words))])))
        else:
            out.append(np.zeros(0, np.uint64))
        at += len(words)
    return out
