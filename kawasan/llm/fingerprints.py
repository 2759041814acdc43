"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint holds every shingle hash below a fixed share of the hash range,
so its size follows the text's and any two fingerprints can be compared: the
share of the smaller one found in the larger estimates how much of the smaller
text the larger contains, however unequal they are.  The few smallest hashes are
kept in any case, so that short texts can be compared as well.  The fingerprint of joined
texts is the union of their fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
# Hashes are cut to 48 bits, twelve hexadecimal digits each.
HASH_BITS = 48
# One in this many shingles is retained.
SCALE = 8
THRESHOLD = (1 << HASH_BITS) // SCALE
# So many of the smallest hashes are retained even above the threshold.
LEAST = 8


def sketch(text: Column) -> Column:
    """The sorted hashes that represent a text, as ``array<long>``.

    Words are runs without white space in lower case; a text of fewer than five
    words is one shingle.  A null, empty or blank text has an empty fingerprint.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " ")

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(h, i + k) for k in range(WORDS))), 64 - HASH_BITS))

    def retained(every: Column) -> Column:
        below = F.array_sort(F.array_distinct(F.filter(every, lambda h: h < THRESHOLD)))
        return bound(below, lambda b: F.when(F.size(b) >= LEAST, b)
                     .otherwise(F.slice(F.array_sort(F.array_distinct(every)), 1, LEAST)))

    # Each step is bound to a name, so that it is computed once for each text.
    found = bound(words, lambda w: F.when(F.get(w, F.lit(0)) != "", bound(
        F.transform(w, lambda word: F.xxhash64(word)), lambda h: bound(shingles(h), retained))))
    return F.coalesce(found, F.array().cast("array<long>"))


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller fingerprint found in the larger, 0 to 1.

    Only the hash range that both fingerprints cover is compared, unless one of
    them is empty there.  Two empty fingerprints are alike (1); an empty and a
    filled one are not (0).
    """
    covered = F.greatest(F.least(F.array_max(a), F.array_max(b)), F.lit(THRESHOLD))

    def share(x: Column, y: Column) -> Column:
        return F.size(F.array_intersect(x, y)) / F.least(F.size(x), F.size(y))

    def within(x: Column) -> Column:
        return F.filter(x, lambda h: h <= covered)

    both = F.struct(within(a).alias("a"), within(b).alias("b"))
    compared = bound(both, lambda p: F.when((F.size(p["a"]) > 0) & (F.size(p["b"]) > 0), share(p["a"], p["b"])))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), F.coalesce(compared, share(a, b))) \
        .otherwise(F.when(F.size(a) == F.size(b), 1.0).otherwise(0.0))


def as_text(hashes: Column) -> Column:
    """A fingerprint as a string of fixed-width hexadecimal hashes."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")
