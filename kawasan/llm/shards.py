"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns; each claims its most preferred free slot, until all
slots are taken.  All shards get the same number of slots (give or take one),
and adding or removing a shard moves few slots.  A key's hash names its slot,
so placing a row is one lookup in a small broadcast table.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kawasan.llm.batches import column, without

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard (by position) that owns each slot.

    ``slots`` must be prime, so that any step visits every slot once, and a
    multiple of the shard count for even shares (a hundredfold keeps them
    within one percent).
    """
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be a prime above 2, not {slots}")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names and at least one slot each")
    place = [zlib.crc32(b"start " + name.encode()) % slots for name in shards]
    step = [zlib.crc32(b"step " + name.encode()) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        owner[place[shard]] = shard
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table as rows of ``slot`` and ``shard``; its size is ``slots``."""
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, slots)))), ",").cast("array<int>")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner"), names.alias("names")) \
        .select("slot", F.get("names", F.col("owner")).alias("shard"))


def assign_shards(docs: DataFrame, key: str = "doc_id", shards: Sequence[str] = SHARDS,
                  slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by the hash of its key.

    Equal keys share a shard, whatever type of number holds them; a null key has a slot like any other value.
    Input columns named ``slot`` or ``shard`` are replaced.
    """
    table = slot_table(docs.sparkSession, shards, slots)
    kept = without(docs, ["slot", "shard"])
    slot = F.pmod(F.xxhash64(column(key).cast("string")), F.lit(slots)).cast("int")
    placed = docs.select(*(column(c) for c in kept), slot.alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*(column(c) for c in kept), "slot", "shard")
