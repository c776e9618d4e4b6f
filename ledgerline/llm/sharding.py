"""Constant-time placement of rows on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table by its own permutation. The
shards take turns, each claiming the first free slot of its ranking, until the
table is full. Shares differ by at most one slot, and adding or removing a
shard moves few of the others' slots.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import literal_table

# A prime. With it, 64 shards differ in size by less than half a percent.
SLOTS = 16381


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard that owns each slot. ``slots`` must be a prime not below the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("name at least one shard, each once, and no more shards than slots")

    def ranking(shard: str):
        digest = hashlib.sha256(shard.encode()).digest()
        offset = int.from_bytes(digest[:8], "big") % slots
        skip = int.from_bytes(digest[8:16], "big") % (slots - 1) + 1
        return ((offset + turn * skip) % slots for turn in range(slots))

    table: list[str | None] = [None] * slots
    rankings = {shard: ranking(shard) for shard in sorted(shards)}
    free = slots
    while free:
        for shard, slots_by_rank in rankings.items():
            if not free:
                break
            table[next(slot for slot in slots_by_rank if table[slot] is None)] = shard
            free -= 1
    return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Each row's ``key`` with its ``slot`` and ``shard``.

    Rows with equal keys share a shard, and rows without a key share one too.
    The broadcast table has ``slots`` rows whatever the size of ``rows``, which
    are not shuffled.
    """
    owners = [{"slot": slot, "shard": shard} for slot, shard in enumerate(lookup_table(shards, slots))]
    table = literal_table(rows.sparkSession, owners, "slot:int,shard:string")
    keyed = rows.select(F.col(key), F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("key_slot"))
    joined = keyed.join(F.broadcast(table), F.col("key_slot") == F.col("slot"))
    return joined.select(key, "slot", "shard")
