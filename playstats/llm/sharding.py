"""Placing documents on training shards with a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table (an offset and a
step derived from its name). Shards take turns, each claiming its most preferred free slot, until
the table is full: every shard then owns an almost equal number of slots, and adding or removing
a shard moves few of them. A document finds its shard by hashing its key to a slot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime, and about a hundred times the most shards in use.
TABLE_SIZE = 65_537
SHARDS = 64


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each of ``size`` slots; ``size`` must be prime."""
    if not 0 < len(shards) <= size:
        raise ValueError(f"between 1 and {size} shards are possible, got {len(shards)}")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    preferred = [_number(f"offset {name}") % size for name in shards]
    steps = [_number(f"step {name}") % (size - 1) + 1 for name in shards]
    table: list[int] = [-1] * size
    free = size
    while free:
        for shard, step in enumerate(steps):
            slot = preferred[shard]
            while table[slot] >= 0:
                slot = (slot + step) % size
            table[slot] = shard
            preferred[shard] = (slot + step) % size
            free -= 1
            if not free:
                break
    return table


def with_shard(
    df: DataFrame,
    key: Column,
    shards: Sequence[str] | int = SHARDS,
    size: int = TABLE_SIZE,
    name: str = "shard",
) -> DataFrame:
    """Add the shard index of each row, found by its ``key``, in a column called ``name``.

    The table of ``size`` slots is broadcast and no row moves. Equal keys share a shard, also
    across runs; a NULL key has one too. An existing column called ``name`` is replaced; all
    others pass through unchanged. An empty table stays empty.
    """
    names = [f"shard-{i}" for i in range(shards)] if isinstance(shards, int) else list(shards)
    owners = ",".join(map(str, lookup_table(names, size)))
    table = df.sparkSession.range(1).select(
        F.posexplode(F.split(F.lit(owners), ",")).alias("__slot", "__owner")
    )
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    placed = df.drop(name).withColumn("__key_slot", slot)
    return (
        placed.join(F.broadcast(table), F.col("__key_slot") == F.col("__slot"))
        .withColumn(name, F.col("__owner").cast("int"))
        .drop("__key_slot", "__slot", "__owner")
    )


def document_key() -> Column:
    """A document's sharding key: its id, or its text where the id is missing."""
    return F.coalesce(F.col("doc_id").cast("string"), F.sha2(F.col("text"), 256))
