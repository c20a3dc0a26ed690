"""Stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table. The
shards take turns, each claiming the first slot of its order that is still free, until
the table is full. A row's key hash picks a slot, and the slot names the shard. Shards
own nearly equal numbers of slots, and adding or removing one moves few other keys.

The table has a fixed size, whatever the data, so it is broadcast and a row is placed by
one hash and one lookup, without a shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Position in ``shards`` of the owner of each slot. ``size`` must be a prime."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be unique, and there must be at least one")
    if len(shards) > size or size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, no smaller than the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    # a start and a step give each shard a permutation, because the size is prime
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table = [-1] * size
    left = size
    while left:
        for shard in range(min(len(shards), left)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            left -= 1
    return table


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of slot (int) and shard (string)."""
    owners = ",".join(map(str, fill_table(shards, size)))
    names = F.array(*[F.lit(name) for name in shards])
    slots = spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
    return slots.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))


def place(rows: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """The ``keys`` of every row with its slot and shard.

    Equal keys go to one shard. A null key is a key like any other (the hash skips nulls,
    so rows whose keys are all null share one slot). Other columns are left out, so none
    can clash with slot and shard. No rows give no rows.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int")
    placed = rows.select(*keys).withColumn("slot", slot)
    return placed.join(F.broadcast(lookup_table(rows.sparkSession, shards, size)), "slot").select(*keys, "slot", "shard")
