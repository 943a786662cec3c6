"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming the free slot they prefer most. A row's
key hashes to a slot, whose owner is its shard. Shards own almost equally many
slots, and when a shard joins or leaves, few slots change between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that owns it. ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be one or more different names, no more than the table has slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % size for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    free = size
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                return owner


def assign_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Add the column ``shard``, replacing any column of that name; every row is kept.

    The table has ``size`` rows whatever the data, so it is broadcast and rows are not
    shuffled. Equal keys share a shard; rows with a null key share one too, so pick a key
    that is mostly present.
    """
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*map(F.lit, shards))
    table = (rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
             .select("slot", F.get(names, F.col("owner").cast("int")).alias("shard")))
    slot = F.pmod(F.xxhash64(rows[key].cast("string")), F.lit(size)).cast("int")
    return rows.drop("shard").join(F.broadcast(table), slot == table["slot"]).drop(table["slot"])
