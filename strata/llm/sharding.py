"""Placement of documents on shards by a permutation-filled lookup table.

Every shard has an order of preference over the slots of a table of prime size, and the shards take turns claiming their next free
slot.  So each shard gets an equal share of slots, give or take one, and when a shard comes or goes few other slots change hands.
A document's key picks a slot; the small table goes to every task, so placing a row costs one lookup and no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime number of slots, a hundred and more for each of several hundred shards.
SLOTS = 65537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index in ``shards`` of each slot's owner."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("give at least one shard, each name once, and no more shards than slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    wanted = [int.from_bytes(d[:8]) % slots for d in digests]
    steps = [int.from_bytes(d[8:16]) % (slots - 1) + 1 for d in digests]
    owners, free = [-1] * slots, slots
    while True:
        for shard, step in enumerate(steps):
            while owners[wanted[shard]] >= 0:
                wanted[shard] = (wanted[shard] + step) % slots
            owners[wanted[shard]] = shard
            free -= 1
            if not free:
                return owners


def place(rows: DataFrame, key: list[str], shards: list[str], column: str = "shard", slots: int = SLOTS) -> DataFrame:
    """Add each row's shard name; rows with equal keys, nulls included, get the same one.  A column of that name is replaced."""
    owners = fill_slots(shards, slots)
    table = rows.sparkSession.createDataFrame([(i, shards[owner]) for i, owner in enumerate(owners)], f"`__slot` int, `{column}` string")
    slot = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in key)), F.lit(slots)).cast("int")
    return rows.withColumn("__slot", slot).drop(column).join(F.broadcast(table), "__slot").drop("__slot")
