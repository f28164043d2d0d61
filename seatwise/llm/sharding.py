"""Placement of rows on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table of prime size. Shards take turns, each
claiming its next free slot, until the table is full: every shard owns nearly the same number of slots, and adding
or removing a shard moves few slots between the others. A row's slot is its key's hash modulo the table size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def slot_owners(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """Index of the shard that owns each slot. ``size`` must be prime and well above the number of shards."""
    if not 0 < len(shards) <= size or len(set(shards)) != len(shards):
        raise ValueError("shards must be distinct, at least one, and fewer than the slots")
    if any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime, so that every order of preference reaches every slot")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    owner, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            owner[at[i]] = i
            free -= 1
            if not free:
                return owner


def place(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; existing columns of these names are replaced.

    Rows with equal keys, null included, share a slot. The table has ``size`` rows at any data volume and is
    broadcast, so rows are placed where they are read, without a shuffle.
    """
    owners = rows.sparkSession.createDataFrame([(s, shards[i]) for s, i in enumerate(slot_owners(shards, size))],
                                               "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(owners), "slot")
