"""Consistent placement of documents on shards through a permutation-filled lookup table.

Every shard walks its own permutation of a prime number of slots.  The shards take turns, each
claiming the next free slot of its permutation, until the table is full.  A document hashes to a slot
and lies on the shard that owns it.  Adding or removing a shard moves little more than that shard's part.
"""

from __future__ import annotations

import json
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def claimed_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Index of the owning shard for each of ``slots`` (a prime) slots."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    number = lambda name, salt: int.from_bytes(blake2b(name.encode(), digest_size=8, salt=salt).digest())
    at = [number(name, b"offset") % slots for name in shards]
    skip = [number(name, b"skip") % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table with columns slot and shard; its size is fixed by ``slots``."""
    return spark.sql("SELECT posexplode(from_json(:owners, 'array<int>')) AS (slot, shard)",
                     args={"owners": json.dumps(claimed_slots(shards, slots))})


def place(documents: DataFrame, shards: list[str], key: str = "doc_id", text: str = "text", slots: int = SLOTS,
          shard: str = "shard") -> DataFrame:
    """``documents`` with the index of each row's shard in column ``shard``, replacing a column of that name.

    Rows with equal keys share a shard.  A row without a key is placed by its text, so that such rows do
    not pile up on one shard; without a text either, all go to one slot.  The lookup table has ``slots``
    rows whatever the input, and is broadcast.
    """
    spot = F.pmod(F.coalesce(F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))), F.xxhash64(F.col(text))), F.lit(slots))
    table = slot_table(documents.sparkSession, shards, slots).select(F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))
    kept = [F.col(f"`{c}`") for c in documents.columns if c != shard]
    return documents.join(F.broadcast(table), spot.cast("int") == F.col("__slot"), "left").select(*kept, F.col("__shard").alias(shard))
