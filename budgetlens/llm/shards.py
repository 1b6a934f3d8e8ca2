"""Stable placement of documents on shards through a permutation-filled lookup table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

TABLE = 65_537  # slots, a prime


def lookup_table(shards: list[str], size: int = TABLE) -> np.ndarray:
    """The shard number of every slot.

    Each shard prefers the slots in an order of its own, a full cycle through the prime-sized
    table.  Shards take turns and claim the next free slot they prefer, so they hold equally
    many slots (give or take one), and adding or removing a shard moves few others.
    """
    if not 0 < len(shards) <= size:
        raise ValueError(f"between 1 and {size} shards are needed, not {len(shards)}")
    at = [xxh64_intdigest(name.encode(), 1) % size for name in shards]
    step = [1 + xxh64_intdigest(name.encode(), 2) % (size - 1) for name in shards]
    table = np.full(size, -1, np.int32)
    filled = 0
    while filled < size:
        for shard in range(min(len(shards), size - filled)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            filled += 1
    return table


def place(rows: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE) -> DataFrame:
    """Add ``shard``, the name of each row's shard, by looking up the hash of ``key``.

    The lookup table is broadcast; its ``size`` is fixed and does not grow with the rows.
    Equal keys go to the same shard, and so do all null keys.  A column ``shard`` is replaced.
    """
    spark = rows.sparkSession
    slots = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, size).tolist())],
                                  "_slot int, shard string")
    slot = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    return rows.drop("shard").withColumn("_slot", slot).join(F.broadcast(slots), "_slot").drop("_slot")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write one folder per shard; large shards are split over several tasks and files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
