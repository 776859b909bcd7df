"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard ranks the slots of a prime-sized table by its own permutation; the
shards take turns, each claiming its best slot still free.  Shares then differ
by one slot at most, and adding or removing a shard moves little besides that
shard's own slots.  A row's key hashes to a slot, and the table, joined by
broadcast, names the shard in constant time and without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import column, free_name

TABLE_SIZE = 65_537
# The table is broadcast, so its size is bounded: a million slots are 16 MB.
MAX_TABLE_SIZE = 1_048_573


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def _number(text: str, salt: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8, salt=salt).digest(), "big")


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard (its position in ``shards``) that owns each slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names")
    if not _is_prime(size) or not len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(f"the table size must be a prime from the number of shards to {MAX_TABLE_SIZE}")
    position = [_number(s, b"start") % size for s in shards]
    step = [_number(s, b"step") % (size - 1) + 1 for s in shards]
    owner = [-1] * size
    free = size
    while free:
        for i in range(len(shards)):
            while owner[position[i]] >= 0:
                position[i] = (position[i] + step[i]) % size
            owner[position[i]] = i
            free -= 1
            if not free:
                break
    return owner


def place(df: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with a column ``shard``: the name of the shard that each row belongs to.

    Rows with equal ``keys`` share a shard; NULL is a key value like any other.
    An existing column ``shard`` is replaced.  An empty table stays empty.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c.lower() != "shard"]
    slot = free_name(df, "slot")
    table = spark.createDataFrame(
        [(i, shards[owner]) for i, owner in enumerate(fill_table(shards, size))], f"`{slot}` bigint, shard string")
    hashed = df.withColumn(slot, F.pmod(F.xxhash64(*[F.col(column(k)) for k in keys]), F.lit(size)))
    if len(kept) < len(df.columns):
        hashed = hashed.select(*[column(c) for c in kept], slot)
    return hashed.join(F.broadcast(table), slot).select(*[column(c) for c in kept], "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard.

    Rows are rebalanced by shard, so that adaptive execution splits a shard
    swollen by a frequent key into several tasks and files.
    """
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)
