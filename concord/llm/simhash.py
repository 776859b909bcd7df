"""Near-duplicate texts by SimHash fingerprints compared in bit-sliced blocks.

A fingerprint sums up the hashes of a text's word shingles, one bit for each of
the 64 bit positions.  Two fingerprints within the radius agree in at least
``BANDS - radius`` of ``BANDS`` bands, so distinct fingerprints meet in buckets
keyed by the bands they might share.  A bucket is stored as bit planes (plane p
holds bit p of 64 fingerprints in one word), and carry-save counters add up the
differing planes for 64 distances at a time; a block of comparisons is left as
soon as all its distances exceed the radius.

A bucket with more than ``BUCKET_ROWS`` fingerprints is linked exactly, without
comparing pairs: every member names all values one bit away from it, and two
members within two bits always name a common one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import column, smallest_reached, with_text_columns, written
from concord.operators.graph import connected_components
from concord.session import run_folder

BANDS = 4
BAND_BITS = 64 // BANDS
BUCKET_ROWS = 4096
BLOCK_VALUES = 1024
HASH_SEED = 42
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of one text; 0 if it has no words. Bit p is set if over half the hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps[: len(words) - shingle] + 1).tolist()]
    ends = [*gaps[shingle - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str, shingle: int, keep_text: bool = True) -> DataFrame:
    """``df`` with a bigint column ``fingerprint``, replacing any of that name; NULL counts as no words."""
    def hashed(texts: list[bytes]) -> list:
        return [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return with_text_columns(df, text, pa.schema([("fingerprint", pa.int64())]), lambda: hashed, keep_text)


def within_radius(queries: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """Boolean matrix: which of ``values`` differ from each query in ``radius`` (at most 2) bits or fewer."""
    lanes = -(-len(values) // 64)
    padded = np.zeros(lanes * 64, np.uint64)
    padded[: len(values)] = values
    # planes[p] holds bit p of every value, 64 values to a word.
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    out = np.empty((len(queries), len(values)), bool)
    for at in range(0, len(queries), 256):
        block = queries[at:at + 256]
        ones = np.zeros((len(block), lanes), np.uint64)
        twos, over = np.zeros_like(ones), np.zeros_like(ones)
        for p in range(64):
            flip = np.where(block >> np.uint64(p) & np.uint64(1), _ALL, np.uint64(0))
            differs = planes[p] ^ flip[:, None]
            carry = ones & differs
            ones ^= differs
            over |= twos & carry
            twos ^= carry
            if p % 8 == 7 and (_beyond(ones, twos, over, radius) == _ALL).all():
                break
        near = ~_beyond(ones, twos, over, radius)
        out[at:at + 256] = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
    return out


def _beyond(ones: np.ndarray, twos: np.ndarray, over: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the distances above ``radius``, read from counters that hold 0 to 3 and an overflow."""
    return over | (ones | twos, twos, ones & twos)[radius]


def links_in_block(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each value linked to a smaller one, with the smallest value that it reaches in the block."""
    values = np.unique(values)
    reached = smallest_reached(len(values), *np.nonzero(within_radius(values, values, radius)))
    moved = reached != np.arange(len(values))
    return values[moved], values[reached[moved]]


def _compare_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare whole buckets, several small ones to a block; links across buckets are links as well."""
    for batch in batches:
        block: list[np.ndarray] = []
        size = 0
        for i, bucket in enumerate(batch.column(0)):
            block.append(bucket.values.to_numpy().view(np.uint64))
            size += len(block[-1])
            if size >= BLOCK_VALUES or i == len(batch) - 1:
                a, b = links_in_block(np.concatenate(block), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                block, size = [], 0


def _band_keys(value: Column, radius: int) -> Column:
    """One bucket key for each choice of bands that two linked fingerprints may share."""
    keys = []
    for number, bands in enumerate(combinations(range(BANDS), BANDS - radius)):
        mask = sum(((1 << BAND_BITS) - 1) << (BAND_BITS * b) for b in bands)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), value.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.explode(F.array(*keys))


def fingerprint_links(prints: DataFrame, radius: int = 2, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` within ``radius`` bits.

    Links within a bucket are given as one link from each member to the
    smallest value it reaches there, so their number follows that of the members.
    """
    if not 0 <= radius <= 2:
        raise ValueError("the radius must be 0, 1 or 2 bits")
    keyed = prints.select("fingerprint", _band_keys(F.col("fingerprint"), radius).alias("k")).select("k.*", "fingerprint")
    sizes = keyed.groupBy("choice", "bits").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    crowded = keyed.join(sizes, ["choice", "bits"])

    small = (crowded.where(F.col("rows") <= bucket_rows).groupBy("choice", "bits")
             .agg(F.collect_list("fingerprint").alias("members")).select("members")
             .mapInArrow(lambda batches: _compare_buckets(batches, radius), "a bigint, b bigint").distinct())
    # A value and its 64 one-bit neighbours; values two bits apart or less have one in common.
    flips = [F.lit(0), *[F.lit((1 << p) - (1 << 64) if p == 63 else 1 << p) for p in range(64)]]
    spread = (crowded.where(F.col("rows") > bucket_rows).select("fingerprint").distinct()
              .select("fingerprint", F.explode(F.array(*[f.cast("bigint") for f in flips])).alias("flip"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")))
    if radius == 2:
        hubs = spread.groupBy("near").agg(F.min("fingerprint").alias("b"))
        large = spread.join(hubs, "near").select(F.col("fingerprint").alias("a"), "b").where("a != b").distinct()
    else:
        members = spread.where("near = fingerprint").select(F.col("near").alias("b")).distinct()
        large = (spread.select(F.col("fingerprint").alias("a"), F.col("near").alias("b")).where("a != b")
                 .join(members, "b", "left_semi").select("a", "b").where(F.lit(radius > 0)))
    return small.unionByName(large)


def near_duplicates(prints: DataFrame, id_column: str, radius: int = 2) -> DataFrame:
    """Every row of ``prints`` with ``component_id``, the smallest id its fingerprint reaches.

    ``prints`` has a bigint column ``fingerprint`` and is read several times, so
    it should be a written table.  Equal fingerprints are always linked.  NULL
    ids count only where a component has no other: its ``component_id`` is NULL.
    The column ``group_print`` names the component by one of its fingerprints.
    """
    spark = prints.sparkSession
    distinct = written(prints.groupBy("fingerprint").agg(F.min(column(id_column)).alias("smallest")), "simhash-distinct")
    links = fingerprint_links(distinct.select("fingerprint"), radius)
    groups = connected_components(spark, links, run_folder(spark, "simhash-components"))
    joined = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("group_print"))
    smallest = joined.groupBy("group_print").agg(F.min("smallest").alias("component_id"))
    members = joined.select("fingerprint", "group_print").join(smallest, "group_print")
    return prints.join(members, "fingerprint")
