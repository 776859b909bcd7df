"""Pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

Vectors are scaled to length 1, where a cosine bound is a distance bound.  They
are dealt into blocks, and each block becomes a cover tree: nested levels of
centres whose radii halve from level to level, every centre knowing how far its
descendants reach.  Two trees are compared from the top: a pair of centres that
lie further apart than both reaches and the threshold together is left with all
that is below it, and what remains at the bottom is compared exactly.

The work grows with the number of block pairs, so with the square of the number
of vectors where these are spread evenly in many dimensions, as no bound can
part them there.  Groups of close vectors are pruned as one.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concord.llm.tables import column, free_name, smallest_reached, written
from concord.operators.graph import connected_components
from concord.session import run_folder

BLOCK_VECTORS = 4096
_ROWS = 512
# Distances are taken from single-precision products when a tree is built; reaches are widened by their error.
_SLACK = 1e-5


@dataclass
class Level:
    """Centres of one level: positions in the block, place of the parent in the level above, and reach."""

    centres: np.ndarray
    parent: np.ndarray
    reach: np.ndarray


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Double precision, length 1; scaled first, so that no square overflows."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_tree(units: np.ndarray, distance: float) -> list[Level]:
    """Levels with radii 1, 1/2, 1/4 ... down to half the threshold distance, then all vectors."""
    single = units.astype(np.float32)
    product = single @ single.T
    every = np.arange(len(units))
    nets = []
    centres = np.zeros(0, np.int64)
    radius = 1.0
    while radius > distance / 2:
        near = 1 - radius**2 / 2
        covered = (product[centres] >= near).any(0) if len(centres) else np.zeros(len(units), bool)
        added = []
        for i in every:
            if not covered[i]:
                added.append(i)
                covered |= product[i] >= near
        centres = np.concatenate((centres, np.array(added, np.int64)))
        nets.append(centres)
        radius /= 2
    nets.append(every)
    levels = []
    above = nets[0]
    for net in nets:
        levels.append(Level(net, product[net][:, above].argmax(1), np.zeros(len(net))))
        above = net
    # Every vector's ancestors, from the bottom up, give the reaches.
    place = every
    for level, below in zip(levels[-2::-1], levels[:0:-1]):
        place = below.parent[place]
        apart = np.sqrt(np.maximum(0, 2 - 2 * product[every, level.centres[place]]) + _SLACK)
        np.maximum.at(level.reach, place, apart)
        alone = np.bincount(place, minlength=len(level.centres)) == 1
        level.reach[alone] = 0
    return levels


def close_pairs(a: np.ndarray, tree_a: list[Level], b: np.ndarray, tree_b: list[Level],
                cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all pairs with at least this cosine, traversing both trees at once."""
    distance = np.sqrt(2 - 2 * cosine) + 1e-9
    for first in range(0, len(tree_a[0].centres), _ROWS):
        rows = np.arange(first, min(first + _ROWS, len(tree_a[0].centres)))
        columns = np.arange(len(tree_b[0].centres))
        open_pairs = np.ones((len(rows), len(columns)), bool)
        for depth, (level_a, level_b) in enumerate(zip(tree_a, tree_b)):
            product = a[level_a.centres[rows]] @ b[level_b.centres[columns]].T
            if depth == len(tree_a) - 1:
                i, j = np.nonzero(open_pairs & (product >= cosine))
                yield rows[i], columns[j]
                break
            bound = level_a.reach[rows][:, None] + (level_b.reach[columns] + distance)
            open_pairs &= product >= 1 - bound**2 / 2
            # Go on with the children of the centres that are still in a pair.
            used_a, used_b = open_pairs.any(1), open_pairs.any(0)
            rows, up_a = _children(tree_a[depth + 1], rows, used_a, len(level_a.centres))
            columns, up_b = _children(tree_b[depth + 1], columns, used_b, len(level_b.centres))
            open_pairs = open_pairs[up_a][:, up_b]
            if not open_pairs.size:
                break


def _children(below: Level, places: np.ndarray, used: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The children of the used places, and for each the position of its parent among ``places``."""
    position = np.full(count, -1)
    position[places[used]] = np.flatnonzero(used)
    up = position[below.parent]
    return np.flatnonzero(up >= 0), up[up >= 0]


def _tree_row(key: tuple, table: pa.Table) -> pa.Table:
    """The tree of one block, packed."""
    vectors = np.stack([v.values.to_numpy(zero_copy_only=False) for v in table["vector"]])
    levels = build_tree(unit_vectors(vectors), float(np.sqrt(2 - 2 * key[2].as_py())))
    packed = pickle.dumps((table["point"].to_numpy(), table["copies"].to_numpy(), vectors,
                           [(x.centres, x.parent, x.reach) for x in levels]))
    return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()),
                     "tree": pa.array([packed], pa.binary())})


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Links between the trees of a pair of blocks: per point their number, copies counted, and a point it reaches."""
    cosine = key[3].as_py()
    trees = [pickle.loads(t.as_py()) for t in table["tree"]]
    units = [unit_vectors(t[2]) for t in trees]
    levels = [[Level(*x) for x in t[3]] for t in trees]
    within = key[1] == key[2]
    if not within and len(trees) == 1:
        # The other block has no vectors of this length.
        return pa.table({n: pa.array([], pa.int64()) for n in ("point", "links", "reached")})
    found = list(close_pairs(units[0], levels[0], units[-1], levels[-1], cosine))
    a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    if within:
        a, b = a[a != b], b[a != b]
    else:
        b = b + len(units[0])
    points, copies = (np.concatenate([t[i] for t in trees]) for i in (0, 1))
    links = np.bincount(a, copies[b], len(points)).astype(np.int64)
    if not within:
        links += np.bincount(b, copies[a], len(points)).astype(np.int64)
    reached = points[smallest_reached(len(points), a, b)]
    linked = links > 0
    return pa.table({"point": points[linked], "links": links[linked], "reached": reached[linked]})


def near_duplicates(df: DataFrame, id_column: str, vector: str, cosine: float,
                    block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``df`` with its links to vectors of at least this cosine.

    Adds ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reached by links, the row's own included) and ``kept`` (whether
    that is the row's own id), replacing columns of those names.  Vectors that
    are NULL, empty or zero, or hold NULL or a value that is not finite, link
    with nothing, nor do vectors of different lengths.  ``df`` is read twice.
    """
    spark = df.sparkSession
    new = ("n_links", "component_id", "kept")
    df = df.select(*[column(c) for c in df.columns if c.lower() not in new])
    key, value = free_name(df, "point_vector"), F.col(column(vector))
    usable = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    rows = df.withColumn(key, F.when(usable, value))
    points = written(
        rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("vector"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(column(id_column)).alias("smallest"))
        .withColumn("point", F.monotonically_increasing_id()), "embedding-points")
    blocks = -(-points.count() // block_vectors)
    trees = written(
        points.select("point", "copies", "vector", F.size("vector").alias("size"),
                      F.pmod(F.xxhash64("point"), F.lit(max(1, blocks))).alias("block"), F.lit(cosine).alias("cosine"))
        .groupBy("size", "block", "cosine").applyInArrow(_tree_row, "size int, block bigint, tree binary"), "cover-trees")
    # Each tree meets every other of its size once, in the group named by both blocks.
    other = F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("other")
    pairs = trees.select("size", "block", "tree", other).select(
        "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        F.lit(cosine).alias("cosine"), "tree")
    found = written(pairs.groupBy("size", "low", "high", "cosine").applyInArrow(
        _compare, "point bigint, links bigint, reached bigint"), "embedding-links")
    groups = connected_components(
        spark, found.select(F.col("point").alias("a"), F.col("reached").alias("b")), run_folder(spark, "embedding-components"))
    numbered = (points.join(groups.withColumnRenamed("node", "point"), "point", "left")
                .join(found.groupBy("point").agg(F.sum("links").alias("links")), "point", "left")
                .withColumn("component", F.coalesce("component", "point")))
    smallest = numbered.groupBy("component").agg(F.min("smallest").alias("component_id"))
    known = numbered.join(smallest, "component").select(
        F.col("vector").alias(key), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    own = F.col(column(id_column))
    component = F.when(F.col(key).isNull(), own).otherwise(F.col("component_id"))
    return (rows.join(known, key, "left").withColumn("component_id", component)
            .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("bigint")))
            .withColumn("kept", own.eqNullSafe(F.col("component_id"))).drop(key))
