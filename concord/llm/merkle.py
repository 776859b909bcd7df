"""Merkle manifest of a table: one root digest for all rows, and a short proof for each.

A row's leaf is the digest of its values.  The leaves of a group, in order,
form a binary hash tree; the groups' top digests, in order of group, form the
tree above them.  A node is the SHA-256 of its children's digests in hexadecimal;
the last node of a level may have one child.

Nodes are stored by content: a record maps a digest to the digests some levels
below it, from which the levels between follow.  To prove rows, requests descend
from the root.  At each record, the next binary digits of a row's place choose
the way, and the children not chosen are collected.  Requests that share a way
descend as one, so the upper records are read once, not once per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from concord.llm.tables import column, written

# Levels of the tree that one record spans: it holds up to two to this power digests.
RECORD_LEVELS = 10
# One step of a proof: which child the node is (0 or 1), and the digest of the other one, if any.
_PATH = "array<struct<place:int,sibling:string>>"


class Manifest(NamedTuple):
    """``root`` is None for an empty table.  ``leaves`` are the rows with their places, ``trees`` the
    groups' trees with their own place, ``records`` the digests below each digest."""

    root: str | None
    leaves: DataFrame
    trees: DataFrame
    records: DataFrame
    record_levels: int


def leaf_digest(columns: Sequence[str]) -> Column:
    """Digest of a row: each value's length in bytes, a colon and the value in UTF-8, or ``-`` for NULL."""
    def part(name: str) -> Column:
        value = F.col(column(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _placed(rows: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their ``place`` in their group, from 0, and the groups with their ``size``.

    Rows are sorted over all tasks, whatever the groups' sizes, and numbered by
    what the parts before hold of their group.
    """
    keys = [group, *order]
    # Written first, as Spark reads the rows twice to part them by range.
    ranged = written(rows, "manifest-rows").repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = written(ranged.withColumn("number", F.monotonically_increasing_id()), "manifest-sorted")
    part = F.shiftright("number", 33).alias("part")
    parts = rows.groupBy(F.col(group).alias("of"), part).agg(
        F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written(parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "manifest-parts")
    found = rows.withColumn("part", part).join(
        parts.withColumnRenamed("part", "of_part"), F.col("part").eqNullSafe(F.col("of_part")) & F.col(group).eqNullSafe(F.col("of")))
    place = F.col("number") - F.col("first") + F.col("before")
    return (found.select(*[c for c in rows.columns if c != "number"], place.alias("place")),
            parts.groupBy(F.col("of").alias(group)).agg(F.sum("n").alias("size")))


def _levels(children: Column, height: Column) -> Column:
    """``children``, and each level of digests above them."""
    def above(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), lambda i: F.sha2(
            F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))

    return F.aggregate(F.sequence(F.lit(1), height), F.array(children),
                       lambda done, _: F.array_append(done, above(F.element_at(done, -1))))


def _tiers(size: int, span: int) -> int:
    """How many records lie between the top of a tree of ``size`` leaves and a leaf."""
    tiers = 0
    while size > 1:
        size = -(-size // span)
        tiers += 1
    return tiers


def _grow(nodes: DataFrame, levels: int) -> tuple[DataFrame, DataFrame | None]:
    """The top digest of each tree, and the records below it.  ``nodes``: ``tree``, ``size``, ``place``, ``digest``."""
    span = 2 ** levels
    tops, records = [], []
    for _ in range(_tiers(nodes.agg(F.max("size")).first()[0] or 0, span)):
        tops.append(nodes.where("size = 1").select("tree", "digest"))
        # The binary digits of the last place are as many as the levels above the leaves.
        height = F.least(F.length(F.bin(F.col("size") - 1)), F.lit(levels))
        record = (nodes.where("size > 1").groupBy("tree", "size", F.expr(f"place div {span}").alias("place"))
                  .agg(F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))
                  .withColumn("height", height)
                  .withColumn("digest", F.element_at(F.element_at(_levels(F.col("children"), F.col("height")), -1), 1)))
        record = written(record, "manifest-records")
        records.append(record.select("digest", "height", "children"))
        nodes = record.select("tree", F.ceil(F.col("size") / span).alias("size"), "place", "digest")
    tops.append(nodes.where("size = 1").select("tree", "digest"))
    return reduce(DataFrame.unionAll, tops), reduce(DataFrame.unionAll, records) if records else None


def build(rows: DataFrame, group: str, order: Sequence[str], digest: str, record_levels: int = RECORD_LEVELS) -> Manifest:
    """The manifest of ``rows`` by their leaves in column ``digest``.

    Groups are ordered with NULL first, rows by ``order`` (NULL first) and then
    by digest, so repeated rows are leaves of their own and their order does not
    matter.  Other columns stay with the rows, whatever their names.
    """
    leaves = rows.select(F.struct(*[F.col(column(c)) for c in rows.columns]).alias("row"),
                         F.col(column(group)).alias("of_group"), F.col(column(digest)).alias("digest"),
                         *[F.col(column(c)).alias(f"order_{i}") for i, c in enumerate(order)])
    leaves, sizes = _placed(leaves, "of_group", [*[f"order_{i}" for i in range(len(order))], "digest"])
    trees, count = _placed(sizes.withColumn("all", F.lit(0)), "all", ["of_group"])
    trees = written(trees.select("of_group", "size", F.col("place").alias("tree")), "manifest-trees")
    leaves = written(leaves.join(trees.withColumnRenamed("of_group", "own"), F.col("of_group").eqNullSafe(F.col("own")))
                     .select("row", "tree", "size", "place", "digest"), "manifest-leaves")
    subroots, records = _grow(leaves.drop("row"), record_levels)
    trees = written(trees.join(subroots, "tree"), "manifest-trees")
    n_trees = trees.count()
    top, above = _grow(trees.select(F.lit(0).alias("tree"), F.lit(n_trees).alias("size"),
                                    F.col("tree").alias("place"), "digest"), record_levels)
    root = top.first()
    stored = [r for r in (records, above) if r is not None]
    empty = trees.select("digest", F.lit(0).alias("height"), F.array("digest").alias("children")).limit(0)
    return Manifest(root and root.digest, leaves, trees, reduce(DataFrame.unionAll, stored) if stored else empty, record_levels)


def _descend(starts: DataFrame, requests: DataFrame, records: DataFrame, levels: int) -> DataFrame:
    """Follow each request from the top of its tree to its leaf.

    ``starts``: ``tree``, ``size``, ``digest`` and the ``path`` that led there.
    ``requests``: ``tree``, ``place`` and ``row``.  Returns ``row``, the leaf's
    ``digest``, its tree's ``top`` digest and the ``path`` from the root, each step
    with the child not chosen.
    """
    span = 2 ** levels
    # Equal subtrees have one record.
    records = records.groupBy("digest").agg(F.first("height").alias("height"), F.first("children").alias("children"))
    tier = F.lit(0)
    largest = starts.agg(F.max("size")).first()[0] or 0
    for t in range(_tiers(largest, span)):
        tier = F.when(F.col("size") > span ** t, t + 1).otherwise(tier)
    starts = starts.withColumn("tier", tier)
    first = starts.select("tier", "tree", F.lit(0).cast("bigint").alias("node"), "digest", F.col("digest").alias("top"), "path")
    at = first.where("false").drop("tier")
    for t in reversed(range(_tiers(largest, span))):
        at = at.unionByName(first.where(F.col("tier") == t + 1).drop("tier"))
        wanted = requests if t == 0 else requests.select(
            "tree", F.expr(f"place div {span ** t}").alias("place"), F.lit(None).cast(requests.schema["row"].dataType).alias("row")).distinct()
        wanted = wanted.groupBy("tree", F.expr(f"place div {span}").alias("node")).agg(
            F.collect_list(F.struct((F.col("place") % span).cast("int").alias("digit"), "row")).alias("wanted"))
        tiers = _levels(F.col("children"), F.col("height"))
        opened = (at.join(wanted, ["tree", "node"]).join(records, "digest").withColumn("levels", tiers)
                  .withColumn("levels", F.when(F.element_at(F.element_at("levels", -1), 1) == F.col("digest"), F.col("levels"))
                              .otherwise(F.raise_error(F.concat(F.lit("damaged record "), F.col("digest"))))))

        def chosen(want: Column) -> Column:
            def step(level: Column) -> Column:
                place = F.call_function("shiftright", want["digit"], level)
                return F.struct((place % 2).alias("place"), F.get(F.get("levels", level), place.bitwiseXOR(F.lit(1))).alias("sibling"))

            return F.struct(want["digit"].alias("digit"), want["row"].alias("row"),
                            F.get("children", want["digit"]).alias("digest"),
                            F.transform(F.sequence(F.col("height") - 1, F.lit(0), F.lit(-1)), step).alias("steps"))

        at = (opened.select("tree", "node", "top", "path", F.explode(F.transform("wanted", chosen)).alias("to"))
              .select("tree", (F.col("node") * span + F.col("to.digit")).alias("node"), "to.row", "to.digest", "top",
                      F.concat("path", "to.steps").alias("path")))
        if t:
            at = at.drop("row")
    found = ["row", "digest", "top", "path"]
    alone = first.where("tier = 0").join(requests, "tree").select(found)
    return at.select(found).unionByName(alone) if largest > 1 else alone


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The rows of ``requests`` with ``leaf``, ``subroot``, ``root`` and ``proof``, which replace columns of these names.

    ``requests`` are rows of ``manifest.leaves``, by default all.  ``proof`` lists
    the steps from the leaf to the root.  A record whose digests do not give its
    own one raises an error.
    """
    requests = (manifest.leaves if requests is None else requests).select("tree", "place", "row")
    first, root = F.lit(0).cast("bigint"), F.lit(manifest.root).cast("string")
    above = manifest.trees.limit(1).select(first.alias("tree"), F.lit(manifest.trees.count()).alias("size"),
                                           root.alias("digest"), F.array().cast(_PATH).alias("path"))
    trees = manifest.trees.select(first.alias("tree"), F.col("tree").alias("place"), F.struct("tree", "size").alias("row"))
    starts = written(_descend(above, trees, manifest.records, manifest.record_levels).select("row.*", "digest", "path"),
                     "manifest-ways")
    found = _descend(starts, requests, manifest.records, manifest.record_levels)
    names = [c for c in requests.schema["row"].dataType.names if c.lower() not in ("leaf", "subroot", "root", "proof")]
    return found.select(*[F.col(f"row.{column(c)}") for c in names], F.col("digest").alias("leaf"),
                        F.col("top").alias("subroot"), root.alias("root"), F.reverse("path").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and ``proof`` lead to; any other than the manifest's shows a changed row."""
    def up(node: Column, step: Column) -> Column:
        other = F.coalesce(step["sibling"], F.lit(""))
        return F.sha2(F.when(step["place"] == 1, F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["sibling"]), ""), 256)
