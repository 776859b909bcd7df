"""Merkle manifests against a plain recomputation of the tree. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from concord.llm import merkle


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Top digest, and each node's siblings from below, with the place of the node among the two."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf].append((i % 2, nodes[i ^ 1] if i ^ 1 < len(nodes) else None))
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], proofs


def _expected(rows):
    """(digest, subroot, root, proof) of every row, sorted."""
    groups = {}
    for key, group, digest in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, digest))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf[2] for leaf in sorted(groups[g])]) for g in order]
    root, above = _tree([top for top, _ in trees])
    return sorted((sorted(groups[g])[i][2], top, root, tuple(proof + above[n]))
                  for n, (g, (top, proofs)) in enumerate(zip(order, trees)) for i, proof in enumerate(proofs))


def _rows(spark, sizes):
    rows = [(i % 50 if g == "twice" else i, g, _hash(str(i % 50 if g == "twice" else i), str(g)))
            for g, n in sizes.items() for i in range(n)]
    rows += [(None, "de", _hash("no key"))]
    # The table's own columns may have the names that the operator uses inside.
    return rows, spark.createDataFrame(rows, "place int, size string, tree string")


@pytest.mark.parametrize("levels", [3, 10])
def test_proofs_equal_a_plain_tree(spark, levels):
    rows, df = _rows(spark, {"de": 37, "en": 1, None: 5, "é": 64, "twice": 100, "z": 3})
    manifest = merkle.build(df.repartition(5), "size", ["place"], "tree", record_levels=levels)
    found = merkle.prove(manifest)
    got = sorted((r.leaf, r.subroot, r.root, tuple((s.place, s.sibling) for s in r.proof)) for r in found.collect())
    assert got == _expected(rows)
    assert found.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.where(merkle.folded(F.lit(_hash("altered")), F.col("proof")) == F.col("root")).count() == 0


def test_some_rows_can_be_proved_alone(spark):
    rows, df = _rows(spark, {"de": 40, "en": 9})
    manifest = merkle.build(df, "size", ["place"], "tree", record_levels=4)
    few = merkle.prove(manifest, manifest.leaves.where("row.place = 8")).collect()
    assert sorted((r.leaf, r.subroot, r.root) for r in few) == sorted(
        (_hash("8", g), *next(e for e in _expected(rows) if e[0] == _hash("8", g))[1:3]) for g in ("de", "en"))


def test_a_damaged_record_is_an_error(spark):
    _, df = _rows(spark, {"de": 40})
    manifest = merkle.build(df, "size", ["place"], "tree", record_levels=4)
    damaged = manifest._replace(records=manifest.records.withColumn("children", F.reverse("children")))
    with pytest.raises(PySparkException, match="damaged record"):
        merkle.prove(damaged).collect()


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(1, "a", "x")], "id int, lang string, leaf string")
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in merkle.prove(merkle.build(one, "lang", ["id"], "leaf")).collect()] == [
        ("x", "x", "x", [])]
    manifest = merkle.build(one.limit(0), "lang", ["id"], "leaf")
    assert manifest.root is None and merkle.prove(manifest).count() == 0


def test_leaf_digest_tells_null_from_empty(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (None, "-"), (12, "é:2")], "a long, `b.c` string")
    got = [r[0] for r in df.select(merkle.leaf_digest(["a", "b.c"])).collect()]
    assert got == [_hash("1:1", "-"), _hash("1:1", "0:"), _hash("-", "1:-"), _hash("2:12", "4:é:2")]
