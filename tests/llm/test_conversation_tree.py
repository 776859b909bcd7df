"""Prefix trees of conversations against a plain recomputation. All chat turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from concord.llm import conversation_tree as tree


def _expected(talks):
    """One row per distinct beginning of ``talks``, a dict from conversation to its (role, text) turns."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = [m for m in below if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in members)]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(m) == len(node) + 1 for m in below), len(leaf),
                     sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("range_turns, shard_turns, fan_in", [(64, 50_000, 64), (2, 12, 2), (3, 1, 3)])
def test_tree_equals_a_plain_one(spark, monkeypatch, range_turns, shard_turns, fan_in):
    for name, value in (("RANGE_TURNS", range_turns), ("SHARD_TURNS", shard_turns), ("FAN_IN", fan_in)):
        monkeypatch.setattr(tree, name, value)
    rng = random.Random(11)
    said = [("user", "hi"), ("user", "hello there"), ("assistant", "hi"), ("assistant", "how can I help?"), ("", ""), ("user", "é🔑")]
    talks = {c: rng.choices(said, weights=[9, 3, 3, 1, 1, 1], k=rng.randrange(1, 9)) for c in range(-5, 140)}
    # A third of all conversations are copies of one, and some go on for long.
    talks |= {c: said[:4] for c in range(200, 270)} | {c: [said[0]] * (c - 290) for c in range(300, 306)}
    turns = [(c, i, *turn, "x") for c, turns in talks.items() for i, turn in enumerate(turns)]
    rng.shuffle(turns)
    df = spark.createDataFrame(turns, "conv long, n int, role string, text string, Depth string")
    coded = tree.encode(df.repartition(3), "conv", "n", "role", "text")
    # Two conversations have no turns at all.
    coded = coded.unionByName(spark.createDataFrame([(900, bytearray(), []), (901, bytearray(), [])], coded.schema))
    assert _rows(tree.prefix_tree(coded)) == _expected(talks | {900: [], 901: []})


def test_odd_turns(spark):
    rows = [(1, None, "user", "b"), (1, 0, None, None), (1, 0, "user", "z"), (1, 0, "user", "a"), (1, 0, "user", "a"),
            (None, 0, "user", "lost"), (2, 5, None, ""), (3, 1, "", None)]
    df = spark.createDataFrame(rows, "conv long, n int, role string, text string")
    talks = {1: [("user", "b"), ("", ""), ("user", "a"), ("user", "a"), ("user", "z")], 2: [("", "")], 3: [("", "")]}
    coded = tree.encode(df, "conv", "n", "role", "text")
    assert _rows(tree.prefix_tree(coded)) == _expected(talks)
    assert tree.prefix_tree(coded.limit(0)).count() == 0
