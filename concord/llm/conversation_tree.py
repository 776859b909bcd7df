"""Prefix tree of conversations: which beginnings they share, and what that saves.

Each turn is encoded as a fixed-length digest of its role and text, so a
conversation is a short byte string, and the texts are not shuffled.  The
conversations are sorted over all tasks and cut into range shards.  A shard
numbers its turns in order and inserts its conversations into a ternary search
tree, the middle one first, so that the search among a node's children stays short.
One pass back over the nodes adds up members, leaves and savings.

Only nodes that a shard's first or last conversation passes through can go on
in other shards.  These boundary nodes are merged, shard with neighbour, until
none is open; all others are final as soon as their shard is done.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from concord.llm.tables import column, written

DIGEST_BYTES = 16
# Turns by which conversations are parted into ranges. Nodes further down are as open as their ancestor at this depth.
RANGE_TURNS = 64
SHARD_TURNS = 50_000
# Shards merged at once.
FAN_IN = 64

_SHARD = pa.schema([
    ("shard", pa.int64()), ("is_open", pa.bool_()), ("first", pa.bool_()), ("last", pa.bool_()),
    ("path", pa.binary()), ("parent_path", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved", pa.int64()), ("size", pa.int64()), ("ends", pa.string())])


class _Node:
    """A distinct beginning of conversations, and its place in the search tree of its parent's children."""

    __slots__ = ("turn", "low", "high", "down", "up", "depth", "size", "n_convs", "conv_id", "n_children", "n_leaves",
                 "saved", "ends", "first", "last", "path")

    def __init__(self, turn: int, up: _Node | None, depth: int, size: int):
        self.turn, self.up, self.depth, self.size = turn, up, depth, size
        self.low = self.high = self.down = self.conv_id = self.path = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = ()
        self.first = self.last = False

    @property
    def is_open(self) -> bool:
        return self.first or self.last


def encode(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``turns`` (a digest each, joined) and ``sizes`` (characters each).

    Turns are in order of ``turn``, NULL first, then of role and text.  A NULL role or text
    counts as empty.  Rows without a conversation are left out.
    """
    said, by = F.coalesce(column(text), F.lit("")), F.coalesce(column(role), F.lit(""))
    digest = F.substring(F.sha2(F.concat_ws(":", F.octet_length(by), by, said), 256), 1, 2 * DIGEST_BYTES)
    # Turns of one number are told apart by the start of their text; only if that is equal, by digest.
    one = F.struct(F.col(column(turn)).alias("at"), by.alias("role"), F.substring(said, 1, 40).alias("start"),
                   digest.alias("digest"), F.length(said).alias("size"))
    rows = turns.where(F.col(column(conv_id)).isNotNull()).select(F.col(column(conv_id)).cast("bigint").alias("conv_id"), one.alias("one"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("one")).alias("one")).select(
        "conv_id", F.unhex(F.array_join("one.digest", "")).alias("turns"), F.col("one.size").alias("sizes"))


def _middle_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, the middle of each range before its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _child(node: _Node, turn: int, size: int, nodes: list[_Node]) -> _Node:
    """The child of ``node`` for ``turn``, found in or added to the search tree of its children."""
    at, slot = node, "down"
    below = node.down
    while below is not None:
        if turn == below.turn:
            return below
        at, slot = below, "low" if turn < below.turn else "high"
        below = getattr(below, slot)
    new = _Node(turn, node, node.depth + 1, size)
    setattr(at, slot, new)
    nodes.append(new)
    return new


def _split(turns: bytes) -> list[bytes]:
    return [turns[i:i + DIGEST_BYTES] for i in range(0, len(turns), DIGEST_BYTES)]


def _grow(shard: list[tuple[int, bytes, list[int]]]) -> list[_Node]:
    """The tree of a shard's conversations (id, turns, sizes), parents before children."""
    members: dict[bytes, list[int]] = {}
    sizes = {}
    for conv_id, turns, size in shard:
        members.setdefault(turns, []).append(conv_id)
        sizes[turns] = size
    number = {turn: i for i, turn in enumerate(sorted({turn for turns in members for turn in _split(turns)}))}
    distinct = sorted(members)
    nodes = [_Node(-1, None, 0, 0)]
    for i in _middle_first(len(distinct)):
        node = nodes[0]
        for turn, size in zip(_split(distinct[i]), sizes[distinct[i]]):
            node = _child(node, number[turn], size, nodes)
        node.ends = sorted(members[distinct[i]])
        node.n_convs, node.conv_id = len(node.ends), node.ends[0]
    for node in reversed(nodes[1:]):
        node.up.n_convs += node.n_convs
        node.up.conv_id = node.conv_id if node.up.conv_id is None else min(node.conv_id, node.up.conv_id)
    for edge, side in ((shard[0], "first"), (shard[-1], "last")):
        node = nodes[0]
        setattr(node, side, True)
        for turn in _split(edge[1][:RANGE_TURNS * DIGEST_BYTES]):
            node = _child(node, number[turn], 0, nodes)
            setattr(node, side, True)
    digests = sorted(number)
    nodes[0].path = b""
    for node in nodes[1:]:
        _inherit(node)
        if node.is_open:
            node.path = blake2b(node.up.path + digests[node.turn], digest_size=DIGEST_BYTES).digest()
    return nodes


def _inherit(node: _Node) -> None:
    if node.depth > RANGE_TURNS:
        node.first, node.last = node.up.first, node.up.last


def _settle(nodes: list[_Node]) -> None:
    """Finish every closed node and add its totals to its parent. ``nodes`` has parents before children."""
    for node in reversed(nodes):
        if not node.is_open:
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.size
            if node.up is not None:
                node.up.n_children += 1
                node.up.n_leaves += node.n_leaves
                node.up.saved += node.saved


def _described(nodes: list[_Node], shard: int, ends) -> pa.RecordBatch:
    """The nodes as rows. A parent that is still open is named by its path, any other by its smallest member."""
    rows = [(shard, n.is_open, n.first, n.last, n.path,
             n.up.path if n.up else None, n.conv_id, n.depth, n.up.conv_id if n.up and n.up.path is None else None,
             n.n_convs, n.n_children, n.n_leaves, n.saved, n.size, ends(n)) for n in nodes]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), _SHARD)], schema=_SHARD)


def _listed(node: _Node) -> str:
    ids = ",".join(map(str, node.ends))
    return ids if node.is_open else sha256(ids.encode()).hexdigest()


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted conversations into shards and return the nodes of each."""
    shard, turns, number = [], 0, TaskContext.get().partitionId() << 32

    def finished() -> pa.RecordBatch:
        nodes = _grow(shard)
        _settle(nodes)
        return _described(nodes, number, _listed)

    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            shard.append(row)
            turns += len(row[2]) + 1
            if turns >= SHARD_TURNS:
                yield finished()
                shard, turns, number = [], 0, number + 1
    if shard:
        yield finished()


def _merged(table: pa.Table, final: bool) -> pa.Table:
    """Merge the open nodes of neighbouring shards; with ``final``, there are no other shards."""
    rows = sorted(table.to_pylist(), key=lambda r: r["depth"])
    lowest, highest = min(r["shard"] for r in rows), max(r["shard"] for r in rows)
    nodes: dict[bytes, _Node] = {}
    for row in rows:
        node = nodes.get(row["path"])
        if node is None:
            node = nodes[row["path"]] = _Node(0, nodes.get(row["parent_path"]), row["depth"], row["size"])
            node.path, node.conv_id = row["path"], row["conv_id"]
        node.conv_id = min(node.conv_id, row["conv_id"])
        for total in ("n_convs", "n_children", "n_leaves", "saved"):
            setattr(node, total, getattr(node, total) + row[total])
        node.first |= row["first"] and row["shard"] == lowest and not final
        node.last |= row["last"] and row["shard"] == highest and not final
    merged = list(nodes.values())
    for node in merged:
        if not final:
            _inherit(node)
    _settle(merged)
    return pa.Table.from_batches([_described(merged, lowest, lambda _: None)])


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path's parts, which come in order; only the running digest is kept."""
    path = digest = None
    for batch in batches:
        done = []
        for own, part in zip(batch["path"].to_pylist(), batch["ends"].to_pylist()):
            if own != path:
                if digest:
                    done.append((path, digest.hexdigest()))
                path, digest, before = own, sha256(), b""
            if part:
                digest.update(before + part.encode())
                before = b","
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))],
                                         ["path", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (as ``encode`` returns them), the empty one included.

    ``conv_id`` is the smallest conversation that begins so, which with ``depth``
    names the node; ``parent_conv_id`` is that of the beginning one turn shorter.
    ``n_convs`` counts the conversations, ``n_children`` the distinct next turns,
    ``n_leaves`` the childless nodes below or at the node.  ``saved`` sums, over
    the same nodes, the characters of their last turns for each conversation but
    one.  ``ends_sha256`` is a digest of the ids of conversations that end here.
    A conversation without turns ends at the root; no conversations, no rows.
    One conversation, as digests, must fit into a task's memory.
    """
    # Written first, as Spark reads the rows twice to part them by range.
    conversations = written(conversations.select("conv_id", "turns", "sizes"), "encoded-conversations")
    edge = F.substring("turns", 1, RANGE_TURNS * DIGEST_BYTES)
    nodes = written(conversations.repartitionByRange(edge, "conv_id").sortWithinPartitions(edge, "conv_id")
                    .mapInArrow(_shards, from_arrow_schema(_SHARD)), "conversation-shards")
    still_open = nodes.where("is_open")
    merged, group = [], F.shiftright("shard", 32)
    last = (still_open.agg(F.max(group)).first()[0] or 0)
    while True:
        final = last == 0

        def merge(table: pa.Table) -> pa.Table:
            return _merged(table, final)

        # Digests of members are made at the end, from the parts of all shards.
        bare = still_open.withColumn("ends", F.lit(None).cast("string"))
        step = written(bare.groupBy(group.alias("of")).applyInArrow(merge, from_arrow_schema(_SHARD)), "merged-nodes")
        merged.append(step.where("not is_open"))
        if final:
            break
        # The next merge takes the neighbours of what this one left open.
        still_open = step.where("is_open").withColumn("shard", F.expr(f"(shard div {1 << 32})"))
        still_open = still_open.withColumn("shard", F.expr(f"(shard div {FAN_IN}) * {1 << 32} + shard % {FAN_IN}"))
        last //= FAN_IN
    boundary = merged[0]
    for more in merged[1:]:
        boundary = boundary.unionByName(more)
    parts = nodes.where("is_open").select("path", "shard", "ends").repartition("path").sortWithinPartitions("path", "shard")
    hashed = parts.select("path", "ends").mapInArrow(_hashed, "path binary, ends_sha256 string")
    boundary = written(boundary.drop("ends").join(hashed, "path").withColumnRenamed("ends_sha256", "ends"), "boundary-nodes")
    every = nodes.where("not is_open").unionByName(boundary, allowMissingColumns=True)
    parents = boundary.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("found"))
    return every.join(parents, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved", F.col("ends").alias("ends_sha256"))
