"""The trie of shared conversation beginnings: which turns many conversations start with, and what storing them once saves.

A node is a distinct sequence of first turns; its members are the conversations that start with it.
Every conversation becomes a row of turn ids. Rows are range-partitioned by path into shards. A
shard pads its rows into matrices and sorts them with numpy's lexsort; columns that differ from the
row above, OR-accumulated from left to right, mark where nodes start, and ``reduceat`` sums up every
depth. Only nodes on a shard's first or last row can reach into other shards. These boundary nodes
are few, carry a digest of their path, and are put together afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiuslens.llm.ragged import starts_of
from radiuslens.session import materialize

# Turns that one shard is given; a shard is held in memory, with a conversation always whole.
SHARD_TURNS = 200_000
# Columns of one padded matrix; longer conversations continue in further matrices.
COLUMNS = 32

NOTHING = hashlib.sha256(b"").hexdigest()
INSIDE, FIRST, LAST = 0, 1, 2
PIECES = """conv_id long, depth int, above long, n_convs long, n_children long, n_leaves long, saved long,
    ends_sha256 string, shard int, node binary, parent binary, opens boolean, closes boolean, n_chars long, tip boolean, ends array<long>"""


def turn_paths(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (a digest per turn) and ``chars`` (code points of each turn's text).

    Turns go by number, a NULL number first, then by role and text. A NULL role or text is an empty
    one, repeated rows are turns of their own, and rows without a conversation id are left out. Texts
    end here: what follows handles 16 bytes a turn.
    """
    rows = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    hashed = rows.select("conv_id", F.struct(place.alias("place"), digest.alias("id"), F.length("text").alias("n")).alias("t"))
    paths = hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return paths.select("conv_id", F.col("t.id").alias("path"), F.col("t.n").alias("chars"))


class Shard:
    """Conversations of one shard, sorted by path and then by id."""

    def __init__(self, rows: pa.Table):
        sizes = pc.list_value_length(rows["path"]).to_numpy().astype(np.int64)
        digests = pc.list_flatten(rows["path"]).combine_chunks().cast(pa.binary(16))
        self.digests = np.frombuffer(digests.buffers()[1], "S16", len(digests), 16 * digests.offset) if len(digests) else np.zeros(0, "S16")
        # Ids within the shard keep the order of the digests; 0 is left for padding.
        self.turn_ids = np.unique(self.digests, return_inverse=True)[1] + 1
        self.starts, self.sizes = starts_of(sizes), sizes
        self.convs = rows["conv_id"].to_numpy()
        chars = pc.list_flatten(rows["chars"]).to_numpy()
        self.chars_before = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)])
        order = self._sorted()
        self.starts, self.sizes, self.convs = self.starts[order], sizes[order], self.convs[order]

    def matrix(self, rows: np.ndarray, first: int) -> np.ndarray:
        """Turn ids of ``rows`` from turn ``first`` on, padded with 0."""
        at = np.arange(first, first + COLUMNS)
        inside = at < self.sizes[rows][:, None]
        return np.where(inside, self.turn_ids[np.where(inside, self.starts[rows][:, None] + at, 0)], 0)

    def _sorted(self) -> np.ndarray:
        """Sort by the last columns first; rows that have ended stay in front."""
        order = np.argsort(self.convs, kind="stable")
        for first in reversed(range(0, self.sizes.max(), COLUMNS)):
            longer = self.sizes[order] > first
            rows = order[longer]
            order = np.concatenate([order[~longer], rows[np.lexsort(self.matrix(rows, first).T[::-1])]])
        return order

    def shared_turns(self) -> np.ndarray:
        """How many first turns each row has in common with the row above."""
        shared = np.zeros(len(self.sizes), np.int64)
        differs = np.zeros(len(self.sizes), bool)
        for first in range(0, self.sizes.max(), COLUMNS):
            rows = np.flatnonzero(self.sizes > first)
            ids = self.matrix(rows, first)
            change = np.ones(ids.shape, bool)
            change[1:] = ids[1:] != ids[:-1]
            # A row starts nodes of its own where the row above has ended.
            change[:, 0] |= differs[rows] | (np.diff(rows, prepend=-2) != 1)
            starts = np.logical_or.accumulate(change, axis=1)
            shared[rows] += ((ids > 0) & ~starts).sum(axis=1)
            differs[rows] = starts[:, -1]
        return shared

    def prefix_digests(self, row: int) -> list[bytes]:
        """A digest of every prefix of the row, from the empty one on."""
        running = hashlib.md5()
        found = [running.digest()]
        for turn in self.digests[self.starts[row] : self.starts[row] + self.sizes[row]].tolist():
            running.update(turn.ljust(16, b"\0"))
            found.append(running.digest())
        return found

    def nodes(self, number: int) -> Iterator[pa.RecordBatch]:
        """The shard's nodes, a batch for every depth."""
        shared, last = self.shared_turns(), len(self.sizes) - 1
        # A leaf ends at a row that the next row doesn't continue or repeat.
        leaf_end = np.append(shared[1:] < self.sizes[:-1], True)
        edge_digests = {FIRST: self.prefix_digests(0), LAST: self.prefix_digests(last)}
        rows = np.arange(len(self.sizes))
        above, above_side = np.full(len(rows), -1), np.full(len(rows), INSIDE)
        for depth in range(self.sizes.max() + 1):
            rows = rows[self.sizes[rows] >= depth]
            start = np.flatnonzero((shared[rows] < depth) | (rows == 0))
            members = np.diff(np.append(start, len(rows)))
            top, bottom = rows[start], rows[start + members - 1]
            conv = np.minimum.reduceat(self.convs[rows], start)
            before = self.chars_before[self.starts[rows] + max(depth, 1) - 1] if depth else self.chars_before[self.starts[rows]]
            saved = np.where(shared[rows] >= depth, self.chars_before[self.starts[rows] + shared[rows]] - before, 0)
            n_ends = np.add.reduceat((self.sizes[rows] == depth).astype(np.int64), start)
            side = np.where(top == 0, FIRST, np.where(bottom == last, LAST, INSIDE))

            digests = np.full(len(start), None, object)
            parents = np.full(len(start), None, object)
            ends_sha256 = np.full(len(start), NOTHING, object)
            ends = np.full(len(start), None, object)
            for i in np.flatnonzero(n_ends).tolist():
                # Rows that end at a node stand at its top, by ascending id.
                ids = self.convs[top[i] : top[i] + n_ends[i]]
                if side[i] == INSIDE:
                    ends_sha256[i] = hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
                else:
                    ends[i] = ids
            for place in (FIRST, LAST):
                digests[side == place] = edge_digests[place][depth] if (side == place).any() else None
                if depth:
                    under = above_side[top] == place
                    parents[under] = edge_digests[place][depth - 1] if under.any() else None
            n_chars = self.chars_before[self.starts[top] + depth] - self.chars_before[self.starts[top] + max(depth - 1, 0)]
            yield pa.RecordBatch.from_arrays([
                pa.array(conv, pa.int64()),
                pa.array(np.full(len(start), depth), pa.int32()),
                pa.array(above[top], pa.int64(), mask=np.full(len(start), depth == 0)),
                pa.array(members, pa.int64()),
                pa.array(np.add.reduceat(((self.sizes[rows] > depth) & (shared[rows] <= depth)).astype(np.int64), start)),
                pa.array(np.add.reduceat(leaf_end[rows].astype(np.int64), start)),
                pa.array(np.add.reduceat(saved, start), pa.int64()),
                pa.array(ends_sha256, pa.string()),
                pa.array(np.full(len(start), number), pa.int32()),
                pa.array(digests, pa.binary()),
                pa.array(parents, pa.binary()),
                pa.array(top == 0),
                pa.array(bottom == last),
                pa.array(n_chars, pa.int64()),
                pa.array((bottom == last) & (self.sizes[last] == depth)),
                pa.array(ends, pa.list_(pa.int64())),
            ], names=[c.split()[0] for c in PIECES.split(",")])
            above[rows], above_side[rows] = np.repeat(conv, members), np.repeat(side, members)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if held:
        yield from Shard(pa.Table.from_batches(held)).nodes(TaskContext.get().partitionId())


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of comma-joined ids of sorted (node, id) rows; only one running digest is held."""
    node, running = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "sha256"])

    for batch in batches:
        nodes = batch.column(0).to_pylist()
        ids = batch.column(1).to_pylist()
        first = 0
        while first < len(nodes):
            after = first + 1
            while after < len(nodes) and nodes[after] == nodes[first]:
                after += 1
            text = ",".join(map(str, ids[first:after])).encode()
            if nodes[first] == node:
                running.update(b"," + text)
            else:
                if running:
                    yield finished()
                node, running = nodes[first], hashlib.sha256(text)
            first = after
    if running:
        yield finished()


def _corrected(edges: DataFrame) -> DataFrame:
    """Boundary pieces with what their shard couldn't know: that its first row continues nodes of an
    earlier shard, and that its last row is continued in a later one."""
    node, shard = Window.partitionBy("node"), Window.partitionBy("shard", "opens")
    known = edges.select(
        "*",
        (F.col("opens") & F.lag("shard").over(node.orderBy("shard")).isNotNull()).alias("continues"),
        (F.col("tip") & F.lead("shard").over(node.orderBy("shard")).isNotNull()).alias("goes_on"),
        F.min("conv_id").over(node).alias("node_conv"),
    )
    deeper = shard.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    repeated = F.sum(F.when(F.col("continues"), F.col("n_chars")).otherwise(0)).over(deeper)
    child_continues = F.coalesce(F.lead("continues").over(shard.orderBy("depth")), F.lit(False))
    last_goes_on = F.max("goes_on").over(Window.partitionBy("shard"))
    return known.withColumns({
        "saved": F.col("saved") + F.when(F.col("opens"), repeated).otherwise(0),
        "n_children": F.col("n_children") - (F.col("opens") & child_continues).cast("long"),
        "n_leaves": F.col("n_leaves") - (F.col("closes") & last_goes_on).cast("long"),
    })


def prefix_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie over ``paths`` (columns of :func:`turn_paths`; one row per conversation).

    Returns per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (the parent's
    smallest member; NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree),
    ``saved_tokens`` (characters saved below and at the node when every shared turn is stored once) and
    ``ends_sha256`` (digest of the ids of the conversations that end here). A conversation without turns
    is a member of the root alone. Without conversations there are no nodes.

    Equal conversations may fill many shards. The one thing that can't be split is the digest of a
    node's ids, which reads them in order: it streams through one task that holds no more than a batch.
    """
    paths = materialize(paths.select("conv_id", "path", "chars"))
    turns = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = paths.repartitionByRange(max(1, math.ceil(turns / shard_turns)), "path", "conv_id")
    nodes = materialize(shards.mapInArrow(_shard_nodes, PIECES))

    edges = _corrected(nodes.where(F.col("node").isNotNull()))
    parents = edges.select("shard", F.col("node").alias("parent"), F.col("node_conv").alias("parent_conv")).distinct()
    inner = nodes.where(F.col("node").isNull())
    linked = inner.unionByName(edges.drop("continues", "goes_on", "node_conv")).join(parents, ["shard", "parent"], "left")
    linked = linked.withColumn("above", F.coalesce("parent_conv", "above"))

    ids = nodes.where(F.col("node").isNotNull()).select("node", F.explode("ends").alias("id"))
    digests = ids.repartition("node").sortWithinPartitions("node", "id").mapInArrow(_joined_digests, "node binary, sha256 string")
    merged = linked.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("above").alias("above"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
    ).join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("sha256", F.lit(NOTHING)))
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), F.col("above").alias("parent_conv_id"), "n_convs",
               "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256"]
    return linked.where(F.col("node").isNull()).select(*columns).unionByName(merged.select(*columns))


def conversation_trie(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """:func:`prefix_nodes` of a table with one row per turn."""
    return prefix_nodes(turn_paths(turns, conv, turn, role, text))
