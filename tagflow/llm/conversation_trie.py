"""The prefix trie of conversations: every distinct beginning, with what sharing it would save.

A node stands for a sequence of turns with which at least one conversation starts. Its text
need be processed only once for all of them, which saves the words of its last turn for each
conversation but one.

Conversations are sorted by their turns' digests and cut into range shards, so that equal
beginnings stand together. In a shard, turns get small dictionary ids in sorted order. A
ternary search tree takes the distinct sequences, the median first and then the medians of
both halves, which keeps the search among sibling turns balanced. A traversal with its own
stack lists the nodes, parents first, and sums over subtrees run backwards through that list.

Only nodes on a shard's first or last sequence can go on in another shard. Those boundary
nodes, a shard's depth twice over, are merged in one task from the deepest up; what a shard
knows of the complete subtrees below them goes along as sums. The digest of the conversations
that end at such a node needs them in order, so their ids pass through that task as text, a
piece a shard. Many conversations with the same turns thus spread over many shards.

A shard has up to ``SHARD`` turns, whatever the size of a partition. A conversation's own
list of turns, 24 bytes a turn, must fit in a task's memory; their texts don't travel.

Defined cases: missing turn numbers come first, and turns of one number are ordered by their
digest; a missing role or text is empty; repeated rows are turns of their own; a conversation
without turns belongs to the root only; an empty table has no nodes; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import written

SHARD = 200_000  # turns of one search tree, or those of a single longer conversation
PIECE = 2_000  # conversation ids in one row of text
DIGEST = 16  # bytes that tell a turn from all others

# Rows of a shard's nodes. ``part`` and ``place`` tell their order among all shards.
NODE = (
    "part long, place long, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends string"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
MERGED = "depth long, key binary, parent_key binary, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
HIGHEST = np.iinfo(np.int64).max
ARROW = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def word_count(text: Column) -> Column:
    """Words between spaces and the control characters tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) from rows of conv_id, turn, role and text; of a turn, only a digest and the words are kept."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", F.substring(digest, 1, DIGEST).alias("digest"), word_count(text).alias("words"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["digest"], t["words"])).alias("turns"))


class SearchTree:
    """A ternary search tree over sequences of whole numbers, in flat lists.

    Node i stands for the turn ``turn[i]`` after the sequence of ``parent[i]``. ``less`` and
    ``more`` lead to sibling turns, ``child`` to the first turn tried after this one. Node 0 is
    the root, without a turn.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.less, self.more, self.child = [-1], [-1], [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        for values, value in ((self.turn, turn), (self.parent, parent), (self.less, 0), (self.more, 0), (self.child, 0)):
            values.append(value)
        return len(self.turn) - 1

    def insert(self, sequence: list[int]) -> int:
        """Add what is missing of a sequence and return its node."""
        node = 0
        for turn in sequence:
            links, at, sibling = self.child, node, self.child[node]
            while sibling and self.turn[sibling] != turn:
                links, at = (self.less if turn < self.turn[sibling] else self.more), sibling
                sibling = links[at]
            if not sibling:
                sibling = links[at] = self._add(turn, node)
            node = sibling
        return node

    def insert_balanced(self, sequences: list[list[int]]) -> list[int]:
        """Add sorted sequences, medians first, and return the node of each."""
        found, ranges = [0] * len(sequences), [(0, len(sequences))]
        while ranges:
            first, last = ranges.pop()
            if first < last:
                middle = (first + last) // 2
                found[middle] = self.insert(sequences[middle])
                ranges += [(first, middle), (middle + 1, last)]
        return found

    def parents_first(self) -> list[int]:
        """All nodes, each after its parent."""
        order, stack = [0], [self.child[0]]
        while stack:
            node = stack.pop()
            if node:
                order.append(node)
                stack += [self.less[node], self.more[node], self.child[node]]
        return order


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _child_key(key: bytes, digest: bytes) -> bytes:
    """Tells a node from all others by its parent's key and its last turn."""
    return hashlib.sha256(key + digest).digest()[:DIGEST]


def shard_nodes(ids: np.ndarray, digests: np.ndarray, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """The trie of one shard, as rows of ``NODE`` from ``depth`` on.

    Conversation i has the turns from ``starts[i]`` to ``starts[i + 1]``. Boundary nodes have a
    key, sums over their complete children only, and the ids that end there; more such ids
    follow in rows that add nothing else. All other nodes have their final values, and the key
    of their parent if that is a boundary node.
    """
    known, turn_ids = np.unique(digests, return_inverse=True)
    turn_words = np.zeros(len(known), np.int64)
    turn_words[turn_ids] = words
    cost, turns, at = turn_words.tolist(), turn_ids.tolist(), starts.tolist()
    sequences, firsts = [], []
    for i in range(len(ids)):
        sequence = turns[at[i] : at[i + 1]]
        if not i or sequence != sequences[-1]:
            sequences.append(sequence)
            firsts.append(i)
    tree = SearchTree()
    nodes = tree.insert_balanced(sequences)
    ends = {node: ids[first:last] for node, first, last in zip(nodes, firsts, [*firsts[1:], len(ids)])}

    keys = {0: b""}
    for node in (nodes[0], nodes[-1]):
        path = []
        while node:
            path.append(node)
            node = tree.parent[node]
        for node in reversed(path):
            keys[node] = _child_key(keys[tree.parent[node]], bytes(known[tree.turn[node]]))

    size, order = len(tree.turn), tree.parents_first()
    members, children, leaves, saved, depth, lowest = ([0] * size for _ in range(6))
    for node in order:
        depth[node] = depth[tree.parent[node]] + 1 if node else 0
        lowest[node] = HIGHEST
    for node in reversed(order):
        parent = tree.parent[node]
        if node in ends:
            members[node] += len(ends[node])
            lowest[node] = min(lowest[node], int(ends[node][0]))
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * cost[tree.turn[node]]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        if node:
            members[parent] += members[node]
            lowest[parent] = min(lowest[parent], lowest[node])
    for node in order:
        parent, here = tree.parent[node], ends.get(node, ids[:0])
        last_words = cost[tree.turn[node]] if node else 0
        sums = (members[node], children[node], leaves[node], saved[node], last_words)
        if node not in keys:
            above = (keys[parent], None) if parent in keys else (None, lowest[parent])
            yield (depth[node], None, above[0], lowest[node], above[1], *sums, hashlib.sha256(_joined(here).encode()).hexdigest())
            continue
        yield (depth[node], keys[node], keys.get(parent), lowest[node], None, *sums, _joined(here[:PIECE]))
        for first in range(PIECE, len(here), PIECE):
            more = _joined(here[first : first + PIECE])
            yield (depth[node], keys[node], keys.get(parent), lowest[node], None, 0, 0, 0, 0, last_words, more)


def _record_batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    fields = [field.split() for field in ddl.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    arrays = [pa.array(column, ARROW[kind]) for column, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted conversations into shards, and list the nodes of each."""
    waiting: list[pa.RecordBatch] = []
    room, place = SHARD, 0

    def nodes() -> pa.RecordBatch:
        nonlocal place
        table = pa.Table.from_batches(waiting).combine_chunks()
        turns = table["turns"].chunk(0)
        starts = np.append(0, np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        values = turns.flatten()
        digests = np.array(values.field("digest").to_pylist(), f"S{DIGEST}")
        found = shard_nodes(table["conv_id"].to_numpy(), digests, values.field("words").to_numpy(zero_copy_only=False), starts)
        rows = [(table["part"][0].as_py(), place + i, *row) for i, row in enumerate(found)]
        place += len(rows)
        return _record_batch(rows, NODE)

    for batch in batches:
        while len(batch):
            taken = np.cumsum(batch["turns"].value_lengths().to_numpy(zero_copy_only=False))
            fitting = int(np.searchsorted(taken, room, "right")) or (0 if waiting else 1)
            if fitting:
                waiting.append(batch.slice(0, fitting))
                room -= int(taken[fitting - 1])
                batch = batch.slice(fitting)
            if len(batch):
                yield nodes()
                waiting, room = [], SHARD
    if waiting:
        yield nodes()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Boundary nodes from rows sorted by falling depth, key and order of shards."""
    below: dict[bytes, list[int]] = {}  # children, leaves and saved words of merged children
    node: dict = {}

    def finished() -> tuple:
        children, leaves, saved = (x + y for x, y in zip(node["sums"], below.pop(node["key"], (0, 0, 0))))
        leaves = leaves or 1
        saved += (node["n_convs"] - 1) * node["words"]
        if node["parent_key"] is not None:
            above = below.setdefault(node["parent_key"], [0, 0, 0])
            above[:] = above[0] + 1, above[1] + leaves, above[2] + saved
        return node["depth"], node["key"], node["parent_key"], node["conv_id"], node["n_convs"], children, leaves, saved, node["ends"].hexdigest()

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["key"] != node.get("key"):
                if node:
                    rows.append(finished())
                node = row | {"sums": (0, 0, 0), "n_convs": 0, "ends": hashlib.sha256(), "any": False}
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["n_convs"] += row["n_convs"]
            node["sums"] = tuple(x + row[c] for x, c in zip(node["sums"], ("n_children", "n_leaves", "saved_tokens")))
            if row["ends"]:
                node["ends"].update((("," if node["any"] else "") + row["ends"]).encode())
                node["any"] = True
        yield _record_batch(rows, MERGED)
    if node:
        yield _record_batch([finished()], MERGED)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over conversations as ``turn_sequences`` gives them, one a row.

    A node has its smallest member ``conv_id`` and ``depth``, the same of its parent as
    ``parent_conv_id`` (null at the root), the conversations that start with it, its children,
    the leaves below it, the words saved in its subtree, and the SHA-256 of the sorted ids,
    joined by commas, of the conversations that end with it.
    """
    sorted_ranges = conversations.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    parts = sorted_ranges.select(F.spark_partition_id().cast("long").alias("part"), "conv_id", "turns")
    nodes = written(parts.mapInArrow(_shards, NODE), "trie-shards")
    boundary = nodes.filter(F.col("key").isNotNull()).repartition(1).sortWithinPartitions(F.col("depth").desc(), "key", "part", "place")
    merged = written(boundary.mapInArrow(_merged, MERGED), "trie-boundaries")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    complete = nodes.filter(F.col("key").isNull()).withColumnRenamed("ends", "ends_sha256")
    hanging = complete.filter(F.col("parent_key").isNotNull()).drop("parent_conv_id").unionByName(merged, allowMissingColumns=True)
    inner = complete.filter(F.col("parent_key").isNull())
    return hanging.join(parents, "parent_key", "left").select(COLUMNS).unionByName(inner.select(COLUMNS))
