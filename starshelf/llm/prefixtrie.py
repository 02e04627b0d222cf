"""The tree of shared beginnings of conversations, from which prompts can be cached.

Each turn has an id of fixed width, so a conversation is a string of bytes, and conversations that begin with the same
turns share a prefix. Sorted conversations are dealt out in runs. Each run fills an adaptive radix tree: its nodes branch
on single bytes, keep the bytes without a branch as a compressed path, and change their layout as they grow. Only depths
at which a whole turn ends are nodes of the result. Nodes that reach into neighbouring runs are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.common import staged

ID_BYTES = 16
# A tree holds so many different conversations, or so many bytes of them.
TREE_KEYS = 4096
TREE_BYTES = 1 << 22
# Copies of one conversation are listed in pieces of ids that lie within such a range.
IDS_PER_PIECE = 1024
NO_ENDS = hashlib.sha256(b"").hexdigest()
COUNTS = "n_convs", "n_children", "n_leaves", "saved_tokens"
NODE = "id string, parent_id string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


@dataclass(slots=True)
class Entry:
    """All conversations with the same turns: how many there are, the smallest id, and the digest of all ids."""

    key: bytes
    sizes: list[int]
    n: int
    first: int
    ends: str


class Node:
    """A radix tree node: the ``path`` that leads on without a branch, the entry that ends there, and children by byte.

    Up to 4, then 16 children are found by searching their bytes, up to 48 through an index of all bytes, more directly.
    """

    __slots__ = ("path", "entry", "room", "letters", "below")

    def __init__(self, path: bytes, entry: int | None = None):
        self.path, self.entry = path, entry
        self.room, self.letters, self.below = 4, bytearray(), []

    def child(self, letter: int) -> Node | None:
        if self.room == 256:
            return self.below[letter]
        if self.room == 48:
            return self.below[self.letters[letter] - 1] if self.letters[letter] else None
        at = self.letters.find(letter)
        return self.below[at] if at >= 0 else None

    def put(self, letter: int, node: Node) -> None:
        """Add a child, or replace the one with the same byte."""
        if self.room == 256:
            self.below[letter] = node
        elif self.child(letter):
            at = self.letters[letter] - 1 if self.room == 48 else self.letters.find(letter)
            self.below[at] = node
        elif len(self.below) == self.room:
            self._grow()
            self.put(letter, node)
        else:
            self.below.append(node)
            if self.room == 48:
                self.letters[letter] = len(self.below)
            else:
                self.letters.append(letter)

    def _grow(self) -> None:
        children = list(zip(self.letters, self.below)) if self.room < 48 else [(i, self.below[at - 1]) for i, at in enumerate(self.letters) if at]
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 48:
            self.letters = bytearray(256)
            for at, (letter, _) in enumerate(children):
                self.letters[letter] = at + 1
        elif self.room == 256:
            self.letters, self.below = bytearray(), [None] * 256
            for letter, node in children:
                self.below[letter] = node

    def children(self) -> list[Node]:
        return [node for node in self.below if node]


def insert(root: Node, key: bytes, entry: int) -> None:
    """Add a key below ``root``, whose own path is empty."""
    parent, letter, node, at = None, 0, root, 0
    while True:
        common = len(commonprefix([node.path, key[at : at + len(node.path)]]))
        if common < len(node.path):
            upper = Node(node.path[:common])
            upper.put(node.path[common], node)
            node.path = node.path[common + 1 :]
            parent.put(letter, upper)
            node = upper
        at += common
        if at == len(key):
            node.entry = entry
            return
        below = node.child(key[at])
        if not below:
            node.put(key[at], Node(key[at + 1 :], entry))
            return
        parent, letter, node, at = node, key[at], below, at + 1


@dataclass(slots=True)
class Subtree:
    """What is known below a radix tree node; ``tops`` are the rows of its topmost nodes in the result."""

    low: int
    high: int
    n: int = 0
    first: int | None = None
    own_tops: int = 0
    leaves: int = 0
    saved: int = 0
    tops: list[list] | None = None


def tree_nodes(entries: list[Entry], before: bytes | None, after: bytes | None) -> list[list]:
    """The nodes of a sorted run of entries, whose neighbours in the whole order have the keys ``before`` and ``after``.

    A node that also holds a neighbour gets an id, and its counts are shares that add up over the runs: whatever
    counts a node once is counted in the first run that has it.
    """
    root = Node(b"")
    for i, entry in enumerate(entries):
        insert(root, entry.key, i)
    left = -1 if before is None else len(commonprefix([before, entries[0].key]))
    right = -1 if after is None else len(commonprefix([after, entries[-1].key]))
    rows: list[list] = []
    name = lambda m, entry: hashlib.md5(entry.key[:m]).hexdigest()

    def close(node: Node, begin: int, end: int, parts: list[Subtree]) -> Subtree:
        own = [node.entry] if node.entry is not None else []
        tree = Subtree(min([*own, *(p.low for p in parts)]), max([*own, *(p.high for p in parts)]), tops=[])
        ends = None
        for i in own:
            tree.n, tree.first, ends = entries[i].n, entries[i].first, entries[i].ends
        for part in parts:
            tree.n += part.n
            tree.first = part.first if tree.first is None else min(tree.first, part.first)
            tree.own_tops += part.own_tops
            tree.leaves += part.leaves
            tree.saved += part.saved
            tree.tops += part.tops
        some = entries[tree.low]
        for m in range(end // ID_BYTES * ID_BYTES, begin, -ID_BYTES):
            began = tree.low == 0 and m <= left
            goes_on = tree.high == len(entries) - 1 and m <= right
            size = some.sizes[m // ID_BYTES - 1] if m else 0
            tree.leaves += not tree.tops and not goes_on
            tree.saved += (tree.n - (not began)) * size
            shared = name(m, some) if began or goes_on else None
            row = [shared, None, tree.first, m // ID_BYTES, None, tree.n, tree.own_tops, tree.leaves, tree.saved, ends if m == end else None]
            for top in tree.tops:
                top[1], top[4] = shared, None if shared else tree.first
            rows.append(row)
            tree.tops, tree.own_tops = [row], int(not began)
        return tree

    # Children are closed before their parent, without recursion, as conversations may be long.
    done: list[list[Subtree]] = [[]]
    stack = [(root, -1, 0, False)]
    while stack:
        node, begin, end, visited = stack.pop()
        if visited:
            tree = close(node, begin, end, done.pop())
            done[-1].append(tree)
        else:
            stack.append((node, begin, end, True))
            done.append([])
            stack += [(child, end, end + 1 + len(child.path), False) for child in node.children()]
    return rows


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn: ``conv_id`` and its ``turns`` in order.

    Turns without a number come first; equal numbers are ordered by role and text. Rows without a ``conv_id`` belong to
    no conversation and are left out. Null roles and texts become empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Entry]]:
    """Entries of sorted rows, with the part they are in. Pieces of one entry's ids follow each other."""
    part, entry, ends = None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if entry and entry.key == row["key"]:
                ends.update(f",{row['ids']}".encode())
                entry.n += row["n"]
                continue
            if entry:
                entry.ends = ends.hexdigest()
                yield part, entry
            part, ends = row["part"], hashlib.sha256(row["ids"].encode())
            entry = Entry(row["key"], row["sizes"], row["n"], row["first"], "")
    if entry:
        entry.ends = ends.hexdigest()
        yield part, entry


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with what caching it would save.

    ``conversations`` has unique ``conv_id`` and ``turns``, an array of ``role`` and ``text``; other columns are ignored.
    A node at depth d stands for a sequence of d turns, its members are the conversations that begin with it, and the
    root (depth 0) has them all. Returns per node ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (summed over its subtree: bytes of a node's last text, times its members but one) and
    ``ends_sha256``, the digest of the ids of members that end there, ascending and joined by commas.

    Null turns, roles and texts count as empty, and a conversation without turns ends at the root. Copies of a
    conversation are counted before the tree is built, so thousands of them cost one entry. The turn ids of a single
    conversation must fit in a task's memory, its texts need not meet those of others. Without conversations there are
    no nodes.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    part_of = lambda t, name: F.coalesce(t[name], F.lit(""))
    turn_id = lambda t: F.md5(F.concat(F.length(part_of(t, "role")).cast("string"), F.lit(":"), part_of(t, "role"), part_of(t, "text")))
    keyed = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
        F.transform(turns, lambda t: F.octet_length(part_of(t, "text"))).alias("sizes"),
    )
    pieces = keyed.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_PIECE)).agg(
        F.first("sizes").alias("sizes"),
        F.count("*").alias("n"),
        F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    dealt = pieces.select("key", "sizes", "n", "first", "ids").repartitionByRange("key")
    entries = staged(dealt.withColumn("part", F.spark_partition_id()), "conversations")
    edges = entries.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("part").collect()
    before = {edge.part: bytes(last.high) for last, edge in zip(edges, edges[1:])}
    after = {edge.part: bytes(following.low) for edge, following in zip(edges, edges[1:])}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], {"long": pa.int64(), "string": pa.string()}[f.split()[1]]) for f in NODE.split(", ")])
        held: list[Entry] = []
        at, size, last = None, 0, None

        def grown(following: bytes | None) -> pa.RecordBatch:
            columns = zip(*tree_nodes(held, last, following))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for part, entry in _entries(batches):
            if held and part != at:
                yield grown(after.get(at))
                held, size = [], 0
            elif len(held) >= TREE_KEYS or size >= TREE_BYTES:
                yield grown(entry.key)
                last, held, size = held[-1].key, [], 0
            if part != at:
                at, last = part, before.get(part)
            held.append(entry)
            size += len(entry.key)
        if held:
            yield grown(after.get(at))

    nodes = staged(entries.repartition("part").sortWithinPartitions("part", "key", "first").mapInArrow(build, NODE), "nodes")
    shared = nodes.where("id IS NOT NULL").groupBy("id", "parent_id", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS), F.max("ends_sha256").alias("ends_sha256")
    )
    every = nodes.where("id IS NULL").unionByName(shared, allowMissingColumns=True)
    parents = shared.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("shared_parent"))
    below = every.where("parent_id IS NOT NULL").join(parents, "parent_id", "left").withColumn("parent_conv_id", F.col("shared_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return every.where("parent_id IS NULL").select(*columns).unionByName(below.select(*columns))
