"""The tree of shared beginnings against a dictionary of all prefixes, over made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from starshelf.llm import prefixtrie
from starshelf.llm.prefixtrie import Node, conversation_tree, gather_turns, insert

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(convs):
    """Every prefix with its members; null parts count as empty."""
    plain = {c: tuple((r or "", t or "") for r, t in (turn or ("", "") for turn in turns or ())) for c, turns in convs}
    members = {}
    for c, turns in plain.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    children = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    below = {}
    for p in sorted(members, key=len, reverse=True):
        saved = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        leaves = 0 if children[p] else 1
        below[p] = (leaves + sum(below[c][0] for c in children[p]), saved + sum(below[c][1] for c in children[p]))
    ends = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if plain[c] == p).encode()).hexdigest()
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), *below[p], ends(p)) for p, m in members.items()
    )


def tree(spark, convs):
    table = spark.createDataFrame([(c, t, 1, "k") for c, t in convs], "conv_id long, turns array<struct<role:string,text:string>>, part int, key string")
    return sorted(tuple(-1 if row[c] is None else row[c] for c in COLUMNS) for row in conversation_tree(table).collect())


def chats(n, seed=5):
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["", "a", "ß", "bb", None]))
    made = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 3, 6]))]) for i in range(n)]
    return made + [(n + i, [("user", "hello"), ("assistant", "hi")]) for i in range(3000)] + [
        (9000, None), (9001, [("user", "x" * 50000)] * 300), (9002, [("user", "x" * 50000)] * 299), (9003, [None, ("u", "v")]), (-7, [("use", "rhello")]),
    ]  # made up


@pytest.mark.parametrize("size", [3, 4096])
def test_tree_has_every_prefix(spark, monkeypatch, size):
    monkeypatch.setattr(prefixtrie, "TREE_KEYS", size)
    convs = chats(700)
    assert tree(spark, convs) == brute(convs)


def test_no_conversations_have_no_nodes(spark):
    assert tree(spark, []) == []
    assert tree(spark, [(4, [])]) == brute([(4, [])])


def test_turns_are_ordered_and_completed(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (None, 1, "user", "lost"), (2, 5, "b", "y"), (2, 5, "b", "x")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {1: [("", "a"), ("user", ""), ("user", "c")], 2: [("b", "x"), ("b", "y")]}


def test_radix_tree_finds_all_keys_in_all_layouts():
    rng = random.Random(2)
    keys = {bytes(rng.choice([0, 1, 255, rng.randrange(256)]) for _ in range(rng.choice([0, 1, 2, 5]))) for _ in range(6000)}
    root, rooms = Node(b""), set()
    for i, key in enumerate(sorted(keys)):
        insert(root, key, i)
    found, stack = {}, [(root, b"")]
    while stack:
        node, at = stack.pop()
        rooms.add(node.room)
        at += node.path
        if node.entry is not None:
            found[at] = node.entry
        stack += [(node.child(b), at + bytes([b])) for b in range(256) if node.child(b)]
    assert found == {key: i for i, key in enumerate(sorted(keys))} and rooms == {4, 16, 48, 256}
