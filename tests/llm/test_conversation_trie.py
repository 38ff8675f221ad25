"""The conversation trie against a brute-force one, over turns made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sitescope.llm.conversation_trie import build_trie, conversation_paths
from sitescope.llm.tables import stored

TURNS = "conv_id long, turn long, role string, text string"


def brute_trie(conversations):
    """{(conv_id, depth): (parent, members, children, leaves, saved, ends)} for {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = {}
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(o[: len(n)] == n and len(o) > len(n) for o in below) for n in below)
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        found[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, len(ids), children, leaves, saved, ends)
    return found


def made_up(seed, size):
    r = random.Random(seed)
    texts = ["a b", "c", "", "d e f\tg", "h\x0bi"]
    made = {i: [(r.choice(["user", ""]), r.choice(texts[: r.randint(1, 5)])) for _ in range(r.randint(0, 6))] for i in range(size)}
    trunk = [("user", f"x {i}") for i in range(9)]
    made.update({1000 + i: trunk[: 9 - i % 3] + [("user", f"{i % 7}")] * (i % 4) for i in range(size)})
    return made


@pytest.mark.parametrize("capacity", [2_000, 7, 1])
def test_nodes_match_brute_force(spark, capacity):
    conversations = made_up(capacity, 60)
    rows = [(c, n, role or None, text or None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "no id")], TURNS).withColumns({c: F.lit("x") for c in ("path", "heads", "container", "words")})
    paths = stored(conversation_paths(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")), "paths")
    ends = {}
    for row in paths.collect():
        ends.setdefault(bytes(row.sequence), []).append(row.conv_id)
    got = {(n.conv_id, n.depth): (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens, sorted(ends[bytes(n.sequence)]) if n.sequence else [])
           for n in build_trie(paths, capacity).collect()}
    assert got == brute_trie(conversations)


def test_order_and_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 5, None, "last"), (1, 5, None, "last"), (2, 7, "user", "first"), (2, None, "user", "first")]
    turns = spark.createDataFrame(rows, TURNS)
    nodes = {(n.conv_id, n.depth): n.n_convs for n in build_trie(stored(conversation_paths(turns), "paths")).collect()}
    assert nodes == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1, (2, 2): 1}
    assert build_trie(stored(conversation_paths(turns.limit(0)), "paths")).count() == 0
