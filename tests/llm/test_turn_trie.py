"""The trie of conversations against one built from dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from batchlens.llm import turn_trie


def openings(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))

    def subtree(node):
        return [node, *[x for child in children[node] for x in subtree(child)]]

    def saved(node):
        return (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0

    rows = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        below = subtree(node)
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[x] for x in below)
        rows.add((min(found), len(node), parent, len(found), len(children[node]), leaves, sum(map(saved, below)), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_nodes", [turn_trie.SHARD_NODES, 3])
def test_equals_a_trie_of_dictionaries(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(turn_trie, "SHARD_NODES", shard_nodes)
    pick = random.Random(8)
    talks = {i: [(pick.choice(["user", ""]), pick.choice(["hé", "yes, " * 9])) for _ in range(pick.choice([1, 2, 3, 8]))] for i in range(0, 300)}
    talks |= {9000 * i: talks[0][:1] for i in range(1, 60)} | {-3: [("user", "x")] * 600, -4: [("user", "x")] * 300, 17: []}
    rows = [(c, t, role or None, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, path string").repartition(5)
    ids = spark.createDataFrame([(17,), (0,)], "conv_id long")
    assert {tuple(r) for r in turn_trie.turn_trie(df, ids).collect()} == openings(talks)


def test_turns_without_number_or_text(spark):
    schema = "conv_id long, turn int, role string, text string"
    df = spark.createDataFrame([(1, 0, "user", "b"), (1, None, None, None), (2, 5, "", ""), (2, 6, "user", "b"), (2, 6, "user", "b")], schema)
    turns = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]}
    assert {tuple(r) for r in turn_trie.turn_trie(df).collect()} == openings(turns)
    assert turn_trie.turn_trie(df.limit(0)).count() == 0


def test_openings_beside_those_that_an_earlier_shard_began(spark):
    pick = random.Random(3)
    talks = {i: [("user", pick.choice("ab")) for _ in range(pick.choice([6, 9, 12]))] for i in range(200)}
    df = spark.createDataFrame([(c, t, *turn) for c, turns in talks.items() for t, turn in enumerate(turns)], "conv_id long, turn int, role string, text string")
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")  # so that there are several shards
    try:
        assert {tuple(r) for r in turn_trie.turn_trie(df).collect()} == openings(talks)
    finally:
        spark.conf.unset(coalescing)
