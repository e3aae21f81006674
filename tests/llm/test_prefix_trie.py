"""The trie of conversations against one built from all their beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchgram.llm import prefix_trie


def nodes_of(conversations):
    """All nodes, given the (role, text) turns of each conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for number in sorted(conversations):
        turns = tuple(conversations[number])
        ends[turns].append(str(number))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((own[0], len(node), members[node[:-1]][0] if node else -1, len(own), len(children[node]), leaves[node],
                   saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, own in members.items())


def trie(turns):
    rows = prefix_trie.prefix_trie(prefix_trie.conversation_paths(turns)).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in rows)


def test_matching_parentheses():
    draw = np.random.default_rng(1)
    for size in (1, 2, 3, 70, 5000):
        opens, waiting, expected = [], [], {}
        left = size
        while left or waiting:
            opens.append(bool(left and (not waiting or draw.random() < 0.6)))
            if opens[-1]:
                left -= 1
                waiting.append(len(opens) - 1)
            else:
                expected[waiting.pop()] = len(opens) - 1
        assert prefix_trie.match(np.array(opens)).tolist() == [expected[i] for i in sorted(expected)]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_shards_agree(spark, monkeypatch, shards):
    """Conversations made up of few different turns, a third of them equal, a few very long, one empty turn."""
    monkeypatch.setattr(prefix_trie, "PIECE", 4)
    draw = random.Random(shards)
    said = ["a", "b", "é🙂"]
    conversations = {i * 7: [("user", draw.choice(said)) for _ in range(draw.randrange(1, 5))] for i in range(120)}
    conversations |= {i * 7 + 1: [("user", "a"), ("system", "b")] for i in range(60)}
    conversations |= {i * 7 + 2: [("user", "a")] * (200 + i) for i in range(3)} | {5000: [("", "")]}
    turns = [(c, t, role or None, text or None, "x") for c, own in conversations.items() for t, (role, text) in enumerate(own)]
    draw.shuffle(turns)
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = trie(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, path string"))
    finally:
        spark.conf.unset("spark.sql.shuffle.partitions")
    assert found == nodes_of(conversations)


def test_order_of_turns(spark):
    """Null turns come first; equal rows are turns of their own; rows without a conversation are left out."""
    turns = [(1, 2, "u", "c"), (1, None, "u", "a"), (1, 0, "v", "b"), (1, 0, "u", "b"), (1, 2, "u", "c"), (None, 0, "u", "z")]
    found = trie(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert found == nodes_of({1: [("u", "a"), ("u", "b"), ("v", "b"), ("u", "c"), ("u", "c")]})


def test_parts_of_paths_and_turnless_conversations(spark):
    paths = spark.createDataFrame([(1, 0, "u", "a"), (1, 1, "u", "b"), (2, 0, "u", "a")], "conv_id long, turn int, role string, text string")
    paths = prefix_trie.conversation_paths(paths)
    whole = paths.select("conv_id", F.concat(prefix_trie.first_turns(F.col("path"), F.lit(1)), prefix_trie.later_turns(F.col("path"), F.lit(1))).alias("path"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, paths.collect()))
    empty = paths.select("conv_id", prefix_trie.later_turns(F.col("path"), F.lit(2)).alias("path"))
    rows = prefix_trie.prefix_trie(empty).collect()
    assert [tuple(r)[:7] for r in rows] == [(1, 0, None, 2, 0, 1, 0)] and rows[0].ends_sha256 == hashlib.sha256(b"1,2").hexdigest()
    assert prefix_trie.prefix_trie(paths.filter("false")).collect() == []
