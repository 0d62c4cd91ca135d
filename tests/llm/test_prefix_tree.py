"""The prefix tree against one that holds every beginning in a dictionary."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from packetlake.llm import prefix_tree
from packetlake.llm.prefix_tree import Branches

TURNS = "extra string, text string, conv_id bigint, role string, turn bigint, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """Rows for {key: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = set()
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x)
        leaves = sum(all(y[:-1] != x for y in below if y) for x in below)
        ends = ",".join(map(str, sorted(x for x in own if len(conversations[x]) == len(node))))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(x) == len(node) + 1 for x in below), leaves, saved,
                  sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, number, texts):
    """Invented conversations that share many beginnings; some are equal, one is long."""
    rng = np.random.default_rng(seed)
    found = {}
    for i in range(number):
        conv = int(rng.integers(0, 10_000))
        found[conv] = [(("user", "assistant")[j % 2], f"say {' more' * int(x)}") for j, x in enumerate(rng.integers(0, texts, rng.integers(0, 6)))]
    return found | {10_001: [("user", f"turn {i}") for i in range(120)], 10_002: [("user", f"turn {i}") for i in range(60)]}


def tree_rows(spark, conversations):
    rows = [("x", text, conv, role, i, "y") for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    keys = spark.createDataFrame([(x,) for x in conversations], "conv_id bigint")
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5), keys)
    assert found.columns == COLUMNS
    return [tuple(x) for x in found.collect()]


@pytest.mark.parametrize("seed, number, texts, task", [(1, 300, 3, 40), (2, 200, 1, 30), (3, 400, 60, 500_000), (4, 60, 2, 5)])
def test_tree_matches_dictionary(spark, monkeypatch, seed, number, texts, task):
    monkeypatch.setattr(prefix_tree, "TASK_TURNS", task)
    monkeypatch.setattr(prefix_tree, "PIECE", 3)
    conversations = made_up(seed, number, texts)
    found = tree_rows(spark, conversations)
    assert len(found) == len(set(found)) and set(found) == expected(conversations)


def test_odd_rows(spark):
    """Null turns come first, repeated rows count, null roles and texts are empty, and a null key is no conversation."""
    rows = [(None, "b", 1, None, 0, None), (None, None, 1, "r", None, None), (None, "b", 1, None, 0, None), (None, "lost", None, "r", 1, None)]
    found = {tuple(x) for x in prefix_tree.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == expected({1: [("r", ""), ("", "b"), ("", "b")]})
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0
    assert set(tree_rows(spark, {5: [], 7: []})) == expected({5: [], 7: []})


def test_branches_keep_children_in_every_layout():
    branches, order = Branches(), np.random.default_rng(1).permutation(256).tolist()
    for i, byte in enumerate(order):
        assert branches.get(byte) is None
        branches.put(byte, f"old{byte}")
        branches.put(byte, f"{byte}")
        assert [branches.get(x) for x in order[:i + 1]] == [f"{x}" for x in order[:i + 1]] and len(list(branches)) == i + 1
