"""The prefix trie against one built node by node in Python."""

import hashlib
import random
import re
from collections import defaultdict

from fixlens.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def node_by_node(conversations):
    members, children, sums, rows = defaultdict(list), defaultdict(list), {}, []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = (sum(b[0] for b in below) or 1, (len(members[node]) - 1) * words + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[1], r[0]))


def trie(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    found = prefix_trie(turns, ids and spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert found.columns == COLUMNS
    return sorted((tuple(r) for r in found.collect()), key=lambda r: (r[1], r[0]))


def test_equals_a_trie_built_node_by_node(spark):
    # Turns made up for the test: branches at all depths, copies, beginnings of others, one long conversation.
    rng = random.Random(8)
    made = {}
    for conv in range(-3, 120):
        source = rng.choice(list(made.values())) if made else []
        made[conv] = source[:rng.randint(0, len(source))] + [(rng.choice("ua"), rng.choice(["", "hi", "a b", "a  b c"])) for _ in range(rng.choice([0, 1, 2, 6]))]
    made[500] = made[7] + [("u", f"turn {i}") for i in range(70)]
    made[501] = made[500][:-1]
    rows = [(c, t, role, text, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    assert trie(spark, rows, [*made, None, 5]) == node_by_node(made)


def test_odd_rows(spark):
    rows = [(1, None, "u", "first", ""), (1, 5, None, None, ""), (2, 9, "", "", ""), (2, 3, "u", "first", ""), (None, 1, "u", "first", ""), (3, 1, "u", "x", ""), (3, 1, "u", "x", "")]
    made = {1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", "")], 3: [("u", "x"), ("u", "x")]}
    assert trie(spark, rows) == node_by_node(made)
    assert trie(spark, []) == []
    assert trie(spark, [], [4, 6]) == node_by_node({4: [], 6: []})
