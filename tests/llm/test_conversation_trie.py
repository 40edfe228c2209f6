"""The tree of common beginnings against one built from sets of tuples."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from roadlens.llm.conversation_trie import beginnings, find_close

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _expected(rows, members=()):
    turns = defaultdict(list, {m: [] for m in members})
    for conv, turn, role, text, _ in rows:
        turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    said = {c: [t[1:] for t in sorted(found)] for c, found in turns.items()}
    under, longer = defaultdict(list), defaultdict(set)
    for c, path in said.items():
        for d in range(len(path) + 1):
            under[tuple(path[:d])].append(c)
            if d:
                longer[tuple(path[:d - 1])].add(tuple(path[:d]))
    leaves, saved = {}, {}
    for node in sorted(under, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in longer[node]) or 1
        saved[node] = sum(saved[n] for n in longer[node]) + ((len(under[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(under[node]) if len(said[c]) == len(node))
        yield (min(under[node]), len(node), min(under[node[:-1]]) if node else None, len(under[node]),
               len(longer[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


# Made-up turns of few different texts, so that many conversations begin alike.
def _turns(seed, conversations):
    r = random.Random(seed)
    return [(c * 9000 - 20, t, r.choice(["user", None]), r.choice(["", "hi", "héllo 😀", None]), "x")
            for c in range(conversations) for t in range(r.choice([1, 2, 3, 9]))]


@pytest.mark.parametrize("shard_turns", [1, 7, 500_000])
def test_nodes_match_plain_sets(spark, shard_turns):
    rows = _turns(shard_turns, 80) + [(5000 + i, 0, "user", "same", "x") for i in range(300)]
    rows += [(9, None, None, None, None), (9, 3, "user", "late", None), (9, 3, "user", "late", None)]
    members = [r[0] for r in rows] + [777_777]
    got = beginnings(spark.createDataFrame(rows, SCHEMA).repartition(5),
                     spark.createDataFrame([(m,) for m in members], "conv_id long"), shard_turns)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_expected(rows, members), key=str)


def test_rows_without_conversation_and_empty_tables(spark):
    assert beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert beginnings(spark.createDataFrame([(None, 1, "user", "x", "")], SCHEMA)).count() == 0


def test_a_long_conversation_is_one_path(spark):
    rows = [(c, t, "user", f"{t if t < 1500 else t * c}", "") for c in (1, 2) for t in range(2000)]
    nodes = {(r.conv_id, r.depth): r for r in beginnings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(nodes) == 1 + 1500 + 2 * 500
    assert nodes[1, 1500].n_children == 2 and nodes[2, 1501].parent_conv_id == 1
    assert nodes[1, 0].saved_tokens == sum(len(str(t)) for t in range(1500))


@pytest.mark.parametrize("pairs", [1, 31, 32, 33, 64, 65, 700, 5000])
def test_closing_parentheses(pairs):
    r, signs, depth, left = random.Random(pairs), [], 0, pairs
    while left or depth:
        up = left and (not depth or r.random() < 0.6)
        signs.append(1 if up else -1)
        left, depth = left - bool(up), depth + (1 if up else -1)
    excess, opens, waiting, want = np.cumsum(signs), np.flatnonzero(np.array(signs) == 1), [], {}
    for i, sign in enumerate(signs):
        if sign == 1:
            waiting.append(i)
        else:
            want[waiting.pop()] = i
    assert find_close(excess, opens).tolist() == [want[i] for i in opens]
