"""The conversation tree against a tree of Python tuples, on chat turns made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from tapelake.llm.prefix_trie import DoubleArrayTrie, conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string, n_convs int"


def talks():
    rng = random.Random(5)
    out, openings = [], [[("user", "hi"), ("bot", "hello")], [("user", "hi"), (None, None)], [("user", "é" * 40)]]
    for c in range(300):
        turns = list(rng.choice(openings)) if c % 3 else list(openings[0])
        turns += [(rng.choice(["user", "bot"]), rng.choice(["yes", "no", "", "why?"])) for _ in range(rng.choice([0, 0, 1, 3, 6]))]
        out.append((c * 977, turns))
    out += [(10**6 + c, openings[0]) for c in range(200)]  # a large group of equal conversations
    return out + [(7, [("user", str(i)) for i in range(500)]), (-5, []), (8, [("user", "x" * 50_000)])]


def tree_of(talks):
    nodes, ends = {}, {}
    for c, turns in talks:
        said = tuple((r or "", t or "") for r, t in turns)
        ends.setdefault(said, []).append(c)
        for d in range(len(said) + 1):
            nodes.setdefault(said[:d], []).append(c)
    children, leaves, saved = {}, {}, {}
    for node in nodes:
        children.setdefault(node[:-1], []).append(node) if node else None
    rows = set()
    for node in sorted(nodes, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(nodes[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).digest() if node in ends else None
        rows.add((min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(below), leaves[node], saved[node], digest))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 40, 100_000])
def test_nodes_are_those_of_all_conversations(spark, shard_turns):
    rows = [(c, i, r, t, "x", 0) for c, turns in talks() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows += [(None, 1, "user", "nobody said this", "x", 0)]
    ids = spark.createDataFrame([(-5,), (7,), (None,)], "conv_id long")
    got = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids, shard_turns=shard_turns).collect()
    got = [(*r[:7], None if r[7] is None else bytes(r[7])) for r in got]
    assert len(got) == len(set(got)) and set(got) == tree_of(talks())


def test_no_conversations_and_only_silent_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(none).count() == 0
    (root,) = conversation_tree(none, spark.createDataFrame([(3,), (2,), (3,)], "conv_id long")).collect()
    assert root[:7] == (2, 0, None, 2, 0, 1, 0) and bytes(root["ends"]) == hashlib.sha256(b"2,3").digest()


def test_turns_without_a_number_come_first_and_repeats_count(spark):
    rows = [(1, 2, "a", "second", "x", 0), (1, None, "a", "first", "x", 0), (1, 2, "a", "second", "x", 0), (2, 0, "a", "first", "x", 0)]
    nodes = {(r["conv_id"], r["depth"]): r for r in conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(nodes) == {(1, 0), (1, 1), (1, 2), (1, 3)} and nodes[1, 1]["n_convs"] == 2 and nodes[1, 0]["saved_bytes"] == 5


def test_arrays_hold_exactly_the_sequences():
    rng = random.Random(2)
    seqs = sorted({tuple(rng.choices(range(300), k=rng.randint(1, 6))) for _ in range(2000)} | {(s,) for s in range(0, 300, 7)})
    starts = np.r_[0, np.cumsum([len(s) for s in seqs])]
    trie = DoubleArrayTrie(np.array([x for s in seqs for x in s]), starts)
    beginnings = {s[:d] for s in seqs for d in range(len(s) + 1)}
    assert (trie.check >= 0).sum() == len(beginnings)

    def found(seq):
        state = np.array([0])
        for x in seq:
            state = trie.child(state, np.array([x])) if state[0] >= 0 else state
        return state[0] >= 0

    assert all(found(s) for s in beginnings)
    assert not any(found(s) for s in {tuple(rng.choices(range(300), k=3)) for _ in range(500)} - beginnings)
