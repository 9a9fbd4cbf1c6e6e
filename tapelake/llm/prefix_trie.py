"""The tree of conversations that begin alike, built from double-array tries.

A node stands for a sequence of turns that at least one conversation begins
with.  Equal conversations are counted together, then the different ones are
sorted, so those with a common beginning are neighbours.  Tasks cut them into
shards of bounded size.  A shard numbers its turns densely and packs its trie
into two arrays: the child of node ``s`` by turn ``c`` is ``base[s] + c``, and
``check`` there holds ``s``.  Walking all conversations through the arrays
gives the shard's nodes.  Nodes near the root lie in several shards; their
figures are merged over all shards in the end.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import stage
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import join_hashes, mix

#: Ids that are listed together in one row.
_ID_SPAN = 4096
_NODE = "key_a bigint, key_b bigint, parent_a bigint, parent_b bigint, shared boolean, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint, ends binary"
_FIELDS = [f.split()[0] for f in _NODE.split(", ")]
_SCHEMA = pa.schema([pa.field(f, pa.bool_() if f == "shared" else pa.binary() if f == "ends" else pa.int64()) for f in _FIELDS])
_PATH = "array<struct<a:bigint,b:bigint,size:bigint>>"


class DoubleArrayTrie:
    """Sequences of dense symbols, level by level: ``base`` and ``check`` as above; node 0 is the root."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self._first_free = 1
        width = int(symbols.max()) + 1 if len(symbols) else 1
        for seqs, states, at in self._levels(symbols, starts):
            steps = np.unique(states * width + symbols[at])
            parents, children = steps // width, steps % width
            begins = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
            sizes = np.diff(np.r_[begins, len(parents)])
            for i in np.flatnonzero(sizes > 1):
                own = slice(begins[i], begins[i] + sizes[i])
                self._place(parents[begins[i]], children[own])
            # A single child fits into any free place.
            single = begins[sizes == 1]
            places = self._free(len(single))
            self.base[parents[single]] = places - children[single]
            self.check[places] = parents[single]

    def _levels(self, symbols: np.ndarray, starts: np.ndarray):
        """For each depth: the sequences that go on, the nodes they have reached and where their next symbol is."""
        seqs, depth = np.flatnonzero(np.diff(starts) > 0), 0
        states = np.zeros(len(seqs), np.int64)
        while len(seqs):
            at = starts[seqs] + depth
            yield seqs, states, at
            states, depth = self.child(states, symbols[at]), depth + 1
            on = starts[seqs] + depth < starts[seqs + 1]
            seqs, states = seqs[on], states[on]

    def child(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The nodes that ``symbols`` lead to, -1 where there is none."""
        to = self.base[states] + symbols
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, np.int64)]
            self.check = np.r_[self.check, np.full(more, -1, np.int64)]

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        while True:
            free = np.flatnonzero(self.check[self._first_free :] < 0)[:count] + self._first_free
            if len(free) == count:
                self._first_free = int(free[0]) if count else self._first_free
                return free
            self._grow(len(self.check) + count)

    def _place(self, parent: int, children: np.ndarray) -> None:
        """Find the first place where all children of a node fit."""
        offsets, start = children - children[0], self._free(1)[0]
        tried = max(1, 50_000 // len(offsets))
        while True:
            self._grow(start + tried + offsets[-1] + 1)
            spots = np.flatnonzero(self.check[start : start + tried] < 0) + start
            fits = np.flatnonzero((self.check[spots[:, None] + offsets] < 0).all(1))
            if len(fits):
                self.base[parent] = spots[fits[0]] - children[0]
                self.check[spots[fits[0]] + offsets] = parent
                return
            start += tried

    def walk(self, symbols: np.ndarray, starts: np.ndarray):
        """Send sequences through the trie; at each depth: the sequences, the nodes they leave and reach, and the symbols' places."""
        for seqs, states, at in self._levels(symbols, starts):
            yield seqs, states, self.child(states, symbols[at]), at


def _dense(marks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number different turns in the order in which levels show them, so children of a node have close numbers."""
    depth = np.arange(len(marks)) - np.repeat(starts[:-1], np.diff(starts))
    order = np.argsort(depth, kind="stable")
    _, first, number = np.unique(marks[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    out = np.empty(len(marks), np.int64)
    out[order] = rank[number]
    return out


def _shard_nodes(turns: np.ndarray, starts: np.ndarray, n: np.ndarray, least: np.ndarray, ends: list[bytes]) -> tuple[pa.RecordBatch, list, list]:
    """Nodes of one shard of sorted, different conversations, and the paths to its first and last one."""
    marks = np.ascontiguousarray(turns[:, :2]).view("V16").ravel()
    symbols = _dense(marks, starts)
    trie = DoubleArrayTrie(symbols, starts)
    size = len(trie.check)
    node = {f: np.zeros(size, np.int64) for f in ("depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "bytes", "parent")}
    key = np.zeros((size, 2), np.uint64)
    key[0] = 1, 2
    conv_id, digest, shared = np.full(size, np.iinfo(np.int64).max), np.full(size, None, object), np.zeros(size, bool)
    at_end = np.zeros(len(n), np.int64)
    node["n_convs"][0], conv_id[0], shared[0] = n.sum(), least.min(), True
    levels = []
    for depth, (seqs, left, reached, at) in enumerate(trie.walk(symbols, starts), 1):
        np.add.at(node["n_convs"], reached, n[seqs])
        np.minimum.at(conv_id, reached, least[seqs])
        new, one = np.unique(reached, return_index=True)
        node["depth"][new], node["parent"][new], node["bytes"][new] = depth, left[one], turns[at[one], 2].view(np.int64)
        for lane in (0, 1):
            key[new, lane] = join_hashes(key[left[one], lane], mix(turns[at[one], lane]))
        np.add.at(node["n_children"], left[one], 1)
        shared[reached[(seqs == 0) | (seqs == len(n) - 1)]] = True
        at_end[seqs] = reached
        levels.append(new)
    digest[at_end] = ends
    used = np.concatenate([[0], *levels]).astype(np.int64)
    node["n_leaves"][used] = node["n_children"][used] == 0
    node["saved_bytes"] = (node["n_convs"] - 1) * node["bytes"]
    for new in reversed(levels):
        for total in ("n_leaves", "saved_bytes"):
            np.add.at(node[total], node["parent"][new], node[total][new])
    parent = node["parent"][used]
    top = used == 0
    ask = shared[parent] & ~top  # the smallest member of such a parent may be in another shard
    columns = {
        "key_a": key[used, 0].view(np.int64), "key_b": key[used, 1].view(np.int64),
        "parent_a": pa.array(key[parent, 0].view(np.int64), mask=~ask), "parent_b": pa.array(key[parent, 1].view(np.int64), mask=~ask),
        "shared": shared[used], "conv_id": conv_id[used], "parent_conv_id": pa.array(conv_id[parent], mask=ask | top),
        "ends": pa.array(digest[used].tolist(), pa.binary()),
    }
    arrays = [pa.array(columns[f] if f in columns else node[f][used]) for f in _FIELDS]

    def path(seq: int) -> list[tuple]:
        out, state = [], 0
        for at in range(starts[seq], starts[seq + 1]):
            state = int(trie.child(np.array([state]), symbols[at : at + 1])[0])
            out.append((*key[state].view(np.int64).tolist(), int(node["bytes"][state])))
        return out

    return pa.RecordBatch.from_arrays(arrays, names=_FIELDS), path(0), path(len(n) - 1)


def _counted_twice(last: list[tuple], first: list[tuple]) -> list[dict]:
    """What the nodes that two neighbouring shards share have too much when both shards' figures are added."""
    same = 0
    while same < min(len(last), len(first)) and last[same][:2] == first[same][:2]:
        same += 1
    keys = [tuple(np.array([1, 2]).tolist()), *(p[:2] for p in first[:same])]
    rows, below = [], 0
    for depth in range(same, -1, -1):
        below += first[depth - 1][2] if depth else 0
        rows.append({"key_a": keys[depth][0], "key_b": keys[depth][1], "shared": True, "depth": depth, "n_convs": 0, "n_children": -(depth < same), "n_leaves": -(same == len(last)), "saved_bytes": below})
    return rows


def _pack(batches, shard_turns: int):
    """Shards of one sorted partition: their nodes, corrections between them, and the partition's first and last path."""
    path_type = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("size", pa.int64())]))

    def edge(part: int, paths: tuple) -> pa.RecordBatch:
        own = [pa.array([[dict(zip(("a", "b", "size"), p)) for p in path]], path_type) for path in paths]
        return pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in _SCHEMA), pa.array([part], pa.int32()), *own], names=[*_FIELDS, "part", "first", "last"])

    def nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, *(pa.nulls(len(batch), t) for t in (pa.int32(), path_type, path_type))], names=[*_FIELDS, "part", "first", "last"])

    rows, turns, waiting = [], [], 0  # different conversations of the shard being filled
    first = last = part = None

    def flush():
        nonlocal rows, turns, waiting, first, last
        starts = np.r_[0, np.cumsum([len(t) for t in turns])]
        n, least = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        batch, begin, end = _shard_nodes(np.concatenate(turns), starts, n, least, [r[2].digest() for r in rows])
        yield nodes(batch)
        if last is None:
            first = begin
        else:
            yield nodes(pa.RecordBatch.from_pylist(_counted_twice(last, begin), _SCHEMA))
        last, rows, turns, waiting = end, [], [], 0

    for batch in batches:
        lists = batch.column("turns")
        borders = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]
        flat = lists.flatten()
        marks = np.stack([flat.field(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3)], 1)
        part = batch.column("part")[0].as_py() if len(batch) else part
        for i, (n, least, ids) in enumerate(zip(batch.column("n").to_pylist(), batch.column("least").to_pylist(), batch.column("ids").to_pylist())):
            own = marks[borders[i] : borders[i + 1]]
            if turns and len(turns[-1]) == len(own) and (turns[-1] == own).all():
                rows[-1][0] += n
                rows[-1][1] = min(rows[-1][1], least)
                rows[-1][2].update(b"," + ids.encode())
                continue
            if waiting >= shard_turns:
                yield from flush()
            rows.append([n, least, hashlib.sha256(ids.encode())])
            turns.append(own.copy())
            waiting += len(own) + 1
    if rows:
        yield from flush()
        yield edge(part, (first, last))


def _between_partitions(batches):
    last = None
    for batch in batches:
        for first, end in zip(batch.column("first").to_pylist(), batch.column("last").to_pylist()):
            first, end = ([tuple(p.values()) for p in path] for path in (first, end))
            if last is not None:
                yield pa.RecordBatch.from_pylist(_counted_twice(last, first), _SCHEMA)
            last = end


def _sequences(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as a 128-bit hash of role and text and the text's bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionAll(ids.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    listed = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["size"])).cast(_PATH).alias("turns"))


def _texts_of_ids(ids: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(ids), lambda i: i.cast("string")), ",")


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = 200_000) -> DataFrame:
    """One row per node of the tree of all conversations in ``turns`` (``conv_id, turn, role, text``).

    A node is what its members, the conversations that begin with it, say in
    their first ``depth`` turns; the root has depth 0.  ``conv_id`` is its
    smallest member and names the node together with ``depth``: its last text
    is that conversation's turn number ``depth``.  ``parent_conv_id`` names its
    parent (null for the root).  ``n_convs`` counts members, ``n_children``
    children, ``n_leaves`` the nodes of its subtree without children.
    ``saved_bytes`` is what the subtree saves by keeping each text once instead
    of once per member.  ``ends`` is the SHA-256 digest of the ids of the
    conversations that end here, in ascending order and joined by commas.

    Turns are ordered by ``turn``, nulls first, and equal numbers by a hash.  A
    null role or text counts as empty.  Rows without ``conv_id`` belong to no
    conversation.  ``ids`` may name further conversations, which have no turns
    if ``turns`` has none.  Without conversations there are no nodes.  One
    conversation's turns have to fit into a task, without their texts; a shard
    holds about ``shard_turns`` turns, or one longer conversation.
    """
    sequences = _sequences(turns, ids)
    grouped = sequences.groupBy("turns", F.floor(F.col("conv_id") / _ID_SPAN).alias("span")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), _texts_of_ids(F.collect_list("conv_id")).alias("ids"))
    grouped = stage(grouped)
    ordered = grouped.repartitionByRange("turns").sortWithinPartitions("turns", "span").withColumn("part", F.spark_partition_id())
    packed = stage(map_batches(ordered, partial(_pack, shard_turns=shard_turns), f"{_NODE}, part int, first {_PATH}, last {_PATH}"))
    # Two paths for each partition, so one task can compare neighbours.
    edges = packed.where("part is not null").select("part", "first", "last").repartition(1).sortWithinPartitions("part")
    merged = packed.where("shared").select(*_FIELDS).unionAll(map_batches(edges, _between_partitions, _NODE))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    firsts = [F.max(c).alias(c) for c in ("parent_a", "parent_b", "ends")]
    merged = stage(merged.groupBy("key_a", "key_b", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, *firsts))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends"]
    own = packed.where("not shared")
    below = own.where("parent_a is not null").drop("parent_conv_id").select(*merged.columns).unionAll(merged)
    parents = merged.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return own.where("parent_a is null").select(*result).unionAll(below.join(parents, ["parent_a", "parent_b"], "left").select(*result))
