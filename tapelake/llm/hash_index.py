"""Exact deduplication with an extendible-hash index on shared files.

Texts are hashed, and a directory of hash prefixes is doubled until no bucket
holds more than its share of bytes.  Each bucket is a range of keys that one
task owns: it chains texts whose keys collide and tells them apart by their
bytes.  The index entries are written to the shared folder.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from tapelake.functions.columns import stage
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import BLANKS, blocks, text_buffer

#: Hash bits that the directory can grow to use; it has one number for each prefix at most.
PREFIX_BITS = 16


def grow_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Bucket of every hash prefix, given the load of each prefix.

    One bucket is split in two while it is overfull.  When its prefix is as
    long as the directory's, the directory doubles first.
    """
    directory, depth, depths = np.zeros(1, np.int64), 0, [0]
    bits = len(loads).bit_length() - 1
    while True:
        load = np.bincount(directory, loads.reshape(len(directory), -1).sum(1))
        full = [b for b in np.flatnonzero(load > capacity) if depths[b] < bits]
        if not full:
            return np.repeat(directory, len(loads) // len(directory))
        if any(depths[b] == depth for b in full):
            directory, depth = np.repeat(directory, 2), depth + 1
        for b in full:
            slots = np.flatnonzero(directory == b)
            directory[slots[len(slots) // 2 :]] = len(depths)
            depths[b] += 1
            depths.append(depths[b])


def _normalised(texts: pa.Array) -> list[bytes]:
    """Texts with each run of blanks replaced by one space; null is empty."""
    data, offsets = text_buffer(texts)
    blank = BLANKS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    ends = np.r_[0, np.cumsum(keep)][offsets]
    plain = np.where(blank, np.uint8(32), data)[keep].tobytes()
    return [plain[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _key(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text)


def _prefix_loads(docs: DataFrame) -> np.ndarray:
    """Bytes of distinct texts by hash prefix; copies within a batch count once."""

    def count(batches):
        loads = np.zeros(1 << PREFIX_BITS, np.int64)
        for batch in blocks(batches):
            for text in set(_normalised(batch.column("text"))):
                loads[_key(text) >> (64 - PREFIX_BITS)] += len(text) + 1
        used = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(loads[used])], names=["prefix", "bytes"])

    rows = map_batches(docs.select("text"), count, "prefix int, bytes bigint").groupBy("prefix").agg(F.sum("bytes").alias("bytes")).toArrow()
    loads = np.zeros(1 << PREFIX_BITS, np.int64)
    loads[rows["prefix"].to_numpy()] = rows["bytes"].to_numpy()
    return loads


def build_index(docs: DataFrame, id_col: str = "doc_id", bucket_bytes: int = 4 << 20) -> DataFrame:
    """Write the index and return its entries: ``bucket, key, chain, part, ids, sha256``.

    Entries with the same ``key`` and ``chain`` number are parts of one group
    of equal texts; ``part`` numbers them.  Copies are joined within each batch
    before texts are shuffled, so an owner task gets few rows of a hot text,
    and never a list of all its ids.
    """
    directory = docs.sparkSession.sparkContext.broadcast(grow_directory(_prefix_loads(docs), bucket_bytes).astype(np.int32))
    ids = StructField("ids", ArrayType(docs.schema[id_col].dataType))

    def route(batches):
        for batch in blocks(batches):
            groups: dict[bytes, list] = {}
            for text, doc in zip(_normalised(batch.column("text")), batch.column(0).to_pylist()):
                groups.setdefault(text, []).append(doc)
            keys = np.fromiter(map(_key, groups), np.uint64, len(groups))
            buckets = directory.value[(keys >> np.uint64(64 - PREFIX_BITS)).astype(np.int64)]
            lists = [sorted(g, key=lambda x: (x is None, x)) for g in groups.values()]
            arrays = [pa.array(buckets), pa.array(keys.view(np.int64)), pa.array(list(groups), pa.binary()), pa.array(lists, pa.list_(batch.column(0).type))]
            yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "key", "text", "ids"])

    def own(batches):
        key, chain, parts, digests = None, {}, [], []
        for batch in batches:
            rows = []
            for k, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                if k != key:
                    key, chain, parts, digests = k, {}, [], []
                text = text.as_py()
                number = chain.setdefault(text, len(chain))
                if number == len(parts):
                    parts.append(0)
                    digests.append(hashlib.sha256(text).hexdigest())
                rows.append((number, parts[number], digests[number]))
                parts[number] += 1
            numbers, part, digest = zip(*rows) if rows else ((), (), ())
            arrays = [batch.column("bucket"), batch.column("key"), pa.array(numbers, pa.int32()), pa.array(part, pa.int32()), batch.column("ids"), pa.array(digest, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["bucket", "key", "chain", "part", "ids", "sha256"])

    texts = docs.select(id_col, F.col("text").cast("string").alias("text"))
    bucket, key = StructField("bucket", IntegerType()), StructField("key", LongType())
    routed = map_batches(texts, route, StructType([bucket, key, StructField("text", BinaryType()), ids]))
    owned = routed.repartition("bucket").sortWithinPartitions("bucket", "key")
    entry = StructType([bucket, key, StructField("chain", IntegerType()), StructField("part", IntegerType()), ids, StructField("sha256", StringType())])
    return stage(map_batches(owned, own, entry))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same after each run of blanks is replaced
    by one space; null counts as empty.  Of each group the row with the
    smallest id stays, null ids last; among rows that repeat that id, one stays.
    """
    index = build_index(docs, id_col, **options)
    least = F.struct(F.element_at("ids", 1).isNull().alias("none"), F.element_at("ids", 1).alias("id"), "part")
    groups = index.groupBy("key", "chain").agg(F.min(least).alias("keep"), F.sum(F.size("ids")).cast("long").alias("group_size"))
    rows = index.join(groups, ["key", "chain"]).select("keep", "group_size", "part", "sha256", F.posexplode("ids").alias("at", id_col))
    kept = (F.col("part") == F.col("keep.part")) & (F.col("at") == 0)
    return rows.select(id_col, F.col("keep.id").alias("keep_id"), "group_size", kept.alias("kept"), F.col("sha256").alias("text_sha256"))
