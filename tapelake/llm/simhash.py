"""Near-duplicate documents by SimHash fingerprints.

Two documents are linked when their 64-bit fingerprints differ in few bits.
Fingerprints are cut into blocks.  With ``d`` differing bits at most ``d``
blocks differ, so a close pair agrees on all other blocks: fingerprints are
joined on every choice of blocks that may agree, then the distance is checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import stage
from tapelake.llm.components import connected_components
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import BLANKS, blocks, split_words

#: Fingerprints in one block bucket up to which all its pairs are compared.
PAIRED_BUCKET = 32


def _fingerprint(data: bytes, starts: list[int], ends: list[int], size: int) -> int:
    """Bits set in more than half of the hashes of all runs of ``size`` words, repeats included."""
    if not starts:
        return 0
    words = [data[s:e] for s, e in zip(starts, ends)]
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(r, 42) for r in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", words: int = 3) -> DataFrame:
    """``id_col, fingerprint`` (long) of whole texts; a null or wordless text has fingerprint 0.

    Texts are lower-cased (A-Z), split at blanks and hashed as runs of ``words`` words.
    """

    def compute(batches):
        for batch in blocks(batches):
            found = split_words(batch.column("text"), BLANKS, fold=True)
            data, starts, ends = found.data.tobytes(), found.starts.tolist(), found.ends.tolist()
            prints = [_fingerprint(data, starts[a:b], ends[a:b], words) for a, b in zip(found.first, found.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, F.col("text").cast("string").alias("text"))
    return map_batches(texts, compute, f"`{id_col}` {kind}, fingerprint bigint")


def _block_masks(distance: int, parts: int) -> list[int]:
    """Masks of the bits that must agree, one for each choice of ``parts - distance`` of ``parts`` blocks."""
    cuts = [64 * i // parts for i in range(parts + 1)]
    block = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(block, parts - distance)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, distance: int = 2, parts: int = 6) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``fingerprint`` within ``distance`` bits.

    Buckets of up to ``PAIRED_BUCKET`` fingerprints are joined with themselves
    and verified.  In a crowded bucket (a large group of near copies) pairs
    would grow with the square of its size.  There each fingerprint is linked to
    the points reached by flipping half the distance in the bits left open:
    two fingerprints are within ``distance`` (an even number) exactly if they
    share such a point, so points give the same components with linear rows.
    """
    if distance % 2 or not 0 <= distance < parts:
        raise ValueError("distance must be even and below the number of blocks")
    if distance == 0:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    masks = _block_masks(distance, parts)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]))
    rows = prints.select("fingerprint", keys.alias("k")).select("fingerprint", "k.i", "k.key")
    sizes = rows.groupBy("i", "key").agg(F.count("*").alias("n")).where("n > 1")
    rows = stage(rows.join(sizes, ["i", "key"]))
    few = rows.where(F.col("n") <= PAIRED_BUCKET)
    left = few.select("i", "key", F.col("fingerprint").alias("a"))
    right = few.select("i", "key", F.col("fingerprint").alias("b"))
    pairs = left.join(right, ["i", "key"]).where(F.col("a") < F.col("b")).where(_differing(F.col("a"), F.col("b")) <= distance).select("a", "b")
    crowd = rows.where(F.col("n") > PAIRED_BUCKET).select("fingerprint").distinct()
    flips = [0]
    for k in range(1, distance // 2 + 1):
        flips += [sum(1 << b for b in bits) for bits in combinations(range(64), k)]
    flips = [m - (1 << 64) if m >= 1 << 63 else m for m in flips]
    points = crowd.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("m")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("m")).alias("point"))
    firsts = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).where("a < z").select("point", "a")
    stars = points.join(firsts, "point").where(F.col("a") < F.col("fingerprint")).select("a", F.col("fingerprint").alias("b"))
    return pairs.unionAll(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", words: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``id_col, fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Equal fingerprints are one node of the graph, so a group of
    copies costs one row, however large.  Rows with a null id keep a null id
    and belong to the component of their fingerprint.
    """
    prints = stage(fingerprints(docs, id_col, words))
    nodes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
    links = close_pairs(nodes.select("fingerprint"), distance)
    roots = connected_components(links)
    grouped = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    tops = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    members = grouped.join(tops, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows without an id come last.  Among rows with the same id the text's hash
    decides, and of rows equal in both one stays.
    """
    mark = F.xxhash64(F.col(id_col), F.col("text"))
    key = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), mark.alias("mark"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), "key", **options)
    kept = groups.where(F.col("key.mark") == F.col("component_id.mark")).select(F.col("key.mark").alias("mark")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"), mark.alias("mark"))
    return rows.join(kept, "mark", "left_semi").dropDuplicates(["mark", "id"]).select("row.*")
