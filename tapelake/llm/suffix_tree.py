"""Language-model scores from a probabilistic suffix tree.

The tree holds contexts of one to ``depth`` words.  A context stays only if the
words after it are distributed differently from those after its own suffix (a
likelihood-ratio test).  A word is scored by the longest context that stayed;
what follows a context rarely is left to the shorter one, down to the counts of
single words, so the probabilities of all words still sum to one.

The tree grows with the corpus, so it is a table.  A text's score is a sum over
its sequences of words: each adds what the tree has for its hash, or nothing.
The most frequent sequences are sent to every task.  The others meet the tree
in the range of hashes they lie in, packed into arrays, so that neither a task's
memory nor the files between tasks hold a row for each of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import stage
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import BLANKS, blocks, join_hashes, split_words
from tapelake.sources.streams import remove

#: The token that ends every text.
END = np.uint64(0x5EED)
#: Entries of the tree that are sent to every task at most; the others are looked up by range of hashes.
COMMON = 2_000_000
#: Hash ranges in which sequences are counted, and bits of a hash that a sieve tells apart at most.
_BUCKETS, _SIEVE_BITS = 4096, 28
#: Bytes of text whose sequences are packed together, and bytes that are split into words at once, which takes many times their memory.
_BLOCK, _PART = 8 << 20, 2 << 20
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame) -> DataFrame:
    """Write a table and read it back; the write's shuffle files, as large as the corpus, are freed at once."""
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return stage(df)
    finally:
        conf.unset(_FREE_SHUFFLES) if before is None else conf.set(_FREE_SHUFFLES, before)


def _drop(written: DataFrame) -> None:
    """Remove the folder of a table that :func:`_write` has just made."""
    files = written.inputFiles()
    if files:
        remove(written.sparkSession, files[0].rsplit("/", 1)[0])


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a block and each text's range of them."""
    found = split_words(batch.column("text"), BLANKS, fold=True)
    return np.insert(found.hashes, found.first[1:], END), found.first + np.arange(len(found.first))


def _passes(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those that the sieve was made of."""
    at = keys >> np.uint64(64 - 5 - len(sieve).bit_length())
    return (sieve[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _sieve(keys: DataFrame) -> np.ndarray:
    """A bit for every range of hashes that holds a ``key``: at least eight ranges a key, as far as its largest size allows."""
    size = min(_SIEVE_BITS, max(6, keys.count().bit_length() + 3))
    at = F.shiftrightunsigned("key", 64 - size)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - size}) & 63 as int))")
    written = _write(keys.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")))
    bits = written.toArrow()
    _drop(written)
    sieve = np.zeros(1 << (size - 6), np.uint64)
    sieve[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return sieve


def _sequences(tokens: np.ndarray, first: np.ndarray, sieves: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per length, the place of each sequence's last word and its hash, if it passes the sieve of its length.

    The last length, one more than there are sieves, holds all sequences whose parts pass.
    """
    keys, passed = tokens, np.ones(len(tokens), bool)
    starts = np.zeros(len(tokens) + 1, bool)
    starts[first] = True
    found = [(np.arange(len(tokens)), tokens)]
    for sieve in [*sieves, None]:
        at = np.flatnonzero(passed[1:] & passed[:-1] & ~starts[1 : len(tokens)]) + 1
        longer = np.zeros(len(tokens), np.uint64)
        longer[at] = join_hashes(keys[at - 1], keys[at])
        if sieve is not None:
            at = at[_passes(sieve, longer[at])]
        passed = np.zeros(len(tokens), bool)
        passed[at] = True
        found.append((at, longer[at]))
        keys = longer
    return found


def _add_up(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs in order of their joint hash, with that hash and the sum of ``n``."""
    key = join_hashes(left, right)
    order = np.argsort(key)
    key = key[order]
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    sums = np.add.reduceat(n[order], new) if len(new) else n[:0]
    return key[new], left[order[new]], right[order[new]], sums


def _packed(column: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each part of ``column`` between two neighbouring ``cuts``."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * column.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(column))])


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers in all binary values of ``column``, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _cut(key: np.ndarray, columns: list[np.ndarray]) -> list[pa.Array]:
    """Columns in order of ``key``, each packed into one binary value per range of hashes."""
    cuts = np.r_[np.searchsorted(key, np.arange(_BUCKETS, dtype=np.uint64) << np.uint64(52)), len(key)]
    return [_packed(c, cuts) for c in columns]


def _bits(at: np.ndarray, width: int) -> bytes:
    """A bit for each of ``2**width`` parts of a range of hashes, set for those in ``at``."""
    bits = np.zeros(1 << width, bool)
    bits[at] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _joined(ranges: DataFrame, width: int) -> np.ndarray:
    """The sieve whose ``bits`` are given by range of hashes, ``bucket``."""
    found = ranges.where("bits is not null").select("bucket", "bits").toArrow()
    sieve = np.zeros((_BUCKETS, 1 << (width - 6)), np.uint64)
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"]):
        sieve[bucket] = np.frombuffer(bits.as_buffer(), np.uint64)
    return sieve.ravel()


def _scan(texts: DataFrame, sieves: Broadcast, size: int) -> tuple[np.ndarray, DataFrame]:
    """A sieve of the sequences one word longer than the last sieve's that occur more than once, and ``key, n`` of words.

    Words are counted in the first scan only, which has no sieves yet.  Most
    sequences occur once, so only four bytes of each hash travel; with the range
    they lie in that tells 44 bits apart.  ``size`` is about the number of tokens.
    """
    width = min(_SIEVE_BITS, max(20, size.bit_length())) - 12

    def pack(batches):
        for batch in blocks(batches, max_bytes=_BLOCK):
            keys, words = [], []
            for part in blocks([batch], max_bytes=_PART):
                tokens, first = _tokens(part)
                keys.append(_sequences(tokens, first, sieves.value)[-1][1])
                words.append(tokens[: 0 if sieves.value else None])
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            key = np.repeat(key, np.minimum(n, 2))
            word, n = np.unique(np.concatenate(words), return_counts=True)
            columns = [*_cut(key, [(key >> np.uint64(20)).astype(np.uint32)]), *_cut(word, [word, n.astype(np.uint32)])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS)), *columns], names=["bucket", "rest", "word", "n"])

    def unpack(batches):
        rests: dict[int, list] = {}
        words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
        for batch in batches:
            for bucket, rest in zip(batch.column("bucket").to_pylist(), batch.column("rest").to_pylist()):
                rests.setdefault(bucket, []).append(rest)
            words.append(_unpacked(batch.column("word"), np.uint64))
            counts.append(_unpacked(batch.column("n"), np.uint32))
        for bucket, parts in rests.items():
            rest = np.sort(np.frombuffer(b"".join(parts), np.uint32))
            bits = pa.array([_bits(rest[1:][rest[1:] == rest[:-1]] >> np.uint32(32 - width), width)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([bucket]), bits, pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64())], names=["bucket", "bits", "key", "n"])
        word, n = np.concatenate(words), np.concatenate(counts)
        order = np.argsort(word)
        word = word[order]
        new = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][: len(word)])
        n = np.add.reduceat(n[order].astype(np.int64), new) if len(new) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(new), pa.int64()), pa.nulls(len(new), pa.binary()), pa.array(word[new].view(np.int64)), pa.array(n)], names=["bucket", "bits", "key", "n"])

    packed = map_batches(texts, pack, "bucket bigint, rest binary, word binary, n binary").repartition("bucket")
    written = _write(map_batches(packed, unpack, "bucket bigint, bits binary, key bigint, n bigint"))
    return _joined(written, width), written.where("key is not null").select("key", "n")


def _repeated(texts: DataFrame, sieves: Broadcast, repeats: np.ndarray | None, least: int) -> DataFrame:
    """Write the sequences one word longer than the last sieve's that occur ``least`` times: ``key, context, suffix, n``.

    ``context`` is the hash without the last word, ``suffix`` that without the
    first.  Counts travel as packed arrays, one row per range of hashes, and
    only of sequences that pass ``repeats``, a sieve of repeated ones.
    """
    shared = texts.sparkSession.sparkContext.broadcast(repeats)

    def pairs(batch):
        """The two parts of each sequence that is counted."""
        (places, parts), (at, longer) = _sequences(*_tokens(batch), sieves.value)[-2:]
        at = at if shared.value is None else at[_passes(shared.value, longer)]
        right = np.searchsorted(places, at)
        return parts[right - 1], parts[right]

    def pack(batches):
        for batch in blocks(batches, max_bytes=_BLOCK):
            found = [pairs(part) for part in blocks([batch], max_bytes=_PART)]
            left, right = (np.concatenate(x) for x in zip(*found))
            key, *columns = _add_up(left, right, np.ones(len(left), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS)), *_cut(key, columns)], names=["bucket", "context", "suffix", "n"])

    def unpack(batches):
        parts = [[_unpacked(batch.column(c), t) for c, t in (("context", np.uint64), ("suffix", np.uint64), ("n", np.int64))] for batch in batches]
        if parts:
            key, left, right, n = _add_up(*(np.concatenate(c) for c in zip(*parts)))
            keep = n >= least
            columns = [key[keep].view(np.int64), left[keep].view(np.int64), right[keep].view(np.int64), n[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "context", "suffix", "n"])

    packed = map_batches(texts, pack, "bucket bigint, context binary, suffix binary, n binary")
    written = _write(map_batches(packed.repartition("bucket"), unpack, "key bigint, context bigint, suffix bigint, n bigint"))
    shared.destroy()
    return written


def _with_parts(sequences: DataFrame, shorter: DataFrame) -> DataFrame:
    """``key, context, n, context_n, log_q`` of written sequences, from ``key, n, log_p`` of those one word shorter."""
    known = sequences.join(shorter.select(F.col("key").alias("suffix"), F.col("log_p").cast("float").alias("log_q")), "suffix").drop("suffix")
    known = known.join(shorter.select(F.col("key").alias("context"), F.col("n").alias("context_n")), "context")
    known = _write(known.select("key", "context", "n", "context_n", "log_q"))
    _drop(sequences)
    return known


def _add_level(known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test which contexts stay: ``key, n, log_p, gain`` of sequences, and ``key, n, gain`` of contexts that stay.

    A context's ``gain`` is the log weight of its suffix's distribution for
    words it doesn't list; a sequence's is what it adds to that.
    """
    p, q = (F.col("n") - 0.5) / F.col("context_n"), F.pow(F.lit(10.0), "log_q")
    sums = known.groupBy("context").agg(F.count("*").alias("listed"), F.first("context_n").alias("n"), F.sum(p).alias("p"), F.sum(q).alias("q"), F.sum(p * F.log(p / q)).alias("gap"))
    rest_p = F.greatest(1 - F.col("p"), F.lit(1e-9))
    rest = F.log(rest_p / F.greatest(1 - F.col("q"), F.lit(1e-9)))
    stays = 2 * F.col("n") * (F.col("gap") + rest_p * rest) > F.col("listed") + 3 * F.sqrt(2 * F.col("listed"))
    contexts = _write(sums.where(stays).select(F.col("context").alias("key"), "n", (rest / math.log(10)).cast("float").alias("gain")))
    found = known.join(contexts.select(F.col("key").alias("context"), F.col("gain").alias("rest")), "context", "left")
    log_p = F.when(F.col("rest").isNull(), F.col("log_q")).otherwise(F.log10(p)).cast("float")
    return found.select("key", "n", log_p.alias("log_p"), F.coalesce(log_p - F.col("log_q") - F.col("rest"), F.lit(0)).cast("float").alias("gain")), contexts


def _merge(parts: DataFrame) -> DataFrame:
    """One entry for each key."""
    return parts.groupBy("key").agg(F.max("n").alias("n"), F.sum("known").alias("known"), F.sum("base").alias("base"), F.sum("gain").cast("float").alias("gain"))


def grow_tree(texts: DataFrame, depth: int = 2, least: int = 2) -> tuple[DataFrame, list[np.ndarray], int, float]:
    """Learn a tree from all of ``texts``: its entries, sieves of all but its longest sequences by length, all tokens, and an unseen word's log10 probability.

    Entries are ``key, n, known, base, gain``: what each occurrence of a word or
    sequence adds to a text's known words, to its score by single words (beyond
    that of an unseen word) and to the gain by contexts.  Every sequence that
    occurs ``least`` times is considered, whatever the size of the corpus.
    """
    parts, _, *others = _learn(texts, depth, least)
    return _merge(parts), *others


def _learn(texts: DataFrame, depth: int, least: int) -> tuple[DataFrame, list[DataFrame], list[np.ndarray], int, float]:
    """:func:`grow_tree` with entries in parts, which have the same ``n`` for the same key, and the written tables that these are read from."""
    size = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    sent = texts.sparkSession.sparkContext.broadcast([])
    repeats, counts = _scan(texts, sent, size)
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    tokens = total["n"] or 0
    unseen = math.log10(0.5 / (tokens + 0.5 * (total["v"] + 1)))
    base = F.log10((F.col("n") + 0.5) / 0.5)
    entries = counts.select("key", "n", F.lit(1).alias("known"), base.alias("base"), F.lit(0).cast("float").alias("gain"))
    shorter, sieves = counts.where(F.col("n") >= least).select("key", "n", (base + unseen).alias("log_p")), []
    steps = [counts]
    for level in range(depth):
        if level:
            sent = texts.sparkSession.sparkContext.broadcast(sieves)
        if level and least > 1:
            repeats, scanned = _scan(texts, sent, size)
            _drop(scanned)
        repeated = _repeated(texts, sent, repeats if least > 1 else None, least)
        sent.destroy()
        known = _with_parts(repeated, shorter)
        if level < depth - 1:
            sieves.append(_sieve(known))
        shorter, contexts = _add_level(known)
        # The longest sequences are in no other's part, so only what they add is kept.
        shorter = _write(shorter if level < depth - 1 else shorter.where("gain <> 0"))
        _drop(known)
        steps += [contexts, shorter]
        for gains in (shorter.where("gain <> 0"), contexts):
            entries = entries.unionByName(gains.select("key", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "gain"))
    return entries, steps, sieves, tokens, unseen


def _ranges(keys: np.ndarray) -> np.ndarray:
    """Where each range of hashes starts in sorted ``keys``; there are about as many ranges as keys."""
    bits = max(1, len(keys).bit_length())
    return np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int32)


def _find(table: np.ndarray, ranges: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table of hashes, or -1.  The table ends with the largest number.

    A range holds few hashes, so a step or two from its start lead to the key.
    """
    at = ranges[keys >> np.uint64(65 - len(ranges).bit_length())]
    behind = np.flatnonzero(table[at] < keys)
    while len(behind):
        at[behind] += 1
        behind = behind[table[at[behind]] < keys[behind]]
    return np.where(table[at] == keys, at, -1)


def _least_count(entries: DataFrame, most: int) -> int:
    """The count from which on there are at most ``most`` entries."""
    size = F.floor(F.log2("n") * 8)
    limit, taken = 1 << 62, 0
    for row in entries.groupBy(size.alias("size")).agg(F.count("*").alias("entries"), F.min("n").alias("least")).orderBy(F.desc("size")).collect():
        taken += row["entries"]
        if taken > most:
            break
        limit = row["least"]
    return limit


def _most_frequent(parts: DataFrame) -> tuple[Column, list[np.ndarray]]:
    """Which entries are common, and their columns in order of ``key``, with an empty entry for the largest number last."""
    # A key has two parts at most: one as a sequence and one as a context.
    entries = _write(_merge(parts.where(F.col("n") >= _least_count(parts, 2 * COMMON))))
    is_common = F.col("n") >= _least_count(entries, COMMON)
    rows = entries.where(is_common).select("key", "known", "base", "gain").toArrow()
    _drop(entries)
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    values = [rows[c].to_numpy()[order].astype(kind) for c, kind in (("known", np.uint8), ("base", np.float64), ("gain", np.float32))]
    return is_common, [np.append(keys[order], np.uint64(2**64 - 1)), *(np.append(v, v.dtype.type(0)) for v in values)]


def _by_range(parts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Write entries packed by range of hashes, ``bucket, key, n, gain`` with ``n`` zero for all but words, and make a sieve of them."""
    width = min(_SIEVE_BITS, max(20, parts.count().bit_length() + 3)) - 12
    kinds = {"key": np.uint64, "n": np.int64, "gain": np.float32}

    def pack(batches):
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= _BUCKETS << 8:
                yield packed(held)
                held, rows = [], 0
        if held:
            yield packed(held)

    def packed(held):
        key, n, gain = (np.concatenate([b.column(c).to_numpy() for b in held]).view(kind) for c, kind in kinds.items())
        order = np.argsort(key)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS)), *_cut(key[order], [key[order], n[order], gain[order]])], names=["bucket", *kinds])

    def merge(batches):
        ranges: dict[int, list] = {}
        for batch in batches:
            for bucket, *columns in zip(*(batch.column(c).to_pylist() for c in ("bucket", *kinds))):
                ranges.setdefault(bucket, []).append(columns)
        for bucket, rows in ranges.items():
            key, n, gain = (np.frombuffer(b"".join(column), kind) for column, kind in zip(zip(*rows), kinds.values()))
            if len(key):
                order = np.argsort(key)
                key = key[order]
                new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
                columns = [key[new], np.add.reduceat(n[order], new), np.add.reduceat(gain[order].astype(float), new).astype(np.float32)]
                bits = _bits((key[new] << np.uint64(12)) >> np.uint64(64 - width), width)
                yield pa.RecordBatch.from_arrays([pa.array([bucket]), *(pa.array([x], pa.binary()) for x in (bits, *(c.tobytes() for c in columns)))], names=["bucket", "bits", *kinds])

    rows = map_batches(parts.select("key", (F.col("n") * F.col("known")).alias("n"), "gain"), pack, "bucket bigint, key binary, n binary, gain binary")
    written = _write(map_batches(rows.repartition("bucket"), merge, "bucket bigint, bits binary, key binary, n binary, gain binary"))
    return written.drop("bits"), _joined(written, width)


def _find_rare(batches):
    """What the tree has for each sequence: ``block, own, text, n, gain``, from rows in order of range, entries before sequences."""
    table = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.float32)]
    for batch in batches:
        is_entry = pc.is_null(batch.column("block"))
        new, asked = batch.filter(is_entry), batch.filter(pc.invert(is_entry))
        if new.num_rows:
            table = [np.concatenate([old, _unpacked(new.column(c), old.dtype)]) for old, c in zip(table, ("key", "n", "gain"))]
        keys = _unpacked(asked.column("key"), np.uint64)
        at = np.searchsorted(table[0], keys)
        hit = np.flatnonzero(np.append(table[0], np.uint64(0))[at] == keys)
        cuts = np.searchsorted(hit, np.r_[0, np.cumsum(pc.binary_length(asked.column("key")).to_numpy() // 8)])
        found = [_unpacked(asked.column("text"), np.uint16)[hit], table[1][at[hit]], table[2][at[hit]]]
        yield pa.RecordBatch.from_arrays([asked.column("block"), asked.column("own"), *(_packed(c, cuts) for c in found)], names=["block", "own", "text", "n", "gain"])
        if batch.num_rows:  # later rows lie in the last range or behind it
            start = np.searchsorted(table[0], np.uint64(batch.column("bucket")[-1].as_py()) << np.uint64(52))
            table = [column[start:] for column in table]


def _sum_texts(batches):
    """Sums of each text, from rows in order of ``block``, of which the first has the sums over common entries."""

    def result():
        (text_hash, n_tokens), (known, base, gain) = own[:2], sums
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (text_hash, n_tokens, known.astype(np.int64), base, gain)], names=["text_hash", "n_tokens", "known", "base", "gain"])

    block = own = sums = None
    for batch in batches:
        ids = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][: len(ids)])
        for start, end in zip(starts, np.r_[starts[1:], len(ids)]):
            part = batch.slice(start, end - start)
            if ids[start] != block:
                if own is not None:
                    yield result()
                block, own = ids[start], np.frombuffer(part.column("own")[0].as_py(), np.int64).reshape(5, -1).copy()
                sums = own[2:].view(np.float64)
            text, n, gain = (_unpacked(part.column(c), kind) for c, kind in (("text", np.uint16), ("n", np.int64), ("gain", np.float32)))
            for total, value in zip(sums, (n > 0, np.log10((n + 0.5) / 0.5), gain)):
                total += np.bincount(text, value, len(total))
    if own is not None:
        yield result()


def score_texts(docs: DataFrame, learn_from: Column, depth: int = 2, least: int = 2) -> DataFrame:
    """``row`` (all columns of ``docs`` but ``text``), ``n_tokens, n_known, train_tokens, base_score, score``.

    The tree is learnt from rows for which ``learn_from`` holds.  Tokens are
    words between blanks, A-Z lower-cased, and one end; null counts as empty.
    ``score`` is the log10 probability of the whole text, ``base_score`` that by
    the counts of single words alone.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    parts, steps, sieves, train_tokens, unseen = _learn(docs.where(learn_from).select(text), depth, least)
    is_common, common = _most_frequent(parts)
    entries, rare = _by_range(parts.where(~is_common))
    for step in steps:  # nothing reads the parts any more
        _drop(step)
    shared = docs.sparkSession.sparkContext.broadcast((common, _ranges(common[0][:-1]), sieves, rare))

    def look_up(batches):
        """Per block of texts, one row with their lengths and sums over common entries, and one for each range of hashes with the sequences that may be rare."""
        (table, *values), ranges, sieves, rare = shared.value
        block = TaskContext.get().partitionId() << 32
        for batch in (b.slice(at, 1 << 16) for b in blocks(batches, max_bytes=_PART) for at in range(0, b.num_rows, 1 << 16)):
            hashes, firsts = np.unique(batch.column("text_hash").to_numpy(), return_index=True)
            batch = batch.take(pa.array(firsts))
            tokens, first = _tokens(batch)
            n_tokens, sums, left = np.diff(first), [np.zeros(len(batch)) for _ in values], []
            text_of = np.repeat(np.arange(len(batch), dtype=np.uint16), n_tokens)
            for places, keys in _sequences(tokens, first, sieves)[: depth + 1]:
                entry, text = _find(table, ranges, keys), text_of[places]
                hit = np.flatnonzero(entry >= 0)
                for total, value in zip(sums, values):
                    total += np.bincount(text[hit], value[entry[hit]], len(batch))
                rest = np.flatnonzero(entry < 0)
                rest = rest[_passes(rare, keys[rest])]
                left.append((keys[rest], text[rest]))
            key, text = (np.concatenate(x) for x in zip(*left))
            order = np.argsort(key)
            own = np.stack([hashes, n_tokens, *(total.view(np.int64) for total in sums)]).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([hash((block >> 32, block)) % _BUCKETS]), pa.array([block]), pa.array([own]), *[pa.array([b""])] * 2], names=["bucket", "block", "own", "key", "text"])
            packed = [pa.array(np.arange(_BUCKETS)), pa.array(np.full(_BUCKETS, block)), pa.nulls(_BUCKETS, pa.binary()), *_cut(key[order], [key[order], text[order]])]
            packed = pa.RecordBatch.from_arrays(packed, names=["bucket", "block", "own", "key", "text"])
            yield packed.filter(pc.greater(pc.binary_length(packed.column("key")), 0))
            block += 1

    rows = docs.select(F.struct(*others).alias("row"), text).withColumn("text_hash", F.xxhash64("text"))
    asked = map_batches(rows.select("text_hash", "text"), look_up, "bucket bigint, block bigint, own binary, key binary, text binary")
    by_range = asked.unionByName(entries, allowMissingColumns=True).repartition("bucket").sortWithinPartitions("bucket", "block")
    found = _write(map_batches(by_range, _find_rare, "block bigint, own binary, text binary, n binary, gain binary"))
    by_block = found.repartition("block").sortWithinPartitions("block", F.col("own").isNull())
    sums = map_batches(by_block, _sum_texts, "text_hash bigint, n_tokens bigint, known bigint, base double, gain double")
    # Copies of a text in several blocks have the same sums.  Written first, so that the join can split the rows of a text with many copies.
    sums = _write(sums.groupBy("text_hash").agg(*[F.max(c).alias(c) for c in ("n_tokens", "known", "base", "gain")]))
    _drop(found)
    _drop(entries)
    base = F.col("base") + F.col("n_tokens") * F.lit(unseen)
    found = rows.select("row", "text_hash").join(sums, "text_hash")
    return found.select("row", "n_tokens", F.col("known").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
