"""Removing passages that repeat anywhere in a corpus.

A passage repeats if some run of ``size`` consecutive words starts at more than
one place.  Counting every run would move eight bytes for each word of the
corpus, so runs are sieved first.  Each run is represented by the smallest hash
of the short runs inside it; equal runs have equal representatives, and few
positions represent anything.  Only runs whose representative occurs twice are
counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tapelake.llm.tasks import map_batches
from tapelake.llm.words import BLANKS, blocks, split_words, window_hashes

#: Words in the short runs that represent a passage, and bits of the sieve.
SHORT_RUN, SIEVE_BITS = 8, 27
_GROUP_BITS = 15  # bits that one row of the sieve holds


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    n, run, done = len(values) - width + 1, values, 1
    while 2 * done <= width:
        run = best(run[:-done], run[done:])
        done *= 2
    return best(run[:n], run[width - done : width - done + n])


def _representatives(found, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each short run, and of the smallest one within each run of ``size`` words (0 if that leaves the text)."""
    short = min(SHORT_RUN, size)
    if len(found.hashes) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    shorts = window_hashes(found.hashes, short)
    least = _slide(shorts, size - short + 1, np.minimum)
    return shorts, np.where(found.left_in_text()[: len(least)] >= size, least, np.uint64(0))


def _sieve(docs: DataFrame, size: int) -> np.ndarray:
    """A bitmap of fixed size with the representatives that occur at two places or more."""

    def represent(batches):
        for batch in blocks(batches):
            shorts, least = _representatives(split_words(batch.column("text"), BLANKS), size)
            if not len(least):
                continue
            span = len(shorts) - len(least)
            around = _slide(np.r_[np.zeros(span, np.uint64), least, np.zeros(span, np.uint64)], span + 1, np.maximum)
            hashes, n = np.unique(shorts[shorts == around], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))], names=["hash", "n"])

    rows = map_batches(docs.select("text"), represent, "hash bigint, n int").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.shiftrightunsigned("hash", 64 - SIEVE_BITS)
    rows = rows.select(F.shiftright(bit, _GROUP_BITS).alias("row"), bit.bitwiseAND((1 << _GROUP_BITS) - 1).alias("bit"))
    rows = rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
    sieve = np.zeros((1 << (SIEVE_BITS - _GROUP_BITS), 1 << (_GROUP_BITS - 3)), np.uint8)
    for row, bits in zip(rows["row"].to_pylist(), rows["bits"].to_pylist()):
        sieve[row] = np.frombuffer(bits, np.uint8)
    return sieve.ravel()


def repeated_runs(docs: DataFrame, size: int) -> DataFrame:
    """Where runs of ``size`` words start that start at another place too: ``text_hash, starts``.

    ``text_hash`` is ``xxhash64(text)``: equal texts repeat at the same places,
    so copies are one row here.  The sieve has a fixed size; when a larger
    corpus fills it, more runs are counted, and the result stays the same.
    """
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(docs, size))

    def runs(batches):
        for batch in blocks(batches):
            found = split_words(batch.column("text"), BLANKS)
            _, least = _representatives(found, size)
            bit = least >> np.uint64(64 - SIEVE_BITS)
            at = np.flatnonzero((sieve.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & (least > 0))
            if not len(at):
                continue
            # Copies within the block are one text that counts several times.
            keys, firsts, copy, n = np.unique(batch.column("text_hash").to_numpy(), return_index=True, return_inverse=True, return_counts=True)
            text = np.searchsorted(found.first, at, "right") - 1
            own = firsts[copy[text]] == text
            at, text = at[own], text[own]
            columns = [keys[copy[text]], (at - found.first[text]).astype(np.int32), window_hashes(found.hashes, size)[at].view(np.int64), n[copy[text]].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["text_hash", "start", "run", "n"])

    found = map_batches(docs.select(F.xxhash64("text").alias("text_hash"), "text"), runs, "text_hash bigint, start int, run bigint, n int")
    again = found.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run")
    return found.join(again, "run").groupBy("text_hash").agg(F.collect_set("start").alias("starts"))


def remove_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """``row`` (all columns of ``docs`` but ``text``), ``text, n_words, n_removed``.

    ``text`` has the words that no repeated run of ``size`` words covers, joined
    by single spaces.  Runs are judged on the input, so every copy of a passage
    goes, the first one too.  Null and empty texts have no words.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    places = repeated_runs(rows.select("text"), size)
    rows = rows.withColumn("text_hash", F.xxhash64("text")).join(places, "text_hash", "left").select("row", "text", "starts")

    def cut(batches):
        for batch in blocks(batches):
            found = split_words(batch.column("text"), BLANKS)
            starts = batch.column("starts")
            text = np.repeat(np.arange(len(batch)), starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            at = found.first[text] + starts.flatten().to_numpy(zero_copy_only=False)
            change = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            kept = np.cumsum(change)[:-1] == 0
            # A kept word stays with the blank after it, as a space.
            limits = found.offsets[1:][found.text_of_word()]
            change = np.zeros(len(found.data) + 1, np.int8)
            change[found.starts[kept]] += 1
            np.subtract.at(change, np.minimum(found.ends + 1, limits)[kept], 1)
            stays = np.cumsum(change, dtype=np.int8)[:-1] > 0
            ends = np.r_[0, np.cumsum(stays)][found.offsets]
            plain = np.where(BLANKS[found.data], np.uint8(32), found.data)[stays].tobytes()
            texts = [plain[a:b].rstrip(b" ").decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            removed = np.r_[0, np.cumsum(~kept)][found.first]
            arrays = [batch.column("row"), pa.array(texts, pa.string()), pa.array(found.counts()), pa.array(np.diff(removed))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "text", "n_words", "n_removed"])

    schema = StructType([rows.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return map_batches(rows, cut, schema)
