"""Finding and removing passages of test items in training texts.

A suffix automaton of all items is sent to the tasks.  Each text is streamed
through it once, which gives the longest run of item words that ends at each
word, whatever the number of items.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tapelake.functions.columns import stage
from tapelake.llm.automaton import SuffixAutomaton
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import NOT_ALNUM, Words, blocks, split_words


class ItemMatcher:
    """Automaton of items' word hashes that tells which words of a text belong to item passages.

    A passage is a run of ``words`` item words, or a whole item of fewer.
    """

    def __init__(self, items: list[tuple[str | None, np.ndarray]], words: int):
        items = [(name, h) for name, h in items if len(h)]
        self.words = words
        self.shortest = min([words, *(len(h) for _, h in items)])
        self.known = np.unique(np.concatenate([h for _, h in items])) if items else np.zeros(0, np.uint64)
        sequences = [np.searchsorted(self.known, h).tolist() for _, h in items]
        self.automaton = auto = SuffixAutomaton(sequences)
        self.whole = defaultdict(list)  # short items by the state of their whole run
        found = defaultdict(set)  # names by the state of a run of `words` words
        for (name, _), sequence, end in zip(items, sequences, auto.ends):
            if len(sequence) < words:
                self.whole[end].append(name)
                continue
            state = matched = 0
            for symbol in sequence:
                state, matched = auto.step(state, matched, symbol)
                state, matched = self._window(state, matched)
                if matched == words:
                    found[state].add(name)
        self.names = dict(found)

    def _window(self, state: int, matched: int) -> tuple[int, int]:
        """The state of the last ``words`` matched symbols."""
        auto = self.automaton
        while matched > self.words and auto.length[auto.link[state]] >= self.words:
            state = auto.link[state]
        return state, min(matched, self.words)

    def match(self, found: Words) -> tuple[np.ndarray, dict[int, set]]:
        """Whether each word of a block is in a passage, and the names of the items found by text."""
        hit = np.zeros(len(found.hashes), bool)
        names: dict[int, set] = defaultdict(set)
        if not len(self.known) or not len(hit):
            return hit, names
        symbols = np.minimum(np.searchsorted(self.known, found.hashes), len(self.known) - 1)
        known = self.known[symbols] == found.hashes
        # Only runs of item words that are long enough can hold a passage.
        cut = np.zeros(len(hit) + 1, bool)
        cut[found.first] = True
        begins = np.flatnonzero(known & (cut[:-1] | ~np.r_[False, known[:-1]]))
        stops = np.flatnonzero(known & (cut[1:] | ~np.r_[known[1:], False])) + 1
        long = stops - begins >= self.shortest
        auto, texts = self.automaton, found.text_of_word()
        for a, b in zip(begins[long].tolist(), stops[long].tolist()):
            state = matched = 0
            for at, symbol in enumerate(symbols[a:b].tolist(), a):
                state, matched = auto.step(state, matched, symbol)
                state, matched = self._window(state, matched)
                if matched == self.words:
                    hit[at + 1 - matched : at + 1] = True
                    names[texts[at]] |= self.names[state]
                if self.whole:
                    shorter = state
                    while shorter > 0:
                        if shorter in self.whole and auto.length[shorter] <= matched:
                            hit[at + 1 - auto.length[shorter] : at + 1] = True
                            names[texts[at]].update(self.whole[shorter])
                        shorter = auto.link[shorter]
        return hit, names


def _item_words(items: DataFrame, item_col: str) -> DataFrame:
    def split(batches):
        for batch in blocks(batches):
            found = split_words(batch.column("text"), NOT_ALNUM, fold=True)
            hashes = pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), hashes], names=["item", "words"])

    texts = items.select(F.col(item_col).cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, split, "item string, words array<bigint>").where("size(words) > 0")


def _matchers(items: DataFrame, item_col: str, words: int, part_words: int):
    """Matchers of all items, each of about ``part_words`` words and built when it is asked for, and whether it is the last."""
    hashed = stage(_item_words(items, item_col))
    total = hashed.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = max(1, -(-total // part_words))
    for part in range(parts):
        rows = hashed.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).toArrow()
        yield ItemMatcher([(n, np.array(w, np.int64).view(np.uint64)) for n, w in zip(rows["item"].to_pylist(), rows["words"].to_pylist())], words), part == parts - 1


def _without(text: bytes, starts: np.ndarray, hit: np.ndarray) -> bytes:
    """``text`` without its hit words, each with what follows it up to the next word."""
    borders = np.r_[starts, len(text)]
    changes = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    kept, at = [], 0
    for a, b in zip(changes[::2], changes[1::2]):
        kept.append(text[at : borders[a]])
        at = borders[b]
    return b"".join([*kept, text[at:]])


def find_items(docs: DataFrame, items: DataFrame, words: int = 10, item_col: str = "item_id", clean: bool = False, part_words: int = 200_000) -> DataFrame:
    """Item passages in each document: ``row`` (its columns without ``text``), ``n_words, n_hit, items``.

    Words are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  ``items`` names the items found, without repeats or nulls.
    ``clean`` adds ``text`` without the words of the passages.  Null and empty
    texts have no words; items without words match nothing.  A set of items of
    more than ``part_words`` words is taken in parts, one pass over the
    documents for each, so no automaton outgrows a task.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    spans = F.array().cast("array<int>")
    state = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"), spans.alias("spans"), F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"))
    row_type = state.schema["row"]
    schema = StructType([row_type, StructField("text", StringType()), StructField("spans", ArrayType(IntegerType())), StructField("items", ArrayType(StringType())), StructField("n_words", LongType()), StructField("n_hit", LongType())])
    for matcher, last in _matchers(items, item_col, words, part_words):
        shared = docs.sparkSession.sparkContext.broadcast(matcher)

        def scan(batches, shared=shared, last=last):
            for batch in blocks(batches):
                found = split_words(batch.column("text"), NOT_ALNUM, fold=True)
                hit, names = shared.value.match(found)
                earlier, known = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                texts = batch.column("text")
                new_texts, new_spans, new_items, hits = [], [], [], []
                for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:])):
                    own = hit[a:b]
                    for x, y in zip(earlier[i][::2], earlier[i][1::2]):
                        own[x:y] = True
                    hits.append(int(own.sum()))
                    new_items.append(sorted({*known[i], *(n for n in names.get(i, ()) if n is not None)}))
                    new_spans.append([] if last else np.flatnonzero(np.diff(np.r_[False, own, False])).tolist())
                    if last and clean and hits[-1]:
                        text = texts[i].as_py().encode()
                        new_texts.append(_without(text, found.starts[a:b] - found.offsets[i], own).decode())
                    else:
                        new_texts.append(None if last and not clean else texts[i].as_py())
                arrays = [batch.column("row"), pa.array(new_texts, pa.string()), pa.array(new_spans, pa.list_(pa.int32())), pa.array(new_items, pa.list_(pa.string())), pa.array(found.counts()), pa.array(hits, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=["row", "text", "spans", "items", "n_words", "n_hit"])

        state = map_batches(state, scan, schema)
        state = state if last else stage(state)
    return state.select("row", *(["text"] if clean else []), "n_words", "n_hit", "items")


def remove_items(docs: DataFrame, items: DataFrame, words: int = 10, max_share: float = 0.5, **options) -> DataFrame:
    """``docs`` without item passages; documents with more than ``max_share`` of their words in passages go.

    Other documents keep their text as it is; ``n_chars``, if there, is counted anew.
    """
    found = find_items(docs, items, words, clean=True, **options).where(F.col("n_hit") <= max_share * F.col("n_words"))
    fresh = {"text": F.col("text"), "n_chars": F.when(F.col("n_hit") > 0, F.length("text")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*[(fresh[c].cast(docs.schema[c].dataType) if c in fresh else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
