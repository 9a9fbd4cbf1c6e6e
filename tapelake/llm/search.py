"""The best documents for each item of a query set, ranked by the terms they share.

A document is a vector of impacts, one for each item term it holds; an item is
a vector of weights; the score is their product.  Vectors are taken in buckets
of falling length, as in LEMP.  A bucket whose longest vector cannot reach an
item's tenth best score by the Cauchy-Schwarz inequality ends the search for that
item.  Inside a bucket the largest impact of each term bounds what the item's
lighter terms can add, so only documents with enough of its heavier terms are
left.  Those are scored exactly, in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.columns import stage
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import NOT_ALNUM, blocks, split_words

#: Documents in one bucket of vectors of similar length.
BUCKET = 1024


def _term_counts(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text: how many in all, then text, term and count of each distinct one (of ``known``, as its number there)."""
    found = split_words(texts, NOT_ALNUM, fold=True)
    text, term = found.text_of_word(), found.hashes
    if known is not None:
        at = np.minimum(np.searchsorted(known, term), max(len(known) - 1, 0))
        held = known[at] == term if len(known) else np.zeros(len(term), bool)
        text, term = text[held], at[held]
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (term[1:] != term[:-1])][: len(term)])
    return found.counts(), text[first], term[first], np.diff(np.r_[first, len(term)])


def _lists(text: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _item_terms(items: DataFrame, item_col: str) -> DataFrame:
    """Each item with its distinct terms (hashes) and how often it has them; items without terms are left out."""

    def split(batches):
        for batch in blocks(batches):
            _, text, term, count = _term_counts(batch.column("text"))
            arrays = [batch.column(0), _lists(text, term.view(np.int64), len(batch), pa.int64()), _lists(text, count, len(batch), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["item", "terms", "counts"])

    kind = items.schema[item_col].dataType.simpleString()
    texts = items.select(F.col(f"`{item_col}`").alias("item"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, split, f"item {kind}, terms array<bigint>, counts array<bigint>").where("size(terms) > 0")


def _vectors(docs: DataFrame, known: np.ndarray, id_col: str) -> DataFrame:
    """``id, n`` (terms of the whole text) and the ``terms`` of ``known`` in it with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        for batch in blocks(batches):
            n, text, term, times = _term_counts(batch.column("text"), shared.value)
            arrays = [batch.column(0), pa.array(n, pa.int64()), _lists(text, term, len(batch), pa.int32()), _lists(text, times, len(batch), pa.int32())]
            yield pa.RecordBatch.from_arrays(arrays, names=["id", "n", "terms", "counts"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, count, f"id {kind}, n bigint, terms array<int>, counts array<int>")


class _Bucket:
    """Impact vectors of some documents, by document and by term."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.rows, self.longest = rows, lengths.max()
        sizes = starts[rows + 1] - starts[rows]
        self.starts = np.r_[0, np.cumsum(sizes)]
        entries = np.repeat(starts[rows] - self.starts[:-1], sizes) + np.arange(self.starts[-1])
        self.terms, self.impacts = terms[entries], impacts[entries]
        order = np.argsort(self.terms, kind="stable")
        self.doc, self.impact = np.repeat(np.arange(len(rows)), sizes)[order], self.impacts[order]
        self.held, first = np.unique(self.terms[order], return_index=True)
        self.first = np.r_[first, len(order)]
        self.most = np.maximum.reduceat(self.impact, first)

    def candidates(self, terms: np.ndarray, weights: np.ndarray, floor: int) -> np.ndarray:
        """Documents of the bucket that may score ``floor`` or more."""
        at = np.minimum(np.searchsorted(self.held, terms), len(self.held) - 1)
        here = self.held[at] == terms
        at, weights = at[here], weights[here]
        most = weights * self.most[at]
        order = np.argsort(-most, kind="stable")
        rest = np.r_[np.cumsum(most[order][::-1])[::-1], 0]  # what the terms from here on can add
        if not len(at) or rest[0] < floor:
            return np.zeros(0, np.int64)
        # A document without any of the heavier terms stays below the floor.
        heavy = max(1, int(np.count_nonzero(rest >= max(floor, 1))))
        score = np.zeros(len(self.rows), np.int64)
        for k in order[:heavy]:
            own = slice(self.first[at[k]], self.first[at[k] + 1])
            score[self.doc[own]] += weights[k] * self.impact[own]
        return np.flatnonzero((score > 0) & (score + rest[heavy] >= floor))

    def scores(self, docs: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """Exact scores of some of the bucket's documents, none of them without terms."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        begins = np.r_[0, np.cumsum(sizes)]
        entries = np.repeat(self.starts[docs] - begins[:-1], sizes) + np.arange(begins[-1])
        return np.add.reduceat(weight_of[self.terms[entries]] * self.impacts[entries], begins[:-1])


class _Ranking:
    """The best documents of one item so far."""

    def __init__(self, top: int, floor: int):
        self.top, self.floor, self.scores, self.ids = top, floor, np.zeros(0, np.int64), None

    def add(self, scores: np.ndarray, ids: pa.Array) -> None:
        if self.ids is not None:
            scores, ids = np.r_[self.scores, scores], pa.concat_arrays([self.ids, ids])
        if len(scores) > self.top:
            best = np.flatnonzero(scores >= np.partition(scores, -self.top)[-self.top])
            table = pa.table({"score": scores[best], "id": ids.take(pa.array(best))})
            order = pc.sort_indices(table, [("score", "descending"), ("id", "ascending")], null_placement="at_end")[: self.top]
            scores, ids = scores[best][order.to_numpy()], table["id"].combine_chunks().take(order)
        self.scores, self.ids = scores, ids
        if len(scores) == self.top:
            self.floor = max(self.floor, int(scores.min()))


def _search(vectors: DataFrame, items: list[tuple], known: int, stats: tuple[int, int], top: int, floors: list[int]) -> DataFrame:
    """The best documents for each item in each task: ``item`` (its number), ``id, score``."""
    docs_in_all, terms_in_all = stats
    shared = vectors.sparkSession.sparkContext.broadcast((items, floors))

    def rank(batches):
        asked, least = shared.value
        rankings = [_Ranking(top, floor) for floor in least]
        lengths_of_items = [float(np.sqrt((weights.astype(float) ** 2).sum())) for _, weights in asked]
        weight_of = np.zeros(known, np.int64)
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            terms = batch.column("terms")
            starts = np.r_[0, np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))]
            term = terms.flatten().to_numpy(zero_copy_only=False)
            times = batch.column("counts").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            spread = 100 - 75 + (75 * batch.column("n").to_numpy() * docs_in_all) // max(terms_in_all, 1)
            impact = (1_000_000_000 * times) // (1000 * times + 8 * np.repeat(spread, np.diff(starts)))
            squares = np.r_[0, np.cumsum(impact.astype(float) ** 2)]
            lengths = np.sqrt(np.maximum(squares[starts[1:]] - squares[starts[:-1]], 0)) * (1 + 1e-6) + 1
            order = np.argsort(-lengths, kind="stable")
            order = order[np.diff(starts)[order] > 0]
            buckets = [_Bucket(order[i : i + BUCKET], lengths[order[i : i + BUCKET]], starts, term, impact) for i in range(0, len(order), BUCKET)]
            for (own, weights), length, best in zip(asked, lengths_of_items, rankings):
                weight_of[own] = weights
                for bucket in buckets:
                    if length * bucket.longest < best.floor:
                        break
                    docs = bucket.candidates(own, weights, best.floor)
                    if len(docs):
                        scores = bucket.scores(docs, weight_of)
                        good = scores >= max(best.floor, 1)
                        if good.any():
                            best.add(scores[good], batch.column("id").take(pa.array(bucket.rows[docs[good]])))
                weight_of[own] = 0
        for i, best in enumerate(rankings):
            if best.ids is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best.ids), i), pa.int32()), best.ids.cast(kind), pa.array(best.scores)], names=["item", "id", "score"])

    return map_batches(vectors, rank, f"item int, id {vectors.schema['id'].dataType.simpleString()}, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", item_col: str = "item_id", part_terms: int = 200_000) -> DataFrame:
    """The ``top`` documents for each item: ``item_col, rank, id_col, score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z
    lower-cased.  Rare terms and short texts weigh more (BM25 in integers).
    Only scores above 0 are ranked; of equal ones the smaller id comes first,
    null ids last.  Every row of ``items`` is ranked for itself, also a
    repeated one; null and empty texts match nothing.  Items with more than
    ``part_terms`` distinct terms in all are taken in parts, each with a pass
    over the documents, so no task holds more than that.
    """
    spark = docs.sparkSession
    hashed = stage(_item_terms(items, item_col))
    parts = max(1, -(-(hashed.agg(F.sum(F.size("terms"))).first()[0] or 0) // part_terms))
    found = None
    for part in range(parts):
        rows = hashed.where(F.pmod(F.xxhash64("item", "terms"), F.lit(parts)) == part).toArrow().combine_chunks()
        hashes = [np.array(t, np.int64).view(np.uint64) for t in rows["terms"].to_pylist()]
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        vectors = stage(_vectors(docs, known, id_col))
        n_docs, n_terms = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(known), np.int64)
        counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
        holders[counted["term"].to_numpy()] = counted["n"].to_numpy()
        weight = np.floor(1000 * np.log((2.0 * n_docs + 2) / (2.0 * holders + 1))).astype(np.int64)
        asked = []
        for own, times in zip(hashes, rows["counts"].to_pylist()):
            at = np.searchsorted(known, own)
            asked.append((at, weight[at] * np.array(times, np.int64)))
        # The scores within a small part of the documents are reached by the whole, too.
        few = _search(vectors.where(F.pmod(F.hash("id", "n"), F.lit(64)) == 0), asked, len(known), (n_docs, n_terms), top, [0] * len(asked))
        best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
        floors = [0] * len(asked)
        for row in few.select("item", "score", F.row_number().over(best).alias("rank")).where(F.col("rank") == top).collect():
            floors[row["item"]] = row["score"]
        scored = _search(vectors, asked, len(known), (n_docs, n_terms), top, floors)
        ranked = scored.select("item", "id", "score", F.row_number().over(best).alias("rank")).where(F.col("rank") <= top)
        names = spark.createDataFrame(pa.table({"item": pa.array(range(len(rows)), pa.int32()), "name": rows["item"]}))
        ranked = ranked.join(names, "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        found = ranked if found is None else found.unionAll(ranked)
    return found
