"""Toxic documents, found by their sentences.

Multiple-instance learning: labels say whether a document is toxic, not which
of its sentences are.  Each sentence gets a probability from its words and their
stems (first bytes, which inflected forms share), and a document is toxic if at
least one sentence is (noisy-or).  Weights are fitted to document labels
through that rule, so sentence scores also locate offences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from tapelake.functions.columns import stage
from tapelake.llm.tasks import map_batches
from tapelake.llm.words import NOT_ALNUM, Words, blocks, split_words, stem_hashes

#: Bytes that end a sentence.
STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def _sentences(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """For the words of a block: each word's sentence, numbered through the block, and each sentence's text."""
    stops = np.searchsorted(np.flatnonzero(STOPS[found.data]), found.starts)
    texts = found.text_of_word()
    new = np.r_[True, (np.diff(stops) > 0) | (np.diff(texts) > 0)][: len(stops)]
    return np.cumsum(new) - 1, texts[new]


#: Lengths of stems in bytes, and how often a word or stem counts in one sentence at most.
STEMS, REPEATS = (4, 6), 3


def _features(found: Words) -> np.ndarray:
    """Hashes of each word and of its stems, one row for each kind."""
    return np.stack([found.hashes, *(stem_hashes(found, n) for n in STEMS)])


def _cells(rows: np.ndarray, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and capped count of each distinct pair."""
    cells, n = np.unique(rows * width + columns, return_counts=True)
    return cells // width, cells % width, np.minimum(n, REPEATS)


@dataclass
class ToxicWords:
    """Weights of words and stems (by hash, in ascending order) and the bias of a sentence."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def hazards(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's sentence, each sentence's text, and ``-log(1 - p)`` of each sentence."""
        sentence, text = _sentences(found)
        total = np.full(len(text), self.bias)
        if len(self.words) and len(sentence):
            for hashes in _features(found):
                at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
                known = np.flatnonzero(self.words[at] == hashes)
                row, column, n = _cells(sentence[known], at[known], len(self.words))
                total += np.bincount(row, self.weights[column] * n, len(text))
        return sentence, text, np.logaddexp(0, total)


def _labelled_sentences(docs: DataFrame, labels: DataFrame, id_col: str, max_docs: int) -> DataFrame:
    """A sample of labelled documents: ``toxic``, ``weight``, and by word ``features`` and ``sentences``."""

    def words(batches):
        for batch in blocks(batches):
            found = split_words(batch.column("text"), NOT_ALNUM, fold=True)
            sentence, _ = _sentences(found)
            features = _features(found).view(np.int64)
            rows = [slice(a, b) for a, b in zip(found.first, found.first[1:])]
            lists = [pa.array([features[:, r].ravel() for r in rows], pa.list_(pa.int64())), pa.array([sentence[r].astype(np.int32) for r in rows], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("weight"), *lists], names=["toxic", "weight", "features", "sentences"])

    known = labels.select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic")).where("_id is not null and toxic in (0, 1)")
    totals = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    half = max_docs // 2
    kinds = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("_id"), "_id").limit(half).withColumn("weight", F.lit(max(1.0, totals.get(y, 0) / half))) for y in (0, 1)]
    sample = F.broadcast(kinds[0].unionByName(kinds[1]))
    texts = docs.select(F.col(id_col).alias("_id"), F.col("text").cast("string").alias("text")).join(sample, "_id").select("toxic", "weight", "text")
    return map_batches(texts, words, "toxic int, weight double, features array<bigint>, sentences array<int>")


def _telling_features(sample: DataFrame, rate: float, features: int) -> np.ndarray:
    """Words and stems that best tell toxic documents from others: difference of shares, in standard errors."""
    seen = sample.select("toxic", F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
    says = F.abs(F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    best = seen.orderBy(says.desc(), F.col("feature") < 0, "feature").limit(features).select("feature").toArrow()
    return np.sort(best["feature"].to_numpy().view(np.uint64))


def _feature_counts(sample: DataFrame, chosen: np.ndarray) -> pa.Table:
    """For each document of the sample: its number of sentences, and which chosen feature is how often in which."""

    def count(batches):
        for batch in batches:
            rows = []
            for features, sentences in zip(batch.column("features"), batch.column("sentences")):
                hashes = features.values.to_numpy(zero_copy_only=False).view(np.uint64)
                numbers, sentence = np.unique(sentences.values.to_numpy(zero_copy_only=False), return_inverse=True)
                at = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
                known = np.flatnonzero(chosen[at] == hashes)
                # A document lists its words once for each kind of feature.
                rows.append((len(numbers), *_cells(np.tile(sentence, len(STEMS) + 1)[known], at[known], len(chosen))))
            n, *cells = zip(*rows) if rows else ((), (), (), ())
            arrays = [batch.column("toxic"), batch.column("weight"), pa.array(n, pa.int64()), *(pa.array(list(c), pa.list_(pa.int64())) for c in cells)]
            yield pa.RecordBatch.from_arrays(arrays, names=["toxic", "weight", "n", "sentence", "feature", "times"])

    return map_batches(sample, count, "toxic int, weight double, n bigint, sentence array<bigint>, feature array<bigint>, times array<bigint>").toArrow()


def fit_toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", max_docs: int = 3000, features: int = 500, steps: int = 400, decay: float = 1e-4) -> ToxicWords:
    """Fit sentence weights to ``labels`` (``id_col``, ``toxic`` 0 or 1; others are left out).

    Uses a sample of at most ``max_docs`` labelled documents, chosen by hash,
    half of each label and weighted back to their shares, each with its whole
    text.  The ``features`` words and stems whose presence
    says most about the label get a weight; they are chosen by Spark, and only
    their counts reach the driver.  Without labels of both kinds the
    model has no words and a constant score.
    """
    sample = stage(_labelled_sentences(docs, labels, id_col, max_docs))
    size, bad = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if bad in (0, size):
        return ToxicWords(np.zeros(0, np.uint64), np.zeros(0), 8.0 if bad else -8.0)
    chosen = _telling_features(sample, bad / size, features)
    if len(chosen) == 0:
        return ToxicWords(chosen, np.zeros(0), float(np.log(bad / size)))
    rows = _feature_counts(sample, chosen).combine_chunks()
    label, weight, n = (rows[c].to_numpy() for c in ("toxic", "weight", "n"))
    # Sentences, numbered through the sample.
    doc_of = np.repeat(np.arange(len(label)), n)
    cell_row, cell_col, cell_n = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("sentence", "feature", "times"))
    cell_row = cell_row + np.repeat(np.cumsum(n) - n, rows["sentence"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False))
    # Gradient descent with momentum and per-weight scale (Adam) on the noisy-or likelihood.
    theta, mean, scale = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    theta[-1] = np.log(np.average(label, weights=weight) / max(1.0, len(doc_of) / len(label)))
    for step in range(1, steps + 1):
        total = theta[-1] + np.bincount(cell_row, theta[cell_col] * cell_n, len(doc_of))
        hazard = np.maximum(np.bincount(doc_of, np.logaddexp(0, total), len(label)), 1e-9)
        pull = np.where(label == 1, -1 / np.expm1(np.minimum(hazard, 50)), 1.0) * weight / weight.sum()
        slope = pull[doc_of] / (1 + np.exp(-total))
        gradient = np.r_[np.bincount(cell_col, slope[cell_row] * cell_n, len(chosen)) + decay * theta[:-1], slope.sum()]
        mean, scale = 0.9 * mean + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)  # a harmless word does not excuse an offence
    return ToxicWords(chosen, theta[:-1], float(theta[-1]))


def score_toxicity(docs: DataFrame, model: ToxicWords, sentence_limit: float = 0.5) -> DataFrame:
    """``row`` (all columns of ``docs``), ``score`` (0 to 1) and ``offences``, the sentences at ``sentence_limit`` or above.

    Null and empty texts have no sentences and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*names).alias("row"), F.col("text").cast("string").alias("text"))

    def score(batches):
        for batch in blocks(batches):
            found = split_words(batch.column("text"), NOT_ALNUM, fold=True)
            sentence, text, hazard = shared.value.hazards(found)
            scores = -np.expm1(-np.bincount(text, hazard, len(batch)))
            offences = [[] for _ in range(len(batch))]
            firsts = np.searchsorted(sentence, np.arange(len(text) + 1))
            for s in np.flatnonzero(-np.expm1(-hazard) >= sentence_limit):
                i = text[s]
                a, b = found.starts[firsts[s]] - found.offsets[i], found.ends[firsts[s + 1] - 1] - found.offsets[i]
                offences[i].append(batch.column("text")[int(i)].as_py().encode()[a:b].decode())
            arrays = [batch.column("row"), batch.column("text"), pa.array(scores, pa.float64()), pa.array(offences, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "text", "score", "offences"])

    schema = StructType([rows.schema["row"], StructField("text", StringType()), StructField("score", DoubleType()), StructField("offences", ArrayType(StringType()))])
    return map_batches(rows, score, schema)


def remove_toxic(docs: DataFrame, model: ToxicWords, limit: float = 0.3) -> DataFrame:
    """``docs`` without documents that score ``limit`` or above."""
    kept = score_toxicity(docs, model).where(F.col("score") < limit)
    return kept.select(*[F.col("text").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
