"""Corpus jobs over a folder of tables, each a function of ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.columns import stage
from tapelake.llm import contamination, hash_index, hosts, mixing, quality, repeats, search, sharding, simhash, suffix_tree, token_counts, toxicity
from tapelake.sources.tables import read_table

#: Sites that are allowed or blocked whatever their reputation.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: Shares of the sources in a mix, in turn.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge every page's url by fixed rules, else by what its host's pages look like."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    reputation = hosts.host_reputation(hosts.page_outcomes(pages))
    return hosts.judge_urls(pages.select("page_id", "url"), reputation, SITE_RULES).drop("url")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document; close fingerprints share a group."""
    return simhash.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of one and a half times the corpus takes from every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    mixed = mixing.mix_sources(docs, SOURCE_WEIGHTS, share=1.5, max_epochs=2.0, keep_text=False)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document: eight shards of even size, equal texts together."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).cast("long")
    rows = stage(docs.select("doc_id", crc.alias("text_crc32"), *sharding.node_columns()))
    placed = rows.join(sharding.assign_shards(rows), ["grp", "node"])
    slots = sharding.number_slots(placed)
    return slots.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Group, group size and fate of every document among exact copies."""
    return hash_index.exact_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def test_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document belongs to passages of test items, and to which items."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = contamination.find_items(docs, read_table(spark, root, "benchmark", ["item_id", "text"]), words=10)
    names = F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256)
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), names.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_labels(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity labels to learn from; a quarter of all documents is held out."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"])
    return labels.where(~_remainder("doc_id", 4, 2))


def _remainder(id_col: str, modulus: int, value: int):
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus == value, F.lit(False))


def toxicity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a model that has not seen the held-out quarter."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxic_words(docs, toxicity_labels(spark, root)))
    scored = scored.select("row.doc_id", "score")
    return scored.select("doc_id", _remainder("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that repeat in the corpus."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents", ["doc_id", "text"]), size=35)
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a model learnt from four fifths of them."""
    held_out = _remainder("doc_id", 5, 1)
    scored = suffix_tree.score_texts(read_table(spark, root, "documents", ["doc_id", "text"]), ~held_out)
    return scored.select("row.doc_id", "*").drop("row").withColumn("held_out", held_out)


def token_counts_job(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of every document, by default with the vocabulary in the folder that TOKENIZER_DIR names."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(read_table(spark, root, "documents", ["doc_id", "text"]), token_counts.load_pieces(model_file))
    return counted.select("row.doc_id", "n_words", "n_tokens")


def text_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it is kept: fixed least demands, then the usual range of its language and source."""
    docs = read_table(spark, root, "documents", ["doc_id", "lang", "source", "text"])
    measured = stage(quality.measure_texts(docs, run=5))
    judged = quality.judge_texts(measured, quality.usual_ranges(quality.sketch(measured)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *counts, failed.alias("base_failed"), (~failed & (F.size("outside") == 0)).alias("kept"), "outside")


def ranked_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item, by the terms they share."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return search.rank_documents(docs, read_table(spark, root, "benchmark", ["item_id", "text"]), top=10)
