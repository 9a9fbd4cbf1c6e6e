"""Preparing a training corpus: from raw documents to balanced, evenly sized shards.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written before the next stage reads it.  ``root`` is the folder of tables with
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapelake.functions.columns import stage
from tapelake.llm import contamination, jobs, mixing, sharding, simhash, toxicity
from tapelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below the limit."""
    return toxicity.remove_toxic(docs, toxicity.fit_toxic_words(docs, jobs.toxicity_labels(spark, root)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, words=3, distance=2)


def drop_test_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without passages of test items; documents that mostly consist of them go."""
    return contamination.remove_items(docs, read_table(spark, root, "benchmark", ["item_id", "text"]), words=10)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources in their target shares, one and a half times the corpus in all."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS, share=1.5, max_epochs=2.0)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their shard."""
    return sharding.shard_documents(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("test passages", drop_test_passages),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder before the next stage."""
    docs = read_table(spark, root, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, root))
    return docs
