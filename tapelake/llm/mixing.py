"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key, scaled by its quality weight: taking
documents in the order of their keys is a weighted sample (Efraimidis and
Spirakis).  A source whose target exceeds its size is taken whole as often as
fits; only the rest of the target is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.columns import stage, stage_small

#: Parts of the key range whose sizes are summed to find where a source's sample ends.
KEY_PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not blanks; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def length_quality(size: Column) -> Column:
    """A quality weight from 0.25 to 1 that grows with the number of words: fragments teach little."""
    return 0.25 + 0.75 * size / (size + 100.0)


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """Target of each source: ``source, source_size, target``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes.  No target exceeds ``max_epochs`` times its
    source's size; what a source can't take is shared again by weight.  So
    targets are ``least(limit, level * weight)`` for one common level, which is
    read off the sources in the order in which they reach their limits.
    ``sizes`` has one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1))
    rows = rows.withColumn("limit", max_epochs * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    reach = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    full = F.coalesce(F.sum("limit").over(reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(reach.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight)
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    level = F.coalesce(first["level"], F.lit(float("inf")))
    return rows.withColumn("common", level).select("source", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    id_col: str = "doc_id",
    seed: int = 17,
    keep_text: bool = True,
) -> DataFrame:
    """How often the mix takes each document: ``row`` (all input columns), ``size, source_size, target, copies``.

    ``quality`` is a positive weight, by default :func:`length_quality` of the
    ``size`` in words.  The sample of a source ends at the document that
    brings its sum nearest to the target.  Keys are hashes of id and text, so
    reruns agree, and rows equal in both are taken together.  Null and empty
    texts have size 0.  ``keep_text=False`` leaves the text out of ``row``.

    No step orders a whole source: sums over parts of the key range find the
    part in which the sample ends, and only that part is ordered.
    """
    kept = docs.columns if keep_text else [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col), F.col("text")).alias("hash"))
    uniform = (F.shiftrightunsigned("hash", 11) + 0.5) / float(1 << 53)
    weight = quality if quality is not None else length_quality(F.col("size"))
    rows = rows.withColumn("key", 1 - F.pow(uniform, 1 / weight)).withColumn("part", F.floor(F.col("key") * KEY_PARTS).cast("int")).drop("hash")
    narrow = stage(rows.select("source", "size", "key", "part")) if keep_text else stage(rows)

    parts = stage(narrow.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = stage(targets.withColumn("epochs", epochs.cast("int")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    upto = F.sum("part_size").over(Window.partitionBy("source").orderBy("part"))
    reached = parts.withColumn("upto", upto)
    ends = reached.join(targets.select("source", "rest"), same(reached, targets)).where((F.col("upto") >= F.col("rest")) & (F.col("rest") > 0)).drop(targets["source"])
    ends = ends.groupBy("source").agg(F.min(F.struct("part", (F.col("upto") - F.col("part_size")).alias("before"), "rest")).alias("end")).select("source", "end.*")
    ends = stage_small(ends, 100_000)

    last = narrow.join(ends, same(narrow, ends) & (narrow["part"] == ends["part"])).select(narrow["source"], "key", "size", "before", "rest")
    last = last.withColumn("sum", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key")))
    last = last.groupBy("source").agg(F.min(F.struct(F.abs(F.col("sum") - F.col("rest")).alias("off"), "key")).alias("best"), F.first(F.abs(F.col("before") - F.col("rest"))).alias("none"))
    last = last.select("source", F.when(F.col("best.off") <= F.col("none"), F.col("best.key")).alias("cut"))
    plan = targets.join(ends.select("source", "part"), same(targets, ends), "left").drop(ends["source"])
    plan = plan.join(last, same(plan, last), "left").drop(last["source"]).select("source", "source_size", "target", "epochs", F.col("part").alias("end_part"), "cut")
    plan = stage_small(plan, 100_000)

    source = rows if keep_text else narrow
    taken = (F.col("part") < F.col("end_part")) | ((F.col("part") == F.col("end_part")) & (F.col("key") <= F.col("cut")))
    copies = F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("int")
    return source.join(plan, same(source, plan)).select("row", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_sources` takes it."""
    mixed = mix_sources(docs, weights, **options)
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).select("row.*")
