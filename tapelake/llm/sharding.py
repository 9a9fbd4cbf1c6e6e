"""Assigning documents to shards of even size that keep linked documents together.

Balanced label propagation: documents start in shards chosen by hash.  In each
round, the documents of a group move to the shard that holds most of it, as far
as that leaves no shard with more than an even share.  Groups without a common
shard by then, groups beyond an even share and documents without links fill the
shards up to even sizes; a group that fits nowhere is spread document by
document.  All steps are joins and aggregates over narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tapelake.functions.columns import stage, stage_small

#: Parts in which rows of a shard are numbered, and fillers are summed.
SLOT_PARTS, FILL_PARTS = 256, 4096
#: What is at least this part of a shard is placed one by one.
LARGE = 1 / 200


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its line end; null is empty."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("long")


def _quotas(movers: list[Row], loads: list[int], limit: float) -> dict[tuple[int, int], float]:
    """The largest part of each ``(home, gain)`` that can move without taking a shard beyond ``limit``, high gains first.

    ``movers`` are sizes by ``home``, ``gain`` and the ``shard`` they leave.  What
    one shard can't take stays in others and leaves less room there, so parts are
    cut until all fit.  No other choice lets more of anything move.
    """
    coming: dict[tuple[int, int], int] = {}
    for m in movers:
        coming[m["home"], m["gain"]] = coming.get((m["home"], m["gain"]), 0) + m["size"]
    parts = dict.fromkeys(sorted(coming, key=lambda k: (k[1], k[0])), 1.0)
    cut = True
    while cut:
        cut, after = False, list(loads)
        for m in movers:
            size = m["size"] * parts[m["home"], m["gain"]]
            after[m["home"]] += size
            after[m["shard"]] -= size
        for key, part in parts.items():
            less = min(after[key[0]] - limit, part * coming[key])
            if less > limit / 1000:
                parts[key] = max(0.0, part - less / coming[key])
                after[key[0]] -= less
                cut = True
    return parts


def _chance(*of) -> Column:
    """A number from 0 to below 1, by hash."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 20)) / float(1 << 20)


def propagate(groups: DataFrame, shards: int, limit: float, rounds: int = 8) -> DataFrame:
    """Gather groups in the shards that hold most of them: ``grp, size, home``, with null for groups that stay apart.

    ``groups`` has ``grp, size, n`` (documents) and ``held``, the group's
    ``size, tie, shard`` in each shard where it has documents.  All documents of a
    group in one shard see the same neighbours, so they move as one.  Half of the
    groups, chosen anew in each round, look past full shards, which makes room
    there for the others.  Documents without links have no home.
    """
    linked, apart = (F.col("n") > 1) & (F.col("size") <= limit), F.size("held") > 1
    is_open = [True] * shards
    for turn in range(rounds):
        waits = _chance("grp", F.lit(turn), F.lit("waits")) < 0.5
        votes = F.array_max(F.filter("held", lambda p: waits | F.element_at(F.lit(is_open), p["shard"] + 1)))
        top = F.coalesce(votes, F.array_max("held"))
        home, gain = top["shard"], F.floor(10 * top["size"] / F.col("size")).cast("int")
        sizes = groups.where(linked).select(home.alias("home"), gain.alias("gain"), F.explode("held").alias("part"))
        sizes = sizes.groupBy("home", "gain", "part.shard").agg(F.sum("part.size").alias("size")).orderBy("home", "gain", "shard").collect()
        loads = [sum(r["size"] for r in sizes if r["shard"] == s) for s in range(shards)]
        movers = [r for r in sizes if r["shard"] != r["home"]]
        parts = _quotas(movers, loads, limit)
        moved = 0.0
        for m in movers:
            size = m["size"] * parts[m["home"], m["gain"]]
            loads[m["home"]] += size
            loads[m["shard"]] -= size
            moved += size
        before, is_open = is_open, [x < limit * 0.999 for x in loads]
        if moved * 1000 <= limit:
            if not movers or is_open == before:
                break
            continue
        part = F.element_at(F.lit([parts.get((s, g), 0.0) for s in range(shards) for g in range(11)]), home * 11 + gain + 1)
        gathered = F.array(F.struct(F.col("size"), top["tie"].alias("tie"), home.alias("shard")))
        groups = stage(groups.withColumn("held", F.when(linked & apart & (_chance("grp", F.lit(turn)) < part), gathered).otherwise(F.col("held"))))
    return groups.select("grp", "size", F.when(linked & ~apart, F.col("held")[0]["shard"]).alias("home"))


def _place(units: list[Row], loads: list[int], limit: float) -> tuple[list[tuple], list[Row]]:
    """Add units (``grp, node, size, home``), largest first, to their home or else the emptiest shard.

    Returns ``grp, node, shard`` of those placed, and the units that exceed ``limit`` in both.
    """
    placed, left = [], []
    for unit in sorted(units, key=lambda u: (-u["size"], u["grp"], u["node"])):
        shard = unit["home"]
        if shard is None or loads[shard] + unit["size"] > limit:
            shard = loads.index(min(loads))
        if loads[shard] + unit["size"] > limit:
            left.append(unit)
            continue
        loads[shard] += unit["size"]
        placed.append((unit["grp"], unit["node"], shard))
    return placed, left


def _fill(units: DataFrame, loads: list[int], total: int) -> DataFrame:
    """Give units (``grp, node, size``) to the shards' gaps below an even share, in order of their hashes.

    A unit's place is the sum of sizes before it: within its part by a window,
    and over earlier parts from the parts' sums.
    """
    shards = len(loads)
    gaps = [max(0, total / shards - x) for x in loads]
    columns = units.columns
    units = units.withColumn("part", F.pmod("node", F.lit(FILL_PARTS)))
    sums = units.groupBy("part").agg(F.sum("size").alias("part_size"))
    sums = sums.withColumn("before", F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size"))
    sums = stage_small(sums.select("part", "before"), FILL_PARTS)
    inside = Window.partitionBy("part").orderBy("node", "grp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scale = (total - sum(loads)) / (sum(gaps) or 1)
    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    shard, upto = F.lit(shards - 1), sum(gaps)
    for s in range(shards - 1, -1, -1):
        upto -= gaps[s]
        shard = shard if s == shards - 1 else F.when(middle < (upto + gaps[s]) * scale, F.lit(s)).otherwise(shard)
    return units.withColumn("inside", F.sum("size").over(inside)).join(sums, "part").select(*columns, shard.alias("shard"))


def assign_shards(rows: DataFrame, shards: int = 8) -> DataFrame:
    """A shard from 0 to ``shards - 1`` for rows with ``grp, node`` (64-bit hashes) and ``size``: ``grp, node, shard``.

    ``grp`` is shared by linked rows; ``node`` tells rows apart (rows equal in
    both stay together).  Sizes come out even up to about one small group.  Only
    a group that no shard has room for is spread.
    """
    spark = rows.sparkSession
    nodes = stage(rows.groupBy("grp", "node").agg(F.sum("size").alias("size")))
    held = nodes.groupBy("grp", F.pmod("node", F.lit(shards)).cast("int").alias("shard")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    part = F.struct("size", F.xxhash64("grp", "shard").alias("tie"), "shard")
    groups = stage(held.groupBy("grp").agg(F.sum("size").alias("size"), F.sum("n").alias("n"), F.collect_list(part).alias("held")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    even = total / shards
    groups = propagate(groups, shards, even).withColumn("node", F.col("grp"))
    loads, large = [0] * shards, F.col("size") >= even * LARGE
    # At most shards / LARGE groups, and then documents, are that large.
    whole, spread = _place(groups.where(large).collect(), loads, even)
    homes = [(grp, shard) for grp, _, shard in whole] + [(unit["grp"], -1) for unit in spread]
    # Rows of large groups never meet in the join by group below.
    nodes = nodes.join(F.broadcast(spark.createDataFrame(homes, "grp long, home int")), "grp", "left")
    loose = nodes.where("home < 0").select("grp", "node", "size")
    single, _ = _place(loose.where(large).withColumn("home", F.lit(None).cast("int")).collect(), loads, float("inf"))
    # What small groups take beyond an even share fills other shards, group by group.
    small = groups.where(~large)
    taken = {r["home"]: r["size"] for r in small.where("home is not null").groupBy("home").agg(F.sum("size").alias("size")).collect()}
    over = [max(0.0, min(1.0, (loads[s] + taken[s] - even) / taken[s])) if s in taken else 0.0 for s in range(shards)]
    stays = F.col("home").isNotNull() & (_chance("grp", F.lit("stays")) >= F.element_at(F.lit(over), F.coalesce("home", F.lit(0)) + 1))
    small = stage(small.withColumn("stays", stays))
    for r in small.where("stays").groupBy("home").agg(F.sum("size").alias("size")).collect():
        loads[r["home"]] += r["size"]
    units = small.where("not stays").select("grp", "node", "size", F.lit(True).alias("whole"))
    filled = stage(_fill(units.unionByName(loose.where(~large).withColumn("whole", F.lit(False))), loads, total))
    settled = small.where("stays").select("grp", F.col("home").alias("shard")).unionByName(filled.where("whole").select("grp", "shard"))
    placed = nodes.where("home >= 0").select("grp", "node", F.col("home").alias("shard"))
    placed = placed.unionByName(nodes.where("home is null").join(settled, "grp").select("grp", "node", "shard"))
    placed = placed.unionByName(filled.where("not whole").select("grp", "node", "shard"))
    return placed.unionByName(spark.createDataFrame(single, "grp long, node long, shard int"))


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: rows of each ``shard`` numbered from 0 without gaps, in the order of their hashes.

    Each part of a shard is numbered by itself, after the rows of earlier parts.
    """
    rows = rows.withColumn("part", F.pmod("node", F.lit(SLOT_PARTS)))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    counts = counts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("node", "grp"))
    return rows.withColumn("inside", inside).join(counts, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("inside") - 1).drop("part", "inside", "before")


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``: documents of equal text together, shards of even size in bytes.

    Null texts count as empty ones.  Rows equal in id and text share a shard.
    An input column named ``shard`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "shard"]).alias("row"), *node_columns(id_col))
    return rows.join(assign_shards(rows.select("grp", "node", "size"), shards), ["grp", "node"]).select("row.*", "shard")


def node_columns(id_col: str = "doc_id") -> list[Column]:
    """Columns that :func:`assign_shards` needs, from an id and ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return [F.xxhash64(text).alias("grp"), F.xxhash64(F.col(id_col), text).alias("node"), text_bytes(F.col("text")).alias("size")]
