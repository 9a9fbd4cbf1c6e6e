"""Connected components of a large graph by star contractions, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.columns import stage


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest reachable node of every node that has a link: ``node, root``.

    ``edges`` has two columns ``a, b`` of one ordered type.  Rounds alternate
    two contractions: link each node's larger neighbours to its smallest
    neighbour, then its smaller ones.  Both need only a minimum per node and an
    equi-join on the node, never a node's neighbours in one place, and the
    number of rounds grows with the logarithm of the longest path.  Each round
    is written to the shared folder, which cuts the lineage.
    """
    links = stage(_both(edges.where("a <> b"), F.greatest("a", "b"), F.least("a", "b")))
    before = None
    for _ in range(max_rounds):
        # Larger neighbours of each node go to the smallest node around it.
        around = links.select(F.col("a").alias("n"), F.col("b").alias("m")).unionAll(links.select(F.col("b").alias("n"), F.col("a").alias("m")))
        least = around.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
        large = around.where("m > n").join(least, "n")
        links = _both(large, F.col("m"), F.col("low"))
        # Then each node's smaller neighbours, and itself, go to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        small = links.join(least, "a")
        small = small.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e")).select("e.*")
        links = stage(_both(small, F.col("a"), F.col("low")))
        state = links.agg(F.count("*").alias("n"), F.sum(F.hash("a", "b").cast("long")).alias("h")).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _both(df: DataFrame, high, low) -> DataFrame:
    return df.select(high.alias("a"), low.alias("b")).where("a <> b").distinct()
