"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir
from quarry.sources.files import write_table


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Component of every node of ``edges`` (a, b): (node, component), the component being its lowest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its lowest one, then links its smaller neighbours and itself to
    their lowest.  Components shrink to stars in a number of rounds that grows with
    the logarithm of their size.  Each round is a join and an aggregate with partial
    results, so a node with very many edges is no bottleneck, and is stored in the
    shared checkpoint folder, so a lost executor costs one round at most.
    """
    def lowest(links: DataFrame) -> DataFrame:
        best = links.groupBy("u").agg(F.min("v").alias("m"))
        return links.join(best.withColumn("m", F.least("u", "m")), "u")

    def stored(links: DataFrame) -> DataFrame:
        return write_table(links, fresh_dir(links.sparkSession, "components"))

    def signature(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    current = stored(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = signature(current)
    for _ in range(max_rounds):
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = lowest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct()
        small = lowest(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        current = stored(small.where(F.col("u") != F.col("v")).distinct())
        after = signature(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
