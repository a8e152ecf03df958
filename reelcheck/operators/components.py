"""Connected components of an undirected graph, as iterated DataFrame joins.

Large-star / small-star iterations (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) turn every component into a star around its
smallest node in O(log^2 n) rounds. Each round is two groupings and two joins;
the edge set is checkpointed to the shared checkpoint folder every round, so
the lineage stays short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.sources.scratch import checkpoint_root


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).filter(F.col("u") != F.col("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = (
        oriented.join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .filter(F.col("u") != F.col("v"))
    )
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def star_edges(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Edges ``(u, v)`` in, edges ``(node, smallest node of its component)`` out."""
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.select(F.col("u"), F.col("v")).filter(F.col("u") != F.col("v")).distinct()
    e = e.checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        # Both edge sets are distinct, so they are equal when neither has a row
        # the other lacks; one job checks both directions.
        if nxt.exceptAll(e).unionByName(e.exceptAll(nxt)).isEmpty():
            return nxt
        e = nxt
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for every node; unlinked nodes form groups of one."""
    stars = star_edges(edges).select(F.col("u").alias("member"), F.col("v").alias("root"))
    labelled = nodes.join(stars, F.col("id") == F.col("member"), "left").select(
        "id", F.coalesce("root", "id").alias("group_id")
    )
    sizes = labelled.groupBy(F.col("group_id").alias("g")).agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, F.col("group_id") == F.col("g")).select("id", "group_id", "group_size")
