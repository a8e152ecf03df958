"""Mixing sources to target weights over output shards.

Each source gets a share of the mix by weight, at most ``max_repeats`` times its
own size; what a capped source leaves is shared among the others. A source
gives all its records as often as its target holds its size, and for the rest
the records first in a random permutation.

The mix is then dealt to shards. Every source's part is cut into blocks, and a
tree splits all blocks: each node deals its blocks at random to its two halves,
which makes the number of blocks a source gives to either half a multivariate
hypergeometric draw. Quotas stay exact at each level, shards get disjoint
blocks, and records are shuffled inside their shard only.

Records never meet in one task per source. Sums over 1,024 slices of the
permutation find where a source's cut falls, and only that slice is summed
record by record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import stored, uniform

SLICES = 1024
BROADCAST_SOURCES = 20_000


def targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``sizes (source, source_size)`` with ``target``: each source's share of all sizes.

    Weights repeat over the sources in order of code points, NULL last. Shares
    above ``max_repeats`` times a source's size are cut to that and the excess
    is shared by weight among the rest. Handles one row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("total", F.sum("source_size").over(everything))
    )
    # Sources reach their cap in order of cap by weight. `level` is the size per
    # unit of weight if every source before this one is capped and no other; the
    # first that stays under its own cap is the highest such level.
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    after = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    holds = F.col("level") * F.col("weight") <= F.col("cap")
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.when(holds, F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def _cuts(records: DataFrame, wanted: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Where each source's last, partial pass ends in its permutation.

    ``cut``: records below it are taken. ``closing``: one more record, whose
    size comes nearest to what is still missing there, if it brings the sum
    nearer to the target.
    """
    same = F.col("r.source").eqNullSafe(F.col("w.source"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        records.groupBy("source", F.floor(F.col("place") * SLICES).alias("slice"))
        .agg(F.sum("size").alias("sum"))
        .withColumn("before", F.coalesce(F.sum("sum").over(running), F.lit(0)))
    )
    edge = (
        slices.alias("r")
        .join(small(wanted).alias("w"), same)
        .filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("sum") > F.col("rest")))
        .select("r.source", "slice", "before", "rest")
    )
    up_to_here = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    reached = F.when(F.col("sum") <= F.col("rest"), F.col("sum")).otherwise(F.col("before"))
    cut = (
        records.alias("r")
        .join(
            small(edge).alias("w"),
            same & (F.floor(F.col("r.place") * SLICES) == F.col("w.slice")),
        )
        .select("r.source", "place", "before", "rest", "size")
        .withColumn("sum", F.col("before") + up_to_here)
        .groupBy("source")
        .agg(
            F.min(F.when(F.col("sum") > F.col("rest"), F.col("place"))).alias("cut"),
            F.min(F.col("rest") - reached).alias("gap"),
        )
    )
    distance = F.abs(F.col("size") - F.col("gap"))
    return (
        records.alias("r")
        .join(small(cut).alias("w"), same & (F.col("place") >= F.col("cut")))
        .groupBy("r.source")
        .agg(
            F.first("cut").alias("cut"),
            F.min_by(
                F.when(distance < F.col("gap"), F.col("place")), F.struct(distance, "place")
            ).alias("closing"),
        )
    )


def _blocks(wanted: DataFrame, shards: int, blocks_per_shard: int, seed: int) -> DataFrame:
    """``(source, block_shards)``: for each block of a source, the shard it goes to."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    quota = F.greatest(
        F.lit(1), F.round(F.col("target") / F.sum("target").over(everything) * shards * blocks_per_shard)
    ).cast("int")
    blocks = wanted.select("source", F.coalesce(quota, F.lit(1)).alias("quota")).select(
        "source", F.explode(F.sequence(F.lit(0), F.col("quota") - 1)).alias("block")
    )
    blocks = blocks.withColumn("node", F.lit(0))
    for level in range((shards - 1).bit_length()):
        node = Window.partitionBy("node")
        drawn = F.row_number().over(node.orderBy(uniform(seed + level, "source", "block"), "source", "block"))
        half = F.floor((F.count(F.lit(1)).over(node) + 1) / 2)
        blocks = blocks.withColumn("node", 2 * F.col("node") + (drawn > half).cast("int"))
    return blocks.groupBy("source").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", "node"))), lambda b: b["node"]).alias(
            "block_shards"
        )
    )


def draw(
    df: DataFrame,
    key: str,
    source: str = "source",
    size: str = "size",
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    shards: int = 8,
    blocks_per_shard: int = 64,
    seed: int = 41,
) -> DataFrame:
    """Every record with what the mix takes of it.

    Adds ``source_size``, ``target`` and ``draws``, an array with one
    ``(shard, position)`` for each time the mix takes the record, empty if
    never; ``position`` orders the records of a shard. Columns of these names
    are replaced. ``shards`` is a power of two. Records with equal keys are
    taken together. A record of size 0 can be taken and adds nothing; a NULL
    source is a source of its own; an empty table stays empty.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    df = df.drop("source_size", "target", "draws")
    place = uniform(seed, F.col(key))
    records = stored(
        df.select(F.col(source).alias("source"), F.col(size).alias("size"), place.alias("place")), "mix-sizes"
    )
    wanted = targets(
        records.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats
    )
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    wanted = stored(
        wanted.withColumn("passes", passes.cast("int")).withColumn(
            "rest", F.col("target") - F.col("passes") * F.col("source_size")
        ),
        "mix-targets",
    )
    few = wanted.count() <= BROADCAST_SOURCES
    small = F.broadcast if few else (lambda table: table)
    cuts = _cuts(records, wanted, small).withColumnRenamed("source", "__cut_source")
    blocks = _blocks(wanted, shards, blocks_per_shard, seed + 1)
    plan = (
        wanted.withColumnRenamed("source", "__source")
        .join(cuts, F.col("__source").eqNullSafe(F.col("__cut_source")), "left")
        .join(blocks, F.col("__source").eqNullSafe(F.col("source")))
        .drop("__cut_source", "source", "rest")
    )
    plan = small(stored(plan, "mix-plan"))
    more = (place < F.col("cut")) | (place == F.col("closing"))
    copies = F.col("passes") + F.coalesce(more.cast("int"), F.lit(0))

    def one(copy: Column) -> Column:
        block = F.floor(uniform(seed + 2, F.col(key), copy) * F.size("block_shards"))
        return F.struct(
            F.element_at("block_shards", block.cast("int") + 1).alias("shard"),
            uniform(seed + 3, F.col(key), copy).alias("position"),
        )

    none = F.sequence(F.lit(1), F.lit(1))
    draws = F.transform(F.when(copies > 0, F.sequence(F.lit(1), copies)).otherwise(F.slice(none, 1, 0)), one)
    return (
        df.join(plan, df[source].eqNullSafe(plan["__source"]))
        .withColumn("draws", draws)
        .drop("__source", "passes", "cut", "closing", "block_shards")
    )


def mix(df: DataFrame, key: str, pieces_per_shard: int = 16, **options) -> DataFrame:
    """The mixed records themselves: a row for each draw, shuffled inside its shard.

    Adds ``shard``. Each shard is written as up to ``pieces_per_shard`` files
    whose rows follow their random positions.
    """
    drawn = draw(df, key, **options)
    rows = drawn.select(*[c for c in df.columns if c != "shard"], F.explode("draws").alias("__draw")).select(
        "*", "__draw.shard", "__draw.position"
    )
    return (
        rows.repartition("shard", F.floor(F.col("position") * pieces_per_shard))
        .sortWithinPartitions("shard", "position")
        .drop("__draw", "position")
    )
