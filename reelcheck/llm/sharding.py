"""Weighted rendezvous hashing of records into shards.

Every shard draws a score from the record's key and its own number; the highest
score takes the record. A shard's chance is proportional to its weight, and a
record's scores do not depend on the other shards, so adding a shard moves
records into the new one only, and removing one moves only its own records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.llm.tables import stored, uniform


def rendezvous(key: str | Column, weights: Sequence[float], seed: int = 29) -> Column:
    """The shard (0 to ``len(weights) - 1``) that takes ``key``.

    A shard of weight 0 takes nothing. NULL keys all go to one shard, chosen
    as for any other key; ties go to the higher shard number.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must hold a positive number and no negative one")
    draws = [
        F.struct((F.lit(float(weight)) / -F.log(uniform(seed + shard, key))).alias("score"), F.lit(shard).alias("shard"))
        for shard, weight in enumerate(weights)
        if weight > 0
    ]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(df: DataFrame, shard: str, key: str, rows_per_bucket: int = 10_000) -> DataFrame:
    """Add ``slot``, which numbers each shard's rows from 0 without gaps.

    Rows are numbered inside small buckets of hashed keys and moved up by the
    size of the buckets before, so no task has to hold a whole shard. Repeated
    rows get a slot each. ``df`` is read twice; pass a stored table.
    """
    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    rows = df.withColumn("__order", uniform(3, key)).withColumn(
        "__bucket", F.floor(F.col("__order") * buckets)
    )
    sizes = rows.groupBy(shard, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        shard, "__bucket", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    )
    inside = Window.partitionBy(shard, "__bucket").orderBy("__order", key)
    return (
        rows.withColumn("__row", F.row_number().over(inside))
        .join(offsets, [shard, "__bucket"])
        .withColumn("slot", F.col("__before") + F.col("__row") - 1)
        .drop("__order", "__bucket", "__before", "__row")
    )


def assign(df: DataFrame, key: str, weights: Sequence[float], grown_weight: float = 1.0) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` (the shard once one more is added).

    Columns of these names are replaced. The rows are stored in the scratch
    folder once; select the columns that the result needs beforehand.
    """
    placed = (
        df.drop("slot")
        .withColumn("shard", rendezvous(key, weights))
        .withColumn("grown_shard", rendezvous(key, [*weights, grown_weight]))
    )
    return with_slots(stored(placed, "shards"), "shard", key)
