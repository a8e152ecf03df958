"""Running totals over long ordered groups.

A window over a whole group sorts it in one task, and a busy channel or a popular
title can hold a large share of all rows. Here a group is cut into ranges of time.
Each range is summed up first; what the earlier ranges add up to then enters a range
as one more row, so every range is finished on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.sources.scratch import stored

RANGE_MICROS = 6 * 3600 * 1_000_000


def running(
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    order: Sequence[str],
    totals: Mapping[str, Callable[[Column], Column]],
    range_micros: int = RANGE_MICROS,
) -> DataFrame:
    """``events`` with each column of ``totals`` aggregated over its group up to the row itself.

    Rows follow each other by ``at`` (microseconds), then by ``order``. The
    aggregates must be able to add up their own results, such as sum, min and max.
    """
    events = stored(events.withColumn("_range", F.floor(F.col(at) / range_micros)), "running-events")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy(*keys, "_range")
        .agg(*[total(F.col(c)).alias(c) for c, total in totals.items()])
        .select(*keys, "_range", *[total(F.col(c)).over(earlier).alias(c) for c, total in totals.items()])
    )
    rows = events.withColumn("_own", F.lit(True)).unionByName(carried.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    so_far = (
        Window.partitionBy(*keys, "_range").orderBy("_own", at, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns({c: total(F.col(c)).over(so_far) for c, total in totals.items()}).filter("_own").drop("_own", "_range")
