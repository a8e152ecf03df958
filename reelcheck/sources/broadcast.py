"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The rows are counted first, so an input that grows past the bound falls back to a shuffle join instead of overflowing
    executor memory.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
