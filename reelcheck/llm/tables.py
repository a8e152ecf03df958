"""Shared table helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcheck.sources.scratch import stored

__all__ = ["WORD", "broadcast_numbers", "rows_of", "stored", "stored_from_texts", "uniform"]

#: One word: a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number in (0, 1) that depends on the columns' values and ``seed`` only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) * F.lit(2.0**-53)


def rows_of(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """The values of some columns row by row, so that one text at a time is a Python object."""
    return zip(*((value.as_py() for value in batch.column(c)) for c in columns))


BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of texts that go to a Python worker at once; a longer text goes alone.
TEXT_BATCH_BYTES = 4 << 20


def stored_from_texts(df: DataFrame, name: str) -> DataFrame:
    """``stored`` for what Python makes of whole texts.

    Arrow batches are bounded by bytes while it is written. A bound on rows alone lets
    the memory of a worker, and of the JVM that fills its batches, grow with the texts.
    """
    conf = df.sparkSession.conf
    before = conf.get(BATCH_BYTES_CONF, None)
    conf.set(BATCH_BYTES_CONF, str(TEXT_BATCH_BYTES))
    try:
        return stored(df, name)
    finally:
        if before is None:
            conf.unset(BATCH_BYTES_CONF)
        else:
            conf.set(BATCH_BYTES_CONF, before)


#: Rows of a few numbers that a broadcast may hold, some 30 MB in memory.
BROADCAST_ROWS = 500_000


def broadcast_numbers(df: DataFrame) -> DataFrame:
    """``df``, a stored table of few numeric columns, broadcast if it is small enough.

    Beyond ``BROADCAST_ROWS`` it is joined by a shuffle, with the same result.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
