"""Per-epoch output folders for streaming jobs that rewrite a whole result.

Each micro-batch writes its result into ``<out>/epoch=<n>/attempt=<id>``, a
folder nobody else writes, and then a small ``_COMMITTED`` marker inside it
naming the folder. Readers take the newest epoch with a committed attempt. A
batch replayed after a restart writes a new attempt of the same epoch with the
same content, so nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelcheck.sources.markers import COMMIT_MARKER, newest_marker, write_marker


def write_epoch(df: DataFrame, out: str, epoch: int) -> str:
    """Write ``df`` as a new attempt of ``epoch`` and commit it.

    Attempt names begin with the time, so of one epoch's attempts the newest counts.
    """
    name = f"epoch={epoch:012d}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{out.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    write_marker(df.sparkSession, path, name)
    return path


def committed_epochs(spark: SparkSession, out: str) -> DataFrame | None:
    """The rows of all epochs, each from its newest committed attempt, or None before the first."""
    base = out.rstrip("/")
    try:
        names = [r["value"] for r in spark.read.text(f"{base}/epoch=*/attempt=*/{COMMIT_MARKER}").collect()]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    newest = {name.split("/")[0]: name for name in sorted(names)}
    return spark.read.parquet(*[f"{base}/{name}" for name in newest.values()])


def latest_epoch_path(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest committed epoch attempt, or None."""
    base = out.rstrip("/")
    name = newest_marker(spark, f"{base}/epoch=*/attempt=*/{COMMIT_MARKER}")
    return f"{base}/{name}" if name else None


def latest_epoch_number(spark: SparkSession, out: str) -> int | None:
    """The newest epoch with a committed attempt, or None."""
    path = latest_epoch_path(spark, out)
    if path is None:
        return None
    return int(path.rstrip("/").split("/")[-2].split("=", 1)[1])
