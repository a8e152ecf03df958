"""One row per key, the last (or first) in load order.

Load order is the ``load_order`` struct set by the sources, compared field by
field. ``max_by`` / ``min_by`` are partial aggregates, so a hot key is
combined on the map side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import clean_title, normalize_key
from reelcheck.operators.keys import LOAD_ORDER


def latest_jobs(jobs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One status per normalised job id: the status on its last row, NULL included."""
    return (
        jobs.select(*scope, normalize_key("id").alias("id"), "job_status", LOAD_ORDER)
        .groupBy(*scope, "id")
        .agg(F.max_by("job_status", LOAD_ORDER).alias("job_status"))
    )


def tasks_by_id(tasks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One planned task per non-empty normalised id: its last row."""
    last = F.max_by(F.struct("job_id", "duration_tc", "title"), LOAD_ORDER)
    return (
        tasks.select(
            *scope,
            normalize_key("id").alias("id"),
            normalize_key("job_id").alias("job_id"),
            "duration_tc",
            "title",
            LOAD_ORDER,
        )
        .filter(F.col("id") != "")
        .groupBy(*scope, "id")
        .agg(last.alias("t"))
        .select(*scope, "id", "t.job_id", "t.duration_tc", "t.title")
    )


def tasks_by_title(tasks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One planned task per non-empty title key: the last row with that key."""
    last = F.max_by(F.struct("id", "job_id", "duration_tc"), LOAD_ORDER)
    return (
        tasks.select(
            *scope,
            clean_title("title").alias("clean_title"),
            normalize_key("id").alias("id"),
            normalize_key("job_id").alias("job_id"),
            "duration_tc",
            LOAD_ORDER,
        )
        .filter(F.col("clean_title") != "")
        .groupBy(*scope, "clean_title")
        .agg(last.alias("t"))
        .select(*scope, "clean_title", "t.id", "t.job_id", "t.duration_tc")
    )


def dedupe_files(files: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One file row per normalised id (all NULL ids form one group): the first row.

    The result keeps the row's other columns as stored, with ``id`` normalised.
    """
    rest = [c for c in files.columns if c not in (*scope, "id")]
    first = F.min_by(F.struct(*rest), LOAD_ORDER)
    return (
        files.withColumn("id", normalize_key("id"))
        .groupBy(*scope, "id")
        .agg(first.alias("f"))
        .select(*scope, "id", *[F.col("f." + c).alias(c) for c in rest])
    )
