"""Linking recorded files to planned tasks and capture jobs.

A file row links to a task by the GUID in its name (task id equal to it),
else by its title key (the last task with that key). The two lookups are
built independently, and the whole task record comes from the one route that
won. The task's job then decides the status: ``FINALIZADO`` when the job's
last status is exactly ``Completed``, ``PENDENTE`` otherwise (no job, NULL
job id, NULL or other status), ``DESCONHECIDO`` with duration 0 when no task
matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import clean_title, extract_guid, normalize_key, timecode_seconds
from reelcheck.operators.keys import left_join, prefixed, spread_key
from reelcheck.operators.lookups import latest_jobs, tasks_by_id, tasks_by_title

ROUTE_GUID = "GUID"
ROUTE_TITLE = "TITLE"
ROUTE_NONE = "NONE"

# Report statuses: finished, pending, unknown (no planned task found).
STATUS_FINISHED = "FINALIZADO"
STATUS_PENDING = "PENDENTE"
STATUS_UNKNOWN = "DESCONHECIDO"
# The one job status, compared exactly, that counts as finished.
COMPLETED = "Completed"


def with_guid_match(files: DataFrame, tasks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``guid`` and the GUID task (``guid_task_id``, ``guid_job_id``, ``guid_duration_tc``)."""
    by_id = prefixed(tasks_by_id(tasks, scope).drop("title"), "guid_", keep=scope)
    f = files.withColumn("guid", extract_guid("file_name"))
    f = f.withColumn("_guid_key", spread_key(F.col("guid")))
    joined = left_join(f, by_id, "_guid_key", "guid_id", scope)
    return joined.withColumnRenamed("guid_id", "guid_task_id").drop("_guid_key")


def with_task_match(files: DataFrame, tasks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add the match columns to each file row.

    Adds ``guid``, ``clean_name``, the candidates of both routes
    (``guid_task_id``, ``guid_job_id``, ``guid_duration_tc``, ``title_hit``,
    ``title_task_id``, ``title_job_id``, ``title_duration_tc``) and the result:
    ``route``, ``task_id``, ``job_id``, ``duration_tc``.
    """
    by_title = prefixed(tasks_by_title(tasks, scope), "title_", keep=scope)
    f = with_guid_match(files, tasks, scope)
    f = f.withColumn("clean_name", clean_title("file_name"))
    f = f.withColumn("_title_key", spread_key(F.col("clean_name"), F.col("clean_name") != ""))
    f = left_join(f, by_title, "_title_key", "title_clean_title", scope)
    by_guid = F.col("guid_task_id").isNotNull()
    title_hit = F.col("title_clean_title").isNotNull()
    route = (
        F.when(by_guid, F.lit(ROUTE_GUID))
        .when(title_hit, F.lit(ROUTE_TITLE))
        .otherwise(F.lit(ROUTE_NONE))
    )

    def pick(g, t):
        return F.when(by_guid, F.col(g)).when(title_hit, F.col(t))

    return (
        f.withColumn("title_hit", title_hit)
        .withColumnRenamed("title_id", "title_task_id")
        .withColumn("route", route)
        .withColumn("task_id", pick("guid_task_id", "title_task_id"))
        .withColumn("job_id", pick("guid_job_id", "title_job_id"))
        .withColumn("duration_tc", pick("guid_duration_tc", "title_duration_tc"))
        .drop("_title_key", "title_clean_title")
    )


def with_job_status(matched: DataFrame, jobs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``job_status``, ``job_found``, ``status`` and ``duration_s`` to matched rows."""
    latest = latest_jobs(jobs, scope).select(
        *scope,
        F.col("id").alias("_job_lookup"),
        F.col("job_status").alias("_job_status"),
        F.lit(True).alias("_job_found"),
    )
    m = matched.withColumn("_job_key", spread_key(F.col("job_id")))
    m = left_join(m, latest, "_job_key", "_job_lookup", scope)
    none = F.col("route") == ROUTE_NONE
    status = (
        F.when(none, F.lit(STATUS_UNKNOWN))
        .when(F.col("_job_status") == COMPLETED, F.lit(STATUS_FINISHED))
        .otherwise(F.lit(STATUS_PENDING))
    )
    return (
        m.withColumn("job_status", F.col("_job_status"))
        .withColumn("job_found", F.coalesce(F.col("_job_found"), F.lit(False)))
        .withColumn("status", status)
        .withColumn(
            "duration_s",
            F.when(none, F.lit(0.0)).otherwise(timecode_seconds("duration_tc")),
        )
        .drop("_job_key", "_job_lookup", "_job_status", "_job_found")
    )


def match_by_guid(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each file row with the task whose id equals the GUID in its name."""
    return with_guid_match(files, tasks).select(
        "dump_name",
        "line_no",
        "guid",
        F.col("guid_task_id").alias("task_id"),
        F.col("guid_job_id").alias("job_id"),
        F.col("guid_duration_tc").alias("duration_tc"),
    )


def match_tasks(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Each file row with one task: by GUID first, else by clean title."""
    return with_task_match(files, tasks).select(
        "dump_name", "line_no", "route", "task_id", "job_id", "duration_tc"
    )


def attach_jobs(files: DataFrame, tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each matched file row with the last status of its task's job, as stored."""
    return with_job_status(with_task_match(files, tasks), jobs).select(
        "dump_name", "line_no", "route", "task_id", "job_id", "job_status", "job_found"
    )


def recording_status(files: DataFrame, tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each file row's route, task, capture status and planned duration in seconds."""
    return with_job_status(with_task_match(files, tasks), jobs).select(
        "dump_name", "line_no", "route", "task_id", "status", "duration_s"
    )


def normalize_task_keys(tasks: DataFrame) -> DataFrame:
    """Planned tasks with ``id`` and ``job_id`` lower-cased and stripped."""
    return tasks.select(
        "dump_name",
        "line_no",
        normalize_key("id").alias("id"),
        normalize_key("job_id").alias("job_id"),
    )
