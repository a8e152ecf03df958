"""When recordings really happened: files linked to tasks by time, and clashes on a channel.

A title such as a programme's bare name is shared by many planned tasks. The report
takes the last of them; here a file takes the one whose planned start came last before
the file's first stored copy. All operators work within a server: their tables carry a
``server`` column beside the load order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import clean_title, extract_guid, normalize_key, timecode_seconds
from reelcheck.operators.audits import routed_copies
from reelcheck.operators.keys import LOAD_ORDER, left_join, spread_key
from reelcheck.operators.lookups import dedupe_files, latest_jobs
from reelcheck.operators.matching import COMPLETED
from reelcheck.operators.running import running

SERVER = ("server",)

ROUTE_GUID = "GUID"
ROUTE_TIME = "TIME"
ROUTE_LAST = "LAST"
ROUTE_NONE = "NONE"

TASK_COLUMNS = ("job_id", "title", "channel", "planned_start", "duration_tc")


def last_tasks(tasks: DataFrame) -> DataFrame:
    """Each server's last row of every non-empty task id, with its load order."""
    kept = [c for c in TASK_COLUMNS if c in tasks.columns]
    return (
        tasks.withColumn("id", normalize_key("id"))
        .filter(F.col("id") != "")
        .groupBy("server", "id")
        .agg(F.max_by(F.struct(*kept, LOAD_ORDER), LOAD_ORDER).alias("t"))
        .select("server", "id", "t.*")
    )


def timed_matches(files: DataFrame, locations: DataFrame, tasks: DataFrame) -> DataFrame:
    """``(server, id, route, task_id, planned_start, first_copy)``: the task each file really recorded.

    Route ``GUID``: the task named in the file's first name. Route ``TIME``: of the
    tasks with the file's title key, the one with the latest planned start not after
    the file's first stored copy, ties going to the last in load order. Route ``LAST``:
    the last of them in load order, where no start or copy is known or all start later.
    Route ``NONE``: no task has that GUID or title key.
    """
    task = last_tasks(tasks).select(
        "server",
        "id",
        clean_title("title").alias("task_title"),
        F.struct(F.unix_micros("planned_start").alias("start"), LOAD_ORDER, F.col("id").alias("task_id"), "planned_start").alias("task"),
    )
    by_guid = task.select("server", F.col("id").alias("guid_id"), F.col("task").alias("guid_task"))
    titled = task.filter(F.col("task_title") != "")
    last = titled.groupBy("server", "task_title").agg(F.max_by("task", f"task.{LOAD_ORDER}").alias("last_task"))
    copies = (
        locations.filter(F.col("created_at").isNotNull() & F.col("file_id").isNotNull())
        .groupBy("server", normalize_key("file_id").alias("copied_id"))
        .agg(F.min("created_at").alias("first_copy"))
    )

    title = clean_title("file_name")
    found = dedupe_files(files.select("server", "id", "file_name", LOAD_ORDER), SERVER).filter(F.col("id").isNotNull())
    found = left_join(found, copies, "id", "copied_id", SERVER)
    found = found.withColumn("_guid", spread_key(extract_guid("file_name"))).withColumn("_title", spread_key(title, title != ""))
    found = left_join(found, by_guid, "_guid", "guid_id", SERVER)
    found = left_join(found, last, "_title", "task_title", SERVER)

    # Files and the starts of the tasks they may have recorded, on one time line per title.
    by_time = F.col("guid_task").isNull() & F.col("last_task").isNotNull() & F.col("first_copy").isNotNull()
    asked = found.select(
        "server",
        F.when(by_time, F.col("_title")).otherwise(spread_key(F.lit(None).cast("string"), salt=F.xxhash64("id"))).alias("line"),
        F.coalesce(F.unix_micros("first_copy"), F.lit(0)).alias("at"),
        F.lit(1).alias("is_file"),
        F.struct("id", "first_copy", "guid_task", "last_task").alias("file"),
    )
    starts = titled.filter(F.col("task.start").isNotNull()).select(
        "server", F.col("task_title").alias("line"), F.col("task.start").alias("at"), F.lit(0).alias("is_file"), "task"
    )
    line = running(asked.unionByName(starts, allowMissingColumns=True), ["server", "line"], "at", ["is_file"], {"task": F.max})
    route = (
        F.when(F.col("file.guid_task").isNotNull(), ROUTE_GUID)
        .when(F.col("task").isNotNull(), ROUTE_TIME)
        .when(F.col("file.last_task").isNotNull(), ROUTE_LAST)
        .otherwise(ROUTE_NONE)
    )
    picked = F.coalesce("file.guid_task", "task", "file.last_task")
    return (
        line.filter("is_file = 1")
        .withColumns({"route": route, "picked": picked})
        .select("server", "file.id", "route", "picked.task_id", "picked.planned_start", "file.first_copy")
    )


def planned_times(tasks: DataFrame) -> DataFrame:
    """Tasks that occupy a channel, from ``start`` to ``end`` in microseconds (end excluded)."""
    start = F.unix_micros("planned_start")
    length = F.round(timecode_seconds("duration_tc") * 1_000_000).cast("long")
    return (
        last_tasks(tasks)
        .filter(F.col("channel").isNotNull() & F.col("planned_start").isNotNull())
        .select("server", "id", "channel", "planned_start", start.alias("start"), (start + length).alias("end"))
        .filter(F.col("end") > F.col("start"))
    )


def double_booked_tasks(files: DataFrame, locations: DataFrame, tasks: DataFrame) -> DataFrame:
    """``(server, id, channel, planned_start, clashes, recorded)`` of tasks that overlap on a channel.

    A task clashes with those that start before it ends, but for those that ended
    before it started. Both are running counts along the channel's time line, so no
    pair of tasks is ever formed.
    """
    times = planned_times(tasks)
    # At one moment ends come before starts: tasks that only touch don't clash.
    begun = times.select("*", F.col("start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    over = times.select("*", F.col("end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    line = begun.withColumn("is_start", F.lit(1)).unionByName(over.withColumn("is_start", F.lit(0)))
    counted = running(line, ["server", "channel"], "at", ["is_start"], {"starts": F.sum, "ends": F.sum})
    clashes = F.max(F.when(F.col("is_start") == 0, F.col("starts"))) - F.max(F.when(F.col("is_start") == 1, F.col("ends"))) - 1
    found = (
        counted.groupBy("server", "id")
        .agg(F.first("channel").alias("channel"), F.first("planned_start").alias("planned_start"), clashes.alias("clashes"))
        .filter(F.col("clashes") > 0)
    )
    recorded = timed_matches(files, locations, tasks).filter(F.col("task_id").isNotNull()).select("server", "task_id").distinct()
    return left_join(found, recorded, "id", "task_id", SERVER).select(
        "server", "id", "channel", "planned_start", "clashes", F.col("task_id").isNotNull().alias("recorded")
    )


def recording_trail(files: DataFrame, locations: DataFrame, tasks: DataFrame, jobs: DataFrame, rules: DataFrame) -> DataFrame:
    """Each planned task with its job, files and copies, and the first link that broke.

    ``broken_at`` is ``NO_JOB``, ``NOT_COMPLETED``, ``NO_FILE``, ``NO_COPY`` or
    ``MISROUTED``, whichever comes first, and NULL for a recording without a fault.
    Copies count once per snapshot line, and only with a path.
    """
    job = latest_jobs(jobs, SERVER).select("server", F.col("id").alias("found_job"), "job_status")
    planned = last_tasks(tasks).select("server", F.col("id").alias("task_id"), "title", normalize_key("job_id").alias("job_id"))
    planned = planned.withColumn("_job", spread_key(F.col("job_id"), salt=F.xxhash64("task_id")))
    planned = left_join(planned, job, "_job", "found_job", SERVER)

    stored_copies = (
        routed_copies(locations, rules)
        .groupBy("server", normalize_key("file_id").alias("copied_id"))
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if("misrouted").alias("misrouted"))
        .filter(F.col("copied_id").isNotNull())
    )
    matched = timed_matches(files, locations, tasks).filter(F.col("task_id").isNotNull())
    recorded = (
        left_join(matched.withColumnRenamed("task_id", "recorded_task"), stored_copies, "id", "copied_id", SERVER)
        .groupBy("server", "recorded_task")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("copies").alias("copies"), F.sum("misrouted").alias("misrouted"))
    )
    broken_at = (
        F.when(F.col("found_job").isNull(), "NO_JOB")
        .when(~F.col("job_status").eqNullSafe(COMPLETED), "NOT_COMPLETED")
        .when(F.col("files") == 0, "NO_FILE")
        .when(F.col("copies") == 0, "NO_COPY")
        .when(F.col("misrouted") > 0, "MISROUTED")
    )
    return (
        left_join(planned, recorded, "task_id", "recorded_task", SERVER)
        .fillna(0, ["files", "copies", "misrouted"])
        .select("server", "task_id", "title", "job_status", "files", "copies", "misrouted", broken_at.alias("broken_at"))
    )
