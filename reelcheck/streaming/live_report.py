"""The recording report kept current while snapshot lines keep arriving.

Lines are ingested by member (see ``ingest``). A refresh then follows what has changed
to the report rows that depend on it: a file or copy changes its own file id, a task the
files that name its GUID or title, a job the files of its tasks. Only those rows are
built anew, as a new version, and readers take the newest version of each file id.

Between refreshes the report may lag. After the last one it equals the report of all
lines in load order (snapshot, member, line), whatever order they arrived in.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcheck.functions import clean_title, extract_guid, normalize_key
from reelcheck.operators.report import REPORT_COLUMNS, recording_report
from reelcheck.plans.dump_jobs import DUMP_ORDER, REPORT_POSITIONS, bind
from reelcheck.sources import unl
from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored
from reelcheck.sources.tables import Sources, with_load_order
from reelcheck.streaming.epochs import committed_epochs, latest_epoch_number, write_epoch
from reelcheck.streaming.ingest import current_lines, ingest_arrived, member_versions

#: Rows of one text that a broadcast may hold, some 100 MB.
BROADCAST_KEYS = 1_000_000


def _tables(lines: DataFrame, chosen: list[str]) -> Sources:
    """The report's tables in parsed lines of any members."""
    scan = lines.filter(F.col("reason").isNull()).withColumn("_tables", unl.tables_by_prefix(chosen))
    scan = scan.filter(F.size("_tables") > 0).withColumn("table", F.explode("_tables"))
    return Sources(*[with_load_order(bind(scan, name, positions), DUMP_ORDER) for name, positions in REPORT_POSITIONS.items()])


def _id(col: str) -> Column:
    """A file id as a key that is never NULL; the report's row without an id has one too."""
    return F.coalesce(F.concat(F.lit("="), normalize_key(col)), F.lit(""))


def affected_files(changed: Sources, current: Sources) -> DataFrame:
    """``(file)``: keys of the files whose report row may differ after ``changed`` rows came or went."""

    def among(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
        keys = stored(keys.toDF("_key").filter("_key <> ''").distinct(), "changed-keys")
        return rows.join(broadcast_if_small(keys, BROADCAST_KEYS), key == F.col("_key"), "left_semi")

    of_jobs = among(current.tasks, normalize_key("job_id"), changed.jobs.select(normalize_key("id")))
    tasks = changed.tasks.select("id", "title").unionByName(of_jobs.select("id", "title"))
    by_guid = among(current.files, extract_guid("file_name"), tasks.select(normalize_key("id")))
    by_title = among(current.files, clean_title("file_name"), tasks.select(clean_title("title")))
    found = changed.locations.select(_id("file_id").alias("file"))
    for files in (changed.files, by_guid, by_title):
        found = found.unionByName(files.select(_id("id").alias("file")))
    return found.distinct()


def refresh_report(spark: SparkSession, work_dir: str) -> bool:
    """Bring the report up to the newest ingested batch; False while files or locations are missing."""
    versions, lines = member_versions(spark, work_dir), current_lines(spark, work_dir)
    if versions is None or lines is None:
        return False
    done = latest_epoch_number(spark, f"{work_dir}/report")
    versions = stored(versions, "member-versions")
    epoch = versions.agg(F.max("epoch")).first()[0]
    if done is not None and done >= epoch:
        return True
    chosen = unl.chosen_prefixes(versions)
    current = _tables(lines, chosen)
    if current.files.isEmpty() or current.locations.isEmpty():
        return False
    if done is not None and unl.chosen_prefixes(_earlier_members(spark, work_dir, done)) == chosen:
        # All versions of the changed members: rows that are gone matter as much as new ones.
        touched = versions.filter(F.col("epoch") > done).select(*unl.MEMBER)
        rows = committed_epochs(spark, f"{work_dir}/versions").join(
            broadcast_if_small(touched, BROADCAST_KEYS), list(unl.MEMBER), "left_semi"
        )
        files = stored(affected_files(_tables(rows, chosen), current), "affected-files")
        picked = broadcast_if_small(files, BROADCAST_KEYS)
        own = current.files.join(picked, _id("id") == F.col("file"), "left_semi")
        copies = current.locations.join(picked, _id("file_id") == F.col("file"), "left_semi")
    else:
        own, copies = current.files, current.locations
        files = own.select(_id("id").alias("file")).distinct()
    report = recording_report(own, copies, current.jobs, current.tasks)
    number = F.lit(epoch).cast("long")
    write_epoch(files.withColumn("epoch", number), f"{work_dir}/rebuilt", epoch)
    write_epoch(report.withColumns({"file": _id("id"), "epoch": number}), f"{work_dir}/report", epoch)
    return True


def _earlier_members(spark: SparkSession, work_dir: str, done: int) -> DataFrame:
    """Members that were ingested by batch ``done``, whatever happened to them since."""
    return committed_epochs(spark, f"{work_dir}/members").filter(F.col("epoch") <= done)


def run_live_report(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    files_per_batch: int | None = None,
    refresh_seconds: float = 300.0,
) -> None:
    """Ingest every line that has arrived so far, refresh the report, then stop.

    Call again to resume; only lines not yet consumed are read. While lines keep
    coming, the report is refreshed at most once per ``refresh_seconds``.
    """
    last = time.monotonic()

    def after_batch(epoch: int) -> None:
        nonlocal last
        if time.monotonic() - last >= refresh_seconds:
            refresh_report(spark, work_dir)
            last = time.monotonic()

    ingest_arrived(spark, source_dir, work_dir, files_per_batch, after_batch)
    # Also when no batch ran, so that a run stopped before its refresh is caught up.
    refresh_report(spark, work_dir)


def current_report(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The report as last refreshed, or None before files and locations have arrived."""
    rows = committed_epochs(spark, f"{work_dir}/report")
    if rows is None:
        return None
    rebuilt = committed_epochs(spark, f"{work_dir}/rebuilt").groupBy("file").agg(F.max("epoch").alias("epoch"))
    return rows.join(rebuilt, ["file", "epoch"], "left_semi").select(*REPORT_COLUMNS)
