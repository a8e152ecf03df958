"""Streaming jobs resumed after a stop give the batch result, whatever the arrival order."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from reelcheck.operators import audits
from reelcheck.plans.dump_jobs import report_from_scan
from reelcheck.sources import unl
from reelcheck.sources.tables import read_ordered, read_table
from reelcheck.streaming.ingest import dump_stream_ingest, parsed_lines
from reelcheck.streaming.live_report import current_report, run_live_report
from reelcheck.streaming.route_counts import current_counts, run_route_counts


def _folder(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def _arrive(df, folder, keys):
    for k in keys:
        df.filter(k).write.mode("append").parquet(folder)


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "dump_lines")
    names = sorted(r.dump_name for r in lines.select("dump_name").distinct().collect())
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    # The newest snapshot arrives first, the oldest one late, after a restart.
    _arrive(lines, source, [F.col("dump_name") == n for n in reversed(names[1:])])
    dump_stream_ingest(spark, source, work)
    _arrive(lines, source, [F.col("dump_name") == names[0]])
    got = dump_stream_ingest(spark, source, work)
    want = parsed_lines(lines)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_live_report_equals_batch_report(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "dump_lines")
    names = sorted(r.dump_name for r in lines.select("dump_name").distinct().collect())
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    _arrive(lines, source, [F.col("dump_name") == names[-1]])
    run_live_report(spark, source, work)
    _arrive(lines, source, [F.col("dump_name") == n for n in names[:-1]])
    run_live_report(spark, source, work)
    got = current_report(spark, work)
    want = report_from_scan(unl.unl_scan(lines))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_live_route_counts_equal_batch_counts(spark, sf0001, tmp_path):
    files = read_table(spark, sf0001, "result_files")
    tasks = read_ordered(spark, sf0001, "planned_tasks")
    names = sorted(r.dump_name for r in files.select("dump_name").distinct().collect())
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    half = len(names) // 2
    _arrive(files, source, [F.col("dump_name") == n for n in names[:half]])
    run_route_counts(spark, source, tasks, work)
    _arrive(files, source, [F.col("dump_name") == n for n in names[half:]])
    run_route_counts(spark, source, tasks, work)
    run_route_counts(spark, source, tasks, work)
    got = {tuple(r) for r in current_counts(spark, work).collect()}
    batch = audits.match_route_counts(read_ordered(spark, sf0001, "result_files"), tasks)
    want = {(r.server, r.route, r.rows) for r in batch.collect()}
    assert got == want


def test_file_with_old_modification_time_is_still_read(spark, sf0001, tmp_path):
    import os
    import time

    lines = read_table(spark, sf0001, "dump_lines")
    names = sorted(r.dump_name for r in lines.select("dump_name").distinct().collect())
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    _arrive(lines, source, [F.col("dump_name") == names[0]])
    dump_stream_ingest(spark, source, work)
    late = _folder(tmp_path, "late")
    lines.filter(F.col("dump_name") != names[0]).write.parquet(late)
    month_ago = time.time() - 40 * 86400
    for f in os.listdir(late):
        if f.endswith(".parquet"):
            os.utime(os.path.join(late, f), (month_ago, month_ago))
            os.link(os.path.join(late, f), os.path.join(source, "late-" + f))
    got = dump_stream_ingest(spark, source, work)
    assert got.count() == parsed_lines(lines).count()


def test_live_report_catches_up_after_a_stop_before_refresh(spark, sf0001, tmp_path):
    from reelcheck.streaming import live_report

    lines = read_table(spark, sf0001, "dump_lines")
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    _arrive(lines, source, [F.lit(True)])
    # A run that lands its lines but stops before refreshing the report.
    real = live_report.refresh_report
    live_report.refresh_report = lambda *a, **k: False
    try:
        run_live_report(spark, source, work)
    finally:
        live_report.refresh_report = real
    assert current_report(spark, work) is None
    run_live_report(spark, source, work)
    want = report_from_scan(unl.unl_scan(lines))
    got = current_report(spark, work)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_report_refreshes_keep_nothing_cached(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "dump_lines")
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    for part in range(2):
        _arrive(lines, source, [F.crc32(F.col("dump_name").cast("binary")) % 2 == part])
        run_live_report(spark, source, work)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= before


# Made-up lines: (snapshot, table, line number, fields).
def _line(dump, table, line_no, *fields):
    return dump, f"unl\\{table}.unl", line_no, ("|".join(fields) + "|").encode(), None


def _task(dump, line_no, id_, title, job):
    return _line(dump, "PlannedTasks", line_no, id_, "", "", "00:10:00", "", job, "", "", "", "", "", title)


def _job(dump, line_no, id_, status):
    return _line(dump, "Jobs", line_no, id_, *[""] * 7, status)


def test_a_refresh_rebuilds_only_the_rows_that_depend_on_a_change(spark, tmp_path):
    from reelcheck.streaming.epochs import committed_epochs
    from reelcheck.streaming.ingest import DUMP_LINES_SCHEMA

    guid = "11111111-2222-3333-4444-555555555555"
    names = {"f1": f"{guid}.mxf", "f2": "News.mp4", "f3": "Other.mp4", "f4": "x.mp4", "f5": "y.mp4"}
    first = [_line("a-2026-01-01", "JobResultFiles", i, *name) for i, name in enumerate(names.items(), 1)]
    first += [_line("a-2026-01-01", "JobResultFileLocations", i, "", "10", f, "", f"\\alta\\{f}.mxf", "") for i, f in enumerate(names, 1)]
    first += [_task("a-2026-01-01", 1, "t3", "Other", "j3"), _job("a-2026-01-01", 1, "j3", "Running")]
    arrivals = [
        (first, set(names)),
        # Tasks by GUID and by title, and the job of a task.
        ([_task("b-2026-01-02", 1, guid, "z", ""), _task("b-2026-01-02", 2, "t2", "NEWS", ""), _job("b-2026-01-04", 1, "J3", "Completed")],
         {"f1", "f2", "f3"}),
        # Another copy, and an earlier name from a late snapshot.
        ([_line("b-2026-01-05", "JobResultFileLocations", 1, "", "99999999999", "F4", "", "\\low\\x", ""),
          _line("b-2025-01-01", "JobResultFiles", 1, "f5", "an earlier name.mp4")], {"f4", "f5"}),
        # Lines delivered once more, and a member whose first line is late.
        ([*first[:2], _line("c-2026-01-01", "JobResultFiles", 2, "f6", "six.mp4"), _line("c-2026-01-01", "JobResultFiles", 3, "f7", "a", "b")],
         {*names, "f6"}),
        # It makes the member wider, so that a line set aside before counts now.
        ([_line("c-2026-01-01", "JobResultFiles", 1, "f8", "c", "d")], {"f6", "f7", "f8"}),
    ]
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    so_far = []
    for number, (rows, expected) in enumerate(arrivals):
        so_far += rows
        spark.createDataFrame(rows, DUMP_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_live_report(spark, source, work)
        rebuilt = committed_epochs(spark, f"{work}/rebuilt").filter(F.col("epoch") == number).collect()
        assert {r.file for r in rebuilt} == {f"={f}" for f in expected}, number
        lines = spark.createDataFrame(so_far, DUMP_LINES_SCHEMA).dropDuplicates(["dump_name", "member", "line_no"])
        want = report_from_scan(unl.unl_scan(lines)).collect()
        assert sorted(map(str, current_report(spark, work).collect())) == sorted(map(str, want)), number


def test_a_batch_parses_only_the_members_it_touches(spark, sf0001, tmp_path):
    from reelcheck.streaming.epochs import committed_epochs

    lines = read_table(spark, sf0001, "dump_lines")
    names = sorted(r.dump_name for r in lines.select("dump_name").distinct().collect())
    source, work = _folder(tmp_path, "src"), _folder(tmp_path, "work")
    for name in names[:3]:
        _arrive(lines, source, [F.col("dump_name") == name])
        dump_stream_ingest(spark, source, work)
    versions = committed_epochs(spark, f"{work}/versions").select("epoch", "dump_name").distinct().collect()
    assert {tuple(r) for r in versions} == set(enumerate(names[:3]))
