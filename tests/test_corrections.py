"""Rules given as pairs of input and expected output, and reads that follow new files.

All names, timecodes and lines are made up for the tests.
"""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from fixtures import _table
from reelcheck.functions import duration_label, timecode_seconds
from reelcheck.functions.text import clean_title
from reelcheck.operators import audits
from reelcheck.operators.report import REPORT_COLUMNS
from reelcheck.sources.report_files import read_report, report_write
from reelcheck.sources.unl import unl_scan
from reelcheck.sources.unl_files import read_unl_files


def applied(spark, function, values, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.out for r in rows.select("i", function("v").alias("out")).orderBy("i").collect()]


def test_timecodes(spark):
    pairs = {"01:02:03:50": 3723.5, "00:10:00": 600.0, "1e12:00:00": 3.6e15, "00:00:01;25": 1.25, "bad": 0.0, None: 0.0, "1e999:00:00": 0.0}
    assert applied(spark, timecode_seconds, pairs) == pytest.approx(list(pairs.values()))


def test_duration_labels(spark):
    pairs = {59.0: "59 seg", 60.0: "1 min", 3600.0: "1 hora", 7260.0: "2 horas e 1 min", 3.6e15: "1000000000000 horas"}
    assert applied(spark, duration_label, pairs, "double") == list(pairs.values())
    assert applied(spark, duration_label, [3.6e21], "double") == ["1000000000000000000 horas"]


def test_clean_titles_change_nothing_when_applied_again(spark):
    names = [" Final.MP4 ", "news.mxf.riptmp", "Ópera", "a.movie.avi"]
    once = applied(spark, clean_title, names)
    assert once[:2] == ["final", "news"]
    assert applied(spark, clean_title, once) == once


def test_accents_composed_in_either_way(spark):
    composed, decomposed = "café", "café"
    files = _table(spark, [("f1", f"{composed}.mp4"), ("f2", f"{decomposed}2.mp4"), ("f3", "plain.mp4")], "id string, file_name string")
    tasks = _table(
        spark,
        [("t1", None, None, decomposed), ("t2", None, None, f"{composed}2"), ("t3", None, None, "plain")],
        "id string, duration_tc string, job_id string, title string",
    )
    found = audits.unicode_title_misses(files, tasks).collect()
    assert {(r.line_no, r.task_id) for r in found} == {(1, "t1"), (2, "t2")}


def test_unknown_recorded_durations_stay_unknown(spark):
    jobs = _table(
        spark,
        [("j1", "Completed", "10:10:00:24", None), ("j2", "Completed", "23:59:00:00", "00:01:00:00")],
        "id string, job_status string, start_timecode string, stop_timecode string",
    )
    tasks = _table(
        spark, [("t1", "00:10:00", "j1", "a"), ("t2", "00:10:00", "j2", "b")], "id string, duration_tc string, job_id string, title string"
    )
    found = {r.task_id: (r.recorded_s, r.difference_s, r.cut) for r in audits.actual_vs_planned_duration(jobs, tasks).collect()}
    assert found == {"t1": (None, None, None), "t2": (120.0, -480.0, True)}


def test_report_keeps_outer_white_space(spark, tmp_path):
    row = ("f1", " Final.MP4 ", 'a "b"\nc', "", None, "1 min", "PENDENTE")
    report = spark.createDataFrame([row], ", ".join(f"{c} string" for c in REPORT_COLUMNS))
    path = report_write(report, str(tmp_path / "report.csv")).first()["path"]
    assert tuple(read_report(spark, path).first()) == row


def test_new_files_are_seen_in_the_same_session(spark, tmp_path):
    folder = tmp_path / "dumps"

    def arrive(snapshot):
        target = folder / snapshot / "unl"
        target.mkdir(parents=True)
        (target / "JobResultFiles.unl").write_bytes(b"f1|a.mp4|x|y|\r\nf2|b+c.mp4|x|y|\r\n")

    arrive("São Paulo+1-2026-01-01")
    assert read_unl_files(spark, str(folder)).count() == 2
    arrive("srv2-2026-01-02")
    lines = read_unl_files(spark, str(folder))
    assert {r.dump_name for r in lines.collect()} == {"São Paulo+1-2026-01-01", "srv2-2026-01-02"}
    tables = tmp_path / "lines"
    lines.filter(F.col("dump_name") == "srv2-2026-01-02").write.parquet(str(tables))
    assert unl_scan(spark.read.parquet(str(tables))).count() == 2
    more = tmp_path / "more"
    lines.filter(F.col("dump_name") != "srv2-2026-01-02").write.parquet(str(more))
    for part in more.glob("*.parquet"):
        shutil.copy(part, tables)
    scanned = unl_scan(spark.read.parquet(str(tables))).collect()
    assert len(scanned) == 4 and all(r.fields for r in scanned)
