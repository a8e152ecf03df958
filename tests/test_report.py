"""The recording report on a hand-worked example, and its laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import GOLDEN_REPORT, golden_sources, reshuffled, rows
from reelcheck.operators import report as rep
from reelcheck.operators.lookups import dedupe_files
from reelcheck.operators.matching import recording_status
from reelcheck.plans import report_jobs


def test_golden_report(spark):
    s = golden_sources(spark)
    got = rep.recording_report(s.files, s.locations, s.jobs, s.tasks)
    assert got.columns == list(rep.REPORT_COLUMNS)
    assert rows(got) == GOLDEN_REPORT


def test_golden_report_ignores_physical_order(spark):
    s = golden_sources(spark).map(reshuffled)
    assert rows(rep.recording_report(s.files, s.locations, s.jobs, s.tasks)) == GOLDEN_REPORT


def test_golden_routes(spark):
    s = golden_sources(spark)
    got = {(r.line_no, r.route, r.status) for r in recording_status(s.files, s.tasks, s.jobs).collect()}
    assert got == {
        (1, "GUID", "FINALIZADO"),
        (2, "TITLE", "PENDENTE"),
        (3, "TITLE", "PENDENTE"),
        (4, "NONE", "DESCONHECIDO"),
        (5, "NONE", "DESCONHECIDO"),
        (6, "TITLE", "PENDENTE"),
        (7, "TITLE", "PENDENTE"),
    }


def test_one_row_per_id(spark, sf001):
    df = report_jobs.recording_report(spark, sf001)
    total = df.count()
    assert total == df.select("id").distinct().count()
    assert df.filter(F.col("id").isNull()).count() <= 1


def test_dedupe_keeps_first_row(spark):
    s = golden_sources(spark)
    got = {(r.id, r.line_no) for r in dedupe_files(s.files.select("id", "file_name", "dump_name", "line_no", "load_order")).collect()}
    assert got == {("f1", 1), ("f2", 2), ("f3", 3), ("f4", 4), (None, 6), ("f5", 7)}


def test_report_plan_has_no_python_or_cartesian(spark, sf001):
    df = report_jobs.recording_report(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns(spark, sf001):
    df = report_jobs.recording_report(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The copies table is read without its storage and created_at columns.
    assert "created_at" not in plan
    assert "storage" not in plan
