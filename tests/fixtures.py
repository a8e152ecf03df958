"""Small source tables built by the tests, with the awkward rows the rules must handle."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelcheck.sources.tables import Sources, with_load_order

# Every id, name, path and size below is made up for the tests.

G2 = "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa"
G3 = "33333333-3333-3333-3333-333333333333"
DUMP = "srv1-2026-01-05"

FILES = [
    ("F1", f"REC_{G2.upper()}.MXF"),
    (" f2 ", "Final.mp4"),
    ("f3", f"{G3}.mov"),
    ("f4", "orphan.avi"),
    ("f1", "second.mp4"),
    (None, "Final.mp4"),
    ("f5", "Late.mxf.riptmp"),
]
JOBS = [("j1", "Completed"), ("J2", "Running"), ("j3", "Completed"), ("j3", "Failed")]
TASKS = [
    (G2, "01:02:03:50", "J1", "Other"),
    ("t2", "00:10:00", "j2", f"rec_{G2}"),
    ("t3", "00:05:00", "j1", "FINAL"),
    ("t4", "02:00:00", "j2", "final.mxf"),
    ("t5", "00:00:02.50", "j9", G3),
    ("t6", "bad", "j3", "late"),
]
LOCATIONS = [
    ("f1", "80745385165", "\\edicao\\MXF\\a.mxf"),
    ("F1", "100", "\\live\\MP4_ALTA\\a.mp4"),
    ("f1", "abc", "\\mam\\a.mp4"),
    ("f2", "134217728", "\\workflow\\master\\b.mxf"),
    ("f4", "1073741824", "\\tmp\\d.avi"),
    ("f5", None, "\\live\\e.mp4"),
    ("f9", "5", "\\proxy\\z.mp4"),
    (None, "7", "\\alta\\n.mxf"),
]

GOLDEN_REPORT = {
    ("f1", f"REC_{G2.upper()}.MXF", "\\edicao\\MXF\\a.mxf", "\\mam\\a.mp4", "75,20 GB", "1 hora e 2 min", "FINALIZADO"),
    ("f2", "Final.mp4", None, "\\workflow\\master\\b.mxf", "0,12 GB", "2 horas", "PENDENTE"),
    ("f3", f"{G3}.mov", None, None, "0 GB", "2 seg", "PENDENTE"),
    ("f4", "orphan.avi", None, None, "1,00 GB", "0 seg", "DESCONHECIDO"),
    (None, "Final.mp4", None, None, "0 GB", "2 horas", "PENDENTE"),
    ("f5", "Late.mxf.riptmp", "\\live\\e.mp4", None, "0 GB", "0 seg", "PENDENTE"),
}


def _table(spark, rows, schema):
    numbered = [(*r, DUMP, i + 1) for i, r in enumerate(rows)]
    df = spark.createDataFrame(numbered, schema + ", dump_name string, line_no bigint")
    return with_load_order(df)


def golden_sources(spark) -> Sources:
    files = _table(spark, FILES, "id string, file_name string")
    jobs = _table(spark, JOBS, "id string, job_status string")
    tasks = _table(spark, TASKS, "id string, duration_tc string, job_id string, title string")
    locs = _table(spark, LOCATIONS, "file_id string, file_size string, location string")
    return Sources(files, locs, jobs, tasks)


def rows(df):
    return {tuple(r) for r in df.collect()}


def reshuffled(df, n=7):
    """The same rows in more partitions and another physical order."""
    return df.repartition(n, F.rand(seed=3))
