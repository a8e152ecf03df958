"""Report files and snapshot exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from fixtures import golden_sources
from reelcheck.operators import report as rep
from reelcheck.sources import report_files
from reelcheck.sources.report_files import read_report, report_write, timestamped
from reelcheck.sources.snapshots import dump_export, export_tables
from reelcheck.sources.unl_files import read_unl_files


def _report(spark):
    s = golden_sources(spark)
    return rep.recording_report(s.files, s.locations, s.jobs, s.tasks)


def test_report_round_trip(spark, tmp_path):
    report = _report(spark)
    target = str(tmp_path / "report.csv")
    out = report_write(report, target).first()
    assert (out.path, out.rows) == (target, 6)
    back = read_report(spark, target)
    assert back.columns == list(rep.REPORT_HEADERS)
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in report.collect()}
    with open(next(p for p in (tmp_path / "report.csv").iterdir() if p.name.endswith(".csv")), encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(rep.REPORT_HEADERS)


def test_report_falls_back_on_permission_error(spark, tmp_path, monkeypatch):
    real = report_files._write
    calls = []

    def flaky(report, path, fmt):
        calls.append(path)
        if len(calls) == 1:
            raise PermissionError("Permission denied: " + path)
        real(report, path, fmt)

    monkeypatch.setattr(report_files, "_write", flaky)
    target = str(tmp_path / "report.csv")
    out = report_write(_report(spark), target).first()
    assert out.path != target and out.path.startswith(str(tmp_path / "report_")) and out.path.endswith(".csv")
    assert out.rows == 6


def test_timestamped_name():
    assert timestamped("/x/report.csv", 1700000000) == "/x/report_1700000000.csv"


def test_dump_export_manifest_and_replacement(spark, tmp_path):
    s = golden_sources(spark)
    broken = spark.range(3).select(F.raise_error(F.lit("unreadable table")).alias("x"))
    tables = {"Jobs": s.jobs.drop("load_order"), "Broken": broken, "PlannedTasks": s.tasks.drop("load_order")}
    root = str(tmp_path)
    manifest = {r.table: (r.rows, r.pipe_values, r.status) for r in dump_export(spark, tables, root, "cli", "2026-01-05").collect()}
    assert manifest == {"Jobs": (4, 0, "OK"), "Broken": (0, 0, "FAILED"), "PlannedTasks": (6, 0, "OK")}
    snapshot = tmp_path / "cli-2026-01-05"
    ddl = [r.value for r in spark.read.option("recursiveFileLookup", "true").text(str(snapshot / "tables" / "Jobs.txt")).collect()]
    assert ddl[0] == "{ SCHEMA AUTOMATICO PARA: Jobs }" and ddl[-1] == ");"

    def lines():
        rows = read_unl_files(spark, root).orderBy("member", "line_no").collect()
        return [(r.dump_name, r.member, r.line_no, bytes(r.raw).decode()) for r in rows]

    first = lines()
    assert len(first) == 10 and first[1] == ("cli-2026-01-05", "unl\\Jobs.unl", 2, "J2|Running|srv1-2026-01-05|2|\r")
    # The same snapshot again reads back once, with the newest rows, none included.
    dump_export(spark, {"Jobs": s.jobs.drop("load_order"), "Broken": broken}, root, "cli", "2026-01-05")
    assert lines() == first
    dump_export(spark, {"Jobs": s.jobs.drop("load_order").filter("line_no = 3")}, root, "cli", "2026-01-05")
    assert [line for line in lines() if "Jobs" in line[1]] == [("cli-2026-01-05", "unl\\Jobs.unl", 1, "j3|Completed|srv1-2026-01-05|3|\r")]
    dump_export(spark, {"Jobs": s.jobs.drop("load_order").filter("line_no < 0")}, root, "cli", "2026-01-05")
    assert lines() == [line for line in first if "PlannedTasks" in line[1]]


def test_a_failed_table_is_reported_with_its_reason(spark, tmp_path):
    broken = spark.range(3).select(F.raise_error(F.lit("unreadable table")).alias("x"))
    manifest = export_tables(spark, {"Broken": broken, "Good": spark.range(2)}, str(tmp_path), "cli", "2026-01-05").collect()
    assert [(r.table, r.rows, r.status) for r in manifest] == [("Broken", 0, "FAILED"), ("Good", 2, "OK")]
    assert manifest[0].reason and manifest[1].reason is None


def test_gzip_export_reads_back(spark, tmp_path):
    s = golden_sources(spark)
    root = str(tmp_path)
    manifest = dump_export(spark, {"Jobs": s.jobs.drop("load_order")}, root, "gz", "2026-01-06", compression="gzip")
    assert [tuple(r) for r in manifest.collect()] == [("Jobs", 4, 0, "OK")]
    assert list((tmp_path / "gz-2026-01-06" / "unl" / "Jobs.unl").glob("run-*/*.gz"))
    assert read_unl_files(spark, root).count() == 4


def test_exported_snapshot_reads_back_through_the_scan(spark, sf0001, tmp_path):
    from reelcheck.plans.dump_jobs import SOURCE_TABLE_NAMES
    from reelcheck.sources import unl
    from reelcheck.sources.tables import read_table

    files = read_table(spark, sf0001, "result_files")
    root = str(tmp_path)
    dump_export(spark, {SOURCE_TABLE_NAMES["result_files"]: files}, root, "rt", "2026-01-07")
    lines = read_unl_files(spark, root)
    scanned = unl.unl_scan(lines).select(F.col("fields")[0].alias("id"), F.col("fields")[1].alias("name"))

    def token(c):
        return F.when(F.col(c).isin(*unl.NULL_TOKENS), F.lit(None)).otherwise(F.col(c))

    want = files.select(token("id").alias("id"), token("file_name").alias("name"))
    assert unl.unl_rejects(lines).count() == 0
    assert scanned.exceptAll(want).isEmpty() and want.exceptAll(scanned).isEmpty()


def test_ordered_report_keeps_order_and_values(spark, tmp_path):
    s = golden_sources(spark)
    report = rep.recording_report(s.files, s.locations, s.jobs, s.tasks, keep=("load_order",))
    # Made-up names that a text file could easily change.
    odd = F.when(F.col("id") == "f2", " a \"b\", c\r\nd\\ ").when(F.col("id") == "f3", "").otherwise(F.col("nome_do_arquivo"))
    report = report.withColumn("nome_do_arquivo", odd).repartition(5, "status")
    for parts in (1, 3):
        path = str(tmp_path / f"report-{parts}.csv")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            report_files.write_in_order(report, path, ("load_order",))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        rows = report_files.read_in_order(spark, path).orderBy("position").collect()
        assert [(r.position, r.id) for r in rows] == list(enumerate(["f1", "f2", "f3", "f4", None, "f5"], 1))
        assert {tuple(r)[1:] for r in rows} == {tuple(r) for r in report.drop("load_order").collect()}


def test_ordered_report_of_the_tables(spark, data_dir):
    from plain_rules import key, source_rows
    from reelcheck.plans import report_jobs

    for folder in ("sf0.001", "odd"):
        root = str(data_dir / folder)
        first = list(dict.fromkeys(key(f.id) for f in source_rows(spark, root)["result_files"]))
        rows = report_jobs.ordered_report(spark, root).orderBy("position").collect()
        assert [(r.position, r.id) for r in rows] == list(enumerate(first, 1))
        assert {tuple(r)[1:] for r in rows} == {tuple(r) for r in report_jobs.recording_report(spark, root).collect()}
