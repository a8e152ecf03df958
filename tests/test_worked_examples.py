"""Jobs on small tables whose results were worked out by hand.

All names, ids, paths and lines are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from fixtures import DUMP, G2, G3, GOLDEN_REPORT, _table, golden_sources, rows
from reelcheck.operators import audits
from reelcheck.plans import dump_jobs, report_jobs
from reelcheck.sources import catalog


def test_routing_audit(spark):
    rules = spark.createDataFrame(
        [("LIVE", "mp4", "\\Live\\OK\\"), ("live", "MP4", "\\MAM\\"), ("LIVE", "mp4", "\\Live\\OK\\")],
        "workflow string, codec string, allowed_dir string",
    )
    paths = [
        ("F1", "\\live\\ok\\a.mp4"),
        (" F2 ", "\\LIVE\\other\\B.mp4"),  # in neither folder
        ("f3", "\\clip\\c.mp4"),  # no rule for clips
        ("f4", None),
        ("f5", "\\live\\mam\\e.MP4.riptmp"),
        (None, "D:/x/live/g.mp4"),  # in neither folder
        ("f7", "\\x\\live.mp4"),  # a file name is no workflow folder
    ]
    copies = _table(spark, paths, "file_id string, location string")
    repeated = copies.unionByName(copies.filter("line_no = 2"))
    assert sorted(map(tuple, audits.routing_audit(repeated, rules).collect())) == [
        (DUMP, 2, "f2", "\\LIVE\\other\\B.mp4", "LIVE", "MP4"),
        (DUMP, 6, None, "D:/x/live/g.mp4", "LIVE", "MP4"),
    ]


def test_lost_recordings(spark):
    s = golden_sources(spark)
    # G2 is recorded by its GUID, t4, t5 and t6 by their titles. t3 shares its title with t4, a later row.
    assert rows(audits.lost_recordings(s.files, s.locations, s.tasks)) == {
        ("NO_FILE", "t2", f"rec_{G2}"),
        ("NO_FILE", "t3", "FINAL"),
        ("NO_PATH", "f3", f"{G3}.mov"),
        ("ONLY_OTHER", "f4", "orphan.avi"),
    }


def test_guid_title_conflicts(spark):
    s = golden_sources(spark)
    # The first file names G2, while its title is that of t2.
    assert rows(audits.guid_title_conflicts(s.files, s.tasks)) == {(DUMP, 1, G2, "t2", "j1", "j2")}


def test_consolidated_report(spark, tmp_path):
    first = golden_sources(spark)
    second = "srv2-2026-01-05"
    files = [("F1", f"REC_{G2}.mp4"), ("f2", "Final.mp4")]
    elsewhere = {
        "result_files": _table(spark, files, "id string, file_name string").withColumn("dump_name", F.lit(second)),
        "file_locations": _table(
            spark, [("f1", "1073741824", "\\mam\\x.mp4")], "file_id string, file_size string, location string"
        ).withColumn("dump_name", F.lit(second)),
    }
    # A later snapshot of the first server: its name for f1 comes too late.
    later = _table(spark, [("f1", "later.mp4")], "id string, file_name string").withColumn("dump_name", F.lit("srv1-2026-02-01"))
    elsewhere["result_files"] = elsewhere["result_files"].unionByName(later)
    tables = {"result_files": first.files, "file_locations": first.locations, "capture_jobs": first.jobs, "planned_tasks": first.tasks}
    for name, table in tables.items():
        table = table.unionByName(elsewhere[name]) if name in elsewhere else table
        table.drop("load_order").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert rows(report_jobs.consolidated_report(spark, str(tmp_path))) == {("srv1", *row) for row in GOLDEN_REPORT} | {
        # The second server has neither tasks nor jobs of its own.
        ("srv2", "f1", f"REC_{G2}.mp4", None, "\\mam\\x.mp4", "1,00 GB", "0 seg", "DESCONHECIDO"),
        ("srv2", "f2", "Final.mp4", None, None, "0 GB", "0 seg", "DESCONHECIDO"),
    }


def test_union_dumps(spark, tmp_path):
    lines = [
        ("a-2026-01-01", "unl\\PlannedTasks.unl", 1, b"\xef\xbb\xbft1|x|\r"),  # the last field is empty, so it goes
        ("a-2026-01-01", "unl\\PlannedTasks.unl", 2, b"t2|NULL|\r"),
        ("a-2026-01-01", "unl\\PlannedTasks.unl", 3, b"\r"),
        ("a-2026-01-01", "unl\\Jobs.unl", 1, b"j1|1|2|3|4|5\r"),
        ("b-2026-01-01", "unl\\PlannedTasks.unl", 1, b"t3|y|z|end"),
        ("b-2026-01-01", "unl\\PlannedTasks.unl", 2, b"t4"),
        ("b-2026-01-01", "unl\\PlannedTasks.unl", 2, b"t4"),
    ]
    table = spark.createDataFrame([(d, m, n, bytearray(raw)) for d, m, n, raw in lines], "dump_name string, member string, line_no long, raw binary")
    table.write.parquet(str(tmp_path / "dump_lines.parquet"))
    found = Counter((r.dump_name[0], r.line_no, *r.fields) for r in dump_jobs.union_dumps(spark, str(tmp_path)).collect())
    assert found == {
        ("a", 1, "t1", "x", None, None): 1,
        ("a", 2, "t2", None, None, None): 1,
        ("b", 1, "t3", "y", "z", "end"): 1,
        ("b", 2, "t4", None, None, None): 2,
    }


def test_schema_catalog(spark):
    columns = [
        (DUMP, "Jobs", "TABLE", 1, "Id", "uniqueidentifier", None),
        (DUMP, "Jobs", "TABLE", 2, "Name", "nvarchar", 64),
        (DUMP, "sysfiles", "SYSTEM TABLE", 1, "id", "int", None),
        (DUMP, "JobView", "VIEW", 1, "Id", "int", None),
        (DUMP, "other", "table", 1, "Id", "int", None),
        (DUMP, "none", None, 1, "Id", "int", None),
    ]
    table = spark.createDataFrame(
        columns,
        "dump_name string, table_name string, table_type string, ordinal_position int, "
        "column_name string, data_type string, char_max_length int",
    )
    assert sorted(map(tuple, catalog.schema_catalog(table).collect())) == [
        (DUMP, "Jobs", 1, "Id", "uniqueidentifier", None),
        (DUMP, "Jobs", 2, "Name", "nvarchar", 64),
    ]
