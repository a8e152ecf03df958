"""Archives to findings in one run. All archive contents are made up for the tests."""

from __future__ import annotations

import zipfile

import pytest

from reelcheck.plans.archive_jobs import audit_archives
from reelcheck.sources.archives import read_archives
from reelcheck.sources.report_files import read_in_order
from reelcheck.sources.unl import MissingInputError


def line(*fields):
    return ("|".join(fields) + "|\r\n").encode()


def task(id_, job, title):
    return line(id_, "", "", "00:10:00", "", job, "", "", "", "", "", title)


def location(id_, path):
    return line("x", "1073741824", id_, "", path, "")


def write(folder, name, members, slash="\\"):
    with zipfile.ZipFile(folder / f"{name}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for member, lines in members.items():
            archive.writestr(f"unl{slash}{member}.unl", b"".join(lines))
    return folder / f"{name}.zip"


@pytest.fixture
def archives(tmp_path):
    folder = tmp_path / "archives"
    folder.mkdir()
    write(folder, "srv1-2026-01-05", {
        "JobResultFiles": [line("F2", "Late News.mxf"), line("f1", "News.mp4"), line("f3", "alone.mp4"), b"bad \xff|x|\r\n", line("f9", "a", "wide")],
        "JobResultFileLocations": [location("f1", "\\nas\\live\\MXF\\n.mxf"), location("f1", "\\nas\\edicao\\n.mxf"), location("f2", "\\tmp\\l.avi")],
        "Jobs": [line("j1", *[""] * 7, "Completed", *[""] * 7)],
        "PlannedTasks": [task("t1", "J1", "News"), task("t2", "j1", "Never recorded")],
    })
    # Lower-case file names count here, as this snapshot has no others.
    write(folder, "srv2-2026-01-05", {"jobresultfiles": [line("f1", "News.mp4")], "plannedtasks": [task("t2", "", "Never recorded")]}, "/")
    whole = write(folder, "srv3-2026-01-05", {"JobResultFiles": [line("f7", "x" * 50_000)]}).read_bytes()
    (folder / "srv3-2026-01-05.zip").write_bytes(whole[: len(whole) // 2])
    damaged = bytearray(write(folder, "srv4-2026-01-05", {"JobResultFiles": [line(str(i), "name") for i in range(5000)]}).read_bytes())
    damaged[2000:2100] = bytes(100)
    (folder / "srv4-2026-01-05.zip").write_bytes(damaged)
    return folder


RULES = [("LIVE", "MXF", "\\edicao\\"), ("OUTRA", "AVI", "\\x\\")]


def test_all_findings_in_one_run(spark, archives, tmp_path):
    rules = spark.createDataFrame(RULES, "workflow string, codec string, allowed_dir string")
    found = {tuple(r) for r in audit_archives(spark, str(archives), rules, str(tmp_path / "out")).collect()}
    broken = {r for r in found if r[1] == "UNREADABLE"}
    assert {(server, id_) for server, _, id_, _, _ in broken} == {("srv3", "srv3-2026-01-05"), ("srv4", "srv4-2026-01-05")}
    assert all(reason for *_, reason, _ in broken)
    assert found - broken == {
        ("srv1", "NO_FILE", "t2", "Never recorded", 0),
        ("srv1", "NO_PATH", "f3", "alone.mp4", 0),
        ("srv1", "ONLY_OTHER", "f2", "Late News.mxf", 0),
        ("srv1", "MISROUTED", "f1", "News.mp4", 1),
        ("srv2", "NO_FILE", "t2", "Never recorded", 0),
        ("srv2", "NO_PATH", "f1", "News.mp4", 0),
    }
    report = read_in_order(spark, str(tmp_path / "out" / "report.csv"), with_server=True).orderBy("position").collect()
    assert [(r.server, r.id, r.status) for r in report] == [
        ("srv1", "f2", "DESCONHECIDO"), ("srv1", "f1", "FINALIZADO"), ("srv1", "f3", "DESCONHECIDO"), ("srv2", "f1", "DESCONHECIDO"),
    ]
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()
    assert {(r.dump_name, r.line_no, r.reason) for r in rejects} == {("srv1-2026-01-05", 4, "UTF8"), ("srv1-2026-01-05", 5, "WIDE")}


def test_no_lines_of_a_damaged_archive_take_part(spark, archives):
    lines, unreadable = read_archives(spark, str(archives))
    assert {r.dump_name for r in lines.select("dump_name").distinct().collect()} == {"srv1-2026-01-05", "srv2-2026-01-05"}
    assert unreadable.count() == 2


def test_fails_without_any_files(spark, tmp_path):
    write(tmp_path, "srv1-2026-01-05", {"Jobs": [line("j1")]})
    rules = spark.createDataFrame(RULES, "workflow string, codec string, allowed_dir string")
    with pytest.raises(MissingInputError):
        audit_archives(spark, str(tmp_path), rules, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
