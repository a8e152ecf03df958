"""UNL reading against a plain-Python reading of the same rules, and round trips."""

from __future__ import annotations

import zipfile

import pandas as pd
from pyspark.sql import functions as F

from fixtures import FILES, GOLDEN_REPORT, JOBS, LOCATIONS, TASKS, rows
from reelcheck.plans.dump_jobs import report_from_scan
from reelcheck.sources import archives, unl
from reelcheck.sources.archives import dump_ingest
from reelcheck.sources.snapshots import unl_lines
from reelcheck.sources.tables import read_table

BOM = b"\xef\xbb\xbf"


def python_read(lines, prefixes=unl.REPORT_PREFIXES):
    """The reading rules, line by line, for checking the Spark job."""
    members = {}
    for dump, member, no, raw in lines:
        members.setdefault((dump, member), []).append((no, bytes(raw)))
    names = {m.rsplit("\\", 1)[-1] for _, m in members}
    chosen = {}
    for p in prefixes:
        exact = any(n.startswith(p) and n.endswith(".unl") for n in names)
        chosen[p] = p if exact else p.lower()
    kept, rejected = set(), set()
    for (dump, member), items in members.items():
        name = member.rsplit("\\", 1)[-1]
        tables = [p for p in prefixes if name.startswith(chosen[p]) and name.endswith(".unl")]
        if not tables:
            continue
        parsed = []
        for no, raw in sorted(items):
            b = raw[3:] if raw.startswith(BOM) else raw
            try:
                text = b.decode("utf-8")
            except UnicodeDecodeError:
                parsed.append((no, None, raw))
                continue
            if text.endswith("\r"):
                text = text[:-1]
            if text == "":
                continue
            parsed.append((no, text.split("|"), raw))
        first = next((f for _, f, _ in parsed if f is not None), None)
        for no, fields, raw in parsed:
            for t in tables:
                if fields is None:
                    rejected.add((t, dump, member, no, "UTF8"))
                elif len(fields) > len(first):
                    rejected.add((t, dump, member, no, "WIDE"))
                else:
                    width = len(first) - (1 if first[-1] == "" else 0)
                    out = (fields + [None] * len(first))[:width]
                    out = tuple(None if v in unl.NULL_TOKENS else v for v in out)
                    kept.add((t, dump, member, no, out))
    return kept, rejected


def test_scan_and_rejects_match_python_reading(spark, sf001):
    lines = read_table(spark, sf001, "dump_lines")
    local = [tuple(r) for r in lines.select("dump_name", "member", "line_no", "raw").collect()]
    want_kept, want_rejected = python_read(local)
    got_kept = {(r.table, r.dump_name, r.member, r.line_no, tuple(r.fields)) for r in unl.unl_scan(lines).collect()}
    got_rejected = {
        (r.table, r.dump_name, r.member, r.line_no, r.reason) for r in unl.unl_rejects(lines).collect()
    }
    assert got_kept == want_kept
    assert got_rejected == want_rejected
    assert want_rejected


def _as_lines(spark, df, member, dump="cli-2026-01-05"):
    text = [r.line for r in unl_lines(df.orderBy("line_no").drop("dump_name", "line_no", "load_order")).collect()]
    raw = [((BOM if i == 0 else b"") + t.encode() + b"\r") for i, t in enumerate(text)]
    rows_ = [(dump, member, i + 1, bytearray(b)) for i, b in enumerate(raw)]
    return spark.createDataFrame(rows_, "dump_name string, member string, line_no bigint, raw binary")


def test_unload_then_scan_gives_the_same_report(spark):
    def numbered(rs, schema):
        return spark.createDataFrame([(*r, "x", i + 1) for i, r in enumerate(rs)], schema + ", dump_name string, line_no bigint")

    files = numbered(FILES, "id string, file_name string")
    locs = numbered([(f"l{i}", s, f, "st", p) for i, (f, s, p) in enumerate(LOCATIONS)],
                    "lid string, file_size string, file_id string, storage string, location string")
    jobs = numbered([(j, *[""] * 7, s, *[""] * 7) for j, s in JOBS], ", ".join(f"c{i} string" for i in range(16)))
    tasks = numbered([(t, "", "", d, "", jb, *[""] * 5, ti) for t, d, jb, ti in TASKS],
                     ", ".join(f"c{i} string" for i in range(12)))
    lines = (
        _as_lines(spark, files, "unl\\JobResultFiles.unl")
        .unionByName(_as_lines(spark, locs, "unl\\JobResultFileLocations.unl"))
        .unionByName(_as_lines(spark, jobs, "unl\\Jobs.unl"))
        .unionByName(_as_lines(spark, tasks, "unl\\PlannedTasks.unl"))
    )
    assert rows(report_from_scan(unl.unl_scan(lines))) == GOLDEN_REPORT
    assert unl.unl_rejects(lines).count() == 0


def test_archives_are_read_member_by_member(spark, tmp_path):
    # Made-up snapshot content for the test.
    body = BOM + b"a|b|\r\n\r\nc||\r\n" + b"bad \xff byte|\r\nlast"
    with zipfile.ZipFile(tmp_path / "est9-2026-02-03.zip", "w") as zf:
        zf.writestr("unl\\Jobs.unl", body)
        zf.writestr("unl/PlannedTasks.unl", b"x|y")
        zf.writestr("tables\\Jobs.txt", b"ignored")
    (tmp_path / "notes.txt").write_text("not an archive")
    got = {(r.client, str(r.dump_date), r.table, r.line_no, tuple(r.fields)) for r in dump_ingest(spark, str(tmp_path)).collect()}
    assert got == {
        ("est9", "2026-02-03", "Jobs", 1, ("a", "b", "")),
        ("est9", "2026-02-03", "Jobs", 3, ("c", "", "")),
        ("est9", "2026-02-03", "Jobs", 5, ("last",)),
        ("est9", "2026-02-03", "PlannedTasks", 1, ("x", "y")),
    }


def test_archives_are_unpacked_in_parts(tmp_path):
    # Made-up snapshot content for the test.
    path = tmp_path / "est9-2026-02-03.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("unl/Jobs.unl", b"a line of a job|\r\n" * 300_000)
    found = pd.concat(archives._members(iter([pd.DataFrame({"path": [f"file:{path}"], "dump_name": [path.stem]})])))
    assert found["member"].tolist() == ["unl\\Jobs.unl"]
    parts = [(len(part), part["line_no"].iloc[0]) for part in archives._lines(iter([found]))]
    assert sum(n for n, _ in parts) == 300_000 and max(n for n, _ in parts) < 100_000
    assert [first for _, first in parts] == [1 + sum(n for n, _ in parts[:i]) for i in range(len(parts))]


def test_input_check_fails_without_files(spark):
    lines = spark.createDataFrame(
        [("d-2026-01-01", "unl\\Jobs.unl", 1, bytearray(b"j|Completed|"))],
        "dump_name string, member string, line_no bigint, raw binary",
    )
    counts = unl.input_counts(unl.unl_scan(lines))
    assert counts[2] == ("Jobs", 1, False)
    try:
        unl.check_inputs(counts)
    except unl.MissingInputError as err:
        assert "JobResultFiles" in str(err)
    else:
        raise AssertionError("expected a missing-input error")


def test_lower_case_members_only_without_exact_ones(spark):
    lines = spark.createDataFrame(
        [
            ("a-2026-01-01", "unl\\jobs.unl", 1, bytearray(b"x|")),
            ("b-2026-01-02", "unl\\JobsArchive.unl", 1, bytearray(b"y|")),
        ],
        "dump_name string, member string, line_no bigint, raw binary",
    )
    got = {(r.table, r.member) for r in unl.unl_scan(lines, ("Jobs",)).collect()}
    assert got == {("Jobs", "unl\\JobsArchive.unl")}
    only_lower = lines.filter(F.col("member") == "unl\\jobs.unl")
    assert {r.member for r in unl.unl_scan(only_lower, ("Jobs",)).collect()} == {"unl\\jobs.unl"}


def test_dump_folders_read_with_physical_line_numbers(spark, tmp_path):
    from reelcheck.sources.unl_files import read_unl_files

    # Made-up dump content for the test: BOM, CRLF, a blank line, an invalid
    # byte, an over-wide line and no final line end.
    snap = tmp_path / "cli7-2026-03-04" / "unl"
    snap.mkdir(parents=True)
    (snap / "JobResultFiles.unl").write_bytes(
        BOM + b"f1|a.mp4|\r\n\r\nf2|b\xffc.mp4|\r\nf3|x|y|\r\nf4|d.mp4|"
    )
    (snap / "Jobs.unl").write_bytes(b"j1||||||||Completed||||||||\n")
    lines = read_unl_files(spark, str(tmp_path))
    got = {(r.dump_name, r.member, r.line_no, bytes(r.raw)) for r in lines.collect()}
    assert got == {
        ("cli7-2026-03-04", "unl\\JobResultFiles.unl", 1, b"f1|a.mp4|\r"),
        ("cli7-2026-03-04", "unl\\JobResultFiles.unl", 2, b"\r"),
        ("cli7-2026-03-04", "unl\\JobResultFiles.unl", 3, b"f2|b\xffc.mp4|\r"),
        ("cli7-2026-03-04", "unl\\JobResultFiles.unl", 4, b"f3|x|y|\r"),
        ("cli7-2026-03-04", "unl\\JobResultFiles.unl", 5, b"f4|d.mp4|"),
        ("cli7-2026-03-04", "unl\\Jobs.unl", 1, b"j1||||||||Completed||||||||"),
    }
    kept = {(r.line_no, tuple(r.fields)) for r in unl.unl_scan(lines).collect() if r.table == "JobResultFiles"}
    assert kept == {(1, ("f1", "a.mp4")), (5, ("f4", "d.mp4"))}
    rejected = {(r.line_no, r.reason) for r in unl.unl_rejects(lines).collect()}
    assert rejected == {(3, "UTF8"), (4, "WIDE")}


def test_line_numbers_are_exact_across_splits_and_part_files(spark, tmp_path):
    from reelcheck.sources.unl_files import read_unl_files

    snap = tmp_path / "cli8-2026-03-05" / "unl"
    snap.mkdir(parents=True)
    (snap / "PlannedTasks.unl").write_bytes(b"".join(b"t%d|%s|\r\n" % (i, b"x" * (i % 50)) for i in range(1, 5001)))
    parts = tmp_path / "cli9-2026-03-06" / "unl" / "Jobs.unl" / "run-000000000000001-abcdef12"
    parts.mkdir(parents=True)
    for p, rng_ in enumerate([range(1, 1201), range(1201, 2001), range(2001, 3501)]):
        (parts / f"part-{p:05d}.txt").write_bytes(b"".join(b"j%d|\r\n" % i for i in rng_))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_unl_files(spark, str(tmp_path))
        rows = [(r.dump_name, r.member, r.line_no, bytes(r.raw)) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    tasks = sorted((n, raw) for d, m, n, raw in rows if m == "unl\\PlannedTasks.unl")
    assert [n for n, _ in tasks] == list(range(1, 5001))
    assert all(raw.startswith(b"t%d|" % n) for n, raw in tasks)
    jobs = sorted((n, raw) for d, m, n, raw in rows if m == "unl\\Jobs.unl")
    assert {d for d, m, _, _ in rows if m == "unl\\Jobs.unl"} == {"cli9-2026-03-06"}
    assert [n for n, _ in jobs] == list(range(1, 3501))
    assert all(raw == b"j%d|\r" % n for n, raw in jobs)
