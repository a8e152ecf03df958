"""Rejected lines read again by the types of their columns. All lines are made up for the tests."""

from __future__ import annotations

import re

import pytest

from reelcheck.plans import dump_jobs
from reelcheck.sources import unl
from reelcheck.sources.recovery import recovered_lines
from reelcheck.sources.tables import DUMP_LINES, TABLE_COLUMNS, read_table

DUMP = "srv1-2026-01-05"
GUID = "AAAAAAAA-aaaa-4aaa-8aaa-aaaaaaaaaaaa"
TYPES = {"uniqueidentifier": "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}", "int": "-?[0-9]+", "bigint": "-?[0-9]+", "bit": "True|False"}


def plain_reading(raw, types):
    """The one way to read a line as values of the types, if there is one."""
    raw = raw.removeprefix(b"\xef\xbb\xbf")
    try:
        text = raw.decode()
    except UnicodeDecodeError:
        try:
            text = raw.decode("cp1252")
        except UnicodeDecodeError:
            return None
    fields = text.removesuffix("\r").split("|")
    if types is None:
        return None
    if len(fields) > len(types) and fields[-1] == "":
        fields.pop()
    more = len(fields) - len(types)
    if more > 0:
        text_places = [i for i, t in enumerate(types) if t in ("nchar", "nvarchar", "ntext")]
        ways = [[*fields[:i], "|".join(fields[i : i + more + 1]), *fields[i + more + 1 :]] for i in text_places]
    else:
        ways = [fields + [None] * -more]
    ways = [[None if v in unl.NULL_TOKENS else v for v in way] for way in ways]
    fit = [w for w in ways if all(v is None or t not in TYPES or re.fullmatch(TYPES[t], v) for v, t in zip(w, types))]
    return fit[0] if len(fit) == 1 else None


def test_readings(spark):
    columns = [("Id", "uniqueidentifier"), ("Title", "nvarchar"), ("Kind", "int"), ("Note", "ntext"), ("Done", "bit")]
    table = spark.createDataFrame(
        [(DUMP, "Tasks", "TABLE", i + 1, name, kind, None) for i, (name, kind) in enumerate(columns)],
        "dump_name string, table_name string, table_type string, ordinal_position int, "
        "column_name string, data_type string, char_max_length int",
    )
    lines = {
        f"{GUID}|News | Late|3|x|True|\r".encode(): [GUID, "News | Late", "3", "x", "True"],
        f"{GUID}|News|3|x|y|z|False".encode(): [GUID, "News", "3", "x|y|z", "False"],
        f"{GUID}|a|1|2|b|True".encode(): None,  # either text could hold the '|'
        f"{GUID}|Ópera “1”|-3|NULL|".encode("cp1252"): [GUID, "Ópera “1”", "-3", None, None],
        f"{GUID}|caf".encode() + b"\xe9\x81|3": None,  # 0x81 is nothing in Windows-1252
        b"\xef\xbb\xbfno id|a|b|3|x|True": None,
        f"{GUID}|a|b|3|x|True\n".encode(): None,  # 'True' with a line break is no bit
        b"": [None] * 5,
    }
    rows = [(DUMP, "unl\\TASKS.unl", i, bytearray(raw)) for i, raw in enumerate(lines)] + [(DUMP, "unl\\Unknown.unl", 99, bytearray(b"a|b"))]
    rejects = spark.createDataFrame(rows, "dump_name string, member string, line_no long, raw binary")
    found = {r.line_no: r.fields for r in recovered_lines(rejects, table).collect()}
    assert found == {**dict(enumerate(lines.values())), 99: None}
    assert [plain_reading(raw, [kind for _, kind in columns]) for raw in lines] == list(lines.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recovered_lines_of_the_tables(spark, data_dir, folder):
    root = str(data_dir / folder)
    types = {}
    for c in sorted(set(read_table(spark, root, TABLE_COLUMNS).filter("table_type = 'TABLE'").select("dump_name", "table_name", "ordinal_position", "data_type").collect())):
        types.setdefault((c.dump_name, c.table_name.lower()), []).append(c.data_type.lower())
    expected = sorted(
        (r.dump_name, r.member, r.line_no, str(plain_reading(bytes(r.raw), types.get((r.dump_name, r.member.split("\\")[-1][:-4].lower())))))
        for r in unl.unl_rejects(read_table(spark, root, DUMP_LINES)).collect()
    )
    found = dump_jobs.recovered_lines(spark, root).collect()
    assert sorted((r.dump_name, r.member, r.line_no, str(r.fields)) for r in found) == expected
    assert any(r.fields for r in found)
