"""Late copies and missing proxies on rows worked out by hand. All names and times are made up."""

from __future__ import annotations

import datetime as dt

from fixtures import _table
from reelcheck.operators import audits
from reelcheck.operators.locations import file_copies

START = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_late_copies_and_missing_proxies(spark):
    files = _table(
        spark,
        [("F1", "show.mp4"), ("f2", "unplanned.mxf"), ("f1", "other.mp4")],
        "id string, file_name string",
    )
    tasks = _table(spark, [("t1", "Show", START)], "id string, title string, planned_start timestamp")
    day, late = START + dt.timedelta(hours=1), START + dt.timedelta(hours=25)
    copies = [
        (" f1", "nas1", "\\master\\show.mxf", day),
        ("f1", "nas2", "\\proxy\\show.mp4", late),
        ("f2", "nas1", "\\master\\unplanned.mxf", day),
        ("f2", "nas2", "\\tmp\\unplanned.avi", late),
        (None, "nas1", "\\master\\lost.mxf", day),
        ("f1", None, None, None),
    ]
    locations = _table(spark, copies, "file_id string, storage string, location string, created_at timestamp")
    found = audits.transfer_gaps_by_storage(files, locations.unionByName(locations), tasks)
    assert {(r.storage, r.day and r.day.day, r.copies, r.late, r.no_proxy) for r in found.collect()} == {
        ("nas1", 1, 3, 0, 1),
        ("nas2", 2, 2, 1, 0),
        (None, None, 1, 0, 0),
    }


def test_file_copies_keep_files_without_any(spark):
    files = _table(spark, [("F1", "a"), ("f2", "b"), (None, "c"), ("f1", "d")], "id string, file_name string")
    locations = _table(
        spark, [("f1", "1", "x"), ("F1 ", "2", "y"), (None, "3", "z")], "file_id string, file_size string, location string"
    )
    found = sorted((r.line_no, r.location or "") for r in file_copies(files, locations).collect())
    assert found == [(1, "x"), (1, "y"), (2, ""), (3, ""), (4, "x"), (4, "y")]
