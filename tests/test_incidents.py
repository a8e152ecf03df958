"""Routing incidents, row by row in plain Python and on an example worked out by hand.

All paths and times built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures import _table
from plain_rules import key, source_rows
from reelcheck.operators.incidents import routing_incidents
from reelcheck.plans import recording_jobs
from reelcheck.sources.tables import LOCATIONS, ROUTING_RULE_HISTORY, read_table

EPOCH = dt.date(1970, 1, 1)


def plain_workflow(path):
    folders = re.split(r"[\\/]", path)[:-1]
    return next((f.upper() for f in folders if f.lower() in ("ingest", "clip", "live")), "OUTRA")


def plain_codec(path):
    name = re.split(r"[\\/]", path)[-1].lower().replace(".riptmp", "")
    return {".mp4": "MP4", ".mxf": "MXF"}.get(name[-4:], "OUTRO")


def plain_incidents(copies, rules):
    last = {(c.server, key(c.id)): c for c in copies if key(c.id)}
    lines = defaultdict(list)
    for (server, copy_id), c in last.items():
        if c.location is None or c.created_at is None:
            continue
        pair = plain_workflow(c.location), plain_codec(c.location)
        day = EPOCH + dt.timedelta(days=c.created_at // 86_400_000_000)
        own = [r for r in rules if (r.workflow.upper(), r.codec.upper()) == pair and r.valid_from <= day]
        dirs = [r.allowed_dir.lower() for r in own if r.valid_from == max(x.valid_from for x in own)]
        if dirs:
            wrong = not any(d in c.location.lower() for d in dirs)
            lines[server, *pair].append((c.created_at, copy_id, key(c.file_id), wrong))
    found = set()
    for line, events in lines.items():
        run = []
        for event in [*sorted(events, key=lambda e: e[:2]), None]:
            if event and event[3]:
                run.append(event)
            elif run:
                files = {e[2] for e in run} - {None}
                found.add((*line, run[0][1], run[0][0], run[-1][0], len(run), len(files), event and event[0]))
                run = []
    return found


def in_micros(df):
    return {tuple(r) for r in df.withColumns({c: F.unix_micros(c) for c in ("first_at", "last_at", "ended_at")}).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incidents_row_by_row(spark, data_dir, folder):
    root = str(data_dir / folder)
    expected = plain_incidents(source_rows(spark, root)[LOCATIONS], read_table(spark, root, ROUTING_RULE_HISTORY).collect())
    assert expected and in_micros(recording_jobs.routing_incidents(spark, root)) == expected


def test_rules_of_the_day_decide(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)

    rules = spark.createDataFrame(
        [("live", "mp4", "\\A\\", dt.date(2026, 3, 2)), ("LIVE", "MP4", "\\B\\", dt.date(2026, 3, 4))],
        "workflow string, codec string, allowed_dir string, valid_from date",
    )
    copies = [
        ("c1", "f1", "\\live\\x\\1.mp4", at(1, 23)),  # before any rule
        ("c2", "f2", "\\live\\a\\2.mp4", at(2)),
        ("c3", "f3", "\\live\\b\\3.mp4", at(3, 23)),  # allowed only from the next day on
        ("c5", "f3", "\\live\\a\\5.mp4", at(4)),  # no longer allowed
        ("c4", None, "\\live\\a\\4.mp4", at(4)),
        ("c6", "f6", "\\live\\b\\6.mp4", at(5)),
        ("c7", "f7", "\\live\\a\\7.mp4", at(6)),
        ("c8", "f8", "\\live\\a\\8.mp4", None),
        ("c9", "f9", "\\live\\a\\9.mp4", at(2, 1)),
        ("C9 ", "f9", None, at(2, 1)),  # the last row of an id counts
    ]
    table = _table(spark, copies, "id string, file_id string, location string, created_at timestamp").withColumn("server", F.lit("s"))

    def micros(time):
        return time and round(time.timestamp() * 1e6)

    assert in_micros(routing_incidents(table, rules)) == {
        ("s", "LIVE", "MP4", "c3", micros(at(3, 23)), micros(at(4)), 3, 1, micros(at(5))),
        ("s", "LIVE", "MP4", "c7", micros(at(6)), micros(at(6)), 1, 1, None),
    }
    assert routing_incidents(table.limit(0), rules).count() == 0
