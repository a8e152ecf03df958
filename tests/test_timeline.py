"""Files matched by time, clashes and broken links, worked out row by row and by hand.

All names, ids and times built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixtures import DUMP, _table
from plain_rules import key, last_task_rows, source_rows, timed
from reelcheck.operators import running, timeline
from reelcheck.plans import audit_jobs, recording_jobs
from reelcheck.sources.tables import JOBS, LOCATIONS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    root = str(data_dir / request.param)
    return root, source_rows(spark, root)


def micros(*columns):
    return [F.unix_micros(c).alias(c) if c in ("planned_start", "first_copy") else c for c in columns]


def test_timed_matches(spark, tables):
    root, rows = tables
    found = recording_jobs.timed_matches(spark, root)
    found = found.select(*micros("server", "id", "route", "task_id", "planned_start", "first_copy")).collect()
    expected = timed(rows)
    assert len(found) == len(expected)
    assert {(r.server, r.id): tuple(r)[2:] for r in found} == expected
    assert {"GUID", "TIME", "NONE"} <= {r.route for r in found}


def test_double_booked_tasks(spark, tables):
    root, rows = tables
    recorded = {(server, match[1]) for (server, _), match in timed(rows).items()}
    channels = defaultdict(list)
    for (server, task_id), t in last_task_rows(rows).items():
        if t.channel is not None and t.planned_start is not None and t.seconds > 0:
            channels[server, t.channel].append((t.planned_start, t.planned_start + round(t.seconds * 1e6), task_id))
    expected = set()
    for (server, channel), times in channels.items():
        for start, end, task_id in times:
            clashes = sum(s < end and start < e for s, e, _ in times) - 1
            if clashes:
                expected.add((server, task_id, channel, start, clashes, (server, task_id) in recorded))
    found = recording_jobs.double_booked_tasks(spark, root)
    found = [tuple(r) for r in found.select(*micros("server", "id", "channel", "planned_start", "clashes", "recorded")).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert sum(r[4] for r in found) % 2 == 0


def test_recording_trail(spark, tables):
    root, rows = tables
    jobs = {(j.server, key(j.id)): j.job_status for j in rows[JOBS]}
    wrong = {(r.dump_name, r.line_no) for r in audit_jobs.routing_audit(spark, root).collect()}
    copies, files = defaultdict(set), defaultdict(set)
    for c in rows[LOCATIONS]:
        if c.location is not None:
            copies[c.server, key(c.file_id)].add(c.order)
    for (server, file_id), (_, task_id, *_) in timed(rows).items():
        files[server, task_id].add(file_id)
    expected = set()
    for (server, task_id), t in last_task_rows(rows).items():
        job = server, key(t.job_id)
        own = files[server, task_id]
        stored = set().union(*(copies[server, f] for f in own))
        faults = [
            ("NO_JOB", job not in jobs),
            ("NOT_COMPLETED", jobs.get(job) != "Completed"),
            ("NO_FILE", not own),
            ("NO_COPY", not stored),
            ("MISROUTED", stored & wrong),
            (None, True),
        ]
        broken_at = next(name for name, holds in faults if holds)
        expected.add((server, task_id, t.title, jobs.get(job), len(own), len(stored), len(stored & wrong), broken_at))
    found = [tuple(r) for r in recording_jobs.recording_trail(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected


DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return None if hours is None else DAY + dt.timedelta(hours=hours)


def with_server(df):
    return df.withColumn("server", F.lit("srv1"))


def test_a_shared_title_goes_by_time(spark):
    planned = [("t1", 0), ("t2", 24), ("t3", 24), ("t4", 72), ("t5", None)]
    tasks = _table(
        spark, [(i, "News", at(h), "CH1", "01:00:00") for i, h in planned],
        "id string, title string, planned_start timestamp, channel string, duration_tc string",
    )
    files = _table(spark, [(f"f{i}", "news.mp4") for i in range(6)] + [("f9", "other")], "id string, file_name string")
    copied = [("f0", 0), ("f1", 23.9), ("f2", 24), ("f2", 90), ("f3", 1000), ("f4", -1), ("f5", None)]
    locations = _table(spark, [(i, at(h)) for i, h in copied], "file_id string, created_at timestamp")
    found = timeline.timed_matches(*map(with_server, (files, locations, tasks)))
    assert {(r.id, r.route, r.task_id) for r in found.collect()} == {
        ("f0", "TIME", "t1"),  # a copy at the very start counts
        ("f1", "TIME", "t1"),
        ("f2", "TIME", "t3"),  # of two tasks at one time, the last row
        ("f3", "TIME", "t4"),
        ("f4", "LAST", "t5"),  # stored before any of them was planned
        ("f5", "LAST", "t5"),  # no known time
        ("f9", "NONE", None),
    }


def test_running_totals_do_not_depend_on_ranges(spark):
    rows = [(i % 2, i * 7 % 50, i, i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, at long, i int, n int")
    results = []
    for micros_per_range in (3, 10**9):
        found = running.running(df, ["k"], "at", ["i"], {"n": F.sum}, micros_per_range)
        results.append({(r.k, r.at, r.i): r.n for r in found.collect()})
    expected = {(k, at, i): sum(n for q, t, j, n in rows if q == k and (t, j) <= (at, i)) for k, at, i, _ in rows}
    assert results == [expected, expected]


def test_a_channel_with_very_many_overlapping_tasks(spark):
    n = 100_000
    tasks = spark.range(n).select(
        F.col("id").cast("string").alias("id"),
        F.lit("x").alias("title"),
        F.lit("CH1").alias("channel"),
        F.timestamp_micros(F.col("id")).alias("planned_start"),
        F.lit("10:00:00").alias("duration_tc"),
        F.lit(DUMP).alias("dump_name"),
        F.col("id").alias("line_no"),
        F.struct(F.lit(DUMP).alias("dump_name"), F.col("id").alias("line_no")).alias("load_order"),
    )
    files = _table(spark, [("f", "y")], "id string, file_name string")
    locations = _table(spark, [("f", at(0))], "file_id string, created_at timestamp")
    found = timeline.double_booked_tasks(*map(with_server, (files, locations, tasks)))
    assert found.agg(F.count("*"), F.min("clashes"), F.max("clashes")).first() == (n, n - 1, n - 1)
