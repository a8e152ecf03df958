"""The key and title rules in plain Python, for tests that work results out row by row."""

from __future__ import annotations

import re
from collections import defaultdict
from types import SimpleNamespace

from pyspark.sql import functions as F

from reelcheck.functions import timecode_seconds
from reelcheck.sources.tables import FILES, JOBS, LOCATIONS, TASKS, read_table

GUID = re.compile("[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


def key(text):
    return None if text is None else text.lower().strip()


def title(text):
    text = (text or "").lower()
    for extension in (".mp4", ".mxf", ".mov", ".avi", ".riptmp"):
        text = text.replace(extension, "")
    return text.strip()


def guid(text):
    found = GUID.search((text or "").lower())
    return found and found[0]


def server(dump_name):
    return re.sub(r"-\d{4}-\d{2}-\d{2}$", "", dump_name)


def source_rows(spark, root):
    """The source tables as rows in load order; times in microseconds, durations in seconds."""
    tables = {}
    for name in (FILES, LOCATIONS, JOBS, TASKS):
        df = read_table(spark, root, name)
        if name == TASKS:
            df = df.withColumn("seconds", timecode_seconds("duration_tc"))
        times = [c for c in ("planned_start", "created_at") if c in df.columns]
        rows = df.withColumns({c: F.unix_micros(c) for c in times}).orderBy("dump_name", "line_no").collect()
        tables[name] = [SimpleNamespace(**r.asDict(), server=server(r.dump_name), order=(r.dump_name, r.line_no)) for r in rows]
    return tables


def last_task_rows(tables):
    """Each server's last row of every non-empty task id."""
    return {(t.server, key(t.id)): t for t in tables[TASKS] if key(t.id)}


def timed(tables):
    """(server, file id) -> (route, task id, planned start, first copy), row by row."""
    tasks = last_task_rows(tables)
    titled = defaultdict(list)
    for (_, task_id), t in tasks.items():
        titled[t.server, title(t.title)].append((t.planned_start, t.order, task_id))
    copies = {}
    for c in tables[LOCATIONS]:
        place = c.server, key(c.file_id)
        if c.created_at is not None and place[1] is not None:
            copies[place] = min(c.created_at, copies.get(place, c.created_at))
    found = {}
    for f in tables[FILES]:
        place = f.server, key(f.id)
        if place[1] is None or place in found:
            continue
        copy = copies.get(place)
        name = title(f.file_name)
        candidates = titled[f.server, name] if name else []
        early = [c for c in candidates if copy is not None and c[0] is not None and c[0] <= copy]
        own = tasks.get((f.server, guid(f.file_name)))
        if own:
            found[place] = "GUID", key(own.id), own.planned_start, copy
        elif early:
            start, _, task_id = max(early)
            found[place] = "TIME", task_id, start, copy
        elif candidates:
            start, _, task_id = max(candidates, key=lambda c: c[1])
            found[place] = "LAST", task_id, start, copy
        else:
            found[place] = "NONE", None, None, copy
    return found
