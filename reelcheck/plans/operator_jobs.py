"""Jobs exposing each building block of the report on the source tables.

They let a team check one rule at a time on real snapshots: keys, title keys,
GUIDs, timecodes, tiers, sizes, labels, the per-key lookups and the matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcheck.functions import (
    clean_title,
    codec,
    duration_label,
    extract_guid,
    size_bytes,
    size_label,
    timecode_seconds,
    workflow,
)
from reelcheck.operators import locations as loc
from reelcheck.operators import lookups, matching
from reelcheck.plans import sql_fragments as sf
from reelcheck.sources.tables import FILES, JOBS, LOCATIONS, TASKS, read_ordered


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Planned tasks with task and job keys lower-cased and stripped."""
    return matching.normalize_task_keys(read_ordered(spark, root, TASKS))


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title key of each recorded file name."""
    files = read_ordered(spark, root, FILES)
    return files.select("dump_name", "line_no", "file_name", clean_title("file_name").alias("clean_name"))


def extract_guids(spark: SparkSession, root: str) -> DataFrame:
    """First GUID in each recorded file name."""
    files = read_ordered(spark, root, FILES)
    return files.select("dump_name", "line_no", "file_name", extract_guid("file_name").alias("guid"))


def task_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each planned task's duration timecode in seconds."""
    tasks = read_ordered(spark, root, TASKS)
    return tasks.select(
        "dump_name", "line_no", "duration_tc", timecode_seconds("duration_tc").alias("duration_s")
    )


def label_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each planned duration as the report's duration text."""
    tasks = read_ordered(spark, root, TASKS)
    secs = timecode_seconds("duration_tc")
    return tasks.select(
        "dump_name", "line_no", secs.alias("duration_s"), duration_label(secs).alias("duration_text")
    )


def classify_locations(spark: SparkSession, root: str) -> DataFrame:
    """Each stored copy's quality tier."""
    return loc.classify_locations(read_ordered(spark, root, LOCATIONS))


def coerce_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each stored copy's size in bytes."""
    return loc.coerce_sizes(read_ordered(spark, root, LOCATIONS))


def label_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Each copy's size as the report's gigabyte text."""
    locs = read_ordered(spark, root, LOCATIONS)
    b = size_bytes("file_size")
    return locs.select("dump_name", "line_no", b.alias("size_bytes"), size_label(b).alias("size_text"))


def classify_workflow(spark: SparkSession, root: str) -> DataFrame:
    """Each stored copy's workflow folder and codec."""
    locs = read_ordered(spark, root, LOCATIONS)
    return locs.select(
        "dump_name",
        "line_no",
        "location",
        workflow("location").alias("workflow"),
        codec("location").alias("codec"),
    )


def dedupe_files(spark: SparkSession, root: str) -> DataFrame:
    """The first recorded-file row per normalised id."""
    files = read_ordered(spark, root, FILES).select("id", "file_name", "dump_name", "line_no", "load_order")
    return lookups.dedupe_files(files).select("id", "file_name", "dump_name", "line_no")


def latest_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Each capture job's status on its last row."""
    return lookups.latest_jobs(read_ordered(spark, root, JOBS))


def tasks_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The last planned task row per task id."""
    return lookups.tasks_by_id(read_ordered(spark, root, TASKS))


def tasks_by_title(spark: SparkSession, root: str) -> DataFrame:
    """The last planned task row per title key."""
    return lookups.tasks_by_title(read_ordered(spark, root, TASKS))


def pivot_locations(spark: SparkSession, root: str) -> DataFrame:
    """First high and first low quality path per file id."""
    return loc.pivot_locations(read_ordered(spark, root, LOCATIONS))


def max_file_size(spark: SparkSession, root: str) -> DataFrame:
    """Largest copy size per file id."""
    return loc.max_file_size(read_ordered(spark, root, LOCATIONS))


def match_by_guid(spark: SparkSession, root: str) -> DataFrame:
    """Each file row with the task named by the GUID in its file name."""
    return matching.match_by_guid(read_ordered(spark, root, FILES), read_ordered(spark, root, TASKS))


def match_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Each file row with its task: by GUID, else by title."""
    return matching.match_tasks(read_ordered(spark, root, FILES), read_ordered(spark, root, TASKS))


def attach_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Each matched file row with its job's last status."""
    return matching.attach_jobs(
        read_ordered(spark, root, FILES), read_ordered(spark, root, TASKS), read_ordered(spark, root, JOBS)
    )


def recording_status(spark: SparkSession, root: str) -> DataFrame:
    """Each file row's route, task, status and planned duration."""
    return matching.recording_status(
        read_ordered(spark, root, FILES), read_ordered(spark, root, TASKS), read_ordered(spark, root, JOBS)
    )


def file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every file row paired with each of its stored copies."""
    return loc.file_copies(read_ordered(spark, root, FILES), read_ordered(spark, root, LOCATIONS))


# Reference SQL (DuckDB, tables registered as views under their names).

NORMALIZE_KEYS_SQL = (
    f"SELECT dump_name, line_no, {sf.norm('id')} AS id, {sf.norm('job_id')} AS job_id FROM planned_tasks"
)
CLEAN_TITLES_SQL = (
    f"SELECT dump_name, line_no, file_name, {sf.clean('file_name')} AS clean_name FROM result_files"
)
EXTRACT_GUIDS_SQL = f"SELECT dump_name, line_no, file_name, {sf.guid('file_name')} AS guid FROM result_files"
TASK_DURATIONS_SQL = (
    f"SELECT dump_name, line_no, duration_tc, {sf.seconds('duration_tc')} AS duration_s FROM planned_tasks"
)
LABEL_DURATIONS_SQL = (
    f"SELECT dump_name, line_no, duration_s, {sf.duration_label('duration_s')} AS duration_text "
    f"FROM (SELECT dump_name, line_no, {sf.seconds('duration_tc')} AS duration_s FROM planned_tasks)"
)
CLASSIFY_LOCATIONS_SQL = (
    f"SELECT dump_name, line_no, location, {sf.tier('location')} AS tier FROM file_locations"
)
COERCE_SIZES_SQL = (
    f"SELECT dump_name, line_no, file_size, {sf.size('file_size')} AS size_bytes FROM file_locations"
)
LABEL_SIZES_SQL = (
    f"SELECT dump_name, line_no, size_bytes, {sf.size_label('size_bytes')} AS size_text "
    f"FROM (SELECT dump_name, line_no, {sf.size('file_size')} AS size_bytes FROM file_locations)"
)
CLASSIFY_WORKFLOW_SQL = (
    f"SELECT dump_name, line_no, location, {sf.workflow('location')} AS workflow, "
    f"{sf.codec('location')} AS codec FROM file_locations"
)
_FILES_NID = f"(SELECT *, {sf.norm('id')} AS nid FROM result_files)"
_JOBS_JID = f"(SELECT *, {sf.norm('id')} AS jid FROM capture_jobs)"
DEDUPE_FILES_SQL = (
    f"SELECT nid AS id, file_name, dump_name, line_no FROM {sf.first_row(_FILES_NID, 'nid')}"
)
LATEST_JOBS_SQL = f"SELECT jid AS id, job_status FROM {sf.last_row(_JOBS_JID, 'jid')}"
_TASKS = (
    f"(SELECT {sf.norm('id')} AS tid, {sf.norm('job_id')} AS tjob, duration_tc, title, "
    f"{sf.clean('title')} AS tkey, dump_name, line_no FROM planned_tasks)"
)
TASKS_BY_ID_SQL = (
    "SELECT tid AS id, tjob AS job_id, duration_tc, title FROM "
    + sf.last_row(_TASKS, "tid", "tid <> ''")
)
TASKS_BY_TITLE_SQL = (
    "SELECT tkey AS clean_title, tid AS id, tjob AS job_id, duration_tc FROM "
    + sf.last_row(_TASKS, "tkey", "tkey <> ''")
)
_SUMMARY = (
    f"SELECT fid AS file_id, "
    f"first(location ORDER BY dump_name, line_no) FILTER (WHERE tier = 'ALTA') AS alta_path, "
    f"first(location ORDER BY dump_name, line_no) FILTER (WHERE tier = 'BAIXA') AS baixa_path, "
    f"max(sz) AS size_bytes FROM (SELECT {sf.norm('file_id')} AS fid, location, dump_name, line_no, "
    f"{sf.tier('location')} AS tier, {sf.size('file_size')} AS sz FROM file_locations) "
    f"WHERE fid IS NOT NULL GROUP BY fid"
)
PIVOT_LOCATIONS_SQL = f"SELECT file_id, alta_path, baixa_path FROM ({_SUMMARY})"
MAX_FILE_SIZE_SQL = f"SELECT file_id, size_bytes FROM ({_SUMMARY})"

_MATCHES = f"""
WITH t AS {_TASKS},
by_id AS {sf.last_row('t', 'tid', "tid <> ''")},
by_title AS {sf.last_row('t', 'tkey', "tkey <> ''")},
j AS (SELECT {sf.norm('id')} AS jid, job_status, dump_name, line_no FROM capture_jobs),
jobs_last AS {sf.last_row('j', 'jid')},
f AS (SELECT dump_name, line_no, {sf.guid('file_name')} AS fguid, {sf.clean('file_name')} AS cname
      FROM result_files),
m AS (
  SELECT f.dump_name, f.line_no, f.fguid AS guid,
    g.tid AS g_tid, g.tjob AS g_job, g.duration_tc AS g_dur,
    CASE WHEN g.tid IS NOT NULL THEN 'GUID' WHEN ti.tkey IS NOT NULL THEN 'TITLE' ELSE 'NONE' END AS route,
    CASE WHEN g.tid IS NOT NULL THEN g.tid ELSE ti.tid END AS task_id,
    CASE WHEN g.tid IS NOT NULL THEN g.tjob ELSE ti.tjob END AS job_id,
    CASE WHEN g.tid IS NOT NULL THEN g.duration_tc ELSE ti.duration_tc END AS duration_tc
  FROM f LEFT JOIN by_id g ON f.fguid = g.tid
  LEFT JOIN by_title ti ON f.cname = ti.tkey AND f.cname <> ''),
mj AS (
  SELECT m.*, jl.job_status, jl.jid IS NOT NULL AS job_found,
    CASE WHEN route = 'NONE' THEN 'DESCONHECIDO' WHEN jl.job_status = 'Completed' THEN 'FINALIZADO'
         ELSE 'PENDENTE' END AS status,
    CASE WHEN route = 'NONE' THEN 0.0 ELSE {sf.seconds('m.duration_tc')} END AS duration_s
  FROM m LEFT JOIN jobs_last jl ON m.job_id = jl.jid)
"""
MATCH_BY_GUID_SQL = (
    _MATCHES + "SELECT dump_name, line_no, guid, g_tid AS task_id, g_job AS job_id, g_dur AS duration_tc FROM m"
)
MATCH_TASKS_SQL = _MATCHES + "SELECT dump_name, line_no, route, task_id, job_id, duration_tc FROM m"
ATTACH_JOBS_SQL = (
    _MATCHES + "SELECT dump_name, line_no, route, task_id, job_id, job_status, job_found FROM mj"
)
RECORDING_STATUS_SQL = (
    _MATCHES + "SELECT dump_name, line_no, route, task_id, status, duration_s FROM mj"
)
FILE_COPIES_SQL = f"""
SELECT f.dump_name, f.line_no, f.nid AS id, l.dump_name AS loc_dump_name, l.line_no AS loc_line_no,
  l.file_size, l.location
FROM (SELECT dump_name, line_no, {sf.norm('id')} AS nid FROM result_files) f
LEFT JOIN (SELECT *, {sf.norm('file_id')} AS fid FROM file_locations) l ON f.nid = l.fid
"""
