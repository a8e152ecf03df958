"""Audit jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables,
and returns a lazy ``DataFrame``. The ``*_SQL`` constants restate what each
job returns as DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcheck.operators import audits
from reelcheck.operators import report as rep
from reelcheck.plans import sql_fragments as sf
from reelcheck.sources.tables import (
    FILES,
    JOBS,
    LOCATIONS,
    ROUTING_RULES,
    TASKS,
    read_ordered,
    read_sources,
    read_table,
)


def _t(spark, root, name):
    return read_ordered(spark, root, name)


def routing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Copies saved outside every directory allowed for their workflow and codec."""
    return audits.routing_audit(_t(spark, root, LOCATIONS), read_table(spark, root, ROUTING_RULES))


def misrouted_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Misrouted copies per server, registration day and workflow-codec pair."""
    return audits.misrouted_by_day(_t(spark, root, LOCATIONS), read_table(spark, root, ROUTING_RULES))


def misrouted_files(spark: SparkSession, root: str) -> DataFrame:
    """Report rows with at least one misrouted copy: the audit finding."""
    s = read_sources(spark, root)
    assembled = rep.assemble_report(s.files, s.locations, s.jobs, s.tasks)
    return audits.misrouted_files(assembled, s.locations, read_table(spark, root, ROUTING_RULES))


def lost_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Tasks no file matched, files without a stored path, files stored only in OUTRA folders."""
    return audits.lost_recordings(_t(spark, root, FILES), _t(spark, root, LOCATIONS), _t(spark, root, TASKS))


def match_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """How file rows found their task (GUID, title, none), per server."""
    return audits.match_route_counts(_t(spark, root, FILES), _t(spark, root, TASKS))


def tier_storage_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes, copies and files per server and quality tier."""
    return audits.tier_storage_by_server(_t(spark, root, LOCATIONS))


def workflow_codec_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Copies, bytes and files per workflow, codec and tier."""
    return audits.workflow_codec_matrix(_t(spark, root, LOCATIONS))


def storage_by_folder(spark: SparkSession, root: str) -> DataFrame:
    """Copies, bytes and files per storage root and top folder."""
    return audits.storage_by_folder(_t(spark, root, LOCATIONS))


def duplicate_file_ids(spark: SparkSession, root: str) -> DataFrame:
    """File ids registered under at least two names."""
    return audits.duplicate_file_ids(_t(spark, root, FILES))


def conflicting_job_states(spark: SparkSession, root: str) -> DataFrame:
    """Capture jobs whose rows disagree on status."""
    return audits.conflicting_job_states(_t(spark, root, JOBS))


def unmatched_files(spark: SparkSession, root: str) -> DataFrame:
    """Report rows that match no planned task, for manual review."""
    return audits.unmatched_files(_t(spark, root, FILES), _t(spark, root, TASKS))


def guid_title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """File rows whose GUID and title point to different tasks."""
    return audits.guid_title_conflicts(_t(spark, root, FILES), _t(spark, root, TASKS))


def orphan_locations(spark: SparkSession, root: str) -> DataFrame:
    """Copies whose file id names no recorded file."""
    return audits.orphan_locations(_t(spark, root, LOCATIONS), _t(spark, root, FILES))


def missing_proxy_copies(spark: SparkSession, root: str) -> DataFrame:
    """Files with a high quality copy but no proxy, or a proxy but no high quality copy."""
    return audits.missing_proxy_copies(_t(spark, root, FILES), _t(spark, root, LOCATIONS))


def size_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Copies whose size is missing, invalid, negative or zero."""
    return audits.size_anomalies(_t(spark, root, LOCATIONS))


def timecode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Planned tasks whose duration text cannot be read."""
    return audits.timecode_rejects(_t(spark, root, TASKS))


def copy_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of file ids per count of stored copies."""
    return audits.copy_count_distribution(_t(spark, root, FILES), _t(spark, root, LOCATIONS))


def title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Title keys shared by several tasks, the task title matching keeps, and its files."""
    return audits.title_collisions(_t(spark, root, TASKS), _t(spark, root, FILES))


def task_job_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Planned tasks whose capture job is missing."""
    return audits.task_job_orphans(_t(spark, root, TASKS), _t(spark, root, JOBS))


def recording_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tasks planned, recorded and finished per planned day."""
    return audits.recording_day_summary(_t(spark, root, FILES), _t(spark, root, TASKS), _t(spark, root, JOBS))


def status_case_misses(spark: SparkSession, root: str) -> DataFrame:
    """Pending files whose job status is 'Completed' but for case or outer spaces."""
    return audits.status_case_misses(_t(spark, root, FILES), _t(spark, root, TASKS), _t(spark, root, JOBS))


def unicode_title_misses(spark: SparkSession, root: str) -> DataFrame:
    """Files that miss their task only because accents are encoded differently."""
    return audits.unicode_title_misses(_t(spark, root, FILES), _t(spark, root, TASKS))


def latest_snapshot_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Each job's status per server, from the server's newest snapshot only."""
    return audits.latest_snapshot_jobs(_t(spark, root, JOBS))


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per snapshot in each source table and repeated line deliveries."""
    s = read_sources(spark, root)
    return audits.snapshot_summary(s.files, s.locations, s.jobs, s.tasks)


def shared_paths(spark: SparkSession, root: str) -> DataFrame:
    """Stored paths claimed by more than one file id."""
    return audits.shared_paths(_t(spark, root, LOCATIONS))


def approx_file_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct file ids per snapshot (exact for small snapshots)."""
    return audits.approx_file_counts(_t(spark, root, FILES))


def size_percentiles_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile copy size per tier."""
    return audits.size_percentiles_by_tier(_t(spark, root, LOCATIONS))


def recording_groups(spark: SparkSession, root: str) -> DataFrame:
    """File ids that are the same recording, linked by shared GUIDs or paths."""
    return audits.recording_groups(_t(spark, root, FILES), _t(spark, root, LOCATIONS))


def actual_vs_planned_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each job's recorded duration against its tasks' planned duration."""
    return audits.actual_vs_planned_duration(_t(spark, root, JOBS), _t(spark, root, TASKS))


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Files new, gone or changed between each server's earliest and latest snapshot."""
    from reelcheck.operators.changes import report_changes as changes

    s = read_sources(spark, root)
    return changes(s.files, s.locations, s.jobs, s.tasks)


# Reference SQL (DuckDB, tables registered as views under their names).

ROUTING_AUDIT_SQL = (
    "WITH " + sf.judged_sql()
    + f"SELECT dump_name, line_no, {sf.norm('file_id')} AS file_id, location, wf AS workflow, "
    "cd AS codec FROM judged WHERE misrouted"
)

MISROUTED_BY_DAY_SQL = (
    "WITH " + sf.judged_sql()
    + f"SELECT {sf.server('dump_name')} AS server, CAST(timezone('UTC', created_at) AS DATE) AS day, wf AS workflow, "
    "cd AS codec, sum(CASE WHEN misrouted THEN 1 ELSE 0 END) AS copies, count(*) AS judged "
    "FROM judged GROUP BY ALL HAVING sum(CASE WHEN misrouted THEN 1 ELSE 0 END) > 0"
)

MISROUTED_FILES_SQL = (
    "WITH " + sf.report_ctes() + ", " + sf.judged_sql()
    + f""", mis AS (SELECT {sf.norm('file_id')} AS mid, count(*) AS misrouted,
        first(location ORDER BY dump_name, line_no) AS first_misrouted FROM judged WHERE misrouted
        GROUP BY ALL),
    cc AS (SELECT {sf.norm('file_id')} AS cid, count(*) AS copies
           FROM {sf.distinct_copies('location IS NOT NULL')} GROUP BY ALL)
    SELECT a.id, a.file_name, mis.misrouted, coalesce(cc.copies, 0) AS copies, mis.first_misrouted,
      a.status
    FROM assembled a JOIN mis ON a.id = mis.mid LEFT JOIN cc ON a.id = cc.cid
    WHERE a.id IS NOT NULL"""
)

MATCH_ROUTE_COUNTS_SQL = (
    "WITH " + sf.row_match_ctes()
    + f"SELECT {sf.server('dump_name')} AS server, route, count(*) AS rows, "
    "sum(CASE WHEN route = 'GUID' AND t_hit THEN 1 ELSE 0 END) AS both_match FROM m GROUP BY ALL"
)


def _copy_stats_sql(keys: str, where: str = "TRUE") -> str:
    return (
        f"SELECT {keys}, count(*) AS copies, sum({sf.size('file_size')}) AS total_bytes, "
        f"count(DISTINCT {sf.norm('file_id')}) AS files FROM {sf.distinct_copies(where)} GROUP BY ALL"
    )


TIER_STORAGE_BY_SERVER_SQL = _copy_stats_sql(
    f"{sf.server('dump_name')} AS server, {sf.tier('location')} AS tier"
)
WORKFLOW_CODEC_MATRIX_SQL = _copy_stats_sql(
    f"{sf.workflow('location')} AS workflow, {sf.codec('location')} AS codec, "
    f"{sf.tier('location')} AS tier"
)
STORAGE_BY_FOLDER_SQL = _copy_stats_sql(
    f"lower({sf.storage_root('location')}) AS root, {sf.top_folder('location')} AS folder",
    "location IS NOT NULL",
)


def _distinct_with_null(col: str) -> str:
    return f"(count(DISTINCT {col}) + max(CASE WHEN {col} IS NULL THEN 1 ELSE 0 END))"


DUPLICATE_FILE_IDS_SQL = f"""
SELECT nid AS id, count(*) AS rows, {_distinct_with_null('file_name')} AS names,
  first(file_name ORDER BY dump_name, line_no) AS first_name, count(DISTINCT dump_name) AS snapshots
FROM (SELECT *, {sf.norm('id')} AS nid FROM result_files) WHERE nid IS NOT NULL
GROUP BY nid HAVING {_distinct_with_null('file_name')} >= 2
"""

CONFLICTING_JOB_STATES_SQL = f"""
SELECT nid AS id, {_distinct_with_null('job_status')} AS statuses,
  first(job_status ORDER BY dump_name, line_no) AS first_status,
  first(job_status ORDER BY dump_name DESC, line_no DESC) AS last_status, count(*) AS rows
FROM (SELECT *, {sf.norm('id')} AS nid FROM capture_jobs)
GROUP BY nid HAVING {_distinct_with_null('job_status')} >= 2
"""

UNMATCHED_FILES_SQL = (
    "WITH " + sf.report_ctes()
    + "SELECT id, file_name, fguid AS guid, cname AS clean_name FROM assembled WHERE route = 'NONE'"
)

GUID_TITLE_CONFLICTS_SQL = (
    "WITH " + sf.row_match_ctes()
    + """SELECT DISTINCT dump_name, line_no, g_tid AS guid_task, t_tid AS title_task, g_job AS guid_job,
      t_job AS title_job FROM m
    WHERE g_tid IS NOT NULL AND t_hit AND (t_tid IS NULL OR t_tid <> g_tid)"""
)

ORPHAN_LOCATIONS_SQL = f"""
SELECT dump_name, line_no, fid AS file_id, location, file_size, {sf.tier('location')} AS tier
FROM (SELECT *, {sf.norm('file_id')} AS fid FROM {sf.distinct_copies()})
WHERE fid IS NULL OR fid NOT IN (SELECT {sf.norm('id')} FROM result_files WHERE id IS NOT NULL)
"""

MISSING_PROXY_COPIES_SQL = (
    "WITH " + sf.report_ctes()
    + """SELECT id, CASE WHEN baixa_path IS NULL THEN 'BAIXA' ELSE 'ALTA' END AS missing,
      coalesce(alta_path, baixa_path) AS path FROM assembled
    WHERE id IS NOT NULL AND ((alta_path IS NULL) <> (baixa_path IS NULL))"""
)

SIZE_ANOMALIES_SQL = f"""
SELECT dump_name, line_no, {sf.norm('file_id')} AS file_id, file_size, problem FROM (
  SELECT *, CASE WHEN {sf.strip('file_size')} IS NULL OR {sf.strip('file_size')} = '' THEN 'MISSING'
    WHEN {sf.num('file_size')} IS NULL THEN 'INVALID' WHEN {sf.num('file_size')} < 0 THEN 'NEGATIVE'
    WHEN {sf.num('file_size')} = 0 THEN 'ZERO' END AS problem
  FROM {sf.distinct_copies()}) WHERE problem IS NOT NULL
"""

TIMECODE_REJECTS_SQL = f"""
SELECT dump_name, line_no, {sf.norm('id')} AS id, duration_tc, reason FROM (
  SELECT *, {sf.timecode_reason('duration_tc')} AS reason
  FROM (SELECT DISTINCT ON (dump_name, line_no) * FROM planned_tasks)) WHERE reason IS NOT NULL
"""

COPY_COUNT_DISTRIBUTION_SQL = f"""
WITH ids AS (SELECT DISTINCT {sf.norm('id')} AS id FROM result_files WHERE id IS NOT NULL),
per AS (SELECT {sf.norm('file_id')} AS fid, count(*) AS n
        FROM {sf.distinct_copies('location IS NOT NULL')} GROUP BY ALL)
SELECT coalesce(n, 0) AS copies, count(*) AS files FROM ids LEFT JOIN per ON ids.id = per.fid GROUP BY ALL
"""

TITLE_COLLISIONS_SQL = (
    "WITH " + sf.row_match_ctes()
    + """, shared AS (SELECT tkey, count(DISTINCT tid) AS tasks FROM t WHERE tkey <> ''
                 GROUP BY tkey HAVING count(DISTINCT tid) >= 2),
    hits AS (SELECT cname, count(*) AS files FROM m WHERE route = 'TITLE' GROUP BY cname)
    SELECT shared.tkey AS clean_title, tasks, by_title.tid AS chosen_id, coalesce(files, 0) AS files
    FROM shared LEFT JOIN by_title ON shared.tkey = by_title.tkey
    LEFT JOIN hits ON shared.tkey = hits.cname"""
)

TASK_JOB_ORPHANS_SQL = (
    "WITH " + sf.row_match_ctes()
    + """SELECT tid AS id, tjob AS job_id, title,
      CASE WHEN tjob IS NULL OR tjob = '' THEN 'NO_JOB_ID' ELSE 'UNKNOWN_JOB' END AS reason
    FROM by_id WHERE tjob IS NULL OR tjob = '' OR tjob NOT IN (SELECT jid FROM j)"""
)

RECORDING_DAY_SUMMARY_SQL = (
    "WITH " + sf.row_match_ctes()
    + """, hits AS (SELECT task_id, bool_or(status = 'FINALIZADO') AS done FROM mj
                 WHERE route <> 'NONE' GROUP BY task_id)
    SELECT CAST(timezone('UTC', planned_start) AS DATE) AS day, count(*) AS planned, count(hits.task_id) AS recorded,
      sum(CASE WHEN done THEN 1 ELSE 0 END) AS finished
    FROM by_id LEFT JOIN hits ON by_id.tid = hits.task_id GROUP BY ALL"""
)

STATUS_CASE_MISSES_SQL = (
    "WITH " + sf.report_ctes()
    + f"""SELECT id, mjob AS job_id, jstatus AS job_status FROM assembled
    WHERE status = 'PENDENTE' AND jstatus <> 'Completed' AND lower({sf.strip('jstatus')}) = 'completed'"""
)

UNICODE_TITLE_MISSES_SQL = (
    "WITH " + sf.row_match_ctes()
    + """, nk AS (SELECT nfc_normalize(tkey) AS nkey, tid, dump_name, line_no FROM t
               WHERE nfc_normalize(tkey) <> ''),
    by_nkey AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY nkey
                ORDER BY dump_name DESC, line_no DESC) AS _rn FROM nk) WHERE _rn = 1),
    miss AS (SELECT DISTINCT ON (dump_name, line_no) * FROM m WHERE route = 'NONE' AND cname <> '')
    SELECT miss.dump_name, miss.line_no, miss.file_name, by_nkey.tid AS task_id
    FROM miss JOIN by_nkey ON nfc_normalize(miss.cname) = by_nkey.nkey"""
)

LATEST_SNAPSHOT_JOBS_SQL = f"""
WITH jj AS (SELECT *, {sf.server('dump_name')} AS server,
            CAST(right(dump_name, 10) AS DATE) AS snap FROM capture_jobs),
newest AS (SELECT server, arg_max(dump_name, snap) AS newest FROM jj GROUP BY server),
cur AS (SELECT jj.*, {sf.norm('id')} AS nid FROM jj JOIN newest
        ON jj.server = newest.server AND jj.dump_name = newest.newest)
SELECT server, nid AS id, first(job_status ORDER BY line_no DESC) AS job_status,
  first(dump_name) AS snapshot FROM cur GROUP BY server, nid
"""


def _per_snapshot(table: str, alias: str) -> str:
    return (
        f"SELECT dump_name, '{alias}' AS tbl, count(*) AS n, "
        f"count(*) - count(DISTINCT line_no) AS repeated FROM {table} GROUP BY dump_name"
    )


SNAPSHOT_SUMMARY_SQL = f"""
WITH u AS ({_per_snapshot('result_files', 'files')} UNION ALL {_per_snapshot('file_locations', 'copies')}
  UNION ALL {_per_snapshot('capture_jobs', 'jobs')} UNION ALL {_per_snapshot('planned_tasks', 'tasks')})
SELECT dump_name, {sf.server('dump_name')} AS server,
  sum(CASE WHEN tbl = 'files' THEN n ELSE 0 END) AS files,
  sum(CASE WHEN tbl = 'copies' THEN n ELSE 0 END) AS copies,
  sum(CASE WHEN tbl = 'jobs' THEN n ELSE 0 END) AS jobs,
  sum(CASE WHEN tbl = 'tasks' THEN n ELSE 0 END) AS tasks,
  sum(repeated) AS repeated_lines
FROM u GROUP BY dump_name
"""

SHARED_PATHS_SQL = f"""
SELECT lower(location) AS path, count(DISTINCT fid) AS files,
  first(fid ORDER BY dump_name, line_no) AS first_file_id, count(*) AS rows
FROM (SELECT *, {sf.norm('file_id')} AS fid FROM file_locations
      WHERE location IS NOT NULL AND file_id IS NOT NULL)
GROUP BY lower(location) HAVING count(DISTINCT fid) >= 2
"""

LOST_RECORDINGS_SQL = (
    "WITH " + sf.row_match_ctes()
    + f""", ff AS {sf.first_row('fm', 'nid')},
    paths AS (SELECT {sf.norm('file_id')} AS fid, bool_and({sf.tier('location')} = 'OUTRA') AS only_other
              FROM file_locations WHERE location IS NOT NULL GROUP BY ALL)
    SELECT 'NO_FILE' AS cause, tid AS id, title AS name FROM by_id
      WHERE tid NOT IN (SELECT task_id FROM m WHERE route <> 'NONE' AND task_id IS NOT NULL)
    UNION ALL
    SELECT CASE WHEN paths.fid IS NULL THEN 'NO_PATH' ELSE 'ONLY_OTHER' END, ff.nid, ff.file_name
      FROM ff LEFT JOIN paths ON ff.nid = paths.fid
      WHERE ff.nid IS NOT NULL AND (paths.fid IS NULL OR paths.only_other)"""
)

REPORT_CHANGES_SQL = (
    "WITH " + sf.report_ctes(scope="dump_name")
    + f""", r AS ({sf.report_select(scope_col='scope AS snap')}),
    names AS (SELECT dump_name FROM result_files UNION SELECT dump_name FROM file_locations
              UNION SELECT dump_name FROM capture_jobs UNION SELECT dump_name FROM planned_tasks),
    per AS (SELECT {sf.server('dump_name')} AS server,
              split_part(min(right(dump_name, 10) || '|' || dump_name), '|', 2) AS lo,
              split_part(max(right(dump_name, 10) || '|' || dump_name), '|', 2) AS hi
            FROM names GROUP BY ALL HAVING count(*) >= 2),
    o AS (SELECT per.server, r.* FROM per JOIN r ON r.snap = per.lo WHERE r.id IS NOT NULL),
    n AS (SELECT per.server, r.* FROM per JOIN r ON r.snap = per.hi WHERE r.id IS NOT NULL)
    SELECT coalesce(o.server, n.server) AS server, coalesce(o.id, n.id) AS id,
      CASE WHEN o.id IS NULL THEN 'NEW' WHEN n.id IS NULL THEN 'GONE' ELSE 'CHANGED' END AS change,
      o.status AS old_status, n.status AS new_status, o.tamanho AS old_size, n.tamanho AS new_size
    FROM o FULL OUTER JOIN n ON o.server = n.server AND o.id = n.id
    WHERE o.id IS NULL OR n.id IS NULL OR o.status IS DISTINCT FROM n.status
      OR o.tamanho IS DISTINCT FROM n.tamanho"""
)


def misrouted_summary_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Judged and misrouted copies, misrouted files and share per server and pair."""
    return audits.misrouted_summary_by_server(_t(spark, root, LOCATIONS), read_table(spark, root, ROUTING_RULES))


def unrecorded_tasks_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Planned and unrecorded tasks per channel and planned day."""
    return audits.unrecorded_tasks_by_channel(_t(spark, root, FILES), _t(spark, root, TASKS))


MISROUTED_SUMMARY_BY_SERVER_SQL = (
    "WITH " + sf.judged_sql()
    + f"""SELECT {sf.server('dump_name')} AS server, wf AS workflow, cd AS codec, count(*) AS judged,
      sum(CASE WHEN misrouted THEN 1 ELSE 0 END) AS misrouted,
      count(DISTINCT CASE WHEN misrouted THEN {sf.norm('file_id')} END) AS misrouted_files,
      sum(CASE WHEN misrouted THEN 1 ELSE 0 END) / count(*) AS misrouted_share
    FROM judged GROUP BY ALL"""
)

UNRECORDED_TASKS_BY_CHANNEL_SQL = (
    "WITH " + sf.row_match_ctes()
    + """, ch AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY tid
                 ORDER BY dump_name DESC, line_no DESC) AS _rn
               FROM (SELECT tid, dump_name, line_no, planned_start, pch AS channel FROM t) WHERE tid <> '')
             WHERE _rn = 1),
    hits AS (SELECT DISTINCT task_id FROM m WHERE route <> 'NONE' AND task_id IS NOT NULL)
    SELECT channel, CAST(timezone('UTC', planned_start) AS DATE) AS day, count(*) AS planned,
      sum(CASE WHEN hits.task_id IS NULL THEN 1 ELSE 0 END) AS unrecorded
    FROM ch LEFT JOIN hits ON ch.tid = hits.task_id GROUP BY ALL"""
)


def copy_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Delay between planned start and copy registration per server and tier."""
    return audits.copy_arrival_delay(_t(spark, root, FILES), _t(spark, root, LOCATIONS), _t(spark, root, TASKS))


COPY_ARRIVAL_DELAY_SQL = (
    "WITH " + sf.row_match_ctes()
    + f""", mf AS {sf.first_row('m', 'nid')},
    fs AS (SELECT mf.nid AS fid, by_id.planned_start FROM mf JOIN by_id ON mf.task_id = by_id.tid
           WHERE mf.nid IS NOT NULL AND mf.route <> 'NONE' AND by_id.planned_start IS NOT NULL),
    c AS (SELECT *, {sf.norm('file_id')} AS cfid
          FROM {sf.distinct_copies('location IS NOT NULL AND created_at IS NOT NULL')}),
    d AS (SELECT c.*, (epoch_us(c.created_at) - epoch_us(fs.planned_start)) / 3.6e9 AS delay_h
          FROM c JOIN fs ON c.cfid = fs.fid)
    SELECT {sf.server('dump_name')} AS server, {sf.tier('location')} AS tier, count(*) AS copies,
      avg(delay_h) AS avg_delay_hours, max(delay_h) AS max_delay_hours,
      sum(CASE WHEN delay_h > 24 THEN 1 ELSE 0 END) AS late_copies
    FROM d GROUP BY ALL"""
)


def transfer_gaps_by_storage(spark: SparkSession, root: str) -> DataFrame:
    """Per storage device and day: copies, late ones, and high quality ones without a proxy."""
    return audits.transfer_gaps_by_storage(_t(spark, root, FILES), _t(spark, root, LOCATIONS), _t(spark, root, TASKS))


TRANSFER_GAPS_BY_STORAGE_SQL = f"""
    WITH t AS (SELECT {sf.server('dump_name')} AS srv, {sf.norm('id')} AS tid, {sf.clean('title')} AS tkey,
               planned_start, dump_name, line_no FROM planned_tasks),
    by_id AS {sf.last_row('t', 'tid', "tid <> ''", 'srv')},
    by_title AS {sf.last_row('t', 'tkey', "tkey <> ''", 'srv')},
    f AS (SELECT {sf.server('dump_name')} AS srv, {sf.norm('id')} AS nid, {sf.guid('file_name')} AS fguid,
          {sf.clean('file_name')} AS cname, dump_name, line_no FROM result_files),
    ff AS {sf.first_row('f', 'nid', 'srv')},
    starts AS (SELECT ff.srv, nid, CASE WHEN g.tid IS NOT NULL THEN g.planned_start ELSE ti.planned_start END AS start
               FROM ff LEFT JOIN by_id g ON ff.srv = g.srv AND fguid = g.tid
               LEFT JOIN by_title ti ON ff.srv = ti.srv AND cname = ti.tkey),
    c AS (SELECT *, {sf.server('dump_name')} AS srv, {sf.norm('file_id')} AS fid, {sf.tier('location')} AS tier
          FROM {sf.distinct_copies()}),
    low AS (SELECT DISTINCT srv, fid FROM c WHERE tier = 'BAIXA')
    SELECT storage, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS copies,
      count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(start) > 86400000000) AS late,
      count(*) FILTER (WHERE tier = 'ALTA' AND c.fid IS NOT NULL AND low.fid IS NULL) AS no_proxy
    FROM c LEFT JOIN starts s ON c.srv = s.srv AND c.fid = s.nid
    LEFT JOIN low ON c.srv = low.srv AND c.fid = low.fid GROUP BY ALL"""
