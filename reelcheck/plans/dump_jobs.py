"""Jobs over raw snapshot lines, the schema catalogue and snapshot files.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables.
Jobs that write files put them in a new folder under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcheck.functions import snapshot_date, utc_midnight_micros
from reelcheck.operators import pseudonyms
from reelcheck.operators import report as rep
from reelcheck.operators.matching import recording_status
from reelcheck.plans import sql_fragments as sf
from reelcheck.sources import catalog, recovery, snapshots, unl
from reelcheck.sources.report_files import read_report, report_write as write_report
from reelcheck.sources.scratch import scratch_path, stored
from reelcheck.sources.tables import (
    DUMP_LINES,
    FILES,
    JOBS,
    LOCATIONS,
    TABLE_COLUMNS,
    TASKS,
    read_sources,
    read_table,
    with_load_order,
)

DUMP_ORDER = ("dump_name", "member", "line_no")

# Field positions the report reads from each unloaded table.
FILE_POSITIONS = {"id": 0, "file_name": 1}
LOCATION_POSITIONS = {"file_size": 1, "file_id": 2, "location": 4}
JOB_POSITIONS = {"id": 0, "job_status": 8}
TASK_POSITIONS = {"id": 0, "duration_tc": 3, "job_id": 5, "title": 11}
REPORT_POSITIONS = {
    "JobResultFiles": FILE_POSITIONS,
    "JobResultFileLocations": LOCATION_POSITIONS,
    "Jobs": JOB_POSITIONS,
    "PlannedTasks": TASK_POSITIONS,
}


def _lines(spark, root) -> DataFrame:
    return read_table(spark, root, DUMP_LINES)


def bind(scan: DataFrame, table: str, positions: dict[str, int]) -> DataFrame:
    """Name positional fields of one scanned table; positions beyond a line's width are NULL."""
    return scan.filter(F.col("table") == table).select(
        "dump_name",
        "member",
        "line_no",
        *[F.get(F.col("fields"), i).alias(name) for name, i in positions.items()],
    )


def unl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines of the four source tables from all snapshots as positional fields."""
    return unl.unl_scan(_lines(spark, root))


def unl_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines set aside: invalid UTF-8 or wider than their member."""
    return unl.unl_rejects(_lines(spark, root))


def recovered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines read again by their table's column types, where only one reading fits."""
    return recovery.recovered_lines(unl.unl_rejects(_lines(spark, root)), read_table(spark, root, TABLE_COLUMNS))


def input_check(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines per source table; fails when files or locations have none."""
    counts = unl.input_counts(unl.unl_scan(_lines(spark, root)))
    unl.check_inputs(counts)
    return spark.createDataFrame(counts, "table string, rows bigint, required boolean")


def union_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Planned-task lines of all snapshots, padded with NULL to the widest member."""
    scan = unl.unl_scan(_lines(spark, root), ("PlannedTasks",))
    widest = scan.agg(F.max(F.size("fields")).alias("w")).first()["w"] or 0
    pad = F.array_repeat(F.lit(None).cast("string"), F.lit(widest))
    return scan.select(
        "dump_name", "member", "line_no", F.slice(F.concat("fields", pad), 1, widest).alias("fields")
    )


def bind_columns(spark: SparkSession, root: str) -> DataFrame:
    """Planned-task lines with the fields the report reads named."""
    scan = unl.unl_scan(_lines(spark, root), ("PlannedTasks",))
    return bind(scan, "PlannedTasks", TASK_POSITIONS)


def report_from_scan(scan: DataFrame) -> DataFrame:
    """The recording report on scanned UNL lines, in load order (snapshot, member, line)."""
    def table(name, positions):
        return with_load_order(bind(scan, name, positions), DUMP_ORDER)

    return rep.recording_report(*[table(name, positions) for name, positions in REPORT_POSITIONS.items()])


def lines_for_report(
    lines: DataFrame, scan: Callable[[DataFrame], DataFrame] = unl.scan_classified
) -> tuple[DataFrame, DataFrame]:
    """Scanned lines and rejects of the report's tables, decoded once and stored.

    Of a scanned line only the fields that the report reads are kept, the others
    are NULL; of a reject, its bytes.
    """
    read = F.lit(None).cast("array<int>")
    for name, positions in REPORT_POSITIONS.items():
        read = F.when(F.col("table") == name, F.array(*map(F.lit, positions.values()))).otherwise(read)
    fields = unl.null_tokens_applied(unl.padded_fields(F.col("split"), F.col("out_width")))
    is_kept = F.col("reason").isNull()
    both = stored(
        scan(lines)
        .filter(is_kept | (F.col("reason") != ""))
        .select(
            "table",
            *DUMP_ORDER,
            "reason",
            F.when(is_kept, F.transform(fields, lambda x, i: F.when(F.array_contains(read, i), x))).alias("fields"),
            F.when(~is_kept, F.col("raw")).alias("raw"),
        ),
        "report-lines",
    )
    return both.filter(is_kept).drop("reason", "raw"), unl.rejected_scan_rows(both)


def report_from_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Raw snapshot lines to the written report.

    Fails before writing anything when files or locations are empty. Rejected
    lines are written to ``<out_dir>/rejects`` (Parquet) and the report to
    ``<out_dir>/report.csv``; the report is returned as read back.
    """
    spark = lines.sparkSession
    scan, rejects = lines_for_report(lines)
    unl.check_inputs(unl.input_counts(scan))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    written = write_report(report_from_scan(scan), f"{out_dir}/report.csv").first()["path"]
    back = read_report(spark, written)
    return back.select(
        *[F.col(f"`{h}`").alias(c) for h, c in zip(rep.REPORT_HEADERS, rep.REPORT_COLUMNS, strict=True)]
    )


def report_from_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Raw unloaded lines of all snapshots to the seven-column report, saved and read back."""
    return report_from_lines(_lines(spark, root), scratch_path(spark, "report_from_dumps"))


def report_from_dump_folders(spark: SparkSession, root: str) -> DataFrame:
    """Dump folders (``<snapshot>/unl/<Table>.unl``) under ``root`` to the report, saved and read back."""
    from reelcheck.sources.unl_files import read_unl_files

    return report_from_lines(read_unl_files(spark, root), scratch_path(spark, "report_from_dump_folders"))


def null_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per source table, position and token: fields the reader turns into NULL."""
    return unl.null_token_profile(_lines(spark, root))


def dump_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot member: lines, blank lines, widths, BOM, line ends, invalid bytes."""
    return unl.dump_inventory(_lines(spark, root))


def width_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose field count does not fit the catalogue of their snapshot."""
    return catalog.width_mismatch(_lines(spark, root), read_table(spark, root, TABLE_COLUMNS))


def snapshot_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: its date, first arrival, lag in hours, and whether it arrived out of order.

    The out-of-order test runs over one row per snapshot date (a bounded
    calendar), not over lines or snapshots.
    """
    snaps = _lines(spark, root).groupBy("dump_name").agg(F.min("arrived_at").alias("arrived_at"))
    snaps = snaps.withColumn("snapshot_date", snapshot_date("dump_name"))
    per_day = snaps.groupBy(F.col("snapshot_date").alias("d")).agg(F.min("arrived_at").alias("first"))
    later = Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("later_first", F.min("first").over(later))
    lag = (F.unix_micros(F.col("arrived_at")) - utc_midnight_micros("snapshot_date")) / 3.6e9
    return snaps.join(per_day, F.col("snapshot_date") == F.col("d"), "left").select(
        "dump_name",
        "snapshot_date",
        "arrived_at",
        lag.alias("lag_hours"),
        F.coalesce(F.col("later_first") < F.col("arrived_at"), F.lit(False)).alias("out_of_order"),
    )


def schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """User tables of each snapshot with their columns in order."""
    return catalog.schema_catalog(read_table(spark, root, TABLE_COLUMNS))


def schema_ddl(spark: SparkSession, root: str) -> DataFrame:
    """One schema text per snapshot and user table."""
    return catalog.schema_ddl(catalog.schema_catalog(read_table(spark, root, TABLE_COLUMNS)))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose definition differs between snapshots."""
    return catalog.schema_drift(read_table(spark, root, TABLE_COLUMNS))


def unl_unload(spark: SparkSession, root: str) -> DataFrame:
    """Capture jobs unloaded to UNL text files in load order; the written lines read back."""
    jobs = read_table(spark, root, JOBS)
    path = scratch_path(spark, "unl_unload") + "/Jobs.unl"
    snapshots.unl_unload(jobs, path, ("dump_name", "line_no"))
    return spark.read.option("lineSep", snapshots.CRLF).text(path).select(F.col("value").alias("line"))


# Capture-database table each loaded table came from; an exported snapshot
# names its files after these, as the capture servers' own unloads do.
SOURCE_TABLE_NAMES = {
    FILES: "JobResultFiles",
    LOCATIONS: "JobResultFileLocations",
    JOBS: "Jobs",
    TASKS: "PlannedTasks",
}


def dump_export(spark: SparkSession, root: str) -> DataFrame:
    """The four source tables unloaded into a new snapshot; the manifest."""
    tables = {source: read_table(spark, root, name) for name, source in SOURCE_TABLE_NAMES.items()}
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    return snapshots.dump_export(spark, tables, scratch_path(spark, "dump_export"), "export", today)


def shareable_snapshot(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Copy the capture tables under pseudonyms into a snapshot that gives the same audit.

    Returns the copied file rows with their match and status. The same ``secret``
    gives the same pseudonyms; without one, a new secret is made and forgotten. The
    manifest, with a reason for each table that fails, lies in the snapshot's folder.
    """
    sources = read_sources(spark, root)
    copies = pseudonyms.shareable(sources, secret or secrets.token_bytes(32)).map(lambda df: stored(df, "shareable-table"))
    tables = dict(zip(SOURCE_TABLE_NAMES.values(), (copies.files, copies.locations, copies.jobs, copies.tasks), strict=True))
    folder, today = scratch_path(spark, "shareable_snapshot"), dt.datetime.now(dt.timezone.utc).date().isoformat()
    manifest = snapshots.export_tables(spark, tables, folder, "shared", today)
    manifest.coalesce(1).write.option("header", "true").csv(f"{folder}/shared-{today}/manifest")
    names = copies.files.select("dump_name", "line_no", "id", "file_name").distinct()
    status = recording_status(copies.files, copies.tasks, copies.jobs).drop("task_id").distinct()
    return names.join(status, ["dump_name", "line_no"]).select(
        "dump_name", "line_no", "id", "file_name", "route", "status", "duration_s"
    )


def report_write(spark: SparkSession, root: str) -> DataFrame:
    """The recording report saved as CSV with a header; the path and row count."""
    from reelcheck.plans.report_jobs import recording_report

    target = scratch_path(spark, "report_write") + "/report.csv"
    return write_report(recording_report(spark, root), target)


# Reference SQL (DuckDB, tables registered as views under their names).

SCHEMA_CATALOG_SQL = (
    "SELECT dump_name, table_name, ordinal_position, column_name, data_type, char_max_length "
    "FROM table_columns WHERE table_type = 'TABLE'"
)

SCHEMA_DDL_SQL = """
WITH c AS (SELECT DISTINCT dump_name, table_name, ordinal_position,
  '  ' || column_name || ' ' || data_type ||
  CASE WHEN char_max_length > 0 THEN '(' || CAST(char_max_length AS VARCHAR) || ')' ELSE '' END
  || ',' AS line FROM table_columns WHERE table_type = 'TABLE')
SELECT dump_name, table_name,
  '{ SCHEMA AUTOMATICO PARA: ' || table_name || ' }' || chr(13) || chr(10) ||
  'create table ' || table_name || ' (' || chr(13) || chr(10) ||
  string_agg(line || chr(13) || chr(10), '' ORDER BY ordinal_position) || ');' || chr(13) || chr(10) AS ddl
FROM c GROUP BY dump_name, table_name
"""

SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT * FROM table_columns WHERE table_type = 'TABLE'),
per_table AS (SELECT table_name, count(DISTINCT dump_name) AS snapshots FROM c GROUP BY ALL),
per_pos AS (SELECT table_name, ordinal_position,
  count(DISTINCT (column_name, data_type, char_max_length)) AS defs,
  count(DISTINCT dump_name) AS present FROM c GROUP BY ALL)
SELECT p.table_name, p.ordinal_position,
  defs + CASE WHEN snapshots - present > 0 THEN 1 ELSE 0 END AS variants,
  snapshots, snapshots - present AS absent
FROM per_pos p JOIN per_table t USING (table_name)
WHERE defs + CASE WHEN snapshots - present > 0 THEN 1 ELSE 0 END > 1
"""

SNAPSHOT_ARRIVAL_LAG_SQL = """
WITH s AS (SELECT dump_name, min(arrived_at) AS arrived_at,
  CAST(right(dump_name, 10) AS DATE) AS snapshot_date FROM dump_lines GROUP BY dump_name)
SELECT a.dump_name, a.snapshot_date, a.arrived_at,
  (epoch_us(a.arrived_at) - epoch_us(CAST(a.snapshot_date AS TIMESTAMP))) / 3.6e9 AS lag_hours,
  EXISTS (SELECT 1 FROM s b WHERE b.snapshot_date > a.snapshot_date AND b.arrived_at < a.arrived_at)
    AS out_of_order
FROM s a
"""

DUMP_EXPORT_SQL = (
    "SELECT 'JobResultFiles' AS \"table\", count(*) AS rows, "
    "sum((coalesce(contains(id, '|'), false))::INT + (coalesce(contains(file_name, '|'), false))::INT"
    " + (coalesce(contains(dump_name, '|'), false))::INT) AS pipe_values, 'OK' AS status FROM result_files "
    "UNION ALL SELECT 'JobResultFileLocations', count(*), sum((coalesce(contains(id, '|'), false))::INT"
    " + (coalesce(contains(file_size, '|'), false))::INT + (coalesce(contains(file_id, '|'), false))::INT"
    " + (coalesce(contains(storage, '|'), false))::INT + (coalesce(contains(location, '|'), false))::INT"
    " + (coalesce(contains(dump_name, '|'), false))::INT), 'OK' FROM file_locations "
    "UNION ALL SELECT 'Jobs', count(*), sum((coalesce(contains(id, '|'), false))::INT"
    " + (coalesce(contains(name, '|'), false))::INT + (coalesce(contains(channel, '|'), false))::INT"
    " + (coalesce(contains(job_status, '|'), false))::INT"
    " + (coalesce(contains(start_timecode, '|'), false))::INT"
    " + (coalesce(contains(stop_timecode, '|'), false))::INT"
    " + (coalesce(contains(dump_name, '|'), false))::INT), 'OK' FROM capture_jobs "
    "UNION ALL SELECT 'PlannedTasks', count(*), sum((coalesce(contains(id, '|'), false))::INT"
    " + (coalesce(contains(channel, '|'), false))::INT + (coalesce(contains(duration_tc, '|'), false))::INT"
    " + (coalesce(contains(job_id, '|'), false))::INT + (coalesce(contains(title, '|'), false))::INT"
    " + (coalesce(contains(dump_name, '|'), false))::INT), 'OK' FROM planned_tasks"
)


UNL_SCAN_SQL = (
    "WITH " + sf.unl_ctes()
    + 'SELECT tbl AS "table", dump_name, member, line_no, fields FROM uc WHERE reason IS NULL'
)

UNL_REJECTS_SQL = (
    "WITH " + sf.unl_ctes()
    + "SELECT tbl AS \"table\", dump_name, member, line_no, reason, raw FROM uc "
    "WHERE reason IN ('UTF8', 'WIDE')"
)

INPUT_CHECK_SQL = (
    "WITH " + sf.unl_ctes()
    + """, want(tbl, required) AS (VALUES ('JobResultFiles', true), ('JobResultFileLocations', true),
                                     ('Jobs', false), ('PlannedTasks', false)),
    got AS (SELECT tbl, count(*) AS n FROM uc WHERE reason IS NULL GROUP BY tbl)
    SELECT want.tbl AS "table", coalesce(got.n, 0) AS rows, want.required
    FROM want LEFT JOIN got USING (tbl)"""
)

UNION_DUMPS_SQL = (
    "WITH " + sf.unl_ctes(("PlannedTasks",))
    + """, kept AS (SELECT * FROM uc WHERE reason IS NULL)
    SELECT dump_name, member, line_no,
      list_resize(fields, (SELECT max(len(fields)) FROM kept)) AS fields FROM kept"""
)

BIND_COLUMNS_SQL = (
    "WITH " + sf.unl_ctes(("PlannedTasks",))
    + "SELECT * FROM " + sf.bound("PlannedTasks", TASK_POSITIONS)
)

NULL_TOKEN_PROFILE_SQL = (
    "WITH " + sf.unl_ctes()
    + f""", cells AS (SELECT tbl, unnest(range(out_width)) AS position, split FROM uc
                      WHERE reason IS NULL)
    SELECT tbl AS "table", CAST(position AS INTEGER) AS position, split[position + 1] AS token,
      count(*) AS "values"
    FROM cells WHERE split[position + 1] IN ({sf.NULL_TOKEN_LIST}) GROUP BY ALL"""
)

WIDTH_MISMATCH_SQL = """
WITH d0 AS (SELECT dump_name, member, line_no, try(decode(raw)) AS t0 FROM dump_lines),
d1 AS (SELECT *, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t1 FROM d0),
dd AS (SELECT dump_name, member, line_no,
         CASE WHEN ends_with(t1, chr(13)) THEN left(t1, length(t1) - 1) ELSE t1 END AS text
       FROM d1 WHERE t0 IS NOT NULL),
lines AS (SELECT dump_name, member, line_no,
            lower(regexp_replace(regexp_extract(member, '([^\\\\]*)$', 1), '\\.unl$', '')) AS tkey,
            len(string_split(text, '|')) - CASE WHEN ends_with(text, '|') THEN 1 ELSE 0 END AS fields
          FROM dd WHERE text <> ''),
cat AS (SELECT dump_name, lower(table_name) AS tkey, CAST(count(DISTINCT ordinal_position) AS INTEGER)
          AS expected
        FROM table_columns WHERE table_type = 'TABLE' GROUP BY ALL)
SELECT l.dump_name, l.member, l.line_no, c.expected, CAST(l.fields AS INTEGER) AS fields
FROM lines l LEFT JOIN cat c ON l.dump_name = c.dump_name AND l.tkey = c.tkey
WHERE c.expected IS NULL OR l.fields <> c.expected
"""

REPORT_FROM_DUMPS_SQL = (
    "WITH " + sf.unl_ctes()
    + ", rf AS " + sf.bound("JobResultFiles", FILE_POSITIONS)
    + ", fl AS " + sf.bound("JobResultFileLocations", LOCATION_POSITIONS)
    + ", cj AS " + sf.bound("Jobs", JOB_POSITIONS)
    + ", pt AS " + sf.bound("PlannedTasks", TASK_POSITIONS)
    + ", "
    + sf.report_ctes(
        tables={"files": "rf", "locations": "fl", "jobs": "cj", "tasks": "pt"}, order=sf.DUMP_ORDER
    )
    + sf.report_select()
)

UNL_UNLOAD_SQL = (
    "SELECT concat_ws('|', "
    + ", ".join(
        f"coalesce(replace(replace(CAST({c} AS VARCHAR), chr(13), ''), chr(10), ' '), '')"
        for c in ("id", "name", "channel", "job_status", "start_timecode", "stop_timecode", "dump_name", "line_no")
    )
    + ") || '|' AS line FROM capture_jobs"
)

DUMP_INVENTORY_SQL = (
    "WITH " + sf.unl_ctes(all_members=True)
    + """, per AS (
      SELECT ds.*, CASE WHEN ds.valid THEN ds.text ELSE regexp_replace(CAST(ds.raw AS VARCHAR), '\\\\x0D$', '')
        END AS shown,
        CASE WHEN ds.valid THEN len(ds.split) ELSE len(string_split(CAST(ds.raw AS VARCHAR), '|')) END AS nf
      FROM ds)
    SELECT per.dump_name, per.member, count(*) AS lines,
      sum(CASE WHEN per.valid AND per.text = '' THEN 1 ELSE 0 END) AS blank_lines,
      CAST(any_value(uw.width - CAST(uw.drop_last AS INTEGER)) AS INTEGER) AS width,
      CAST(min(nf) FILTER (WHERE NOT (per.valid AND per.text = '')) AS INTEGER) AS min_fields,
      CAST(max(nf) FILTER (WHERE NOT (per.valid AND per.text = '')) AS INTEGER) AS max_fields,
      arg_min(hex(per.raw) LIKE 'EFBBBF%', per.line_no) AS has_bom,
      coalesce(bool_and(hex(per.raw) LIKE '%0D') FILTER (WHERE octet_length(per.raw) > 0), true) AS crlf,
      coalesce(bool_and(ends_with(shown, '|')) FILTER (WHERE NOT (per.valid AND per.text = '')), true)
        AS terminated,
      sum(CASE WHEN per.valid THEN 0 ELSE 1 END) AS invalid_utf8
    FROM per LEFT JOIN uw ON per.dump_name = uw.dump_name AND per.member = uw.member
    GROUP BY per.dump_name, per.member"""
)
