"""DuckDB SQL fragments that restate the column rules independently.

The reference SQL of each job is composed from these, so that a DuckDB query
over the same Parquet tables (registered as views under their names) states
what the job must return. They mirror the rules in ``reelcheck.functions``.
"""

from __future__ import annotations

from reelcheck.functions.paths import (
    HIGH_QUALITY_MARKERS,
    LOW_QUALITY_MARKERS,
    WORKFLOW_SEGMENTS,
)
from reelcheck.functions.text import (
    DECIMAL_NUMBER_PATTERN,
    GUID_PATTERN,
    TITLE_EXTENSIONS,
    WHITESPACE_CLASS,
)

BS = "chr(92)"


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(x: str) -> str:
    """Outer white space removed."""
    ws = WHITESPACE_CLASS
    return f"regexp_replace({x}, {q(f'^{ws}+|{ws}+$')}, '', 'g')"


def norm(x: str) -> str:
    """A key lower-cased and stripped."""
    return strip(f"lower({x})")


def clean(x: str) -> str:
    """The title key of a name or title."""
    inner = f"lower({x})"
    for ext in TITLE_EXTENSIONS:
        inner = f"replace({inner}, {q(ext)}, '')"
    return f"(CASE WHEN {x} IS NULL THEN '' ELSE {strip(inner)} END)"


def guid(x: str) -> str:
    """The first GUID in the lower-cased text, or NULL."""
    return (
        f"(CASE WHEN regexp_matches(lower({x}), {q(GUID_PATTERN)}) "
        f"THEN regexp_extract(lower({x}), {q(GUID_PATTERN)}) END)"
    )


def num(x: str) -> str:
    """Text as a finite decimal number, or NULL."""
    s = strip(x)
    return (
        f"(CASE WHEN regexp_matches({s}, {q(DECIMAL_NUMBER_PATTERN)}) "
        f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def size(x: str) -> str:
    """Size text as bytes, 0 when it cannot be read."""
    return f"coalesce({num(x)}, 0.0)"


def tier(x: str) -> str:
    """Quality tier of a stored path."""
    low = " OR ".join(f"contains(lower({x}), {q(m)})" for m in LOW_QUALITY_MARKERS)
    high = " OR ".join(f"contains(lower({x}), {q(m)})" for m in HIGH_QUALITY_MARKERS)
    return (
        f"(CASE WHEN {x} IS NULL THEN 'OUTRA' WHEN {low} THEN 'BAIXA' WHEN {high} THEN 'ALTA' "
        f"WHEN contains(lower({x}), 'mp4') AND contains(lower({x}), 'live') THEN 'ALTA' "
        f"ELSE 'OUTRA' END)"
    )


def segments(x: str) -> str:
    """Path segments split on both slashes."""
    return f"string_split_regex({x}, '[\\\\/]')"


def workflow(x: str) -> str:
    """Workflow of a path's folders."""
    segs = segments(x)
    names = ", ".join(q(s) for s in WORKFLOW_SEGMENTS)
    hits = f"list_filter({segs}[1:len({segs}) - 1], lambda s: lower(s) IN ({names}))"
    return f"coalesce(upper({hits}[1]), 'OUTRA')"


def codec(x: str) -> str:
    """Codec of a path's file name."""
    last = f"replace(lower({segments(x)}[-1]), '.riptmp', '')"
    return (
        f"(CASE WHEN {x} IS NULL THEN 'OUTRO' WHEN ends_with({last}, '.mp4') THEN 'MP4' "
        f"WHEN ends_with({last}, '.mxf') THEN 'MXF' ELSE 'OUTRO' END)"
    )


def server(x: str) -> str:
    """Snapshot name without its final date."""
    return f"regexp_replace({x}, '-[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$', '')"


def _tc_value(x: str) -> str:
    parts = f"string_split(replace({strip(x)}, ':', ';'), ';')"
    n = f"len({parts})"
    p = [num(f"{parts}[{i}]") for i in range(1, 5)]
    x3 = f"{parts}[3]"
    sub = f"string_split({x3}, '.')"
    first, second = num(f"{sub}[1]"), num(f"{sub}[2]")
    four = f"({p[0]} * 3600 + {p[1]} * 60 + {p[2]} + {p[3]} / 100)"
    s3 = f"(CASE WHEN contains({x3}, '.') THEN {first} + {second} / 100 ELSE {p[2]} END)"
    three = f"({p[0]} * 3600 + {p[1]} * 60 + {s3})"
    value = f"(CASE WHEN {n} = 4 THEN {four} WHEN {n} = 3 THEN {three} END)"
    return value


def seconds(x: str) -> str:
    """Timecode text to seconds, 0 when it cannot be read."""
    value = _tc_value(x)
    return (
        f"coalesce(CASE WHEN isfinite({value}) THEN {value} END, 0.0)"
    )


def size_label(x: str) -> str:
    """Bytes as the report's gigabyte text."""
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = 0 THEN '0 GB' "
        f"ELSE replace(printf('%.2f', {x} / 1073741824.0), '.', ',') || ' GB' END)"
    )


def duration_label(x: str) -> str:
    """Seconds as the report's duration text."""
    s = f"CAST(round_even({x}, 0) AS BIGINT)"
    h = f"CAST(floor({s} / 3600) AS BIGINT)"
    m = f"CAST(floor((({s} % 3600) + 3600) % 3600 / 60) AS BIGINT)"
    sec = f"((({s} % 60) + 60) % 60)"
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = 0 THEN '0 seg' "
        f"WHEN {h} > 0 THEN CAST({h} AS VARCHAR) || CASE WHEN {h} = 1 THEN ' hora' ELSE ' horas' END "
        f"|| CASE WHEN {m} > 0 THEN ' e ' || CAST({m} AS VARCHAR) || ' min' ELSE '' END "
        f"WHEN {m} > 0 THEN CAST({m} AS VARCHAR) || ' min' "
        f"ELSE CAST({sec} AS VARCHAR) || ' seg' END)"
    )


SNAPSHOT_ORDER = ("dump_name", "line_no")
DUMP_ORDER = ("dump_name", "member", "line_no")


def _order(order, desc: bool = False) -> str:
    return ", ".join(f"{c} DESC" if desc else c for c in order)


def last_row(
    table: str, key: str, where: str = "TRUE", extra_partition: str = "", order=SNAPSHOT_ORDER
) -> str:
    """Rows of ``table`` that are last per key in load order."""
    part = f"{extra_partition}, {key}" if extra_partition else key
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {part} ORDER BY {_order(order, True)}) AS _rn "
        f"FROM {table} WHERE {where}) WHERE _rn = 1)"
    )


def first_row(table: str, key: str, extra_partition: str = "", order=SNAPSHOT_ORDER) -> str:
    """Rows of ``table`` that are first per key in load order."""
    part = f"{extra_partition}, {key}" if extra_partition else key
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {part} ORDER BY {_order(order)}) AS _rn FROM {table}) WHERE _rn = 1)"
    )


SOURCE_TABLES = {
    "files": "result_files",
    "locations": "file_locations",
    "jobs": "capture_jobs",
    "tasks": "planned_tasks",
}


def report_ctes(
    scope: str = "", where_files: str = "TRUE", tables=None, order=SNAPSHOT_ORDER
) -> str:
    """CTEs ``f_first``, ``by_id``, ``by_title``, ``jobs_last``, ``matched``, ``summary``, ``assembled``.

    ``scope`` is an optional column expression (such as the server) computed on
    every table and added to every key.
    """
    sc = f"{scope} AS scope, " if scope else "NULL AS scope, "
    sp = "scope" if scope else ""
    tb = {**SOURCE_TABLES, **(tables or {})}
    oc = ", ".join(order)

    def on(a: str, b: str) -> str:
        return f"{a}.scope IS NOT DISTINCT FROM {b}.scope AND "

    return f"""
f AS (SELECT {sc}*, {norm('id')} AS nid, {clean('file_name')} AS cname, {guid('file_name')} AS fguid
      FROM {tb['files']} WHERE {where_files}),
f_first AS {first_row('f', 'nid', sp, order)},
t AS (SELECT {sc}{norm('id')} AS tid, {norm('job_id')} AS tjob, duration_tc, title,
      {clean('title')} AS tkey, {oc} FROM {tb['tasks']}),
by_id AS {last_row('t', 'tid', "tid <> ''", sp, order)},
by_title AS {last_row('t', 'tkey', "tkey <> ''", sp, order)},
j AS (SELECT {sc}{norm('id')} AS jid, job_status, {oc} FROM {tb['jobs']}),
jobs_last AS {last_row('j', 'jid', 'TRUE', sp, order)},
matched AS (
  SELECT x.*,
    CASE WHEN g.tid IS NOT NULL THEN 'GUID' WHEN ti.tkey IS NOT NULL THEN 'TITLE' ELSE 'NONE' END AS route,
    CASE WHEN g.tid IS NOT NULL THEN g.tid ELSE ti.tid END AS mtask,
    CASE WHEN g.tid IS NOT NULL THEN g.tjob ELSE ti.tjob END AS mjob,
    CASE WHEN g.tid IS NOT NULL THEN g.duration_tc ELSE ti.duration_tc END AS mdur
  FROM f_first x
  LEFT JOIN by_id g ON {on('x', 'g')}x.fguid = g.tid
  LEFT JOIN by_title ti ON {on('x', 'ti')}x.cname = ti.tkey AND x.cname <> ''),
status AS (
  SELECT m.*, jl.job_status AS jstatus,
    CASE WHEN route = 'NONE' THEN 'DESCONHECIDO' WHEN jl.job_status = 'Completed' THEN 'FINALIZADO'
         ELSE 'PENDENTE' END AS status,
    CASE WHEN route = 'NONE' THEN 0.0 ELSE {seconds('m.mdur')} END AS duration_s
  FROM matched m LEFT JOIN jobs_last jl ON {on('m', 'jl')}m.mjob = jl.jid),
l AS (SELECT {sc}{norm('file_id')} AS fid, location, {size('file_size')} AS sz,
      {tier('location')} AS tier, {oc} FROM {tb['locations']}),
summary AS (
  SELECT scope, fid,
    first(location ORDER BY {oc}) FILTER (WHERE tier = 'ALTA') AS alta,
    first(location ORDER BY {oc}) FILTER (WHERE tier = 'BAIXA') AS baixa,
    max(sz) AS sz
  FROM l WHERE fid IS NOT NULL GROUP BY scope, fid),
assembled AS (
  SELECT s.scope, s.nid AS id, s.file_name, su.alta AS alta_path, su.baixa AS baixa_path,
    coalesce(su.sz, 0.0) AS size_bytes, s.duration_s, s.status, s.route, s.mtask, s.mjob,
    s.jstatus, s.dump_name, s.line_no, s.fguid, s.cname
  FROM status s LEFT JOIN summary su ON {on('s', 'su')}s.nid = su.fid)
"""


def report_select(src: str = "assembled", scope_col: str = "") -> str:
    """The seven report columns from an assembled relation."""
    lead = f"{scope_col}, " if scope_col else ""
    return (
        f"SELECT {lead}id, file_name AS nome_do_arquivo, alta_path AS local_alta_qualidade, "
        f"baixa_path AS local_baixa_qualidade, {size_label('size_bytes')} AS tamanho, "
        f"{duration_label('duration_s')} AS duracao, status FROM {src}"
    )


def timecode_reason(x: str) -> str:
    """Why a timecode reads as 0 without being a valid zero, else NULL."""
    text = strip(x)
    parts = f"string_split(replace({text}, ':', ';'), ';')"
    n = f"len({parts})"
    p = [num(f"{parts}[{i}]") for i in range(1, 5)]
    x3 = f"{parts}[3]"
    sub = f"string_split({x3}, '.')"
    first, second = num(f"{sub}[1]"), num(f"{sub}[2]")
    s3_ok = (
        f"(CASE WHEN contains({x3}, '.') THEN {first} IS NOT NULL AND {second} IS NOT NULL "
        f"ELSE {p[2]} IS NOT NULL END)"
    )
    ok = (
        f"(CASE WHEN {n} = 4 THEN {p[0]} IS NOT NULL AND {p[1]} IS NOT NULL AND {p[2]} IS NOT NULL "
        f"AND {p[3]} IS NOT NULL ELSE {p[0]} IS NOT NULL AND {p[1]} IS NOT NULL AND {s3_ok} END)"
    )
    return (
        f"(CASE WHEN {text} IS NULL OR {text} = '' THEN 'MISSING' "
        f"WHEN {n} NOT IN (3, 4) THEN 'PARTS' WHEN NOT {ok} THEN 'NUMBER' "
        f"WHEN NOT isfinite({_tc_value(x)}) THEN 'NUMBER' END)"
    )


def storage_root(x: str) -> str:
    """Storage root of a path: UNC host, drive, or ''."""
    unc = q(r"^\\\\[^\\/]*")
    drive = q(r"^[A-Za-z]:")
    return (
        f"(CASE WHEN regexp_matches({x}, {unc}) THEN regexp_extract({x}, {unc}) "
        f"WHEN regexp_matches({x}, {drive}) THEN regexp_extract({x}, {drive}) ELSE '' END)"
    )


def top_folder(x: str) -> str:
    """First folder after the storage root, lower-cased."""
    rest = f"substr({x}, length({storage_root(x)}) + 1)"
    segs = f"list_filter(string_split_regex({rest}, '[\\\\/]'), lambda s: s <> '')"
    return f"lower(coalesce({segs}[1], ''))"


def row_match_ctes() -> str:
    """CTEs over every file row: ``m`` (matches of both routes) and ``mj`` (with job status)."""
    return f"""
t AS (SELECT {norm('id')} AS tid, {norm('job_id')} AS tjob, duration_tc, title,
      {clean('title')} AS tkey, planned_start, channel AS pch, dump_name, line_no FROM planned_tasks),
by_id AS {last_row('t', 'tid', "tid <> ''")},
by_title AS {last_row('t', 'tkey', "tkey <> ''")},
j AS (SELECT {norm('id')} AS jid, job_status, dump_name, line_no FROM capture_jobs),
jobs_last AS {last_row('j', 'jid')},
fm AS (SELECT dump_name, line_no, file_name, {norm('id')} AS nid, {guid('file_name')} AS fguid,
       {clean('file_name')} AS cname FROM result_files),
m AS (
  SELECT fm.*, g.tid AS g_tid, g.tjob AS g_job, ti.tkey IS NOT NULL AS t_hit, ti.tid AS t_tid,
    ti.tjob AS t_job,
    CASE WHEN g.tid IS NOT NULL THEN 'GUID' WHEN ti.tkey IS NOT NULL THEN 'TITLE' ELSE 'NONE' END AS route,
    CASE WHEN g.tid IS NOT NULL THEN g.tid ELSE ti.tid END AS task_id,
    CASE WHEN g.tid IS NOT NULL THEN g.tjob ELSE ti.tjob END AS job_id,
    CASE WHEN g.tid IS NOT NULL THEN g.duration_tc ELSE ti.duration_tc END AS duration_tc
  FROM fm LEFT JOIN by_id g ON fm.fguid = g.tid
  LEFT JOIN by_title ti ON fm.cname = ti.tkey AND fm.cname <> ''),
mj AS (
  SELECT m.*, jl.job_status,
    CASE WHEN route = 'NONE' THEN 'DESCONHECIDO' WHEN jl.job_status = 'Completed' THEN 'FINALIZADO'
         ELSE 'PENDENTE' END AS status
  FROM m LEFT JOIN jobs_last jl ON m.job_id = jl.jid)
"""


def distinct_copies(where: str = "TRUE") -> str:
    """One copy row per (dump_name, line_no)."""
    return f"(SELECT DISTINCT ON (dump_name, line_no) * FROM file_locations WHERE {where})"


def judged_sql() -> str:
    """CTEs ``pairs`` and ``judged``: copies whose pair has rules, with ``misrouted``."""
    return f"""
pairs AS (SELECT upper(workflow) AS pw, upper(codec) AS pc, list(DISTINCT lower(allowed_dir)) AS dirs
          FROM routing_rules GROUP BY ALL),
wc AS (SELECT *, {workflow('location')} AS wf, {codec('location')} AS cd
       FROM {distinct_copies('location IS NOT NULL')}),
judged AS (SELECT wc.*, NOT list_bool_or(list_transform(dirs, lambda d: contains(lower(location), d)))
           AS misrouted FROM wc JOIN pairs ON wc.wf = pairs.pw AND wc.cd = pairs.pc)
"""


# Reading unloaded lines -----------------------------------------------------------

NULL_TOKEN_LIST = (
    "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', "
    "'#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
REPORT_PREFIXES = ("JobResultFiles", "JobResultFileLocations", "Jobs", "PlannedTasks")


def unl_ctes(prefixes=REPORT_PREFIXES, all_members: bool = False) -> str:
    """CTEs ``names``, ``flags``, ``pick``, ``dd`` (decoded), ``uw`` (widths), ``uc`` (classified).

    ``uc`` has tbl, dump_name, member, line_no, raw, split, reason (NULL when
    kept, '' when blank, else UTF8 or WIDE), out_width and fields.
    """
    flags = ", ".join(
        f"bool_or(starts_with(fname, {q(p)}) AND ends_with(fname, '.unl')) AS f{i}"
        for i, p in enumerate(prefixes)
    )
    picks = " UNION ALL ".join(
        f"SELECT member, {q(p)} AS tbl FROM names, flags WHERE starts_with(fname, "
        f"CASE WHEN f{i} THEN {q(p)} ELSE {q(p.lower())} END) AND ends_with(fname, '.unl')"
        for i, p in enumerate(prefixes)
    )
    if all_members:
        picks = "SELECT member, regexp_replace(fname, '\\.unl$', '') AS tbl FROM names"
    return f"""
names AS (SELECT DISTINCT member, regexp_extract(member, '([^\\\\]*)$', 1) AS fname FROM dump_lines),
flags AS (SELECT {flags} FROM names),
pick AS ({picks}),
d0 AS (SELECT dump_name, member, line_no, raw, try(decode(raw)) AS t0 FROM dump_lines
       WHERE member IN (SELECT member FROM pick)),
d1 AS (SELECT *, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t1 FROM d0),
dd AS (SELECT dump_name, member, line_no, raw, t0 IS NOT NULL AS valid,
         CASE WHEN ends_with(t1, chr(13)) THEN left(t1, length(t1) - 1) ELSE t1 END AS text FROM d1),
ds AS (SELECT *, string_split(text, '|') AS split FROM dd),
uw AS (SELECT dump_name, member, arg_min(len(split), line_no) AS width,
         arg_min(split[-1] = '', line_no) AS drop_last
       FROM ds WHERE valid AND text <> '' GROUP BY dump_name, member),
uc AS (SELECT pick.tbl, ds.dump_name, ds.member, ds.line_no, ds.raw, ds.split,
         CASE WHEN NOT ds.valid THEN 'UTF8' WHEN ds.text = '' THEN ''
              WHEN len(ds.split) > uw.width THEN 'WIDE' END AS reason,
         uw.width - CAST(uw.drop_last AS INTEGER) AS out_width,
         list_transform(list_resize(ds.split, greatest(uw.width - CAST(uw.drop_last AS INTEGER), 0)),
           lambda f: CASE WHEN f IN ({NULL_TOKEN_LIST}) THEN NULL ELSE f END) AS fields
       FROM ds JOIN pick ON ds.member = pick.member
       LEFT JOIN uw ON ds.dump_name = uw.dump_name AND ds.member = uw.member)
"""


def bound(table: str, positions: dict[str, int]) -> str:
    """Kept lines of one scanned table with the named field positions."""
    cols = ", ".join(f"fields[{i + 1}] AS {name}" for name, i in positions.items())
    return f"(SELECT dump_name, member, line_no, {cols} FROM uc WHERE reason IS NULL AND tbl = {q(table)})"
