"""Audits over the loaded source tables.

Each audit answers one question a team asks when recordings go missing or
look wrong: where copies landed against the routing rules, which recordings
were lost, which keys collide, which values cannot be trusted. All of them are
grouping and join jobs; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import (
    clean_title,
    codec,
    decimal_number,
    extract_guid,
    normalize_key,
    quality_tier,
    server_of,
    size_bytes,
    storage_root,
    strip,
    timecode_reject_reason,
    top_folder,
    utc_date,
    workflow,
)
from reelcheck.functions.paths import TIER_HIGH, TIER_LOW, TIER_OTHER
from reelcheck.operators.keys import LOAD_ORDER, left_join, spread_key
from reelcheck.operators.locations import location_summary
from reelcheck.operators.lookups import dedupe_files, tasks_by_id, tasks_by_title
from reelcheck.operators.matching import (
    ROUTE_GUID,
    ROUTE_NONE,
    ROUTE_TITLE,
    STATUS_FINISHED,
    with_job_status,
    with_task_match,
)
from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored

COPY_KEY = ("dump_name", "line_no")
SERVER = ("server",)


def distinct_copies(locations: DataFrame, key: Sequence[str] = COPY_KEY) -> DataFrame:
    """One row per (dump_name, line_no): repeated deliveries of a line count once."""
    return locations.dropDuplicates(list(key))


def distinct_count_with_null(col: str):
    """Number of distinct values, counting NULL as one more value when present."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


# Routing -----------------------------------------------------------------------


def rules_by_pair(rules: DataFrame) -> DataFrame:
    """Allowed directories per (workflow, codec), upper-cased pair, lower-cased folders."""
    return rules.groupBy(
        F.upper("workflow").alias("rule_workflow"), F.upper("codec").alias("rule_codec")
    ).agg(F.collect_set(F.lower("allowed_dir")).alias("allowed_dirs"))


def routed_copies(locations: DataFrame, rules: DataFrame, key: Sequence[str] = COPY_KEY) -> DataFrame:
    """Distinct copies with a location, with ``workflow``, ``codec`` and ``misrouted``.

    ``misrouted`` is true when the copy's (workflow, codec) pair has rules and
    its lower-cased path contains none of their folders, false when it
    contains one, and NULL when the pair has no rule (not judged). The rule
    table is user input; it is broadcast only when its pair count is within
    the checked bound, else joined normally.
    """
    pairs = broadcast_if_small(rules_by_pair(rules), max_rows=100_000)
    copies = (
        distinct_copies(locations.filter(F.col("location").isNotNull()), key)
        .withColumn("workflow", workflow("location"))
        .withColumn("codec", codec("location"))
    )
    routed = copies.join(
        pairs,
        (F.col("workflow") == F.col("rule_workflow")) & (F.col("codec") == F.col("rule_codec")),
        "left",
    )
    lower_path = F.lower("location")
    allowed = F.exists("allowed_dirs", lambda d: lower_path.contains(d))
    return routed.withColumn("misrouted", ~allowed).drop("rule_workflow", "rule_codec", "allowed_dirs")


def judged_copies(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct copies with a location whose (workflow, codec) pair has rules."""
    return routed_copies(locations, rules).filter(F.col("misrouted").isNotNull())


def routing_audit(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Copies stored outside every directory allowed for their workflow and codec."""
    return (
        judged_copies(locations, rules)
        .filter("misrouted")
        .select(
            "dump_name",
            "line_no",
            normalize_key("file_id").alias("file_id"),
            "location",
            "workflow",
            "codec",
        )
    )


def misrouted_by_day(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Misrouted and judged copies per server, registration day and pair."""
    judged = judged_copies(locations, rules)
    return (
        judged.groupBy(
            server_of("dump_name").alias("server"),
            utc_date("created_at").alias("day"),
            "workflow",
            "codec",
        )
        .agg(
            F.sum(F.col("misrouted").cast("long")).alias("copies"),
            F.count(F.lit(1)).alias("judged"),
        )
        .filter(F.col("copies") > 0)
    )


def misrouted_files(assembled: DataFrame, locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Report rows with at least one misrouted copy, with counts and the first such path.

    One pass over the distinct copies gives, per file id, all its copies with a
    path, its misrouted ones and the first misrouted path in load order.
    """
    misrouted = F.coalesce(F.col("misrouted"), F.lit(False))
    per_file = (
        routed_copies(locations, rules)
        .groupBy(normalize_key("file_id").alias("mis_id"))
        .agg(
            F.sum(misrouted.cast("long")).alias("misrouted"),
            F.count(F.lit(1)).alias("copies"),
            F.min_by("location", F.when(misrouted, F.col(LOAD_ORDER))).alias("first_misrouted"),
        )
        .filter(F.col("misrouted") > 0)
    )
    rows = assembled.filter(F.col("id").isNotNull())
    return rows.join(per_file, F.col("id") == F.col("mis_id"), "inner").select(
        "id", "file_name", "misrouted", "copies", "first_misrouted", "status"
    )


# Copies and paths ----------------------------------------------------------------


def copy_stats(copies: DataFrame, *keys) -> DataFrame:
    """Copies, total bytes and distinct normalised file ids per key."""
    return copies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(size_bytes("file_size")).alias("total_bytes"),
        F.count_distinct(normalize_key("file_id")).alias("files"),
    )


def tier_storage_by_server(locations: DataFrame) -> DataFrame:
    """Copies, bytes and files per server and quality tier, each copy counted once."""
    copies = distinct_copies(locations)
    return copy_stats(
        copies, server_of("dump_name").alias("server"), quality_tier("location").alias("tier")
    )


def workflow_codec_matrix(locations: DataFrame) -> DataFrame:
    """Copies, bytes and files per workflow, codec and tier, each copy counted once."""
    copies = distinct_copies(locations)
    return copy_stats(
        copies,
        workflow("location").alias("workflow"),
        codec("location").alias("codec"),
        quality_tier("location").alias("tier"),
    )


def storage_by_folder(locations: DataFrame) -> DataFrame:
    """Copies, bytes and files per storage root and top folder of the copies with a path."""
    copies = distinct_copies(locations.filter(F.col("location").isNotNull()))
    return copy_stats(
        copies, F.lower(storage_root("location")).alias("root"), top_folder("location").alias("folder")
    )


def size_anomalies(locations: DataFrame) -> DataFrame:
    """Copies whose size text is missing, invalid, negative or zero (first that applies)."""
    text = strip("file_size")
    value = decimal_number("file_size")
    problem = (
        F.when(text.isNull() | (text == ""), F.lit("MISSING"))
        .when(value.isNull(), F.lit("INVALID"))
        .when(value < 0, F.lit("NEGATIVE"))
        .when(value == 0, F.lit("ZERO"))
    )
    return (
        distinct_copies(locations)
        .select(
            "dump_name",
            "line_no",
            normalize_key("file_id").alias("file_id"),
            "file_size",
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def shared_paths(locations: DataFrame) -> DataFrame:
    """Lower-cased paths claimed by at least two distinct normalised file ids."""
    return (
        locations.filter(F.col("location").isNotNull() & F.col("file_id").isNotNull())
        .withColumn("fid", normalize_key("file_id"))
        .groupBy(F.lower("location").alias("path"))
        .agg(
            F.count_distinct("fid").alias("files"),
            F.min_by("fid", LOAD_ORDER).alias("first_file_id"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("files") >= 2)
    )


def orphan_locations(locations: DataFrame, files: DataFrame) -> DataFrame:
    """Copies whose normalised file id is NULL or names no recorded file."""
    ids = files.select(normalize_key("id").alias("known_id")).filter(F.col("known_id").isNotNull()).distinct()
    copies = distinct_copies(locations).withColumn("fid", normalize_key("file_id"))
    copies = copies.withColumn("_k", spread_key(F.col("fid")))
    return copies.join(ids, F.col("_k") == F.col("known_id"), "left_anti").select(
        "dump_name",
        "line_no",
        F.col("fid").alias("file_id"),
        "location",
        "file_size",
        quality_tier("location").alias("tier"),
    )


def copy_count_distribution(files: DataFrame, locations: DataFrame) -> DataFrame:
    """How many recorded file ids have 0, 1, 2, ... stored copies with a path."""
    ids = files.select(normalize_key("id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    per_id = (
        distinct_copies(locations.filter(F.col("location").isNotNull()))
        .groupBy(normalize_key("file_id").alias("fid"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counted = ids.join(per_id, F.col("id") == F.col("fid"), "left").select(
        F.coalesce("n", F.lit(0)).cast("long").alias("copies")
    )
    return counted.groupBy("copies").agg(F.count(F.lit(1)).alias("files"))


def missing_proxy_copies(files: DataFrame, locations: DataFrame) -> DataFrame:
    """File ids with exactly one of a high quality and a low quality path."""
    ids = files.select(normalize_key("id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    summary = location_summary(locations)
    j = ids.join(summary, F.col("id") == F.col("file_id"), "inner")
    return j.filter(F.col("alta_path").isNull() != F.col("baixa_path").isNull()).select(
        "id",
        F.when(F.col("baixa_path").isNull(), F.lit("BAIXA")).otherwise(F.lit("ALTA")).alias("missing"),
        F.coalesce("alta_path", "baixa_path").alias("path"),
    )


# Keys and rows that disagree --------------------------------------------------------


def duplicate_file_ids(files: DataFrame) -> DataFrame:
    """Recorded file ids registered with at least two different names."""
    return (
        files.withColumn("nid", normalize_key("id"))
        .filter(F.col("nid").isNotNull())
        .groupBy(F.col("nid").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            distinct_count_with_null("file_name").alias("names"),
            F.min_by("file_name", LOAD_ORDER).alias("first_name"),
            F.count_distinct("dump_name").alias("snapshots"),
        )
        .filter(F.col("names") >= 2)
        .select("id", "rows", F.col("names").cast("long").alias("names"), "first_name", "snapshots")
    )


def conflicting_job_states(jobs: DataFrame) -> DataFrame:
    """Capture jobs whose rows carry at least two different statuses."""
    return (
        jobs.groupBy(normalize_key("id").alias("id"))
        .agg(
            distinct_count_with_null("job_status").cast("long").alias("statuses"),
            F.min_by("job_status", LOAD_ORDER).alias("first_status"),
            F.max_by("job_status", LOAD_ORDER).alias("last_status"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("statuses") >= 2)
    )


def timecode_rejects(tasks: DataFrame) -> DataFrame:
    """Planned tasks whose duration text cannot be read."""
    return (
        tasks.dropDuplicates(list(COPY_KEY))
        .select(
            "dump_name",
            "line_no",
            normalize_key("id").alias("id"),
            "duration_tc",
            timecode_reject_reason("duration_tc").alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def task_job_orphans(tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Tasks (last row per id) whose job id is empty or names no capture job."""
    t = tasks_by_id(tasks)
    known = jobs.select(normalize_key("id").alias("jid")).distinct()
    empty = F.col("job_id").isNull() | (F.col("job_id") == "")
    t = t.withColumn("_k", spread_key(F.col("job_id"), F.col("job_id") != "", F.xxhash64("id")))
    return t.join(known, F.col("_k") == F.col("jid"), "left_anti").select(
        "id",
        "job_id",
        "title",
        F.when(empty, F.lit("NO_JOB_ID")).otherwise(F.lit("UNKNOWN_JOB")).alias("reason"),
    )


def title_collisions(tasks: DataFrame, files: DataFrame) -> DataFrame:
    """Title keys shared by several task ids, the id matching keeps and the files it takes."""
    keyed = tasks.select(clean_title("title").alias("key"), normalize_key("id").alias("tid"))
    shared = (
        keyed.filter(F.col("key") != "")
        .groupBy("key")
        .agg(F.count_distinct("tid").alias("tasks"))
        .filter(F.col("tasks") >= 2)
    )
    chosen = tasks_by_title(tasks).select(F.col("clean_title").alias("ckey"), F.col("id").alias("chosen_id"))
    matched = (
        with_task_match(files, tasks)
        .filter(F.col("route") == ROUTE_TITLE)
        .groupBy(F.col("clean_name").alias("mkey"))
        .agg(F.count(F.lit(1)).alias("files"))
    )
    return (
        shared.join(chosen, F.col("key") == F.col("ckey"), "left")
        .join(matched, F.col("key") == F.col("mkey"), "left")
        .select(
            F.col("key").alias("clean_title"),
            "tasks",
            "chosen_id",
            F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        )
    )


def guid_title_conflicts(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """File rows whose GUID task and title task are two different tasks."""
    m = with_task_match(files.dropDuplicates(list(COPY_KEY)), tasks)
    conflict = (
        F.col("guid_task_id").isNotNull()
        & F.col("title_hit")
        & (F.col("title_task_id").isNull() | (F.col("title_task_id") != F.col("guid_task_id")))
    )
    return m.filter(conflict).select(
        "dump_name",
        "line_no",
        F.col("guid_task_id").alias("guid_task"),
        F.col("title_task_id").alias("title_task"),
        F.col("guid_job_id").alias("guid_job"),
        F.col("title_job_id").alias("title_job"),
    )


def match_route_counts(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """File rows per server and route; ``both_match`` counts GUID rows whose title also matched."""
    m = with_task_match(files, tasks)
    return m.groupBy(server_of("dump_name").alias("server"), "route").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(((F.col("route") == ROUTE_GUID) & F.col("title_hit")).cast("long")).alias("both_match"),
    )


def unmatched_files(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Report rows (first row per id) that match no planned task."""
    first = dedupe_files(files.select("id", "file_name", "dump_name", "line_no", LOAD_ORDER))
    return (
        with_task_match(first, tasks)
        .filter(F.col("route") == ROUTE_NONE)
        .select("id", "file_name", "guid", "clean_name")
    )


def status_case_misses(files: DataFrame, tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Pending report rows whose job status is 'Completed' but for case or outer spaces."""
    first = dedupe_files(files.select("id", "file_name", "dump_name", "line_no", LOAD_ORDER))
    st = with_job_status(with_task_match(first, tasks), jobs)
    near = (F.col("job_status") != "Completed") & (F.lower(strip("job_status")) == "completed")
    return st.filter((F.col("status") == "PENDENTE") & near).select("id", "job_id", "job_status")


def lost_recordings(files: DataFrame, locations: DataFrame, tasks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Lost recordings by cause: tasks no file matched, files with no path, files only in OUTRA."""
    key = [*scope, "id"]
    matched_tasks = (
        with_task_match(files, tasks, scope)
        .filter(F.col("route") != ROUTE_NONE)
        .select(*scope, F.col("task_id").alias("id"))
        .distinct()
    )
    no_file = (
        tasks_by_id(tasks, scope)
        .join(matched_tasks, key, "left_anti")
        .select(*scope, F.lit("NO_FILE").alias("cause"), "id", F.col("title").alias("name"))
    )
    first = dedupe_files(files.select(*key, "file_name", "dump_name", "line_no", LOAD_ORDER), scope).filter(
        F.col("id").isNotNull()
    )
    paths = (
        locations.filter(F.col("location").isNotNull())
        .groupBy(*scope, normalize_key("file_id").alias("id"))
        .agg(F.bool_and(quality_tier("location") == TIER_OTHER).alias("only_other"))
    )
    j = first.join(paths, key, "left")
    cause = F.when(F.col("only_other").isNull(), F.lit("NO_PATH")).when(F.col("only_other"), F.lit("ONLY_OTHER"))
    by_path = j.select(*scope, cause.alias("cause"), "id", F.col("file_name").alias("name")).filter(
        F.col("cause").isNotNull()
    )
    return no_file.unionByName(by_path)


def recording_day_summary(files: DataFrame, tasks: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per planned day: tasks planned, tasks recorded by some file, and of those finished."""
    last = F.max_by(F.struct("planned_start"), LOAD_ORDER)
    planned = (
        tasks.withColumn("id", normalize_key("id"))
        .filter(F.col("id") != "")
        .groupBy("id")
        .agg(last.alias("t"))
        .select("id", utc_date("t.planned_start").alias("day"))
    )
    hits = (
        with_job_status(with_task_match(files, tasks), jobs)
        .filter(F.col("route") != ROUTE_NONE)
        .groupBy(F.col("task_id").alias("hit"))
        .agg(F.bool_or(F.col("status") == STATUS_FINISHED).alias("done"))
    )
    j = planned.join(hits, F.col("id") == F.col("hit"), "left")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count("hit").alias("recorded"),
        F.sum(F.coalesce(F.col("done"), F.lit(False)).cast("long")).alias("finished"),
    )


def latest_snapshot_jobs(jobs: DataFrame) -> DataFrame:
    """Per server and job id, the status on the last row of the server's latest snapshot."""
    from reelcheck.functions import snapshot_date

    j = jobs.withColumn("server", server_of("dump_name")).withColumn("snap", snapshot_date("dump_name"))
    newest = j.groupBy(F.col("server").alias("s")).agg(
        F.max(F.struct("snap", "dump_name")).alias("m")
    ).select("s", F.col("m.dump_name").alias("newest"))
    newest = broadcast_if_small(newest, max_rows=1_000_000)
    cur = j.join(newest, (F.col("server") == F.col("s")) & (F.col("dump_name") == F.col("newest")))
    return cur.groupBy("server", normalize_key("id").alias("id")).agg(
        F.max_by("job_status", "line_no").alias("job_status"),
        F.first("dump_name").alias("snapshot"),
    )


def snapshot_summary(files, locations, jobs, tasks) -> DataFrame:
    """Rows per snapshot in each source table, and lines delivered more than once."""
    tagged = []
    for name, df in (("files", files), ("copies", locations), ("jobs", jobs), ("tasks", tasks)):
        per_line = df.groupBy("dump_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
        tagged.append(
            per_line.groupBy("dump_name").agg(
                F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("repeated")
            ).withColumn("tbl", F.lit(name))
        )
    allrows = tagged[0]
    for t in tagged[1:]:
        allrows = allrows.unionByName(t)

    def rows_of(name):
        return F.sum(F.when(F.col("tbl") == name, F.col("rows")).otherwise(0)).cast("long").alias(name)

    return allrows.groupBy("dump_name").agg(
        rows_of("files"),
        rows_of("copies"),
        rows_of("jobs"),
        rows_of("tasks"),
        F.sum("repeated").cast("long").alias("repeated_lines"),
    ).select(
        "dump_name",
        server_of("dump_name").alias("server"),
        "files",
        "copies",
        "jobs",
        "tasks",
        "repeated_lines",
    )


def approx_file_counts(files: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Estimated distinct normalised file ids per snapshot.

    HyperLogLog++ (relative error ``rsd``) gives the estimate in one pass with
    map-side sketches. Snapshots whose estimate is below ``exact_below`` are
    counted exactly in a second, small pass, so small counts are exact.
    """
    ids = files.select("dump_name", normalize_key("id").alias("nid"))
    est = ids.groupBy("dump_name").agg(F.approx_count_distinct("nid", rsd).alias("estimate"))
    small = broadcast_if_small(
        stored(
            est.filter(F.col("estimate") < exact_below).select(F.col("dump_name").alias("small_dump")),
            "small-snapshots",
        ),
        1_000_000,
    )
    exact = (
        ids.join(small, F.col("dump_name") == F.col("small_dump"), "left_semi")
        .groupBy(F.col("dump_name").alias("exact_dump"))
        .agg(F.count_distinct("nid").alias("exact"))
    )
    return est.join(exact, F.col("dump_name") == F.col("exact_dump"), "left").select(
        "dump_name", F.coalesce("exact", "estimate").cast("long").alias("files_estimate")
    )


def size_percentiles_by_tier(locations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of positive copy sizes per tier (rank error 1/accuracy)."""
    copies = distinct_copies(locations).select(
        quality_tier("location").alias("tier"), size_bytes("file_size").alias("size")
    )
    pos = copies.filter(F.col("size") > 0)
    pct = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return pos.groupBy("tier").agg(F.count(F.lit(1)).alias("n"), pct.alias("p")).select(
        "tier",
        "n",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


def actual_vs_planned_duration(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Recorded duration of each job (stop minus start timecode) against its tasks' planned one.

    The job's last row gives the timecodes (``hh:mm:ss:ff``, ``ff`` in
    hundredths). A stop before the start is taken to cross midnight. Each
    task (last row per id) pointing at the job gives one row; ``cut`` flags a
    recording more than one second shorter than planned. Without a readable
    start and stop, what was recorded is not known: ``recorded_s``,
    ``difference_s`` and ``cut`` are NULL.
    """
    from reelcheck.functions import timecode_seconds
    from reelcheck.functions.timecode import timecode_reject_reason

    def readable(timecode: str) -> Column:
        return F.when(timecode_reject_reason(timecode).isNull(), timecode_seconds(timecode))

    last = F.max_by(F.struct("start_timecode", "stop_timecode", "job_status"), LOAD_ORDER)
    j = jobs.groupBy(normalize_key("id").alias("job_id")).agg(last.alias("j")).select(
        "job_id",
        "j.job_status",
        readable("j.start_timecode").alias("start_s"),
        readable("j.stop_timecode").alias("stop_s"),
    )
    recorded = F.col("stop_s") - F.col("start_s")  # NULL if either cannot be read
    j = j.withColumn("recorded_s", F.bround(F.when(recorded < 0, recorded + 86400).otherwise(recorded), 6))
    t = tasks_by_id(tasks).select(
        F.col("id").alias("task_id"),
        F.col("job_id").alias("task_job"),
        timecode_seconds("duration_tc").alias("planned_s"),
    )
    return (
        j.join(t, F.col("job_id") == F.col("task_job"), "inner")
        .select(
            "job_id",
            "task_id",
            "job_status",
            "planned_s",
            "recorded_s",
            F.bround(F.col("recorded_s") - F.col("planned_s"), 6).alias("difference_s"),
            (F.col("recorded_s") < F.col("planned_s") - 1).alias("cut"),
        )
    )


def unicode_title_misses(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """File rows that match no task only because accents are composed differently.

    Title keys and clean names are compared after Unicode NFC normalisation
    (a small Arrow-batched helper, as Spark has no built-in for it), with the
    last task per normalised key winning, as title matching would.
    """
    from reelcheck.functions.unicode import nfc

    m = with_task_match(files.dropDuplicates(list(COPY_KEY)), tasks).filter(F.col("route") == ROUTE_NONE)
    m = m.filter(F.col("clean_name") != "").withColumn("nfc_name", nfc(F.col("clean_name")))
    keyed = tasks.select(
        nfc(clean_title("title")).alias("nkey"), normalize_key("id").alias("tid"), LOAD_ORDER
    ).filter(F.col("nkey") != "")
    by_key = keyed.groupBy("nkey").agg(F.max_by("tid", LOAD_ORDER).alias("nfc_task_id"))
    return m.join(by_key, F.col("nfc_name") == F.col("nkey"), "inner").select(
        "dump_name", "line_no", "file_name", F.col("nfc_task_id").alias("task_id")
    )


def recording_groups_edges(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Star edges (id, hub) linking ids that share a GUID in their names or a stored path.

    For each shared key only edges to the key's smallest id are emitted, never
    all pairs, so a key shared by many ids costs one edge per id.
    """
    ids = files.select(normalize_key("id").alias("id"), extract_guid("file_name").alias("k"))
    by_guid = ids.filter(F.col("id").isNotNull() & F.col("k").isNotNull()).select(
        F.concat(F.lit("g:"), "k").alias("k"), "id"
    )
    by_path = locations.filter(F.col("location").isNotNull()).select(
        F.concat(F.lit("p:"), F.lower("location")).alias("k"), normalize_key("file_id").alias("id")
    ).filter(F.col("id").isNotNull())
    nodes = ids.select("id").filter(F.col("id").isNotNull()).distinct()
    keyed = by_guid.unionByName(by_path).join(nodes, "id", "left_semi").distinct()
    hubs = keyed.groupBy("k").agg(F.min("id").alias("hub"))
    return keyed.join(hubs, "k").filter(F.col("id") != F.col("hub")).select(
        F.col("id").alias("u"), F.col("hub").alias("v")
    ).distinct()


def recording_groups(files: DataFrame, locations: DataFrame) -> DataFrame:
    """Recorded file ids grouped into recordings linked by shared GUIDs or stored paths."""
    from reelcheck.operators.components import component_labels

    nodes = files.select(normalize_key("id").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return component_labels(nodes, recording_groups_edges(files, locations))


def misrouted_summary_by_server(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Per server and workflow-codec pair: judged and misrouted copies, misrouted files, share.

    The headline of the routing audit: how much of what a server stored was
    saved against the rules. Copies count once per (dump_name, line_no);
    ``misrouted_files`` counts distinct non-NULL normalised file ids.
    """
    judged = judged_copies(locations, rules).withColumn("fid", normalize_key("file_id"))
    return judged.groupBy(server_of("dump_name").alias("server"), "workflow", "codec").agg(
        F.count(F.lit(1)).alias("judged"),
        F.sum(F.col("misrouted").cast("long")).alias("misrouted"),
        F.count_distinct(F.when(F.col("misrouted"), F.col("fid"))).alias("misrouted_files"),
        (F.sum(F.col("misrouted").cast("long")) / F.count(F.lit(1))).alias("misrouted_share"),
    )


def unrecorded_tasks_by_channel(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per channel and planned UTC day: planned tasks and those no recorded file matched.

    Tasks are the last row per task id (with its channel and planned start);
    a task is recorded when some file row matches it by GUID or title. A
    channel with many unrecorded tasks on a day points at a failed capture.
    """
    last = F.max_by(F.struct("channel", "planned_start"), LOAD_ORDER)
    planned = (
        tasks.withColumn("id", normalize_key("id"))
        .filter(F.col("id") != "")
        .groupBy("id")
        .agg(last.alias("t"))
        .select("id", F.col("t.channel").alias("channel"), utc_date("t.planned_start").alias("day"))
    )
    hits = (
        with_task_match(files, tasks)
        .filter((F.col("route") != ROUTE_NONE) & F.col("task_id").isNotNull())
        .select(F.col("task_id").alias("hit"))
        .distinct()
    )
    j = planned.join(hits, F.col("id") == F.col("hit"), "left")
    return j.groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("planned"),
        F.sum(F.col("hit").isNull().cast("long")).alias("unrecorded"),
    )


def copy_arrival_delay(
    files: DataFrame, locations: DataFrame, tasks: DataFrame, late_hours: float = 24.0
) -> DataFrame:
    """Per server and tier: how long after the planned start copies were registered.

    A copy's file id takes its task as the report does (first file row per id,
    GUID then title); the task's planned start is that of its last row. For
    copies with a path and a registration time, counted once per
    (dump_name, line_no): ``copies``, average and largest delay in hours, and
    ``late_copies`` registered more than ``late_hours`` after the start.
    """
    first = dedupe_files(files.select("id", "file_name", "dump_name", "line_no", LOAD_ORDER)).filter(
        F.col("id").isNotNull()
    )
    matched = (
        with_task_match(first, tasks)
        .filter((F.col("route") != ROUTE_NONE) & F.col("task_id").isNotNull())
        .select(F.col("id").alias("fid"), "task_id")
    )
    starts = (
        tasks.withColumn("tid", normalize_key("id"))
        .filter(F.col("tid") != "")
        .groupBy("tid")
        .agg(F.max_by("planned_start", LOAD_ORDER).alias("planned_start"))
    )
    file_start = (
        matched.join(starts, F.col("task_id") == F.col("tid"))
        .filter(F.col("planned_start").isNotNull())
        .select("fid", "planned_start")
    )
    copies = distinct_copies(
        locations.filter(F.col("location").isNotNull() & F.col("created_at").isNotNull())
    ).withColumn("cfid", normalize_key("file_id"))
    j = copies.join(file_start, F.col("cfid") == F.col("fid"))
    delay = (F.unix_micros("created_at") - F.unix_micros("planned_start")) / 3.6e9
    return (
        j.withColumn("delay_h", delay)
        .groupBy(server_of("dump_name").alias("server"), quality_tier("location").alias("tier"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.avg("delay_h").alias("avg_delay_hours"),
            F.max("delay_h").alias("max_delay_hours"),
            F.sum((F.col("delay_h") > late_hours).cast("long")).alias("late_copies"),
        )
    )


def planned_starts(files: DataFrame, tasks: DataFrame) -> DataFrame:
    """``(server, id, planned_start)``: when each file of a server was planned to start.

    A file takes its task as the report does, from its server's rows only, and
    the start from the very task row that matched.
    """

    def last_starts(key: Column, name: str) -> DataFrame:
        return (
            tasks.withColumn(name, key)
            .filter(F.col(name) != "")
            .groupBy("server", name)
            .agg(F.max_by("planned_start", LOAD_ORDER).alias(f"{name}_start"))
        )

    first = dedupe_files(files.select("server", "id", "file_name", LOAD_ORDER), SERVER).filter(F.col("id").isNotNull())
    title = clean_title("file_name")
    keyed = first.withColumn("_guid", spread_key(extract_guid("file_name"))).withColumn("_title", spread_key(title, title != ""))
    found = left_join(keyed, last_starts(normalize_key("id"), "by_guid"), "_guid", "by_guid", SERVER)
    found = left_join(found, last_starts(clean_title("title"), "by_title"), "_title", "by_title", SERVER)
    start = F.when(F.col("by_guid").isNotNull(), F.col("by_guid_start")).otherwise(F.col("by_title_start"))
    return found.select("server", "id", start.alias("planned_start"))


def transfer_gaps_by_storage(
    files: DataFrame, locations: DataFrame, tasks: DataFrame, late_hours: float = 24.0
) -> DataFrame:
    """Per storage device and UTC day of registration: copies, late ones, and those without a proxy.

    A copy is late if it was registered more than ``late_hours`` after its
    file's planned start. A high quality copy has no proxy if its server holds
    no low quality copy of the file on any device.
    """
    files, tasks = (t.withColumn("server", server_of("dump_name")) for t in (files, tasks))
    copies = locations.select(
        *COPY_KEY,
        server_of("dump_name").alias("server"),
        normalize_key("file_id").alias("file_id"),
        "storage",
        "created_at",
        quality_tier("location").alias("tier"),
    )
    # One row per file: the copies of a hot file stay on the side that can be split.
    facts = (
        copies.filter(F.col("file_id").isNotNull())
        .groupBy("server", "file_id")
        .agg(F.bool_or(F.col("tier") == TIER_LOW).alias("has_proxy"))
        .join(planned_starts(files, tasks).withColumnRenamed("id", "file_id"), ["server", "file_id"], "left")
    )
    copies = distinct_copies(copies).withColumn(
        "_file", spread_key(F.col("file_id"), salt=F.xxhash64(*COPY_KEY))
    )
    known = left_join(copies.drop("file_id"), facts, "_file", "file_id", SERVER)
    delay = F.unix_micros("created_at") - F.unix_micros("planned_start")
    no_proxy = (F.col("tier") == TIER_HIGH) & ~F.col("has_proxy")
    return known.groupBy("storage", utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(delay > late_hours * 3.6e9).alias("late"),
        F.count_if(no_proxy).alias("no_proxy"),
    )
