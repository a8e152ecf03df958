"""From zipped snapshots of all capture servers to the findings of the audit, in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcheck.functions import normalize_key
from reelcheck.operators import audits
from reelcheck.operators import report as rep
from reelcheck.operators.keys import LOAD_ORDER
from reelcheck.operators.lookups import dedupe_files
from reelcheck.plans.dump_jobs import DUMP_ORDER, REPORT_POSITIONS, bind, lines_for_report
from reelcheck.plans.report_jobs import SERVER, with_server
from reelcheck.sources import unl
from reelcheck.sources.archives import read_archives
from reelcheck.sources.report_files import write_in_order
from reelcheck.sources.tables import with_load_order

MISROUTED = "MISROUTED"
UNREADABLE = "UNREADABLE"


def audit_archives(spark: SparkSession, folder: str, rules: DataFrame, out_dir: str) -> DataFrame:
    """Audit all archives in ``folder``; return ``(server, finding, id, name, misrouted)``.

    Findings are the causes of lost recordings, ``MISROUTED`` for files with copies
    outside the directories that ``rules`` allow (``misrouted`` counts them), and
    ``UNREADABLE`` for archives that can't be read, with the reason as the name; the
    others are audited all the same.

    ``<out_dir>/report.csv`` gets the report of every server, with its rows in order
    of first appearance, and ``<out_dir>/rejects`` the lines set aside. Without any
    recorded files or locations the job fails before it writes anything.
    """
    lines, unreadable = read_archives(spark, folder)
    scan, rejects = lines_for_report(lines, unl.scan_each_dump)
    unl.check_inputs(unl.input_counts(scan))
    rejects.write.mode("errorifexists").parquet(f"{out_dir}/rejects")

    files, locations, jobs, tasks = (
        with_server(with_load_order(bind(scan, name, positions), DUMP_ORDER)) for name, positions in REPORT_POSITIONS.items()
    )
    report = rep.recording_report(files, locations, jobs, tasks, SERVER, keep=(LOAD_ORDER,))
    write_in_order(report, f"{out_dir}/report.csv", ("server", LOAD_ORDER))

    lost = audits.lost_recordings(files, locations, tasks, SERVER).select(
        "server", F.col("cause").alias("finding"), "id", "name", F.lit(0).cast("long").alias("misrouted")
    )
    wrong = (
        audits.routed_copies(locations, rules, DUMP_ORDER)
        .filter("misrouted")
        .groupBy("server", normalize_key("file_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("misrouted"))
    )
    misrouted = dedupe_files(files.select("server", "id", "file_name", LOAD_ORDER), SERVER).join(wrong, ["server", "id"])
    broken = with_server(unreadable)
    return (
        lost.unionByName(misrouted.select("server", F.lit(MISROUTED).alias("finding"), "id", F.col("file_name").alias("name"), "misrouted"))
        .unionByName(
            broken.select(
                "server", F.lit(UNREADABLE).alias("finding"), F.col("dump_name").alias("id"), F.col("reason").alias("name"),
                F.lit(0).cast("long").alias("misrouted"),
            )
        )
    )
