"""Report jobs over a folder of source tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables,
and returns a lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcheck.functions import server_of
from reelcheck.operators import report as rep
from reelcheck.operators.keys import LOAD_ORDER
from reelcheck.plans import sql_fragments as sf
from reelcheck.sources.report_files import read_in_order, write_in_order
from reelcheck.sources.scratch import scratch_path
from reelcheck.sources.tables import read_sources

SERVER = ("server",)


def recording_report(spark: SparkSession, root: str) -> DataFrame:
    """For each recorded file: copies by tier, size, planned duration and whether its job finished."""
    s = read_sources(spark, root)
    return rep.recording_report(s.files, s.locations, s.jobs, s.tasks)


def ordered_report(spark: SparkSession, root: str) -> DataFrame:
    """The recording report saved in the order in which files first appear, as read back."""
    s = read_sources(spark, root)
    path = scratch_path(spark, "ordered_report") + "/report.csv"
    write_in_order(rep.recording_report(s.files, s.locations, s.jobs, s.tasks, keep=(LOAD_ORDER,)), path, (LOAD_ORDER,))
    return read_in_order(spark, path)


def assemble_report(spark: SparkSession, root: str) -> DataFrame:
    """The report's per-file values as numbers, before formatting."""
    s = read_sources(spark, root)
    return rep.assemble_report(s.files, s.locations, s.jobs, s.tasks)


def report_columns(spark: SparkSession, root: str) -> DataFrame:
    """Assembled per-file values under the seven report columns, formatted."""
    s = read_sources(spark, root)
    return rep.report_columns(rep.assemble_report(s.files, s.locations, s.jobs, s.tasks))


def with_server(df: DataFrame) -> DataFrame:
    """Add ``server``: the snapshot name without its date."""
    return df.withColumn("server", server_of("dump_name"))


def consolidated_report(spark: SparkSession, root: str) -> DataFrame:
    """The report per capture server: matching stays within a server; rows carry ``server``."""
    s = read_sources(spark, root).map(with_server)
    return rep.recording_report(s.files, s.locations, s.jobs, s.tasks, scope=SERVER)


def consolidated_assembled(spark: SparkSession, root: str) -> DataFrame:
    """Per server and file id, the unformatted report values."""
    s = read_sources(spark, root).map(with_server)
    return rep.assemble_report(s.files, s.locations, s.jobs, s.tasks, scope=SERVER)


def status_summary_by_server(spark: SparkSession, root: str) -> DataFrame:
    """Files and total size per server and status, with each server's finished share."""
    a = consolidated_assembled(spark, root)
    per_status = a.groupBy("server", "status").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("total_bytes")
    )
    server = Window.partitionBy("server")
    done = F.sum(F.when(F.col("status") == "FINALIZADO", F.col("files")).otherwise(0)).over(server)
    return per_status.withColumn("finished_share", done / F.sum("files").over(server))


def largest_recordings(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` largest recorded files per server, ties by id; a storage-planning report."""
    a = consolidated_assembled(spark, root).filter(F.col("id").isNotNull())
    w = Window.partitionBy("server").orderBy(F.col("size_bytes").desc(), F.col("id").asc())
    return (
        a.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select(
            "server",
            F.col("rank").cast("int").alias("rank"),
            "id",
            "file_name",
            "size_bytes",
            "status",
        )
    )


# Reference SQL (DuckDB, tables registered as views under their names).
RECORDING_REPORT_SQL = "WITH " + sf.report_ctes() + sf.report_select()

ASSEMBLE_REPORT_SQL = (
    "WITH " + sf.report_ctes()
    + "SELECT id, file_name, alta_path, baixa_path, size_bytes, duration_s, status FROM assembled"
)

REPORT_COLUMNS_SQL = RECORDING_REPORT_SQL

CONSOLIDATED_REPORT_SQL = (
    "WITH " + sf.report_ctes(scope=sf.server("dump_name"))
    + sf.report_select(scope_col="scope AS server")
)

STATUS_SUMMARY_BY_SERVER_SQL = (
    "WITH " + sf.report_ctes(scope=sf.server("dump_name"))
    + """, per AS (SELECT scope AS server, status, count(*) AS files, sum(size_bytes) AS total_bytes
                FROM assembled GROUP BY ALL)
    SELECT server, status, files, total_bytes,
      sum(CASE WHEN status = 'FINALIZADO' THEN files ELSE 0 END) OVER (PARTITION BY server)
        / sum(files) OVER (PARTITION BY server) AS finished_share
    FROM per"""
)

LARGEST_RECORDINGS_SQL = (
    "WITH " + sf.report_ctes(scope=sf.server("dump_name"))
    + """, ranked AS (SELECT scope AS server, row_number() OVER (PARTITION BY scope
            ORDER BY size_bytes DESC, id ASC) AS rank, id, file_name, size_bytes, status
          FROM assembled WHERE id IS NOT NULL)
    SELECT server, CAST(rank AS INTEGER) AS rank, id, file_name, size_bytes, status
    FROM ranked WHERE rank <= 20"""
)


def snapshot_reports(spark: SparkSession, root: str) -> DataFrame:
    """The recording report of every snapshot on its own, labelled by server and snapshot.

    Each snapshot's rows are matched only among themselves, so a file's status
    and size can be followed from snapshot to snapshot of its server.
    """
    s = read_sources(spark, root).map(with_server)
    return rep.recording_report(s.files, s.locations, s.jobs, s.tasks, scope=("server", "dump_name"))


SNAPSHOT_REPORTS_SQL = (
    "WITH " + sf.report_ctes(scope="dump_name")
    + sf.report_select(scope_col=f"{sf.server('scope')} AS server, scope AS dump_name")
)
