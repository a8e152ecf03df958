"""Differences between a server's earliest and latest snapshot report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import server_of, snapshot_date
from reelcheck.operators.report import recording_report
from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored

SCOPE = ("server", "side")


def compared_snapshots(*tables: DataFrame) -> DataFrame:
    """Per server with at least two snapshots: its earliest (``old``) and latest (``new``) one.

    One row per chosen snapshot; the table is as small as the snapshot list.
    """
    names = tables[0].select("dump_name")
    for t in tables[1:]:
        names = names.unionByName(t.select("dump_name"))
    snaps = names.distinct().select(
        "dump_name", server_of("dump_name").alias("server"), snapshot_date("dump_name").alias("d")
    )
    per = (
        snaps.groupBy("server")
        .agg(
            F.min(F.struct("d", "dump_name")).alias("lo"),
            F.max(F.struct("d", "dump_name")).alias("hi"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter(F.col("n") >= 2)
    )
    sides = F.array(
        F.struct(F.lit("old").alias("side"), F.col("lo.dump_name").alias("snap")),
        F.struct(F.lit("new").alias("side"), F.col("hi.dump_name").alias("snap")),
    )
    return per.select("server", F.explode(sides).alias("s")).select(
        F.col("server").alias("pick_server"), "s.side", "s.snap"
    )


def report_changes(files, locations, jobs, tasks) -> DataFrame:
    """Files that appeared (NEW), disappeared (GONE) or changed status or size (CHANGED)."""
    # One row per server and side: broadcast after a bounded count, so the
    # source tables are filtered in place instead of shuffled by snapshot.
    picks = broadcast_if_small(stored(compared_snapshots(files, locations, jobs, tasks), "compared-snapshots"), 1_000_000)

    def only_picked(df):
        return (
            df.join(picks, F.col("dump_name") == F.col("snap"), "inner")
            .withColumnRenamed("pick_server", "server")
            .drop("snap")
        )

    rep = recording_report(
        only_picked(files), only_picked(locations), only_picked(jobs), only_picked(tasks), scope=SCOPE
    ).filter(F.col("id").isNotNull())

    # The report has one row per server, side and id, so both sides of a file
    # meet in one grouping and the report is computed once.
    def of(side):
        return F.max(F.when(F.col("side") == side, F.struct("status", F.col("tamanho").alias("size"))))

    change = (
        F.when(F.col("old").isNull(), F.lit("NEW"))
        .when(F.col("new").isNull(), F.lit("GONE"))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("CHANGED"))
    )
    return (
        rep.groupBy("server", "id")
        .agg(of("old").alias("old"), of("new").alias("new"))
        .select(
            "server",
            "id",
            change.alias("change"),
            F.col("old.status").alias("old_status"),
            F.col("new.status").alias("new_status"),
            F.col("old.size").alias("old_size"),
            F.col("new.size").alias("new_size"),
        )
        .filter(F.col("change").isNotNull())
    )
