"""Spells in which a capture server kept saving recordings in the wrong place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcheck.functions import codec, normalize_key, utc_date, workflow
from reelcheck.operators.keys import LOAD_ORDER
from reelcheck.operators.running import running
from reelcheck.sources.broadcast import broadcast_if_small

LINE = ("server", "workflow", "codec")


def rule_sets(history: DataFrame) -> DataFrame:
    """``(rule_workflow, rule_codec, sets)``: each pair's allowed folders by first day, oldest first."""
    pair = [F.upper("workflow").alias("rule_workflow"), F.upper("codec").alias("rule_codec")]
    return (
        history.groupBy(*pair, "valid_from")
        .agg(F.collect_set(F.lower("allowed_dir")).alias("dirs"))
        .groupBy("rule_workflow", "rule_codec")
        .agg(F.array_sort(F.collect_list(F.struct("valid_from", "dirs"))).alias("sets"))
    )


def judged_by_day(locations: DataFrame, history: DataFrame) -> DataFrame:
    """Each server's copies with ``misrouted``, judged by the rules of the day they were stored on.

    The last row of an id counts. Copies without a path or a time take no part, nor
    do those stored before their workflow and codec had any rule.
    """
    last = F.max_by(F.struct("file_id", "location", "created_at"), LOAD_ORDER)
    copies = (
        locations.withColumn("copy_id", normalize_key("id"))
        .filter(F.col("copy_id") != "")
        .groupBy("server", "copy_id")
        .agg(last.alias("copy"))
        .select("server", "copy_id", "copy.*")
        .filter(F.col("location").isNotNull() & F.col("created_at").isNotNull())
        .withColumns({"workflow": workflow("location"), "codec": codec("location")})
    )
    rules = broadcast_if_small(rule_sets(history), max_rows=100_000)
    begun = F.filter("sets", lambda s: s["valid_from"] <= utc_date("created_at"))
    path = F.lower("location")
    return (
        copies.join(rules, (F.col("workflow") == F.col("rule_workflow")) & (F.col("codec") == F.col("rule_codec")))
        .withColumn("dirs", F.try_element_at(begun, F.lit(-1))["dirs"])
        .filter(F.col("dirs").isNotNull())
        .withColumn("misrouted", ~F.exists("dirs", lambda d: path.contains(d)))
        .drop("rule_workflow", "rule_codec", "sets", "dirs")
    )


def routing_incidents(locations: DataFrame, history: DataFrame) -> DataFrame:
    """Unbroken runs of misrouted copies per server, workflow and codec, in order of time.

    ``ended_at`` is when the correct copy that ended the run was stored, NULL while
    it lasts. Runs are told apart by how many correct copies came before them, a
    running count, so a busy server's copies are never sorted in one task.
    """
    copies = judged_by_day(locations, history).select(
        *LINE,
        "copy_id",
        normalize_key("file_id").alias("file_id"),
        "created_at",
        "misrouted",
        F.unix_micros("created_at").alias("at"),
        (~F.col("misrouted")).cast("long").alias("correct"),
    )
    counted = running(copies, LINE, "at", ["copy_id"], {"correct": F.sum})
    # A correct copy belongs to the run that it ends.
    run = F.col("correct") - (~F.col("misrouted")).cast("long")

    def wrong(column: str) -> F.Column:
        return F.when(F.col("misrouted"), F.col(column))

    return (
        counted.groupBy(*LINE, run.alias("run"))
        .agg(
            F.min(F.when(F.col("misrouted"), F.struct("at", "copy_id"))).alias("first"),
            F.min(wrong("created_at")).alias("first_at"),
            F.max(wrong("created_at")).alias("last_at"),
            F.count_if("misrouted").alias("copies"),
            F.count_distinct(wrong("file_id")).alias("files"),
            F.max(F.when(~F.col("misrouted"), F.col("created_at"))).alias("ended_at"),
        )
        .filter(F.col("copies") > 0)
        .select(*LINE, F.col("first.copy_id").alias("first_id"), "first_at", "last_at", "copies", "files", "ended_at")
    )
