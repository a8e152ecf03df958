"""Plan properties that keep the jobs safe on large, skewed inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelcheck.functions import normalize_key
from reelcheck.operators.keys import LOAD_ORDER, spread_key
from reelcheck.plans import dump_jobs, report_jobs
from reelcheck.sources.broadcast import broadcast_if_small


@pytest.fixture()
def large_data_plans(spark):
    """Plan as for large inputs: no size-based broadcast, no runtime re-planning."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_keys_spread_and_never_match(spark):
    rows = [(None, "d", i) for i in range(2000)] + [(" AbC ", "d", 5000)]
    df = spark.createDataFrame(rows, "k string, dump_name string, line_no bigint").withColumn(
        LOAD_ORDER, F.struct("dump_name", "line_no")
    )
    keyed = df.withColumn("key", spread_key(normalize_key("k")))
    parts = keyed.repartition(16, "key").select(F.spark_partition_id().alias("p"), "key")
    null_parts = parts.filter(F.col("key").startswith(" ")).select("p").distinct().count()
    assert null_parts > 8
    lookup = spark.createDataFrame([("abc",), ("",)], "id string")
    hits = keyed.join(lookup, F.col("key") == F.col("id"))
    assert [r.line_no for r in hits.collect()] == [5000]


def test_broadcast_only_within_bound(spark, large_data_plans):
    left = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(10)
    big = spark.range(1000)
    assert "BroadcastHashJoin" in plan_of(left.join(broadcast_if_small(small, 100), left.k == small.id))
    assert "BroadcastHashJoin" not in plan_of(left.join(broadcast_if_small(big, 100), left.k == big.id))


def test_report_aggregates_partially_before_every_shuffle(spark, sf0001, large_data_plans):
    plan = plan_of(report_jobs.recording_report(spark, sf0001))
    assert plan.count("partial_min_by") >= 2  # first file row; first path per tier
    assert plan.count("partial_max_by") >= 3  # last task per id and per title; last job
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_report_plan_shuffles_each_input_once(spark, sf0001, large_data_plans):
    plan = plan_of(report_jobs.recording_report(spark, sf0001))
    # Five keyed groupings plus three re-keys of the deduplicated files.
    assert plan.count("Exchange hashpartitioning") == 8


def test_line_scan_never_shuffles_lines(spark, sf0001, large_data_plans):
    plan = plan_of(dump_jobs.unl_scan(spark, sf0001)).splitlines()
    join = next(i for i, line in enumerate(plan) if "BroadcastHashJoin" in line)
    scan = next(i for i in range(join, len(plan)) if "FileScan" in plan[i])
    # The lines go from their scan straight into the broadcast join; only the
    # small per-member widths (the broadcast side) were ever shuffled.
    assert not any("Exchange" in line for line in plan[join:scan])


def test_top_k_limits_before_the_shuffle(spark, sf0001, large_data_plans):
    plan = plan_of(report_jobs.largest_recordings(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
