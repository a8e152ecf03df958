"""Jobs that follow recordings over time, from the planned task to its files and copies.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcheck.operators import incidents, similar, timeline
from reelcheck.plans.report_jobs import with_server
from reelcheck.sources.tables import LOCATIONS, ROUTING_RULE_HISTORY, ROUTING_RULES, read_ordered, read_sources, read_table


def timed_matches(spark: SparkSession, root: str) -> DataFrame:
    """The task each file really recorded, by when its first copy was stored."""
    s = read_sources(spark, root).map(with_server)
    return timeline.timed_matches(s.files, s.locations, s.tasks)


def double_booked_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Planned tasks that overlap on one capture channel, and whether each was recorded."""
    s = read_sources(spark, root).map(with_server)
    return timeline.double_booked_tasks(s.files, s.locations, s.tasks)


def recording_trail(spark: SparkSession, root: str) -> DataFrame:
    """Every planned recording with its job, files and copies, and the first link that broke."""
    s = read_sources(spark, root).map(with_server)
    return timeline.recording_trail(s.files, s.locations, s.tasks, s.jobs, read_table(spark, root, ROUTING_RULES))


def suggested_matches(spark: SparkSession, root: str) -> DataFrame:
    """The most similar planned title for recorded names that match no task."""
    s = read_sources(spark, root)
    return similar.suggested_matches(s.files, s.tasks)


def routing_incidents(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each server saved a workflow's recordings outside the folders allowed then."""
    locations = with_server(read_ordered(spark, root, LOCATIONS))
    return incidents.routing_incidents(locations, read_table(spark, root, ROUTING_RULE_HISTORY))
