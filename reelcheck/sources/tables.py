"""Loaded source tables of the capture servers.

The four source tables are unloads of each server's database, one row per
unloaded line, every field as text, plus the snapshot (``dump_name``) and
line (``line_no``) they came from. Row order matters: "first" and "last" rows
decide names, statuses and tasks. Each table therefore gets an explicit,
orderable ``load_order`` struct at load time, which every keyed operator
compares instead of relying on physical row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcheck.operators.keys import LOAD_ORDER

FILES = "result_files"
LOCATIONS = "file_locations"
JOBS = "capture_jobs"
TASKS = "planned_tasks"
DUMP_LINES = "dump_lines"
TABLE_COLUMNS = "table_columns"
ROUTING_RULES = "routing_rules"
ROUTING_RULE_HISTORY = "routing_rule_history"

SNAPSHOT_ORDER = ("dump_name", "line_no")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def with_load_order(df: DataFrame, order: Sequence[str] = SNAPSHOT_ORDER) -> DataFrame:
    """Add the ``load_order`` struct made of ``order``'s columns."""
    return df.withColumn(LOAD_ORDER, F.struct(*order))


def read_ordered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A source table with its ``load_order`` (snapshot, then line)."""
    return with_load_order(read_table(spark, root, name))


@dataclass(frozen=True)
class Sources:
    """The four tables the report reads."""

    files: DataFrame
    locations: DataFrame
    jobs: DataFrame
    tasks: DataFrame

    def map(self, fn) -> Sources:
        return Sources(fn(self.files), fn(self.locations), fn(self.jobs), fn(self.tasks))


def read_sources(spark: SparkSession, root: str) -> Sources:
    """The four source tables under ``root``, each with its ``load_order``."""
    return Sources(
        read_ordered(spark, root, FILES),
        read_ordered(spark, root, LOCATIONS),
        read_ordered(spark, root, JOBS),
        read_ordered(spark, root, TASKS),
    )
