"""Commit markers: small text files written last, naming the folder they commit.

Writers that never overwrite put each result in a new folder and commit it by
writing a marker inside it; readers take the newest committed folder by
reading the markers through Spark.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def write_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Commit ``folder`` by writing a marker holding ``name``."""
    spark.createDataFrame([(name,)], "name string").coalesce(1).write.text(f"{folder}/{COMMIT_MARKER}")


def newest_marker(spark: SparkSession, pattern: str) -> str | None:
    """The greatest marker text among the markers matching ``pattern``, or None."""
    try:
        return spark.read.text(pattern).agg(F.max("value").alias("m")).first()["m"]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
