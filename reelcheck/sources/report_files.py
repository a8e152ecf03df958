"""Writing the recording report to files."""

from __future__ import annotations

import os
import time

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reelcheck.operators.report import REPORT_COLUMNS, REPORT_HEADERS, with_headers
from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored

# CSV options used both to write and to read a report back: header row,
# RFC 4180 quoting (a quote inside a value is doubled, backslashes in Windows
# paths stay literal), UTF-8, values that may span lines and keep outer white space.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A NULL is written as nothing and an empty text as two quotes. They stay apart on reading
# only if the text that stands for NULL isn't the empty one.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}

PERMISSION_MARKERS = ("AccessControlException", "AccessDeniedException", "Permission denied")


def is_permission_error(err: BaseException) -> bool:
    """Whether a write failed for lack of permission."""
    text = f"{type(err).__name__}: {err}"
    return any(m in text for m in PERMISSION_MARKERS)


def timestamped(path: str, epoch: int | None = None) -> str:
    """``report.csv`` -> ``report_<epoch seconds>.csv``."""
    stamp = int(time.time()) if epoch is None else epoch
    base, ext = os.path.splitext(path)
    return f"{base}_{stamp}{ext}"


def _write(report: DataFrame, path: str, fmt: str) -> None:
    writer = with_headers(report).write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def read_report(spark, path: str, fmt: str = "csv") -> DataFrame:
    """Read a written report back under its headers."""
    if fmt == "csv":
        schema = ", ".join(f"`{h}` string" for h in REPORT_HEADERS)
        return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return spark.read.parquet(path)


def report_write(report: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Save the report with a header row and no index; return ``(path, rows)``.

    The report is written by all executors in parallel (a folder of part
    files, each with the header). If the target cannot be written for lack
    of permission, the same name with ``_<epoch seconds>`` before the
    extension is used instead. An existing target is never overwritten.
    """

    def write(target: str) -> tuple[str, int]:
        written = Observation()
        _write(report.observe(written, F.count(F.lit(1)).alias("rows")), target, fmt)
        return target, written.get["rows"]

    try:
        result = write(path)
    except Exception as err:
        if not is_permission_error(err):
            raise
        result = write(timestamped(path))
    return report.sparkSession.createDataFrame([result], "path string, rows bigint")


# Headers of a report in order, which may cover several servers.
SERVER_HEADER = "SERVIDOR"
ORDERED_HEADERS = {"server": SERVER_HEADER, **dict(zip(REPORT_COLUMNS, REPORT_HEADERS, strict=True))}


def write_in_order(report: DataFrame, path: str, order: Sequence[str]) -> None:
    """Save a report as CSV part files that hold its rows in ``order`` when read by name.

    The rows are cut into ranges of that order, so all tasks write at once. Each part
    has the header row; columns that the report doesn't show are left out.
    """
    shown = [F.col(c).alias(header) for c, header in ORDERED_HEADERS.items() if c in report.columns]
    report.orderBy(*order).select(*shown).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_in_order(spark: SparkSession, path: str, with_server: bool = False) -> DataFrame:
    """A report saved by ``write_in_order``, with each row's ``position`` from 1."""
    columns = {c: header for c, header in ORDERED_HEADERS.items() if with_server or c != "server"}
    schema = ", ".join(f"`{header}` string" for header in columns.values())
    rows = spark.read.options(**READ_OPTIONS).schema(schema).csv(path).select(
        *[F.col(f"`{header}`").alias(c) for c, header in columns.items()],
        F.col("_metadata.file_path").alias("part"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    # One row per part file: how many rows lie in the parts before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"))
    parts = parts.select("part", "first_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    position = F.col("before") + F.col("row_id") - F.col("first_id") + 1
    return rows.join(broadcast_if_small(stored(parts, "report-parts"), 100_000), "part").select(position.alias("position"), *columns)
