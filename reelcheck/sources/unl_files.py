"""Reading dump folders from storage as snapshot lines.

A dump folder holds ``<snapshot>/unl/<Table>.unl``: one text file per table as
the capture servers write it, or a folder of part files as ``dump_export``
writes it (``<snapshot>/unl/<Table>.unl/run-.../part-...``), of which only the newest
run counts. The result has the
columns of the ``dump_lines`` table, so every scan, check and report job runs
on it unchanged: ``dump_name`` (the snapshot folder), ``member``
(``unl\\<Table>.unl``), ``line_no`` (physical line from 1 within the member),
``raw`` (the line's bytes without the LF, CR kept) and ``arrived_at`` (the
file's modification time).

Files are read by Spark's line reader in parallel splits. Exact line numbers
come from a small table with one row per input split: its line count and
first row id. A running sum over that table per member gives each split's
offset, which is broadcast back to the lines; no file is ever gathered into
one task. The line reader drops a UTF-8 byte-order mark at the start of a
file, which the scan would remove anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored

# Snapshot folder, unl/<Table>.unl, then an export run folder and part file, if any.
FILE_PATTERN = r"([^/]+)/unl/([^/]+\.unl)(?:/(run-[^/]+))?(?:/[^/]+)?$"

SCHEMA_PATTERN = r"/tables/([^/]+)\.txt/(run-[^/]+)/"

MAX_BROADCAST_SPLITS = 5_000_000


def _decoded(name: Column) -> Column:
    """A percent-encoded part of a file's address as the name it stands for."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _place(path: str) -> dict[str, Column]:
    """Snapshot, member and export run (or an empty text) of a file."""
    snapshot, file, run = (F.regexp_extract(path, FILE_PATTERN, i) for i in (1, 2, 3))
    return {"dump_name": _decoded(snapshot), "member": F.concat(F.lit("unl\\"), _decoded(file)), "run": run}


def _newest_runs(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Per exported member, its newest run: the last with a schema text, which a complete run has.

    Where only the data files are given, the last run counts.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    path = F.col("_metadata.file_path")
    has_schema = path.rlike(SCHEMA_PATTERN)
    as_data = F.regexp_replace(path, SCHEMA_PATTERN, "/unl/$1.unl/$2/")
    runs = files.select(as_data.alias("path"), has_schema.alias("has_schema")).withColumns(_place("path"))
    return (
        runs.filter(F.col("run") != "")
        .groupBy("dump_name", "member")
        .agg(F.max(F.struct("has_schema", "run"))["run"].alias("newest"))
    )


def read_unl_files(spark: SparkSession, roots: Sequence[str] | str) -> DataFrame:
    """Lines of every ``unl/*.unl`` member under the given folders, in the ``dump_lines`` layout."""
    paths = [roots] if isinstance(roots, str) else list(roots)
    text = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(paths)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.monotonically_increasing_id().alias("row_id"),
        )
        .withColumns(_place("path"))
        .filter(F.col("member") != "unl\\")
    )
    newest = _newest_runs(spark, paths)
    splits = (
        text.groupBy("dump_name", "member", "run", "path", "block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id"))
        .join(newest, ["dump_name", "member"], "left")
        .filter(F.col("run") == F.coalesce("newest", F.lit("")))
    )
    earlier = (
        Window.partitionBy("dump_name", "member")
        .orderBy("path", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select(
        F.col("path").alias("s_path"),
        F.col("block").alias("s_block"),
        "first_id",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    offsets = broadcast_if_small(stored(offsets, "split-offsets"), MAX_BROADCAST_SPLITS)
    lines = text.join(
        offsets, (F.col("path") == F.col("s_path")) & (F.col("block") == F.col("s_block")), "inner"
    )
    return lines.select(
        "dump_name",
        "member",
        (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        F.col("value").cast("binary").alias("raw"),
        "arrived_at",
    )
