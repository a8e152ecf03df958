"""Continuous ingest of snapshot lines.

Arriving ``dump_lines`` rows (Parquet files dropped into a folder) are read by a
Structured Streaming query. The first readable line of a member sets its width, and it
may arrive in any batch. So each micro-batch lands its lines by snapshot, and parses
the members it touches anew, from all their lines. The result is a new version of these
members; readers take each member's newest one. A batch costs as much as the members it
touches, however much was ingested before.

The checkpoint records which files were consumed. A batch that is repeated after a stop
lands lines again, which are told apart by their key, and writes the same versions again,
of which the newest complete ones count. There is no watermark, so snapshots that arrive
weeks late are still taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcheck.sources import unl
from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored
from reelcheck.streaming.epochs import committed_epochs, write_epoch

LINE_KEY = ["dump_name", "member", "line_no"]
#: Most snapshots of a batch that are picked by name when their landed lines are read.
MAX_NAMED_SNAPSHOTS = 5_000

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("dump_name", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("raw", T.BinaryType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


# The file source skips files whose modification time is older than this
# before the newest file it has seen; snapshots copied in weeks late with their
# original times must still be read.
MAX_FILE_AGE = "1000000d"


def file_stream(
    spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Arriving Parquet files as a stream; each micro-batch takes all new files unless limited."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def parsed_lines(landed: DataFrame) -> DataFrame:
    """Valid lines of every member parsed into fields, table named after the member."""
    return unl.kept_rows(unl.parse_all(landed))


def land_batch(batch: DataFrame, epoch: int, work_dir: str) -> None:
    """Land a batch's lines and write new versions of the members it touches."""
    spark, landing = batch.sparkSession, f"{work_dir}/landing"
    batch.write.mode("append").partitionBy("dump_name").parquet(landing)
    touched = stored(batch.select(*unl.MEMBER).distinct(), "touched-members")
    landed = spark.read.schema(DUMP_LINES_SCHEMA).parquet(landing)
    snapshots = [r["dump_name"] for r in touched.select("dump_name").distinct().limit(MAX_NAMED_SNAPSHOTS + 1).collect()]
    if len(snapshots) <= MAX_NAMED_SNAPSHOTS:
        # Other snapshots' folders aren't even listed for reading.
        landed = landed.filter(F.col("dump_name").isin(snapshots))
    lines = landed.join(broadcast_if_small(touched, 1_000_000), list(unl.MEMBER), "left_semi").dropDuplicates(LINE_KEY)
    parsed = unl.parse_all(lines)
    kept = unl.kept_rows(parsed).unionByName(unl.rejected_rows(parsed), allowMissingColumns=True)
    write_epoch(kept.withColumn("epoch", F.lit(epoch).cast("long")), f"{work_dir}/versions", epoch)
    write_epoch(touched.withColumn("epoch", F.lit(epoch).cast("long")), f"{work_dir}/members", epoch)


def member_versions(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """``(dump_name, member, epoch)``: the newest version of every member, or None before any."""
    members = committed_epochs(spark, f"{work_dir}/members")
    return None if members is None else members.groupBy(*unl.MEMBER).agg(F.max("epoch").alias("epoch"))


def current_lines(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Every member's lines in its newest version: ``reason`` is NULL for kept ones, which have ``fields``."""
    versions = member_versions(spark, work_dir)
    if versions is None:
        return None
    lines = committed_epochs(spark, f"{work_dir}/versions")
    newest = broadcast_if_small(stored(versions, "member-versions"), 1_000_000)
    return lines.join(newest, [*unl.MEMBER, "epoch"], "left_semi").drop("epoch")


def ingest_arrived(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    files_per_batch: int | None = None,
    after_batch: Callable[[int], None] = lambda epoch: None,
) -> None:
    """Ingest every line that has arrived so far, then stop; call again to resume."""

    def on_batch(batch: DataFrame, epoch: int) -> None:
        land_batch(batch, epoch, work_dir)
        after_batch(epoch)

    query = (
        file_stream(spark, source_dir, DUMP_LINES_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def dump_stream_ingest(spark: SparkSession, source_dir: str, work_dir: str) -> DataFrame:
    """Ingest the lines that have arrived; return all valid lines ingested so far.

    ``work_dir`` keeps the landed lines, the versions and the checkpoint between
    calls. Lines set aside are in ``current_lines``, with their reason.
    """
    ingest_arrived(spark, source_dir, work_dir)
    lines = current_lines(spark, work_dir)
    if lines is None:
        return parsed_lines(spark.createDataFrame([], DUMP_LINES_SCHEMA))
    return lines.filter(F.col("reason").isNull()).select(*LINE_KEY, "table", "fields")
