"""Running counts of how arriving file rows match their planned tasks, per server.

``result_files`` rows arrive as a stream; planned tasks are a static table.
Each row is matched with stream-static left joins (GUID, then title) and
counted in a streaming aggregation whose state lives in the checkpoint, so a
restart continues the counts without counting a row twice. Every micro-batch
writes the complete counts to a new epoch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcheck.functions import server_of
from reelcheck.operators.keys import LOAD_ORDER
from reelcheck.operators.matching import with_task_match
from reelcheck.streaming.epochs import latest_epoch_path, write_epoch
from reelcheck.streaming.ingest import file_stream

FILES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("dump_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)


def route_count_stream(spark: SparkSession, source_dir: str, tasks: DataFrame) -> DataFrame:
    """Streaming counts of arriving file rows per server and route."""
    files = file_stream(spark, source_dir, FILES_SCHEMA).withColumn(
        LOAD_ORDER, F.struct("dump_name", "line_no")
    )
    matched = with_task_match(files, tasks)
    return matched.groupBy(server_of("dump_name").alias("server"), "route").agg(
        F.count(F.lit(1)).alias("rows")
    )


def run_route_counts(spark: SparkSession, source_dir: str, tasks: DataFrame, work_dir: str) -> None:
    """Count every row that has arrived so far, then stop; call again to resume."""
    out = f"{work_dir}/counts"

    def write(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, out, epoch)

    query = (
        route_count_stream(spark, source_dir, tasks)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """The newest written counts, or None before any batch."""
    path = latest_epoch_path(spark, f"{work_dir}/counts")
    return spark.read.parquet(path) if path else None
