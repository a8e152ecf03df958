"""Where jobs keep intermediate and output data of their own.

Jobs that cut lineage or write tables use the shared folder the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if current is None and conf:
        sc.setCheckpointDir(conf)
        current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelcheck-checkpoints-"))
        current = sc.getCheckpointDir()
    return conf or current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/reelcheck/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back.

    What follows reads files that every executor reaches. Unlike a persisted
    table, the result never stands in for a later call's newer rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
