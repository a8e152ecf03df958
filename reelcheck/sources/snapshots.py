"""Unloading tables to UNL lines and exporting named snapshots.

A snapshot is a folder ``<client>-<yyyy-MM-dd>`` with ``unl/<table>.unl``
(pipe-delimited lines) and ``tables/<table>.txt`` (schema text). Each of them is a
folder of part files in a run folder of its own. Exporting a snapshot again adds
newer runs, and ``read_unl_files`` reads only the newest complete run of every table,
so a same-name snapshot replaces the earlier one and no file is ever deleted.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelcheck.sources.catalog import catalog_of, schema_ddl

logger = logging.getLogger(__name__)

CRLF = "\r\n"


def unl_value(col) -> F.Column:
    """One value as UNL text: cast to string, NULL to empty, CR removed, LF to a space."""
    text = F.coalesce(F.col(col).cast("string"), F.lit(""))
    return F.replace(F.replace(text, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(" "))


def unl_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each row as one UNL line: values joined by ``|``, one more ``|`` at the end."""
    cols = list(columns or df.columns)
    line = F.concat(F.concat_ws("|", *[unl_value(c) for c in cols]), F.lit("|"))
    return df.select(line.alias("line"))


def pipe_values(df: DataFrame, columns: Sequence[str] | None = None) -> F.Column:
    """Count of non-NULL values containing ``|``, which shift columns when read."""
    cols = list(columns or df.columns)
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("string").contains("|").cast("int"), F.lit(0))
    return F.sum(total)


def unl_unload(
    df: DataFrame,
    path: str,
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    compression: str | None = None,
) -> tuple[int, int]:
    """Write ``df`` as UNL text files in ``order`` with CR LF line ends; return rows and values with ``|``.

    Sorting is a range-partitioned global sort, so part files hold the lines
    in order without funnelling the table through one task. ``compression``
    (such as ``gzip``) compresses each part file.
    """
    cols = list(columns or [c for c in df.columns if c != "load_order"])
    written = Observation()
    # Counted behind the sort, which reads its input once more to find the ranges.
    ordered = (df.orderBy(*order) if order else df).observe(written, F.count(F.lit(1)).alias("rows"), pipe_values(df, cols).alias("pipes"))
    writer = unl_lines(ordered, cols).write.mode("errorifexists").option("lineSep", CRLF)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
    return written.get["rows"], written.get["pipes"] or 0


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    client: str,
    date: str,
    order: Sequence[str] = ("dump_name", "line_no"),
    compression: str | None = None,
) -> DataFrame:
    """Unload every table into snapshot ``<client>-<date>`` under ``root``.

    Returns ``(table, rows, pipe_values, status, reason)``. A table that fails is
    ``FAILED`` with its reason, keeps its earlier export, and the others still run.
    """
    name = f"{client}-{date}"
    folder = f"{root.rstrip('/')}/{name}"
    run = f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    manifest = []
    for table, df in tables.items():
        try:
            cols = [c for c in df.columns if c != "load_order"]
            rows, pipes = unl_unload(
                df, f"{folder}/unl/{table}.unl/{run}", [c for c in order if c in df.columns], cols, compression
            )
            # Written last, the schema text marks the run as complete.
            ddl = schema_ddl(catalog_of(spark, name, table, df.select(*cols).schema))
            ddl.select(F.regexp_replace("ddl", "\r\n$", "").alias("value")).write.option(
                "lineSep", CRLF
            ).text(f"{folder}/tables/{table}.txt/{run}")
            manifest.append((table, rows, pipes, "OK", None))
        except Exception as error:
            logger.exception("table %s of snapshot %s could not be unloaded", table, name)
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            manifest.append((table, 0, 0, "FAILED", reason))
    return spark.createDataFrame(
        manifest, "table string, rows bigint, pipe_values bigint, status string, reason string"
    )


def dump_export(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    client: str,
    date: str,
    order: Sequence[str] = ("dump_name", "line_no"),
    compression: str | None = None,
) -> DataFrame:
    """``export_tables`` with a manifest of ``(table, rows, pipe_values, status)``."""
    return export_tables(spark, tables, root, client, date, order, compression).drop("reason")
