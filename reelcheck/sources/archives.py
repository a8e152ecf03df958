"""Zipped snapshot archives: ``<client>-<yyyy-MM-dd>.zip`` holding ``unl/<Table>.unl`` members.

The folder is listed by Spark, and the members of each archive are read from its
directory on an executor. Every member is then unzipped by a task of its own, which
opens the archive at the member's place and hands on a few raw lines at a time. So no
task holds an archive or a member, whatever their size.

An archive that can't be read to its end gives no lines, only its reason.
"""

from __future__ import annotations

import logging
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcheck.functions import server_of, snapshot_date
from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored
from reelcheck.sources.unl import UTF8_BOM, member_table

logger = logging.getLogger(__name__)

ARCHIVE_NAME = r"^.*-\d{4}-\d{2}-\d{2}$"
#: Unpacked lines handed on in one go, in bytes.
BYTES_AT_ONCE = 1 << 20
#: Most tasks that unzip members; beyond it, a task takes several members in turn.
MAX_TASKS = 20_000

#: What a damaged, encrypted or missing archive raises. Other errors fail the task, which Spark repeats.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, FileNotFoundError, PermissionError)

MEMBERS = "path string, dump_name string, place int, member string, reason string"
LINES = "dump_name string, member string, line_no bigint, raw binary, reason string"


@contextmanager
def _opened(path: str) -> Iterator[zipfile.ZipFile]:
    """A zip archive on any storage that can be read from a given place on."""
    scheme, _, rest = path.partition(":")
    source: IO[bytes]
    if scheme == "file":
        source = open("/" + rest.lstrip("/"), "rb")
    else:
        storage, place = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
        source = storage.open_input_file(place)
    with source, zipfile.ZipFile(source) as archive:
        yield archive


def _reason(error: BaseException) -> str:
    return f"{type(error).__name__}: {error}"


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The table members of each archive, or why it can't be read."""
    for batch in batches:
        found = []
        for path, name in zip(batch["path"], batch["dump_name"]):
            try:
                with _opened(path) as archive:
                    for place, info in enumerate(archive.infolist()):
                        parts = re.split(r"[\\/]", info.filename)
                        if len(parts) > 1 and parts[-2].lower() == "unl" and parts[-1]:
                            found.append((path, name, place, "\\".join(parts), None))
            except UNREADABLE as error:
                found.append((path, name, None, None, _reason(error)))
        yield pd.DataFrame(found, columns=["path", "dump_name", "place", "member", "reason"])


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each member without their LF, and a last row with a reason where they break off."""
    for batch in batches:
        for path, name, place, member, reason in batch.itertuples(index=False):
            def rows(numbers: range | list, raw: list, reason: str | None = None) -> pd.DataFrame:
                return pd.DataFrame({"dump_name": name, "member": member, "line_no": numbers, "raw": raw, "reason": reason})

            if reason is not None:
                yield rows([None], [None], reason)
                continue
            try:
                with _opened(path) as archive, archive.open(archive.infolist()[int(place)]) as source:
                    first = 1
                    while raw := source.readlines(BYTES_AT_ONCE):
                        yield rows(range(first, first + len(raw)), [line.removesuffix(b"\n") for line in raw])
                        first += len(raw)
            except UNREADABLE as error:
                yield rows([None], [None], _reason(error))


def read_archives(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(dump_name, member, line_no, raw)`` of the readable archives in a folder, and ``(dump_name, reason)`` of the others.

    Members outside an ``unl`` folder and files with other names are left out.
    """
    archives = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
        .select("path", F.regexp_extract("path", r"([^/]*)\.zip$", 1).alias("dump_name"))
        .filter(F.col("dump_name").rlike(ARCHIVE_NAME))
    )
    members = stored(archives.mapInPandas(_members, MEMBERS), "archive-members")
    tasks = min(max(members.count(), 1), MAX_TASKS)
    lines = stored(members.repartition(tasks).mapInPandas(_lines, LINES), "archive-lines")
    unreadable = stored(
        lines.filter(F.col("reason").isNotNull()).groupBy("dump_name").agg(F.min("reason").alias("reason")), "unreadable-archives"
    )
    for archive in unreadable.limit(20).collect():
        logger.warning("archive %s can't be read: %s", archive["dump_name"], archive["reason"])
    whole = lines.join(broadcast_if_small(unreadable.select("dump_name"), 100_000), "dump_name", "left_anti")
    return whole.select("dump_name", "member", "line_no", "raw"), unreadable


def dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every readable archive in ``folder``: client, date, table, line number, fields.

    Archives that can't be read are logged and left out.
    """
    lines, _ = read_archives(spark, folder)
    bom = F.lit(bytearray(UTF8_BOM))
    has_bom = (F.col("line_no") == 1) & (F.substring("raw", 1, 3) == bom)
    text = F.when(has_bom, F.substr("raw", F.lit(4))).otherwise(F.col("raw")).cast("string")
    return (
        lines.withColumn("text", text)
        .filter(F.is_valid_utf8("text"))
        .withColumn("text", F.regexp_replace("text", r"\r\z", ""))
        .filter(F.col("text") != "")
        .select(
            server_of("dump_name").alias("client"),
            snapshot_date("dump_name").alias("dump_date"),
            member_table(F.col("member")).alias("table"),
            "line_no",
            F.split("text", r"\|", -1).alias("fields"),
        )
    )
