"""Unloaded database lines (UNL): pipe-delimited, headerless, one file per table.

Input is a table of raw lines: ``dump_name`` (snapshot), ``member`` (path in
the snapshot, such as ``unl\\Jobs.unl``), ``line_no`` (from 1) and ``raw``
(the line's bytes without the LF). Reading follows these rules:

* a leading UTF-8 BOM and one trailing CR are removed; blank lines are skipped;
* fields are split on ``|`` with no quoting, keeping empty fields;
* the member's first kept line sets its width N; wider lines and lines that
  are not valid UTF-8 are set aside as rejects, shorter lines are padded with
  NULL; if that first line's last field is empty, every line's last field is
  dropped (the writer ends each line with ``|``);
* whole fields equal to one of ``NULL_TOKENS`` become NULL.

The per-member width is a small aggregate broadcast back to the lines, so no
member is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored

# Source tables the report reads, by file-name prefix of their UNL member.
REPORT_PREFIXES = ("JobResultFiles", "JobResultFileLocations", "Jobs", "PlannedTasks")
REQUIRED_PREFIXES = ("JobResultFiles", "JobResultFileLocations")

# Whole-field values read as NULL.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

UTF8_BOM = b"\xef\xbb\xbf"
UNL_SUFFIX = ".unl"

REJECT_UTF8 = "UTF8"
REJECT_WIDE = "WIDE"

MEMBER = ("dump_name", "member")


def member_file_name(member: Column) -> Column:
    """File name of a member path: the text after the last backslash."""
    return F.regexp_extract(member, r"([^\\]*)$", 1)


def member_table(member: Column) -> Column:
    """Table name of a member: its file name without ``.unl``."""
    return F.regexp_replace(member_file_name(member), r"\.unl$", "")


def without_bom(raw: Column) -> Column:
    """Line bytes without a leading UTF-8 byte-order mark."""
    bom = F.lit(bytearray(UTF8_BOM))
    return F.when(F.substring(raw, 1, 3) == bom, F.substr(raw, F.lit(4))).otherwise(raw)


def decoded(lines: DataFrame) -> DataFrame:
    """Add ``valid`` (UTF-8), ``text`` (BOM and one CR removed), ``blank`` and ``split``."""
    text = without_bom(F.col("raw")).cast("string")
    return (
        lines.withColumn("valid", F.is_valid_utf8(text))
        .withColumn("text", F.regexp_replace(text, "\r\\z", ""))
        .withColumn("blank", F.col("text") == "")
        .withColumn("split", F.split(F.col("text"), r"\|", -1))
    )


def member_widths(lines: DataFrame) -> DataFrame:
    """Per member: ``width`` N of its first kept line and ``drop_last`` (its last field empty)."""
    kept = lines.filter(F.col("valid") & ~F.col("blank")).select(
        *MEMBER, "line_no", F.size("split").alias("n"), (F.element_at("split", -1) == "").alias("e")
    )
    # Two plain values per member aggregate by hash; a struct would sort all lines.
    return kept.groupBy(*MEMBER).agg(
        F.min_by("n", "line_no").alias("width"), F.min_by("e", "line_no").alias("drop_last")
    )


# Largest number of members whose widths are broadcast to the line scan.
MAX_BROADCAST_MEMBERS = 2_000_000


def classified(lines: DataFrame) -> DataFrame:
    """Decoded lines with their member's width and ``reason`` (NULL when kept, '' when blank).

    The widths table has one row per member, so it is stored, counted and
    broadcast when within ``MAX_BROADCAST_MEMBERS``: the lines are then never
    shuffled, and a member holding a large share of all lines stays spread
    over its input splits. Past the bound it is an ordinary join.
    """
    d = decoded(lines)
    widths = broadcast_if_small(stored(member_widths(d), "member-widths"), MAX_BROADCAST_MEMBERS)
    d = d.join(widths, list(MEMBER), "left")
    reason = (
        F.when(~F.col("valid"), F.lit(REJECT_UTF8))
        .when(F.col("blank"), F.lit(""))
        .when(F.size("split") > F.col("width"), F.lit(REJECT_WIDE))
    )
    return d.withColumn("reason", reason).withColumn(
        "out_width", F.col("width") - F.col("drop_last").cast("int")
    )


def padded_fields(split: Column, out_width: Column) -> Column:
    """``split`` padded with NULL and cut to ``out_width`` fields."""
    nulls = F.array_repeat(F.lit(None).cast("string"), F.greatest(out_width, F.lit(0)))
    return F.slice(F.concat(split, nulls), 1, F.greatest(out_width, F.lit(0)))


def null_tokens_applied(fields: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Fields with the NULL tokens turned into NULL."""
    return F.transform(fields, lambda f: F.when(f.isin(*tokens), F.lit(None)).otherwise(f))


def chosen_prefixes(lines: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES) -> list[str]:
    """What file names have to start with to be read for each of ``prefixes``.

    That is the prefix itself, or its lower-case form when no member anywhere starts
    with it. The check is one small aggregate over the distinct file names.
    """
    name = member_file_name(F.col("member"))
    found = [F.max((name.startswith(p) & name.endswith(UNL_SUFFIX)).cast("int")).alias(f"p{i}") for i, p in enumerate(prefixes)]
    flags = lines.select("member").distinct().agg(*found).first()
    return [p if flags and flags[f"p{i}"] else p.lower() for i, p in enumerate(prefixes)]


def tables_by_prefix(chosen: Sequence[str], prefixes: Sequence[str] = REPORT_PREFIXES) -> Column:
    """Array of the prefixes a member is read for, as its file name starts with the ``chosen`` text."""
    name = member_file_name(F.col("member"))
    hits = [
        F.when(name.startswith(c) & name.endswith(UNL_SUFFIX), F.lit(p)) for p, c in zip(prefixes, chosen, strict=True)
    ]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def prefix_tables(lines: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES) -> Column:
    """Array of the prefixes each member is read for.

    A member counts for prefix P when its file name starts with P and ends
    with ``.unl``; only when no member anywhere does, members starting with the
    lower-cased P count instead.
    """
    return tables_by_prefix(chosen_prefixes(lines, prefixes), prefixes)


def scan_classified(
    lines: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES
) -> DataFrame:
    """Classified lines of the members read for ``prefixes``, with a ``table`` column."""
    tables = prefix_tables(lines, prefixes)
    picked = lines.withColumn("_tables", tables).filter(F.size("_tables") > 0)
    return classified(picked).withColumn("table", F.explode("_tables")).drop("_tables")


def scan_each_dump(lines: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES) -> DataFrame:
    """``scan_classified`` of snapshots read on their own.

    Whether lower-case file names count is decided in each snapshot by its own members.
    """
    name = member_file_name(F.col("member"))
    of_dump = Window.partitionBy("dump_name")

    def read_for(prefix: str) -> Column:
        exact, lower = (name.startswith(p) & name.endswith(UNL_SUFFIX) for p in (prefix, prefix.lower()))
        return F.when(F.when(F.bool_or(exact).over(of_dump), exact).otherwise(lower), F.lit(prefix))

    members = lines.select(*MEMBER).distinct().withColumn("_read_for", F.array(*map(read_for, prefixes)))
    members = members.withColumn("_tables", F.array_compact("_read_for")).drop("_read_for").filter(F.size("_tables") > 0)
    picked = lines.join(broadcast_if_small(stored(members, "scanned-members"), MAX_BROADCAST_MEMBERS), list(MEMBER))
    return classified(picked).withColumn("table", F.explode("_tables")).drop("_tables")


def scanned_rows(c: DataFrame) -> DataFrame:
    """Kept lines of classified lines as positional text fields."""
    return c.filter(F.col("reason").isNull()).select(
        "table",
        "dump_name",
        "member",
        "line_no",
        null_tokens_applied(padded_fields(F.col("split"), F.col("out_width"))).alias("fields"),
    )


def rejected_scan_rows(c: DataFrame) -> DataFrame:
    """Rejected lines of classified lines, with their raw bytes."""
    return c.filter(F.col("reason").isin(REJECT_UTF8, REJECT_WIDE)).select(
        "table", "dump_name", "member", "line_no", "reason", "raw"
    )


def unl_scan(lines: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES) -> DataFrame:
    """Kept lines of the report's source tables as positional text fields."""
    return scanned_rows(scan_classified(lines, prefixes))


def unl_rejects(lines: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES) -> DataFrame:
    """Lines that cannot be read as rows: invalid UTF-8, or wider than their member."""
    return rejected_scan_rows(scan_classified(lines, prefixes))


def parse_all(lines: DataFrame) -> DataFrame:
    """Every member's lines, kept and rejected, with ``table`` from the member name."""
    return classified(lines).withColumn("table", member_table(F.col("member")))


def kept_rows(parsed: DataFrame) -> DataFrame:
    """Readable lines of every member as fields, table named after the member."""
    return parsed.filter(F.col("reason").isNull()).select(
        "dump_name",
        "member",
        "line_no",
        "table",
        null_tokens_applied(padded_fields(F.col("split"), F.col("out_width"))).alias("fields"),
    )


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Lines of every member set aside, with their raw bytes."""
    return parsed.filter(F.col("reason").isin(REJECT_UTF8, REJECT_WIDE)).select(
        "table", "dump_name", "member", "line_no", "reason", "raw"
    )


def input_counts(scan: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES) -> list[tuple[str, int, bool]]:
    """Kept lines per prefix, and whether the report requires the table."""
    got = {r["table"]: r["n"] for r in scan.groupBy("table").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [(p, int(got.get(p, 0)), p in REQUIRED_PREFIXES) for p in prefixes]


class MissingInputError(RuntimeError):
    """A table the report requires has no rows."""


def check_inputs(counts: list[tuple[str, int, bool]]) -> None:
    """Raise when a table the report requires has no rows."""
    missing = [t for t, n, req in counts if req and n == 0]
    if missing:
        raise MissingInputError(f"required source tables are empty: {', '.join(missing)}")


def null_token_profile(lines: DataFrame, prefixes: Sequence[str] = REPORT_PREFIXES) -> DataFrame:
    """Per table, position and NULL token: how many kept fields the reader turns into NULL."""
    c = scan_classified(lines, prefixes).filter(F.col("reason").isNull())
    cut = F.slice("split", 1, F.greatest(F.col("out_width"), F.lit(0)))
    exploded = c.select("table", F.posexplode(cut).alias("position", "token"))
    return (
        exploded.filter(F.col("token").isin(*NULL_TOKENS))
        .groupBy("table", F.col("position").cast("int").alias("position"), "token")
        .agg(F.count(F.lit(1)).alias("values"))
    )


def dump_inventory(lines: DataFrame) -> DataFrame:
    """Per snapshot member: line counts, widths and line-end conventions."""
    c = classified(lines)
    non_empty = F.length("raw") > 0
    ends_cr = F.substring(F.col("raw"), -1, 1) == F.lit(bytearray(b"\r"))
    terminated = F.col("text").endswith("|")
    bom_first = F.min_by(F.substring(F.col("raw"), 1, 3) == F.lit(bytearray(UTF8_BOM)), "line_no")
    non_blank = ~F.col("blank")
    return c.groupBy(*MEMBER).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("blank").cast("long")).alias("blank_lines"),
        F.first("out_width", ignorenulls=True).cast("int").alias("width"),
        F.min(F.when(non_blank, F.size("split"))).cast("int").alias("min_fields"),
        F.max(F.when(non_blank, F.size("split"))).cast("int").alias("max_fields"),
        bom_first.alias("has_bom"),
        F.coalesce(F.bool_and(F.when(non_empty, ends_cr)), F.lit(True)).alias("crlf"),
        F.coalesce(F.bool_and(F.when(non_blank, terminated)), F.lit(True)).alias("terminated"),
        F.sum((~F.col("valid")).cast("long")).alias("invalid_utf8"),
    )
