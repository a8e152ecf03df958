"""Recovery of unloaded lines that can't be read as rows.

The dump tool writes values without quoting and sometimes in the server's own
code page. A ``|`` inside a title makes a line too wide, and an accent can make
it invalid UTF-8. With the catalogue's column types most of these lines have
exactly one reading, which brings their recordings back into the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.catalog import schema_catalog
from reelcheck.sources.unl import member_table, null_tokens_applied, without_bom

TEXT_TYPES = ("nchar", "nvarchar", "ntext")
#: What a value of a column type looks like; other types take anything.
VALUE_PATTERNS = {
    "uniqueidentifier": r"\A[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\z",
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "bit": r"\A(True|False)\z",
}
MAX_BROADCAST_TABLES = 100_000

_CONTROLS = [bytes([b]) for b in range(0x80, 0xA0)]
_DEFINED = [b for b in _CONTROLS if b.decode("cp1252", "ignore")]
_UNDEFINED = "".join(b.decode("latin-1") for b in _CONTROLS if b not in _DEFINED)


def windows_text(raw: Column) -> Column:
    """Bytes read as Windows-1252, NULL if one of them has no meaning there."""
    latin = F.decode(raw, "ISO-8859-1")
    text = F.translate(latin, b"".join(_DEFINED).decode("latin-1"), b"".join(_DEFINED).decode("cp1252"))
    return F.when(F.translate(latin, _UNDEFINED, "") == latin, text)


def column_types(table_columns: DataFrame) -> DataFrame:
    """``(types_dump, types_table, types)``: column types of each user table in order, names lower-cased."""
    columns = F.array_sort(F.collect_set(F.struct("ordinal_position", F.lower("data_type").alias("type"))))
    return (
        schema_catalog(table_columns)
        .groupBy(F.col("dump_name").alias("types_dump"), F.lower("table_name").alias("types_table"))
        .agg(F.transform(columns, lambda c: c["type"]).alias("types"))
    )


def _fits(value: Column, kind: Column) -> Column:
    fits = F.lit(True)
    for name, pattern in VALUE_PATTERNS.items():
        fits = F.when(kind == name, value.rlike(pattern)).otherwise(fits)
    return value.isNull() | fits


def readings(fields: Column, types: Column) -> Column:
    """All ways to read the fields of a line as values of the given column types.

    Fields too many are the parts of one text value that holds ``|``; missing ones are NULL.
    """
    width = F.size(types)
    more = F.size(fields) - width
    padded = F.concat(fields, F.array_repeat(F.lit(None).cast("string"), F.greatest(-more, F.lit(0))))

    def joined_at(place: Column) -> Column:
        value = F.array_join(F.slice(fields, place + 1, more + 1), "|")
        return F.concat(F.slice(fields, 1, place), F.array(value), F.slice(fields, place + more + 2, width))

    places = F.filter(F.sequence(F.lit(0), width - 1), lambda i: F.get(types, i).isin(*TEXT_TYPES))
    ways = F.when(more > 0, F.transform(places, joined_at)).otherwise(F.array(padded))
    ways = F.transform(ways, lambda way: null_tokens_applied(way))
    return F.filter(ways, lambda way: F.forall(F.zip_with(way, types, _fits), lambda fits: fits))


def recovered_lines(rejects: DataFrame, table_columns: DataFrame) -> DataFrame:
    """``(dump_name, member, line_no, fields)`` of rejected lines, by the types of their table.

    ``fields`` has the values in column order where exactly one reading fits the
    types, else NULL: several fit, none does, the snapshot's catalogue lacks the
    table, or the bytes are text in neither encoding.
    """
    types = broadcast_if_small(column_types(table_columns), MAX_BROADCAST_TABLES)
    raw = without_bom(F.col("raw"))
    text = F.when(F.is_valid_utf8(raw.cast("string")), raw.cast("string")).otherwise(windows_text(raw))
    split = F.split(F.regexp_replace(text, "\r\\z", ""), r"\|", -1)
    surplus = (F.size("split") > F.size("types")) & (F.element_at("split", -1) == "")
    of_table = (F.col("dump_name") == F.col("types_dump")) & (F.lower(member_table(F.col("member"))) == F.col("types_table"))
    return (
        rejects.join(types, of_table, "left")
        .withColumn("split", split)
        .withColumn("split", F.when(surplus, F.slice("split", 1, F.size("split") - 1)).otherwise(F.col("split")))
        .withColumn("ways", readings(F.col("split"), F.col("types")))
        .select("dump_name", "member", "line_no", F.when(F.size("ways") == 1, F.get("ways", F.lit(0))).alias("fields"))
    )
