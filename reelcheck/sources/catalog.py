"""Schema catalogue of snapshots: tables, columns, the schema text beside each unload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcheck.sources.broadcast import broadcast_if_small
from reelcheck.sources.scratch import stored
from reelcheck.sources.unl import decoded, member_table

USER_TABLE = "TABLE"

CATALOG_COLUMNS = (
    "dump_name",
    "table_name",
    "ordinal_position",
    "column_name",
    "data_type",
    "char_max_length",
)


def schema_catalog(table_columns: DataFrame) -> DataFrame:
    """User tables' columns (``table_type`` exactly ``TABLE``), system tables left out."""
    return table_columns.filter(F.col("table_type") == USER_TABLE).select(*CATALOG_COLUMNS)


def column_line(name, data_type, length) -> F.Column:
    """``'  <column> <type>,'``; the type gains ``(<n>)`` only for a positive length."""
    sized = F.when(length > 0, F.concat(F.lit("("), length.cast("string"), F.lit(")"))).otherwise("")
    return F.concat(F.lit("  "), name, F.lit(" "), data_type, sized, F.lit(","))


def schema_ddl(catalog: DataFrame) -> DataFrame:
    """One schema text per snapshot and table, each line ending in CR LF.

    ``{ SCHEMA AUTOMATICO PARA: t }``, ``create table t (``, one line per
    column in ordinal order, then ``);``. The last column keeps its comma, as
    the dump tool writes it. Columns per table are few, so they are gathered
    per table with ``collect_set`` (which also folds repeated catalogue rows).
    """
    cols = F.array_sort(
        F.collect_set(
            F.struct(
                "ordinal_position",
                column_line(F.col("column_name"), F.col("data_type"), F.col("char_max_length")).alias("line"),
            )
        )
    )
    crlf = "\r\n"
    return catalog.groupBy("dump_name", "table_name").agg(cols.alias("cols")).select(
        "dump_name",
        "table_name",
        F.concat(
            F.lit("{ SCHEMA AUTOMATICO PARA: "),
            F.col("table_name"),
            F.lit(" }" + crlf + "create table "),
            F.col("table_name"),
            F.lit(" (" + crlf),
            F.array_join(F.transform("cols", lambda c: F.concat(c["line"], F.lit(crlf))), ""),
            F.lit(");" + crlf),
        ).alias("ddl"),
    )


def schema_drift(table_columns: DataFrame) -> DataFrame:
    """Table columns whose definition differs between the snapshots that have the table."""
    cat = schema_catalog(table_columns)
    per_table = cat.groupBy(F.col("table_name").alias("t")).agg(
        F.count_distinct("dump_name").alias("snapshots")
    )
    per_pos = cat.groupBy("table_name", "ordinal_position").agg(
        F.count_distinct(F.struct("column_name", "data_type", "char_max_length")).alias("defs"),
        F.count_distinct("dump_name").alias("present"),
    )
    j = per_pos.join(per_table, F.col("table_name") == F.col("t"))
    absent = F.col("snapshots") - F.col("present")
    return (
        j.select(
            "table_name",
            "ordinal_position",
            (F.col("defs") + (absent > 0).cast("long")).alias("variants"),
            "snapshots",
            absent.alias("absent"),
        )
        .filter(F.col("variants") > 1)
    )


def width_mismatch(lines: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Readable lines whose field count does not fit their table's catalogue entry."""
    d = decoded(lines).filter(F.col("valid") & ~F.col("blank"))
    fields = F.size("split") - F.col("text").endswith("|").cast("int")
    d = d.select(
        "dump_name", "member", "line_no", F.lower(member_table(F.col("member"))).alias("tkey"), fields.alias("fields")
    )
    # One row per snapshot and table: broadcast after a bounded count, so the
    # lines are checked where they are read instead of shuffled by member.
    expected = stored(
        schema_catalog(table_columns)
        .groupBy(F.col("dump_name").alias("cdump"), F.lower("table_name").alias("ckey"))
        .agg(F.count_distinct("ordinal_position").cast("int").alias("expected")),
        "expected-widths",
    )
    expected = broadcast_if_small(expected, 2_000_000)
    j = d.join(
        expected, (F.col("dump_name") == F.col("cdump")) & (F.col("tkey") == F.col("ckey")), "left"
    )
    return j.filter(F.col("expected").isNull() | (F.col("fields") != F.col("expected"))).select(
        "dump_name", "member", "line_no", "expected", F.col("fields").cast("int").alias("fields")
    )


def catalog_of(spark: SparkSession, dump_name: str, table_name: str, schema: T.StructType) -> DataFrame:
    """Catalogue rows of one DataFrame schema, for the schema text of an unloaded table."""
    rows = [
        (dump_name, table_name, i + 1, f.name, f.dataType.simpleString(), None)
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows,
        "dump_name string, table_name string, ordinal_position int, column_name string, "
        "data_type string, char_max_length int",
    )
