"""Chat formatting of records that come in different layouts.

The nested field paths that a record fills are hashed to a fingerprint, and the
fingerprint selects a declarative mapping that turns the record into canonical
turns of role and text. Further layouts are further entries in ``LAYOUTS``.

The template writes a turn as ``[INST]role[/INST]text</s>``. Control strings
inside roles and texts are escaped with a backslash, so a text can never open
or close a turn, and reading the format back gives every text as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, BODY, CLOSE = "[INST]", "[/INST]", "</s>"
#: After an opening bracket, what makes it a control string of common chat templates.
_CONTROL = r"/?(?:s>|INST\]|<?/?SYS>>|\|)"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class Layout:
    """A record layout: the field paths that identify it and its turns in SQL."""

    name: str
    paths: tuple[str, ...]
    turns: str


LAYOUTS = (
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        "transform(messages, m -> struct(m.role as role, m.content as text))",
    ),
    Layout(
        "dialogue",
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> struct("
        "case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, "
        "m.value as text))",
    ),
    Layout(
        "prompt",
        ("prompt", "response"),
        "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))",
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))",
    ),
    Layout(
        "instruction with input",
        ("instruction", "input", "output"),
        "array(struct('user' as role, concat(instruction, '\\n\\n', input) as text), "
        "struct('assistant' as role, output as text))",
    ),
)


def field_paths(kind: T.DataType, path: str) -> list[str]:
    """Paths of the leaf fields under a column, arrays marked with ``[]``."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, T.StructType):
        return [leaf for field in kind for leaf in field_paths(field.dataType, f"{path}.{field.name}")]
    return [path]


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def canonical_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``df`` with ``layout`` (a layout's name) and ``turns`` (array of role and text).

    A record has the paths of those columns that are not NULL in it. Columns
    and nested fields that no layout names are ignored. A record that fits no
    layout gets NULL in both columns. NULL roles and texts become empty.
    """
    named = {path for layout in layouts for path in layout.paths}
    paths = {
        field.name: [path for path in field_paths(field.dataType, field.name) if path in named]
        for field in df.schema
    }
    here = {path for own in paths.values() for path in own}
    filled = F.flatten(
        F.array(
            F.array().cast("array<string>"),
            *[
                F.when(F.col(f"`{column}`").isNotNull(), F.array(*map(F.lit, own))).otherwise(
                    F.array().cast("array<string>")
                )
                for column, own in paths.items()
                if own
            ],
        )
    )
    name = F.lit(None).cast("string")
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        if here.issuperset(layout.paths):
            fits = F.col("__fingerprint") == _fingerprint(F.array(*map(F.lit, layout.paths)))
            name = F.when(fits, F.lit(layout.name)).otherwise(name)
            turns = F.when(fits, F.expr(layout.turns)).otherwise(turns)
    whole = F.transform(
        turns,
        lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ),
    )
    return (
        df.withColumn("__fingerprint", _fingerprint(filled))
        .select(
            *[F.col(f"`{c}`") for c in df.columns if c not in ("layout", "turns")],
            name.alias("layout"),
            whole.alias("turns"),
        )
    )


def messages_of_rows(df: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Rows ``(key, turn, role, text)`` gathered as ``(key, messages)``, by turn.

    Rows with the same turn stand in order of role and text; repeated rows are
    repeated messages.
    """
    rows = F.array_sort(F.collect_list(F.struct(F.col(turn).alias("turn"), "role", "text")))
    return df.groupBy(key).agg(
        F.transform(rows, lambda r: F.struct(r["role"].alias("role"), r["text"].alias("content"))).alias(
            "messages"
        )
    )


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])({_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    # Backslashes of the text stand in pairs, so a single one after a bracket is an escape.
    return F.replace(
        F.regexp_replace(text, rf"([<\[])\\({_CONTROL})", "$1$2"), F.lit("\\\\"), F.lit("\\")
    )


def formatted(df: DataFrame) -> DataFrame:
    """``df`` with ``turns`` replaced by ``formatted`` and ``loss_mask``.

    ``loss_mask`` holds ``(start, length)`` in code points for each text of the
    assistant, in order: the parts of ``formatted`` that training learns from.
    A conversation without turns is an empty string.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), escape(t["role"]), F.lit(BODY)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == ASSISTANT).alias("learn"),
        ),
    )
    none = F.array().cast("array<struct<start:int,length:int>>")

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + F.length(part["head"])
        span = F.struct(start.alias("start"), F.length(part["body"]).alias("length"))
        return F.struct(
            (start + F.length(part["body"]) + len(CLOSE)).alias("end"),
            F.when(part["learn"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    mask = F.aggregate(
        "__parts", F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"]
    )
    text = F.array_join(
        F.transform("__parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), ""
    )
    return (
        df.drop("formatted", "loss_mask")
        .withColumn("__parts", parts)
        .withColumn("formatted", text)
        .withColumn("loss_mask", mask)
        .drop("__parts", "turns")
    )


def read_turns(text: Column) -> Column:
    """The turns (array of role and text) that a formatted conversation holds."""
    turns = F.filter(F.split(text, CLOSE), lambda part: part != "")

    def turn(part: Column) -> Column:
        head = F.substring_index(part, BODY, 1)
        return F.struct(
            unescape(F.substr(head, F.lit(len(OPEN) + 1))).alias("role"),
            unescape(F.substr(part, F.length(head) + len(BODY) + 1)).alias("text"),
        )

    return F.transform(turns, turn)


def read_learned(text: Column, mask: Column) -> Column:
    """All text under a loss mask, unescaped and joined."""
    return F.array_join(
        F.transform(mask, lambda span: unescape(F.substr(text, span["start"] + 1, span["length"]))), ""
    )
