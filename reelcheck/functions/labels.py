"""Sizes and durations: coercion and the report's Portuguese labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcheck.functions.columns import as_col
from reelcheck.functions.text import decimal_number

BYTES_PER_GB = 1024**3

# Report label words: zero size, gigabyte suffix, hour (one / many), minute, second.
ZERO_SIZE = "0 GB"
GB_SUFFIX = " GB"
HOUR_ONE = "hora"
HOUR_MANY = "horas"
MINUTE = "min"
SECOND = "seg"
ZERO_DURATION = "0 seg"


def size_bytes(col) -> Column:
    """Size text to bytes: a finite decimal number, anything else 0."""
    return F.coalesce(decimal_number(col), F.lit(0.0))


def size_label(col) -> Column:
    """Gigabytes with two decimals (ties to even), decimal comma, ``' GB'``.

    NULL or 0 gives ``'0 GB'``; a negative size keeps its sign even when it
    rounds to zero.
    """
    b = as_col(col)
    gb = F.bround(F.abs(b) / F.lit(float(BYTES_PER_GB)), 2)
    # Exact two-decimal text through a decimal; sizes too large for one are
    # printed by the formatter (they have no fractional part left anyway).
    fixed = F.when(gb < 1e30, gb.cast("decimal(38,2)").cast("string")).otherwise(
        F.format_string("%.2f", gb)
    )
    text = F.replace(fixed, F.lit("."), F.lit(","))
    sign = F.when(b < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(b.isNull() | (b == 0) | F.isnan(b), F.lit(ZERO_SIZE)).otherwise(
        F.concat(sign, text, F.lit(GB_SUFFIX))
    )


def duration_label(col) -> Column:
    """Seconds as ``'N horas e M min'``, ``'M min'`` or ``'S seg'``.

    NULL or 0 gives ``'0 seg'``. The value is rounded to whole seconds (ties
    to even) and split with floor division and a non-negative modulo; lower
    units are cut, not rounded.
    """
    x = as_col(col)
    total = F.bround(x, 0).try_cast("long")
    hours = F.floor(total / 3600).cast("long")
    minutes = F.floor(F.pmod(total, F.lit(3600)) / 60).cast("long")
    secs = F.pmod(total, F.lit(60))
    hour_word = F.when(hours == 1, F.lit(HOUR_ONE)).otherwise(F.lit(HOUR_MANY))
    with_hours = F.concat(
        hours.cast("string"),
        F.lit(" "),
        hour_word,
        F.when(minutes > 0, F.concat(F.lit(" e "), minutes.cast("string"), F.lit(" " + MINUTE)))
        .otherwise(F.lit("")),
    )
    return (
        F.when(x.isNull() | (x == 0) | F.isnan(x), F.lit(ZERO_DURATION))
        # Too long for a whole number of seconds: minutes are beyond its precision.
        .when(total.isNull(), F.concat(F.format_string("%.0f", x / 3600), F.lit(" " + HOUR_MANY)))
        .when(hours > 0, with_hours)
        .when(minutes > 0, F.concat(minutes.cast("string"), F.lit(" " + MINUTE)))
        .otherwise(F.concat(secs.cast("string"), F.lit(" " + SECOND)))
    )
