"""Planned-duration timecodes to seconds.

The text is stripped, ``;`` counts as ``:``, and it is split into parts:

* four parts ``h:m:s:f`` give ``h*3600 + m*60 + s + f/100`` (``f`` is
  hundredths of a second, not frames);
* three parts ``h:m:x`` give ``h*3600 + m*60 + s``, where ``s`` is ``x`` or,
  when ``x`` holds a dot, its first piece plus its second piece over 100
  (so ``.5`` adds 0.05 and ``.500`` adds 5; pieces after a second dot are
  ignored);
* anything else, NULL, blank or a part that is not a finite decimal number
  gives 0.

There are no range checks, so negative parts and hours above 23 count. The
result is kept to microseconds, like a duration type would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcheck.functions.columns import as_col
from reelcheck.functions.text import WHITESPACE_CLASS, strip

_WS = WHITESPACE_CLASS
# A part: a finite decimal number with optional outer white space.
_NUM = _WS + r"*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + _WS + "*"
# A piece around the dot of the seconds part: a number without a dot.
_PIECE = _WS + r"*([+-]?[0-9]+(?:[eE][+-]?[0-9]+)?)" + _WS + "*"

# After ';' has replaced ':', the three readable shapes. Matching one regex per
# shape keeps the expression linear in size, so it compiles to one code path.
FOUR_PARTS = f"^{_NUM};{_NUM};{_NUM};{_NUM}\\z"
THREE_PARTS = f"^{_NUM};{_NUM};{_PIECE}\\z"
THREE_PARTS_DOTTED = f"^{_NUM};{_NUM};{_PIECE}\\.{_PIECE}(?:\\.[^;]*)?\\z"


def _unified(col) -> Column:
    return F.replace(strip(as_col(col)), F.lit(":"), F.lit(";"))


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i).try_cast("double")


def _raw_seconds(text: Column) -> Column:
    def g(p, i):
        return _group(text, p, i)

    four = g(FOUR_PARTS, 1) * 3600 + g(FOUR_PARTS, 2) * 60 + g(FOUR_PARTS, 3) + g(FOUR_PARTS, 4) / 100
    three = g(THREE_PARTS, 1) * 3600 + g(THREE_PARTS, 2) * 60 + g(THREE_PARTS, 3)
    dotted = (
        g(THREE_PARTS_DOTTED, 1) * 3600
        + g(THREE_PARTS_DOTTED, 2) * 60
        + g(THREE_PARTS_DOTTED, 3)
        + g(THREE_PARTS_DOTTED, 4) / 100
    )
    return F.coalesce(four, three, dotted)


def _is_finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))


def timecode_seconds(col) -> Column:
    """Seconds of a planned-duration timecode, 0 when it cannot be read."""
    value = _raw_seconds(_unified(col))
    return F.coalesce(F.when(_is_finite(value), value), F.lit(0.0))


def timecode_reject_reason(col) -> Column:
    """Why a timecode gives 0 without being a valid zero, else NULL.

    ``MISSING`` for NULL or blank text, ``PARTS`` when there are not 3 or 4
    parts, ``NUMBER`` when a part (or a piece around the dot) is not a finite
    decimal number.
    """
    text = _unified(col)
    count = F.size(F.split(text, ";", -1))
    value = _raw_seconds(text)
    return (
        F.when(text.isNull() | (text == ""), F.lit("MISSING"))
        .when(~count.isin(3, 4), F.lit("PARTS"))
        .when(value.isNull() | ~_is_finite(value), F.lit("NUMBER"))
    )
