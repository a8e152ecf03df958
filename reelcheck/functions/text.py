"""Column expressions for keys, titles and GUIDs.

Every function takes and returns a ``Column`` built from Spark built-ins, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcheck.functions.columns import as_col

# Characters that count as outer white space when stripping keys and texts:
# tab, LF, VT, FF, CR, the information separators U+001C..U+001F, space, NEL,
# NO-BREAK SPACE and the Unicode space, line and paragraph separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regular-expression character class.
WHITESPACE_CLASS = (
    r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Extensions deleted from names and titles to build the title key, applied in
# this order, every occurrence (not only a suffix).
TITLE_EXTENSIONS = (".mp4", ".mxf", ".mov", ".avi", ".riptmp")

# A GUID: runs of 8, 4, 4, 4 and 12 lower-case hexadecimal digits joined by hyphens.
GUID_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent. No hexadecimal, no NaN or infinity, no digit separators.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

def strip(col) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.btrim(as_col(col), F.lit(WHITESPACE_CHARS))


def normalize_key(col) -> Column:
    """Lower-case and strip an id, so case and outer white space do not matter."""
    return strip(F.lower(as_col(col)))


def clean_title(col, extensions=TITLE_EXTENSIONS) -> Column:
    """Title key of a file name or task title.

    NULL gives the empty string. Otherwise the text is lower-cased, every
    occurrence of each of ``extensions`` is deleted in order, and outer white
    space is stripped.
    """
    c = as_col(col)
    key = F.lower(c)
    for ext in extensions:
        key = F.replace(key, F.lit(ext), F.lit(""))
    return F.when(c.isNull(), F.lit("")).otherwise(strip(key))


def extract_guid(col) -> Column:
    """The first GUID anywhere in the lower-cased text, or NULL."""
    return F.regexp_substr(F.lower(as_col(col)), F.lit(GUID_PATTERN))


def decimal_number(col) -> Column:
    """Parse stripped text as a finite decimal number; anything else is NULL."""
    text = strip(as_col(col))
    value = text.try_cast("double")
    return F.when(
        text.rlike(DECIMAL_NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))),
        value,
    )


def server_of(dump_name) -> Column:
    """Server name of a snapshot: its name without the final ``-yyyy-MM-dd``."""
    return F.regexp_replace(as_col(dump_name), r"-[0-9]{4}-[0-9]{2}-[0-9]{2}$", "")


def snapshot_date(dump_name) -> Column:
    """Date in the final ``-yyyy-MM-dd`` of a snapshot name, or NULL."""
    return F.try_to_date(
        F.regexp_substr(as_col(dump_name), F.lit(r"[0-9]{4}-[0-9]{2}-[0-9]{2}$")),
        "yyyy-MM-dd",
    )


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight_micros(date) -> Column:
    """Microseconds since the epoch at UTC midnight of a date."""
    return F.unix_date(as_col(date)).cast("long") * MICROS_PER_DAY
