"""Classification of stored paths: quality tier, workflow, codec, storage root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcheck.functions.columns import as_col

# Quality tiers, tested on the lower-cased full path in this order; the first
# rule that holds wins. Substrings, not path segments.
LOW_QUALITY_MARKERS = ("mam", "proxy", "baixa", "low")
HIGH_QUALITY_MARKERS = ("alta", "clean", "master", "mxf")
# A path containing both of these is also high quality (live MP4 recordings).
LIVE_MP4_MARKERS = ("mp4", "live")

TIER_HIGH = "ALTA"
TIER_LOW = "BAIXA"
TIER_OTHER = "OUTRA"

# Workflow folders: a whole path segment equal (ignoring case) to one of these.
WORKFLOW_SEGMENTS = ("ingest", "clip", "live")
WORKFLOW_OTHER = "OUTRA"

# Codecs by file-name ending, after removing every '.riptmp'.
CODEC_ENDINGS = ((".mp4", "MP4"), (".mxf", "MXF"))
CODEC_OTHER = "OUTRO"
TEMP_SUFFIX = ".riptmp"


def _any_contains(text: Column, markers) -> Column:
    cond = F.lit(False)
    for marker in markers:
        cond = cond | text.contains(marker)
    return cond


@dataclass(frozen=True)
class TierRules:
    """Ordered substring rules for quality tiers, tested on the lower-cased path.

    Any of ``low`` gives ``BAIXA``; else any of ``high`` gives ``ALTA``; else
    all of ``high_together`` gives ``ALTA``; else ``OUTRA``.
    """

    low: tuple[str, ...] = LOW_QUALITY_MARKERS
    high: tuple[str, ...] = HIGH_QUALITY_MARKERS
    high_together: tuple[str, ...] = LIVE_MP4_MARKERS


DEFAULT_TIERS = TierRules()


def quality_tier(col, rules: TierRules = DEFAULT_TIERS) -> Column:
    """``BAIXA``, ``ALTA`` or ``OUTRA`` for a stored path; NULL is ``OUTRA``."""
    path = as_col(col)
    low = F.lower(path)
    together = F.lit(bool(rules.high_together))
    for marker in rules.high_together:
        together = together & low.contains(marker)
    return (
        F.when(path.isNull(), F.lit(TIER_OTHER))
        .when(_any_contains(low, rules.low), F.lit(TIER_LOW))
        .when(_any_contains(low, rules.high), F.lit(TIER_HIGH))
        .when(together, F.lit(TIER_HIGH))
        .otherwise(F.lit(TIER_OTHER))
    )


def path_segments(col) -> Column:
    """Segments of a path split on both back and forward slashes."""
    return F.split(as_col(col), r"[\\/]", -1)


def workflow(col) -> Column:
    """``INGEST``, ``CLIP``, ``LIVE`` from the first matching folder, else ``OUTRA``.

    The last segment (the file name) is not tested.
    """
    segs = path_segments(col)
    folders = F.slice(segs, 1, F.greatest(F.size(segs) - 1, F.lit(0)))
    hits = F.filter(folders, lambda s: F.lower(s).isin(*WORKFLOW_SEGMENTS))
    return F.coalesce(F.upper(F.get(hits, 0)), F.lit(WORKFLOW_OTHER))


def codec(col) -> Column:
    """``MP4`` or ``MXF`` from the file name ending, else ``OUTRO``."""
    name = F.replace(
        F.lower(F.element_at(path_segments(col), -1)), F.lit(TEMP_SUFFIX), F.lit("")
    )
    out = None
    for ending, label in CODEC_ENDINGS:
        cond = name.endswith(ending)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.coalesce(out.otherwise(F.lit(CODEC_OTHER)), F.lit(CODEC_OTHER))


def storage_root(col) -> Column:
    r"""Storage root of a path: ``\\host`` for UNC, the drive such as ``D:``, else ''."""
    path = as_col(col)
    unc = F.regexp_substr(path, F.lit(r"^\\\\[^\\/]*"))
    drive = F.regexp_substr(path, F.lit(r"^[A-Za-z]:"))
    return F.coalesce(unc, drive, F.lit(""))


def top_folder(col) -> Column:
    """First folder after the storage root, lower-cased; '' if there is none."""
    path = as_col(col)
    rest = F.substr(path, F.length(storage_root(path)) + 1)
    segs = F.filter(F.split(rest, r"[\\/]", -1), lambda s: s != "")
    return F.lower(F.coalesce(F.get(segs, 0), F.lit("")))
