"""Column expressions: keys, titles, GUIDs, timecodes, paths, sizes and labels."""

from reelcheck.functions.labels import duration_label, size_bytes, size_label
from reelcheck.functions.paths import (
    codec,
    quality_tier,
    storage_root,
    top_folder,
    workflow,
)
from reelcheck.functions.text import (
    clean_title,
    decimal_number,
    extract_guid,
    normalize_key,
    server_of,
    snapshot_date,
    strip,
    utc_date,
    utc_midnight_micros,
)
from reelcheck.functions.timecode import timecode_reject_reason, timecode_seconds

__all__ = [
    "clean_title",
    "codec",
    "decimal_number",
    "duration_label",
    "extract_guid",
    "normalize_key",
    "quality_tier",
    "server_of",
    "size_bytes",
    "size_label",
    "snapshot_date",
    "storage_root",
    "strip",
    "timecode_reject_reason",
    "timecode_seconds",
    "top_folder",
    "utc_date",
    "utc_midnight_micros",
    "workflow",
]
