"""Value vectors for the column rules, worked out by hand from the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelcheck.functions import (
    clean_title,
    codec,
    duration_label,
    extract_guid,
    normalize_key,
    quality_tier,
    size_bytes,
    size_label,
    storage_root,
    timecode_reject_reason,
    timecode_seconds,
    top_folder,
    workflow,
)

# The texts, paths and GUIDs below are made up for the tests.
G2 = "aaaaaaaa-aaaa-aaaa-aaaa-aaaaaaaaaaaa"
G3 = "33333333-3333-3333-3333-333333333333"


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_title(spark):
    got = apply(spark, clean_title, [" Final.MP4 ", "x.mxf.riptmp", "a.movie", "a.m.mp4xf", ".mp4", None])
    assert got == ["final", "x", "aie", "a", "", ""]


def test_extract_guid(spark):
    got = apply(spark, extract_guid, [f"REC_{G2.upper()}.MXF", f"{G3}_{G2}", "final.mp4", None])
    assert got == [G2, G3, None, None]


def test_normalize_key_is_idempotent_and_case_free(spark):
    values = ["  AbC\t", "abc", "\u00a0ABC\u3000", "   ", None, "a B"]
    once = apply(spark, normalize_key, values)
    assert once == ["abc", "abc", "abc", "", None, "a b"]
    assert apply(spark, normalize_key, once) == once


def test_timecode_seconds(spark):
    values = [
        "01:02:03:50", "00:00:10;25", "02:00:00", "00:00:01.5", "00:00:01.500", "1.02:03:04",
        "00:00:-5", "00:00:01.", "10:30", "bad", None, "", " 2:00:00.50 ", "--:--:--:--",
    ]
    expected = [3723.5, 10.25, 7200.0, 1.05, 6.0, 3856.0, -5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 7200.5, 0.0]
    assert apply(spark, timecode_seconds, values) == pytest.approx(expected)


def test_timecode_reject_reason(spark):
    values = ["01:02:03:50", "00:00:00", None, "  ", "10:30", "00:00:01.", "--:--:--:--", "a:b:c"]
    expected = [None, None, "MISSING", "MISSING", "PARTS", "NUMBER", "NUMBER", "NUMBER"]
    assert apply(spark, timecode_reject_reason, values) == expected


def test_quality_tier(spark):
    values = [
        "\\edicao\\MXF\\", "\\live\\MP4_ALTA\\", "\\live\\a.mp4", "\\mam\\a.mxf",
        "\\workflow\\master\\", "\\clip\\a.mp4", None,
    ]
    expected = ["ALTA", "ALTA", "ALTA", "BAIXA", "BAIXA", "OUTRA", "OUTRA"]
    assert apply(spark, quality_tier, values) == expected


def test_size_bytes(spark):
    values = ["100", "1e3", "1,5", "abc", None, " -1 ", "1.234E+10", "NaN", "inf", "0x10", ""]
    expected = [100.0, 1000.0, 0.0, 0.0, 0.0, -1.0, 1.234e10, 0.0, 0.0, 0.0, 0.0]
    assert apply(spark, size_bytes, values) == expected


def test_duration_label(spark):
    values = [None, 0.0, 0.5, 2.5, 59.5, 119.0, 3600.0, 3659.0, 7200.0, 52200.0, -5.0, 3723.5]
    expected = [
        "0 seg", "0 seg", "0 seg", "2 seg", "1 min", "1 min", "1 hora", "1 hora", "2 horas",
        "14 horas e 30 min", "59 min", "1 hora e 2 min",
    ]
    assert apply(spark, duration_label, values, "double") == expected


def test_size_label(spark):
    values = [None, 0.0, 1.0, 134217728.0, 402653184.0, 80745385165.0, 1099511627776.0, -1.0]
    expected = ["0 GB", "0 GB", "0,00 GB", "0,12 GB", "0,38 GB", "75,20 GB", "1024,00 GB", "-0,00 GB"]
    assert apply(spark, size_label, values, "double") == expected


def test_workflow_and_codec(spark):
    values = [
        "\\\\nas01\\live\\MXF\\a.mxf", "\\x\\liveshow\\a.mp4", "D:\\Ingest\\b.MP4.riptmp",
        "/clip/x/c.mov", "live.mp4", None,
    ]
    assert apply(spark, workflow, values) == ["LIVE", "OUTRA", "INGEST", "CLIP", "OUTRA", "OUTRA"]
    assert apply(spark, codec, values) == ["MXF", "MP4", "MP4", "OUTRO", "MP4", "OUTRO"]


def test_storage_root_and_folder(spark):
    values = ["\\\\nas01\\edicao\\MXF\\a.mxf", "D:\\Capture\\mam\\a.mp4", "\\x\\a.mp4", "a.mp4"]
    assert apply(spark, storage_root, values) == ["\\\\nas01", "D:", "", ""]
    assert apply(spark, top_folder, values) == ["edicao", "capture", "x", "a.mp4"]


def test_tier_rules_are_parameters(spark):
    from reelcheck.functions.paths import TierRules

    rules = TierRules(low=("proxy",), high=("hq",), high_together=())
    got = apply(spark, lambda c: quality_tier(c, rules), ["\\proxy\\a", "\\HQ\\a", "\\mam\\a", "\\live\\a.mp4"])
    assert got == ["BAIXA", "ALTA", "OUTRA", "OUTRA"]


def test_title_extensions_are_parameters(spark):
    got = apply(spark, lambda c: clean_title(c, (".wav",)), ["Song.WAV ", "clip.mp4"])
    assert got == ["song", "clip.mp4"]


def test_size_label_of_huge_sizes_does_not_fail(spark):
    got = apply(spark, size_label, [1e300, -1e40], "double")
    assert got[0].endswith(",00 GB") and got[1].startswith("-") and got[1].endswith(",00 GB")
