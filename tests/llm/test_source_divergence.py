"""Source divergences against a plain count of small texts. All texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from oracle import assert_matches_sql
from reelcheck.llm import source_divergence

ROWS = [
    ("en", "a", "One two. Two THREE three three"),
    ("en", "a", "one Two é2é é"),
    ("en", "b", "one one one, two"),
    ("en", "b", None),
    ("en", None, "three é"),
    ("en", "c", "1234 ..."),
    (None, "a", "one"),
    ("de", "a", "eins"),
    ("de", "a", "eins"),
    ("de", "b", ""),
]


def counted(rows, least, top):
    """The same audit with plain Python numbers."""
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for (lang, source), own in groups.items():
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        everything = sum((c for (other, _), c in groups.items() if other == lang), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        p, q = share(own), share(everything)
        others = {s: share(c) for (other, s), c in groups.items() if other == lang and s != source}
        pairs = [(-sum(abs(p[t] - r[t]) for t in kept), s) for s, r in others.items()]
        best = [(q[t] - p[t], t) for t in kept if own[t] and p[t] > q[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
            out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(values, 1)}
    return out


@pytest.mark.parametrize(("least", "top"), [(1, 50), (2, 1), (9, 50)])
def test_equals_a_plain_count(spark, monkeypatch, least, top):
    # Small bounds, so that stripes are handed on often and terms are compared in several slices.
    monkeypatch.setattr(source_divergence, "COMPARED_COUNTS", 4)
    df = spark.createDataFrame([(*row, 1) for row in ROWS], "lang string, source string, text string, value int")
    found = source_divergence.audit(df.repartition(3), min_documents=least, top_terms=top)
    assert {tuple(r) for r in found.collect()} == counted(ROWS, least, top)


def test_stripes_add_up_however_often_they_are_handed_on(monkeypatch):
    import pyarrow as pa

    def totals():
        rows = [(lang or "", source or "", (text or "").encode()) for lang, source, text in ROWS]
        batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["lang", "source", "text"])
        found = Counter()
        for stripes in source_divergence.fold([batch, batch]):
            for stripe in stripes.to_pylist():
                for use in stripe["uses"]:
                    found[stripe["lang"], stripe["term"], use["source"]] += use["n"]
        return found

    whole = totals()
    monkeypatch.setattr(source_divergence, "HELD_ENTRIES", 1)
    monkeypatch.setattr(source_divergence, "TERMS_PER_BATCH", 1)
    assert totals() == whole and whole["en", "three", None] == 4


def test_shares_of_very_common_terms_stay_exact():
    counts, total = np.array([10**14 + 3, 7]), np.array(3 * 10**14)
    expected = [1 + 10**9 * (int(c) + 5) // (3 * 10**14 + 5 * 9) for c in counts]
    assert source_divergence.share(counts, total, 9).tolist() == expected


def test_empty_table_has_no_rows(spark):
    df = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit(df).count() == 0


def test_matches_reference_sql(spark, data_dir):
    root = str(data_dir / "odd")
    df = source_divergence.audit(spark.read.parquet(f"{root}/documents.parquet"))
    assert_matches_sql(df, root, source_divergence.SOURCE_DIVERGENCE_SQL)
