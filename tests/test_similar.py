"""Similar titles against a comparison of every name with every title. Texts built here are made up."""

from __future__ import annotations

import random
import unicodedata
import uuid
from collections import defaultdict
from fractions import Fraction

import pytest

from plain_rules import guid, key, source_rows, title
from reelcheck.operators.similar import pairs_to_compare, similar_texts, texts_with_pieces
from reelcheck.plans import recording_jobs
from reelcheck.sources.tables import FILES, TASKS


def cut(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def similarity(a, b):
    return len(cut(a) & cut(b)) / len(cut(a) | cut(b)) if cut(a) and cut(b) else 0


@pytest.mark.parametrize("least", ["0.5", "0.8", "1"])
def test_equals_all_pairs(spark, least):
    rng = random.Random(2)
    texts = ["", "ab", "abc", "aaaaaaaa", "aaaa", "é ção ção"]
    for _ in range(60):
        base = "".join(rng.choices("abcd é", k=rng.randint(3, 25)))
        texts += [base, base + rng.choice("abx"), base.replace("a", "b", 1)]
    sides = [spark.createDataFrame([(t,) for t in side], "text string") for side in (texts[::2] * 2, texts)]
    found = {(r.left, r.right): r.similarity for r in similar_texts(*sides, least).collect()}
    expected = {(a, b): similarity(a, b) for a in texts[::2] for b in texts if similarity(a, b) >= float(least)}
    assert found == expected and expected


def test_ids_meet_only_similar_ones(spark):
    rng = random.Random(3)
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(4000)]
    names, titles = ids[:2000] + [f"rec_{t}" for t in ids[2000:2100]], ids[2000:]
    sides = [spark.createDataFrame([(t,) for t in side], "text string") for side in (names, titles)]
    # Most pieces of an id are in many others, so thousands of these share one of their rarest.
    assert 100 <= pairs_to_compare(texts_with_pieces(*sides), Fraction("0.8")).count() < 200
    found = {(r.left, r.right) for r in similar_texts(*sides).collect()}
    assert found == {(f"rec_{t}", t) for t in ids[2000:2100]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggested_matches(spark, data_dir, folder):
    root = str(data_dir / folder)
    rows = source_rows(spark, root)
    ids = {key(t.id) for t in rows[TASKS] if key(t.id)}
    raw_titles = {title(t.title) for t in rows[TASKS]} - {""}
    last = {unicodedata.normalize("NFC", title(t.title)): key(t.id) for t in rows[TASKS] if title(t.title)}
    names = defaultdict(set)
    for f in rows[FILES]:
        name = title(f.file_name)
        if name and guid(f.file_name) not in ids and name not in raw_titles:
            names[unicodedata.normalize("NFC", name)].add(key(f.id))
    expected = set()
    for name, of_name in names.items():
        scored = [(-similarity(name, t), t) for t in last if min(len(name), len(t)) > 2]
        value, best = min(scored, default=(0, ""))
        if -value >= 0.8:
            expected.add((name, best, last[best], -value, len(of_name - {None})))
    found = [tuple(r) for r in recording_jobs.suggested_matches(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected
