"""Hard negatives against scores of all rows with all rows. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcheck.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, query string, tree int"


def by_all_scores(rows, positives=5, negatives=3):
    usable = {}
    for i, vector, label, *_ in rows:
        if vector and label is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[i] = (np.floor(256 * np.array(vector, np.float32).astype(float)), label)
    found = set()
    for a, (anchor, own) in usable.items():
        if a % 5:
            continue
        scores = sorted((-int(anchor @ v), i) for i, (v, _) in usable.items() if len(v) == len(anchor) and i != a)
        for p, i in [(-s, i) for s, i in scores if usable[i][1] == own][:positives]:
            near = [(-s, j) for s, j in scores if usable[j][1] != own and 50 * p <= -100 * s <= 95 * p]
            found |= {(a, i, rank, j, p, n) for rank, (n, j) in enumerate(near[:negatives], 1)}
    return found


def made_up_rows():
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).tolist(), int(rng.integers(3)), "q", 1) for i in range(300)]
    common = rng.normal(size=6).tolist()
    rows += [(300 + i, common, i % 2, "q", 1) for i in range(90)]  # one vector many times
    rows += [(400 + i, rng.normal(size=3).tolist(), i % 2, "q", 1) for i in range(30)]  # another length
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [0.0] * 6]
    rows += [(500 + 5 * i, vector, 1, "q", 1) for i, vector in enumerate(odd)]
    return rows + [(600, common, None, "q", 1)] + rows[:40]  # and repeated rows


@pytest.mark.parametrize("leaf_rows", [4, 128])
def test_equals_all_scores(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TREE", 100)
    monkeypatch.setattr(hard_negatives, "QUERIES_PER_TASK", 20)
    monkeypatch.setattr(hard_negatives.tiles, "__defaults__", (leaf_rows,))
    rows = made_up_rows()
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 5 == 0).collect()
    assert len(found) > 100
    assert {tuple(r) for r in found} == by_all_scores(rows) and len(found) == len(set(found))


def test_boxes_save_work_where_vectors_lie_apart():
    rng = np.random.default_rng(5)
    centres = 1000 * np.eye(8)
    points = np.floor(np.repeat(centres, 500, axis=0) + rng.normal(size=(4000, 8)))
    tree = hard_negatives.PackedTree(points, np.arange(4000), np.zeros(4000))
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, rows):
            scored.append(rows)
            return super().__getitem__(rows)

    tree.points = tree.points.view(Watched)
    found = tree.search(centres[3], np.ones(4000, bool), np.array([-np.inf]), np.array([np.inf]), 5)[0]
    expected = sorted(zip((-(points @ centres[3])).tolist(), range(4000)))[:5]
    assert found == expected and len(scored) < len(tree.ends) / 2


def test_empty_table_has_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
