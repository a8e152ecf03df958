"""Pseudonymised tables give the same audit and no names. The secrets are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plain_rules import GUID, key, source_rows, title
from reelcheck.functions import codec, quality_tier, workflow
from reelcheck.functions.text import GUID_PATTERN
from reelcheck.operators.matching import recording_status
from reelcheck.operators.pseudonyms import Pseudonyms, shareable
from reelcheck.plans import dump_jobs, report_jobs
from reelcheck.sources.tables import read_sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_copy_gives_the_same_audit(spark, data_dir, folder):
    root = str(data_dir / folder)
    original = read_sources(spark, root)
    copy = shareable(original, b"one secret")
    status = [recording_status(s.files, s.tasks, s.jobs).drop("task_id") for s in (original, copy)]
    assert sorted(map(str, status[0].collect())) == sorted(map(str, status[1].collect()))
    labels = [
        s.locations.select("dump_name", "line_no", quality_tier("location"), codec("location"), workflow("location")).collect()
        for s in (original, copy)
    ]
    assert [sorted(map(tuple, rows)) for rows in labels][0] == sorted(map(tuple, labels[1]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nothing_confidential_is_left(spark, data_dir, folder):
    root = str(data_dir / folder)
    rows = source_rows(spark, root)
    found = dump_jobs.shareable_snapshot(spark, root, b"one secret").collect()
    files = {f.order: f for f in rows["result_files"]}
    assert {(r.dump_name, r.line_no) for r in found} == set(files) and len(found) == len(files)
    pairs = {(key(files[r.dump_name, r.line_no].id), key(r.id)) for r in found}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    text = "\n".join(f"{r.id}\n{r.file_name}" for r in found).lower()
    names = {title(f.file_name) for f in rows["result_files"]} | {title(t.title) for t in rows["planned_tasks"]}
    originals = {n for n in names if len(n) >= 10}
    for table in rows.values():
        for row in table:
            originals.update(GUID.findall(" ".join(str(v) for v in vars(row).values()).lower()))
    assert len(originals) > 100 and not [name for name in originals if name in text]


def test_names_are_searched_once_a_row(spark, data_dir):
    copy = shareable(read_sources(spark, str(data_dir / "sf0.001")), b"one secret")
    for table in (copy.files, copy.locations, copy.tasks):
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert 1 <= plan.count(GUID_PATTERN) <= 2


def test_pseudonyms_depend_on_the_secret(spark):
    df = spark.createDataFrame([(" Ab ",), ("ab",), ("",), (None,)], "id string")
    one, again, other = (
        [r[0] for r in df.select(Pseudonyms(secret).id("id")).collect()] for secret in (b"one", b"one", b"other")
    )
    assert one == again and one[0] == one[1] != other[0] and one[2:] == other[2:] == ["", None]
    plan = df.select(Pseudonyms(b"a very secret text").id("id"))._jdf.queryExecution().toString()
    assert "secret" not in plan


def test_report_of_the_copy_differs_only_in_names(spark, data_dir):
    root = str(data_dir / "sf0.001")
    from reelcheck.operators.report import recording_report

    copy = shareable(read_sources(spark, root), b"one secret")
    kept = ["tamanho", "duracao", "status", F.col("local_alta_qualidade").isNull(), F.col("local_baixa_qualidade").isNull()]
    reports = report_jobs.recording_report(spark, root), recording_report(copy.files, copy.locations, copy.jobs, copy.tasks)
    first, second = (sorted(map(str, r.select(*kept).collect())) for r in reports)
    assert first == second
