"""The job registry and the command-line runner."""

from __future__ import annotations

import os

from reelcheck.__main__ import main
from reelcheck.jobs import all_jobs


def test_registry_lists_the_jobs():
    jobs = all_jobs()
    for name in ("recording_report", "routing_audit", "report_from_dumps", "unl_scan", "schema_ddl"):
        assert name in jobs
    assert len(jobs) >= 70


def test_runner_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "recording_report" in out and "lost_recordings" in out


def test_runner_writes_a_job_result(spark, sf0001, tmp_path):
    target = str(tmp_path / "tiers")
    assert main(["tier_storage_by_server", sf0001, "--output", target, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(target)
    assert back.columns == ["server", "tier", "copies", "total_bytes", "files"]
    assert back.count() > 0
    assert any(f.endswith(".csv") for f in os.listdir(target))
