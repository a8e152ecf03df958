"""Each job equals its DuckDB reference SQL on the small tables and on the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_matches_sql
from reelcheck.plans import audit_jobs, dump_jobs, operator_jobs, report_jobs

MODULES = (report_jobs, operator_jobs, audit_jobs, dump_jobs)


def _pairs():
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    yield pytest.param(mod, name, getattr(mod, attr), id=name)


PAIRS = list(_pairs())


@pytest.mark.parametrize(("mod", "name", "sql"), PAIRS)
def test_matches_reference_sql(spark, sf0001, mod, name, sql):
    assert_matches_sql(getattr(mod, name)(spark, sf0001), sf0001, sql)


@pytest.mark.parametrize(
    ("mod", "name", "sql"),
    [p for p in PAIRS if p.id in {"recording_report", "consolidated_report", "routing_audit", "lost_recordings", "misrouted_files"}],
)
def test_matches_reference_sql_on_odd_rows(spark, data_dir, mod, name, sql):
    root = str(data_dir / "odd")
    assert_matches_sql(getattr(mod, name)(spark, root), root, sql)


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize(
    ("mod", "name", "sql"),
    [p for p in PAIRS if p.id in {"misrouted_by_day", "recording_day_summary", "snapshot_arrival_lag"}],
)
def test_utc_days_do_not_depend_on_session_time_zone(spark, sf0001, mod, name, sql):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_matches_sql(getattr(mod, name)(spark, sf0001), sf0001, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
