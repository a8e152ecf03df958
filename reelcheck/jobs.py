"""Registry of the named jobs: every public function of ``(spark, root)`` in ``reelcheck.plans``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelcheck.plans import audit_jobs, dump_jobs, operator_jobs, recording_jobs, report_jobs

JOB_MODULES = (report_jobs, operator_jobs, audit_jobs, recording_jobs, dump_jobs)


def _is_job(fn) -> bool:
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    return list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name to function, for the functions defined in the plan modules."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if _is_job(fn) and fn.__module__ == module.__name__:
                jobs[name] = fn
    return jobs
