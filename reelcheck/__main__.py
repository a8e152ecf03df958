"""Run one named job over a folder of tables.

    python -m reelcheck recording_report /data/audit --output /data/out/report --format csv
    python -m reelcheck routing_audit /data/audit --show 50
    python -m reelcheck --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelcheck.jobs import all_jobs
from reelcheck.sources.report_files import CSV_OPTIONS


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run one job and print or write its result."""
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="reelcheck", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument(
        "tables", nargs="?", help="folder holding the Parquet tables (dump folders for report_from_dump_folders)"
    )
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables:
        parser.error("give a job name from --list and the folder of tables")
    spark = SparkSession.builder.appName(f"reelcheck-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables)
    if args.output:
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.save(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
