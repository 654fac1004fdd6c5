"""Run one job from the command line.

    python -m storeweek JOB FEEDS_FOLDER [--out PATH [--overwrite]] [--format parquet|csv] [--show N]

JOB is the name of a job in ``storeweek.plans`` (for example ``customer_visits``,
``data_quality_report`` or ``full_refresh``). With ``--out`` the whole result is
written there; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from storeweek.plans import job_by_name
from storeweek.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storeweek", description="Run a storeweek job over a folder of feed tables.")
    parser.add_argument("job")
    parser.add_argument("feeds")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output path")
    args = parser.parse_args(argv)

    job = job_by_name(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = build_session()
    df = job(spark, args.feeds)
    if args.out:
        writer = df.write.mode("overwrite" if args.overwrite else "errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
