"""Command line: list the jobs, or run one over a folder of tables.

    python -m tillframe list
    python -m tillframe run sales_by_state /data/tables --show 20
    python -m tillframe run customer_balance /data/tables --out /data/reports/balance --format parquet
"""

from __future__ import annotations

import argparse
import sys

from tillframe.jobs.registry import all_jobs
from tillframe.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--master", default=None,
                     help="Spark master, such as local[8]; by default the launcher's (spark-submit)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--out", default=None, help="write the result here")
    run.add_argument("--format", default="parquet", help="output format for --out")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try: python -m tillframe list", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
