"""Run one job from the command line.

    python -m cellmix JOB STORE [--out FOLDER] [--format parquet|csv|show] [--master URL]

The job's result is written to ``--out`` (Parquet by default) or printed with
``--format show``. ``python -m cellmix --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from cellmix.jobs import registry
from cellmix.session import build_session


def main(argv: list[str] | None = None) -> int:
    jobs = registry()
    parser = argparse.ArgumentParser(prog="cellmix", description="Run a cellmix job over a study store.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("store", nargs="?", help="folder holding the store's <table>.parquet datasets")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.store:
        parser.error(f"give a job ({', '.join(sorted(jobs))}) and a store folder")
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.store)
    if args.format == "show":
        result.show(50, truncate=False)
    elif not args.out:
        parser.error("--out is required unless --format show")
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
