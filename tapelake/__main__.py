"""Run one job over a folder of tables: ``python -m tapelake <job> <tables> [--out DIR] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to DIR (replacing earlier output).  ``python -m tapelake --list``
names every job.
"""

from __future__ import annotations

import argparse

from tapelake.plans.catalog import JOBS
from tapelake.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tapelake", description="Run a tapelake job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="run locally on this many cores (for example 8); omit under spark-submit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.tables:
        parser.error("give a job from --list and a tables folder")
    if args.master:
        spark = local_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"tapelake {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
