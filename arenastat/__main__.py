"""Run one job from the command line.

    python -m arenastat <job> <landing-folder> [--out DIR] [--commit DIR] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to DIR.  ``--commit`` names the folder where landing, publishing
and rebuild jobs keep their tables.  Job names are the functions of ``arenastat.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from arenastat import jobs
from arenastat.session import local_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m arenastat", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="a job of arenastat.jobs, e.g. gold_champion_stats")
    parser.add_argument("folder", help="folder holding the landing tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--commit", help="folder for the tables that the job keeps (its out_dir)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]"))
    else:
        from pyspark.sql import SparkSession

        from arenastat.session import ensure_checkpoint_dir
        spark = SparkSession.builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    job = getattr(jobs, args.job)
    if args.commit and "out_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables")
    result = job(spark, args.folder, **({"out_dir": args.commit} if args.commit else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
