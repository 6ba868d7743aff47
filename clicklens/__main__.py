"""Run one job from the command line and store or show its result.

    python -m clicklens <job> <tables_dir> [--out PATH] [--format parquet|csv] [--show N]
    spark-submit --py-files clicklens.zip clicklens/__main__.py top_categories /data/export --out /data/out/top

``<job>`` is any function of :mod:`clicklens.jobs` (``python -m clicklens --list``
prints them). The session comes from the environment (``spark-submit`` or
the default builder), so cluster settings stay in the deployment.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names() -> list[str]:
    from clicklens import jobs

    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clicklens", description="Run a clickstream analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the exported tables")
    parser.add_argument("--out", help="write the result to this new path instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--input-format", default="parquet", choices=["parquet", "csv"],
                        help="format of the exported tables, for batch jobs")
    parser.add_argument("--target", help="folder of the table to replace or add to, for jobs that load one")
    parser.add_argument("--task", type=int, help="id of the task to run, for run_task_by_id")
    parser.add_argument("--store", help="folder that keeps task status and results, for jobs that run tasks")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(_job_names()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("job and tables_dir are required")
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    from clicklens import jobs
    from clicklens.sources.tables import INPUT_FORMAT

    job = getattr(jobs, args.job)
    for option, name in (("task", "task_id"), ("store", "store_dir"), ("target", "target")):
        if getattr(args, option) is not None and name not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no --{option}")

    # Batch jobs run without Spark's web UI; stage timings go to the event log if configured.
    spark = (SparkSession.builder.appName(f"clicklens-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    spark.conf.set(INPUT_FORMAT, args.input_format)
    chosen = {"task_id": args.task, "store_dir": args.store, "target": args.target}
    result = job(spark, args.tables_dir, **{k: v for k, v in chosen.items() if v is not None})
    if args.out:
        # Never replace what is already there: the path comes from the caller.
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
