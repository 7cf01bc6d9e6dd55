"""Run one job over a folder of raw tables from the command line.

    python -m orderlens top_categories /data/exports/2018-10-17 --years 2017 2018 --show 10
    python -m orderlens rfm_segments /data/exports/2018-10-17 --output /shared/reports/rfm

The session takes its master and settings from the environment (``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``); settings the jobs assume are applied where the session leaves them
unset.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from orderlens.plans import jobs
from orderlens.session import apply_recommended_conf

# Public jobs of ``orderlens.plans.jobs`` taking (spark, folder, ...).
JOBS = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens", description="Run an order analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--years", type=int, nargs="*", help="purchase years to keep (jobs that filter)")
    parser.add_argument("--categories", nargs="*", help="English categories to keep (jobs that filter)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args(argv)

    spark = apply_recommended_conf(SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate())
    fn = JOBS[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.years is not None and "years" in params:
        kwargs["years"] = tuple(args.years)
    if args.categories is not None and "categories" in params:
        kwargs["categories"] = tuple(args.categories)
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
