"""Runs one of the warehouse's jobs by name and stores its report. Without arguments, lists the jobs."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedwright.errors import SpecError
from feedwright.jobs import (
    audits,
    bulk_feeds,
    commands,
    deliveries,
    exports,
    recovery,
    rendering,
    sql_feeds,
    staging_area,
    steps,
    streams,
)
from feedwright.jobs.warehouse import resolve_output_folder
from feedwright.operators.batch_table import store_report
from feedwright.session import build_session

_JOB_MODULES = (
    exports,
    commands,
    recovery,
    steps,
    staging_area,
    bulk_feeds,
    sql_feeds,
    rendering,
    audits,
    deliveries,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name. A job is a public function in a job module that returns a DataFrame."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and job.__annotations__["return"] is DataFrame
    }


def run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run a job, passing only the options that its signature accepts."""
    parameters = inspect.signature(job).parameters
    options = {"out_dir": out_dir, "run_time": run_time}
    if run_time and "run_time" not in parameters:
        raise SpecError(f"{job.__name__} takes no run time")
    return job(
        spark,
        data_dir,
        **{
            name: value
            for name, value in options.items()
            if value and name in parameters
        },
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = discover_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m feedwright.jobs", description=__doc__
    )
    parser.add_argument("job", nargs="?", choices=jobs, metavar="JOB")
    parser.add_argument("--data-dir", help="folder of the warehouse's Parquet tables")
    parser.add_argument(
        "--out-dir",
        help="folder for the job's files, and for its report under reports/",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="time that stamps the job's bundles",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if not (args.data_dir and args.out_dir):
        parser.error("a job needs --data-dir and --out-dir")
    spark = spark or build_session(args.job)
    report = run_job(jobs[args.job], spark, args.data_dir, args.out_dir, args.run_time)
    store_report(
        report, resolve_output_folder(spark, args.out_dir, "reports", args.job)
    ).show()
