"""The command line: run configured feeds, whole or step by step, and check work and delivery folders."""

import argparse
import sys
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json

from feedwright.errors import DeliveryError, FeedError, SpecError
from feedwright.formats.dialect import Dialect
from feedwright.functions.columns import quoted_name
from feedwright.operators.work_files import reconcile_folders
from feedwright.plans.config import find_feed, read_config
from feedwright.plans.export import export_feeds
from feedwright.plans.incremental import IncrementalFeed
from feedwright.plans.spec import FeedSpec
from feedwright.plans.steps import ExportSteps
from feedwright.receiving.verification import OK, verify_bundles
from feedwright.session import build_session
from feedwright.sources.files import read_folder


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    out: TextIO | None = None,
) -> int:
    """Run a command and print its report to ``out`` as JSON lines. Return exit status 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    try:
        row_count = _print_rows(
            arguments.run(
                _get_or_create_session(spark, dict(arguments.conf)), arguments
            ),
            out,
        )
    except FeedError as error:
        if isinstance(error, DeliveryError) and error.manifest is not None:
            _print_rows(error.manifest, out)
        print(f"feedwright: {error}", file=sys.stderr)
        return 1
    return int(arguments.run is _find_invalid_bundles and row_count > 0)


def _get_or_create_session(
    spark: SparkSession | None, settings: Mapping[str, str]
) -> SparkSession:
    """Reuse or create a session. The metastore is fixed at startup, so a reused session must match ``settings``."""
    if spark is None:
        return build_session(settings=settings)
    for name, value in settings.items():
        if spark.sql(f"SET {quoted_name(name)}").first().value != value:
            raise SpecError(
                f"the running session was not started with the given {name}"
            )
    return spark


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    filters = arguments.feed, arguments.slice
    return export_feeds(
        spark,
        _load_feed_specs(arguments),
        arguments.run_time,
        *filters,
        parameters=dict(arguments.param),
    )


def _run_incremental_export(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    feed = find_feed(_load_feed_specs(arguments), arguments.feed)
    return IncrementalFeed(spark, feed, arguments.state).run(arguments.run_time)


def _run_extract(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _build_export_steps(spark, arguments).extract(dict(arguments.param))


def _run_package(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _build_export_steps(spark, arguments).package()


def _run_publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return _build_export_steps(spark, arguments).publish()


def _run_reconcile(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    by_status = reconcile_folders(
        spark, arguments.work, arguments.folder, arguments.report
    ).groupBy("status")
    return by_status.agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes")
    )


def _find_invalid_bundles(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    results_df = verify_bundles(
        read_folder(spark, arguments.folder), Dialect(arguments.delimiter)
    )
    return results_df.filter(col("status") != OK)


def _load_feed_specs(arguments: argparse.Namespace) -> list[FeedSpec]:
    feeds = read_config(arguments.config, dict(arguments.var))
    return (
        [replace(feed, fail_on_empty=True) for feed in feeds]
        if arguments.fail_on_empty
        else feeds
    )


def _build_export_steps(
    spark: SparkSession, arguments: argparse.Namespace
) -> ExportSteps:
    feed = find_feed(_load_feed_specs(arguments), arguments.feed)
    return ExportSteps(spark, feed, arguments.work, arguments.run_time, arguments.slice)


def _print_rows(report_df: DataFrame, out: TextIO | None) -> int:
    """Print rows as JSON lines and return the count. Rebalance first, as fetching runs one job per partition."""
    json_df = report_df.select(to_json(struct("*"))).hint("rebalance")
    row_count = 0
    for row_count, (line,) in enumerate(json_df.toLocalIterator(), 1):
        print(line, file=out)
    return row_count


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = dict(
        type=_parse_key_value, action="append", default=[], metavar="NAME=VALUE"
    )
    options = {
        "--config": dict(help="YAML or JSON file of feeds"),
        "--var": dict(
            key_value_kwargs, help="value of a {placeholder} in the configuration"
        ),
        "--feed": dict(help="name of the feed"),
        "--slice": dict(help="slice id; by default all of the feed"),
        "--param": dict(key_value_kwargs, help="value of a :parameter in the SQL"),
        "--run-time": dict(
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="time that stamps the run, by default now in UTC; give the same one to restart a run",
        ),
        "--work": dict(help="work folder that the steps share"),
        "--state": dict(help="folder that keeps the feed's progress"),
        "--folder": dict(help="folder of bundles"),
        "--report": dict(
            help="folder for the status of each work file and the list of those that may be expired"
        ),
        "--delimiter": dict(default="|", help="delimiter of the control files"),
        "--fail-on-empty": dict(
            action="store_true",
            help="fail, once the others are through, if a slice is empty",
        ),
        "--conf": dict(
            key_value_kwargs,
            help="Spark setting, such as spark.sql.catalogImplementation=hive",
        ),
    }
    step_flags = "--config --feed --work --run-time"
    config_flags = "--var --fail-on-empty"
    commands = (
        (
            "export",
            _run_export,
            "run feeds end to end",
            "--config",
            f"{config_flags} --feed --slice --param --run-time",
        ),
        (
            "increment",
            _run_incremental_export,
            "deliver what is new",
            "--config --feed --state",
            f"{config_flags} --run-time",
        ),
        (
            "extract",
            _run_extract,
            "stage slices",
            step_flags,
            f"{config_flags} --slice --param",
        ),
        (
            "package",
            _run_package,
            "seal staged slices in the work folder",
            step_flags,
            f"{config_flags} --slice",
        ),
        (
            "publish",
            _run_publish,
            "deliver sealed bundles",
            step_flags,
            f"{config_flags} --slice",
        ),
        (
            "reconcile",
            _run_reconcile,
            "list the work files that are safely delivered",
            "--work --folder --report",
            "",
        ),
        (
            "verify",
            _find_invalid_bundles,
            "list the bundles that fail their checks",
            "--folder",
            "--delimiter",
        ),
    )
    parser = argparse.ArgumentParser(prog="feedwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, handler, summary, required, optional in commands:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.set_defaults(run=handler)
        for flag in f"{required} {optional} --conf".split():
            subparser.add_argument(
                flag, required=flag in required.split(), **options[flag]
            )
    return parser
