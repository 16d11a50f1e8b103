"""Jobs that run feeds through the CLI entry point, as a scheduler would, sharing state only through files."""

import io
import json
import posixpath
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial, reduce
from types import SimpleNamespace
from typing import Any
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length
from pyspark.sql.types import StructType

from feedwright import cli, storage
from feedwright.errors import DeliveryError
from feedwright.formats import bundle
from feedwright.formats.dialect import STANDARD_DIALECT
from feedwright.frames import Fields, create_local_df
from feedwright.functions.columns import matches_fully, total
from feedwright.functions.decoding import parse_value, with_fields
from feedwright.jobs import warehouse
from feedwright.jobs.warehouse import (
    RUN_TIME,
    build_feed_settings,
    intraday_stem,
    resolve_output_folder,
    register_source_tables,
)
from feedwright.session import run_concurrently
from feedwright.sources.bundles import read_delivered_records
from feedwright.sources.catalog import add_partitions, declared_table
from feedwright.sources.tables import list_partition_folders

# Maps each run time of the catalog feed to the latest business day partition registered by then.
CATALOG_RUNS = {
    datetime(2023, 11, 10, 4, 43, tzinfo=timezone.utc): "20231109",
    RUN_TIME: "99999999",
}
CATALOG_SETTING = "spark.sql.catalogImplementation"

STEPS = ("extract", "package", "publish")
FAILURE_TEST_DAYS = warehouse.INTRADAY_DAYS | {"shipping": "20231113"}
# Injected faults: the folder to misconfigure for each (unit, step), and the unit whose upload fails.
MISCONFIGURED_FOLDERS = {("analytics", "package"): "staging", ("de", "publish"): "work"}
FAILING_UPLOAD_SLICE = "ds"

_FEED_NAME = "daily"


def export_from_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Partition exposures by business day, run a feed as partitions are registered, and aggregate each bundle.

    The feed queries the table by name, so each run sees only registered partitions and prunes those outside its slice.
    """
    root = resolve_output_folder(spark, out_dir)
    exposures_df = warehouse.exposures(spark, data_dir).filter(
        matches_fully(col("day_rk"), "[0-9]{8}")
    )
    folder = storage.unique_location(root, "exposures_by_day")
    totals = []
    exposures_df.hint("rebalance", "day_rk").write.partitionBy("day_rk").parquet(folder)
    partitions = list_partition_folders(folder, "day_rk")
    with declared_table(spark, folder, exposures_df.schema, ["day_rk"]) as table:
        queries = {
            "feed_sales": f"SELECT * FROM {table} WHERE dep = 'sales' AND day_rk >= '20231101'"
        }
        settings = build_feed_settings(queries, table) | {
            "feed_table_db": spark.catalog.currentDatabase()
        }
        options = [
            *_write_config(root, settings),
            "--conf",
            f"{CATALOG_SETTING}={spark.conf.get(CATALOG_SETTING)}",
        ]
        for run_time, last_day in CATALOG_RUNS.items():
            add_partitions(
                spark,
                table,
                "day_rk",
                {day: partitions[day] for day in partitions if day <= last_day},
            )
            exit_code, manifest = _run_command(
                spark, "export", *options, "--run-time", run_time.isoformat()
            )
            if exit_code:
                raise DeliveryError(f"the run of {run_time} failed: {manifest}")
            bundles = create_local_df(
                spark, manifest, "stem string, target string, data_filename string"
            )
            totals.append(
                _totals_by_day(
                    bundles, exposures_df.schema, bundle.format_run_stamp(run_time)
                )
            )
    return reduce(DataFrame.union, totals)


def rehearse_step_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run five slices step by step, injecting faults into four, and report each step's outcome and exit code.

    One slice is empty, two have a misconfigured folder, and one fails on every upload attempt. As with a scheduler,
    a failed step skips that slice's downstream steps while the other slices continue.
    """
    register_source_tables(spark, data_dir, "exposures")
    root = resolve_output_folder(spark, out_dir)
    queries = {
        intraday_stem(
            dep
        ): f"SELECT * FROM db.exposures WHERE day_rk = '{day}' AND dep = '{dep}'"
        for dep, day in FAILURE_TEST_DAYS.items()
    }
    failing_file = bundle.file_name(
        bundle.build_base_name(intraday_stem(FAILING_UPLOAD_SLICE), run_time),
        bundle.DATA,
    )

    def run_steps(options: list[str], slice_id: str, dep: str) -> list[Fields]:
        rows = [
            dict(stem=intraday_stem(dep), step=step, outcome="skipped")
            for step in STEPS
        ]
        for row in rows:
            bad_folder = MISCONFIGURED_FOLDERS.get((dep, row["step"]))
            staging, work = (
                storage.join(root, "nowhere" if name == bad_folder else name)
                for name in ("staging", "work")
            )
            step_options = [
                "--slice",
                slice_id,
                "--var",
                f"staging={staging}",
                "--work",
                work,
            ]
            exit_code, [report] = _run_command(
                spark, row["step"], *options, *step_options
            )
            if exit_code:
                row.update(outcome=report["status"], exit_code=exit_code)
                break
            row.update(outcome="ok", exit_code=exit_code, row_count=report["row_count"])
        return rows

    with _failing_store(storage.join(root, "outbox"), failing_file) as target:
        options = [
            *_write_config(root, build_feed_settings(queries)),
            "--var",
            f"outbox={target}",
        ]
        options += ["--run-time", run_time.isoformat(), "--fail-on-empty"]
        tasks = (
            partial(run_steps, options, f"sql{index}", dep)
            for index, dep in enumerate(FAILURE_TEST_DAYS, 1)
        )
        outcomes = [row for rows in run_concurrently(spark, tasks) for row in rows]
    return create_local_df(
        spark,
        outcomes,
        "stem string, step string, outcome string, exit_code int, row_count bigint",
    )


def _write_config(root: str, settings: Mapping[str, Any]) -> list[str]:
    """Write a single-feed config file and return CLI options that select the feed and set its paths under ``root``."""
    config_path = storage.join(root, "feeds.json")
    locations = {"tmp_location": "{staging}", "feed_location": "{outbox}"}
    storage.write_text(config_path, json.dumps({_FEED_NAME: {**settings, **locations}}))
    var_options = (
        f"--var={name}={storage.join(root, name)}" for name in ("staging", "outbox")
    )
    return ["--config", config_path, "--feed", _FEED_NAME, *var_options]


def _run_command(spark: SparkSession, *arguments: str) -> tuple[int, list[Fields]]:
    """Run a CLI command and return its exit code and parsed JSON Lines output."""
    output = io.StringIO()
    exit_code = cli.main(arguments, spark, output)
    return exit_code, [
        json.loads(line) for line in output.getvalue().split("\n") if line
    ]


def _totals_by_day(bundles: DataFrame, schema: StructType, run_rk: str) -> DataFrame:
    records = with_fields(
        read_delivered_records(bundles).filter(col("record_no") > 0), STANDARD_DIALECT
    )
    day_rk, amount = (
        col("fields")[schema.names.index(name)] for name in ("day_rk", "amount")
    )
    return records.groupBy(lit(run_rk).alias("run_rk"), day_rk.alias("day_rk")).agg(
        count("*").alias("row_count"),
        total(parse_value(amount, schema["amount"].dataType)).alias("amount_sum"),
        F.sum(octet_length("record") + 1).alias("record_bytes"),
    )


@contextmanager
def _failing_store(folder: str, file_name: str) -> Iterator[str]:
    """Mount ``folder`` as an object store where every upload of ``file_name`` fails midway, and yield its URI."""
    storage.make_folder(folder)
    mount_uri, (store, root) = f"drill://{uuid4().hex}", storage.resolve_file_system(
        folder
    )
    with storage.mounted(
        mount_uri, _FailingStore(store, file_name), posixpath.dirname(root)
    ):
        yield storage.join(mount_uri, posixpath.basename(root))


class _FailingStore:
    """File system proxy that delegates the calls used for delivery, but fails writes to one file."""

    def __init__(self, store: FileSystem, file_name: str):
        self._store, self._file_name = store, file_name
        self.get_file_info = store.get_file_info
        self.open_input_file = store.open_input_file
        self.copy_file = store.copy_file
        self.delete_dir = store.delete_dir

    @contextmanager
    def open_output_stream(self, path: str, compression: str | None) -> Iterator[Any]:
        def write_half_and_fail(chunk: bytes) -> None:
            sink.write(chunk[: len(chunk) // 2])
            raise ConnectionResetError("this is a drill")

        self._store.create_dir(posixpath.dirname(path))
        with self._store.open_output_stream(path, compression) as sink:
            yield (
                SimpleNamespace(write=write_half_and_fail)
                if self._file_name in path
                else sink
            )
