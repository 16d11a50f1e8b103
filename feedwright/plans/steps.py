"""Run an export as separate steps, for schedulers that run and retry each step independently.

``extract`` stages a slice and writes its header and DDL to a work folder, ``package`` seals it into a bundle there,
and ``publish`` delivers that bundle. The steps share no state other than stored files and the run time.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, lit, struct, to_json, when

from feedwright import storage
from feedwright.errors import NoInputError
from feedwright.formats import bundle
from feedwright.frames import Fields, create_task_df
from feedwright.operators.delivery import (
    EMPTY,
    INCOMPLETE,
    DELIVERY_REQUEST_COLUMNS,
    deliver,
    is_delivered,
    require_success,
)
from feedwright.operators.publishing import copy_bundles
from feedwright.operators.staging import measure_staged
from feedwright.plans.export import SLICE_COLUMNS, try_each_slice, append_failures
from feedwright.plans.slice_run import SliceRun
from feedwright.plans.spec import FeedSpec
from feedwright.session import qualify_path

STAGED = "staged"


@dataclass(frozen=True)
class SliceWorkspace:
    """The intermediate files passed between steps, stored in a per-slice folder under ``work_folder``."""

    run: SliceRun
    work_folder: str

    @property
    def folder(self) -> str:
        self.run.feed.require_usable(self.run.part)
        return storage.join(
            self.work_folder,
            self.run.feed.name,
            self.run.part.slice_id,
            self.run.part.stem,
        )

    @property
    def header_file(self) -> str:
        return storage.join(self.folder, f"headers_{self.run.feed.name}.txt")

    @property
    def ddl_file(self) -> str:
        return storage.join(self.folder, f"ddl_{self.run.feed.name}.txt")

    @property
    def packing_list(self) -> str:
        """Path of the JSON file listing the name and row count of each bundle packaged in this run.

        The list is empty for an empty slice.
        """
        return storage.join(
            self.folder, f"packaged_{bundle.format_run_stamp(self.run.run_time)}.json"
        )

    def extract(self, parameters: Mapping[str, Any] | None) -> list[Fields]:
        layout = self.run.stage(self.folder, parameters)
        storage.write_text(self.header_file, layout["header"] + "\n")
        storage.write_text(self.ddl_file, layout["ddl"])
        return [{"staged": self.run.staged}]

    def orders(self) -> list[Fields]:
        if not (storage.is_file(self.ddl_file) and self.run.is_staged()):
            raise NoInputError(
                f"it has not been extracted in this run to {self.run.staged} and {self.folder}"
            )
        dialect = self.run.feed.text_dialect
        header = storage.read_text(self.header_file).removesuffix("\n")
        ddl = storage.read_text(self.ddl_file)
        layout = dict(
            header=header, ddl=ddl, delimiter=dialect.delimiter, legacy=dialect.legacy
        )
        return self.run.orders(
            self.folder, layout | {"packing_list": self.packing_list}
        )

    def packaged(self) -> list[Fields]:
        if not storage.is_file(self.packing_list):
            raise NoInputError(f"it has not been packaged in this run in {self.folder}")
        entries = json.loads(storage.read_text(self.packing_list))
        target = qualify_path(self.run.spark, self.run.feed.feed_location)
        bundles = [
            dict(entry, work_folder=self.folder, target=target) for entry in entries
        ]
        return bundles or [
            dict(
                status=EMPTY,
                error="it has no records" if self.run.feed.fail_on_empty else None,
            )
        ]


class ExportSteps:
    """The extract, package and publish steps for a feed or one of its slice ids. An unknown id is an error.

    Each step returns a manifest with the ``status`` and ``row_count`` of its output. Failures are isolated per
    slice, and DeliveryError is raised after the remaining slices finish. A slice with no output from the previous
    step fails with the status ``no_input``.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: FeedSpec,
        work_folder: str,
        run_time: datetime,
        slice_id: str | None = None,
    ):
        self._spark = spark
        self._feed = feed
        self._run_time = run_time
        self._runs = [
            SliceRun(spark, feed, slice_spec, run_time)
            for slice_spec in feed.slices(slice_id)
        ]
        self._work_folder = qualify_path(spark, work_folder)
        self.slices = list(map(self._work, self._runs))

    def extract(self, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Stage each slice, overwriting earlier output, and write its header and DDL files.

        Staged records are counted lazily, only when the manifest is evaluated.
        """
        staged, failures = try_each_slice(
            self._spark, self._runs, lambda run: self._work(run).extract(parameters)
        )
        folders_df = create_task_df(self._spark, staged, "stem string, staged string")
        status_columns = lit(STAGED).alias("status"), lit(None).cast("string").alias(
            "error"
        )
        manifest_df = measure_staged(folders_df, self._feed.text_dialect).select(
            "stem", *status_columns, "row_count"
        )
        return require_success(append_failures(manifest_df, failures))

    def package(self) -> DataFrame:
        """Seal the staged slices into bundles in the work folder, and write the bundle lists for ``publish``."""
        requests, failures = try_each_slice(
            self._spark, self._runs, lambda run: self._work(run).orders()
        )
        schema = f"{SLICE_COLUMNS}, packing_list string, {DELIVERY_REQUEST_COLUMNS}"
        manifest_df = deliver(
            create_task_df(self._spark, requests, schema), self._run_time
        )
        entries_json = to_json(
            collect_list(when(is_delivered(), struct("stem", "base", "row_count")))
        )
        for path, text, error_count in (
            manifest_df.groupBy("packing_list")
            .agg(entries_json, count("error"))
            .collect()
        ):
            if not error_count:
                storage.write_text(path, text)
        return require_success(
            append_failures(manifest_df.drop("packing_list"), failures)
        )

    def publish(self) -> DataFrame:
        """Deliver the packaged bundles. The work folder is owned by the caller and is left unchanged."""
        bundles, failures = try_each_slice(
            self._spark, self._runs, lambda run: self._work(run).packaged()
        )
        schema = f"{SLICE_COLUMNS}, stem string, base string, row_count bigint, work_folder string, target string"
        manifest_df = copy_bundles(create_task_df(self._spark, bundles, schema))
        error = when(
            col("status") == INCOMPLETE, "a file of it has left the work folder"
        ).otherwise(col("error"))
        return require_success(
            append_failures(manifest_df.withColumn("error", error), failures)
        )

    def _work(self, run: SliceRun) -> SliceWorkspace:
        return SliceWorkspace(run, self._work_folder)
