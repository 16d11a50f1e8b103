"""Export configured feeds by running their SQL and delivering the results as bundles."""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from feedwright.errors import (
    BundleError,
    ColumnError,
    NoInputError,
    QueryError,
    SpecError,
)
from feedwright.frames import Fields, create_local_df, create_task_df
from feedwright.operators.delivery import (
    FAILED,
    DELIVERY_REQUEST_COLUMNS,
    deliver,
    require_success,
)
from feedwright.operators.sealing import BeforeFileHook
from feedwright.plans.config import find_feed
from feedwright.plans.slice_run import SliceRun
from feedwright.plans.spec import FeedSpec
from feedwright.session import run_concurrently

BAD_SPEC = "bad_spec"
BAD_QUERY = "bad_query"
BAD_COLUMNS = "bad_columns"
NO_INPUT = "no_input"
SLICE_COLUMNS = "feed_name string, slice_id string"

_STATUS_BY_ERROR_TYPE = {
    SpecError: BAD_SPEC,
    QueryError: BAD_QUERY,
    PySparkException: BAD_QUERY,
    ColumnError: BAD_COLUMNS,
    NoInputError: NO_INPUT,
    BundleError: FAILED,
    Py4JJavaError: FAILED,
    OSError: FAILED,
}

_log = logging.getLogger(__name__)


def export_feeds(
    spark: SparkSession,
    feeds: Iterable[FeedSpec],
    run_time: datetime,
    feed_name: str | None = None,
    slice_id: str | None = None,
    *,
    parameters: Mapping[str, Any] | None = None,
    strict: bool = True,
    before_file: BeforeFileHook | None = None,
) -> DataFrame:
    """Export all feeds, one feed or one slice id of a feed, and return a manifest with a row per slice or volume.

    Slices are staged by concurrent Spark jobs, then sealed and delivered together. Failures are isolated per slice:
    a failed slice gets the status ``bad_spec``, ``bad_query``, ``bad_columns`` or ``failed``. If ``strict`` is set,
    DeliveryError is raised after the remaining slices finish. Empty slices are skipped and reported; they are an
    error only if the feed sets ``fail_on_empty``.

    To resume a run, call this again with the same ``run_time``. Slices with a marker file in the target are not
    queried again; all others are rerun from scratch.
    """
    if feed_name is not None:
        feeds = [find_feed(feeds, feed_name)]
    elif slice_id is not None:
        raise SpecError("a slice id needs a feed name")
    runs = [
        SliceRun(spark, feed, slice_spec, run_time)
        for feed in feeds
        for slice_spec in feed.slices(slice_id)
    ]
    path_counts = Counter(path for run in runs for path in run.claimed_places())

    def stage_slice(run: SliceRun) -> list[Fields]:
        for path in run.claimed_places():
            if path_counts[path] > 1:
                raise SpecError(f"another feed also writes {path}")
        return run.orders(
            run.feed.feed_location, run.stage(run.feed.feed_location, parameters)
        )

    requests, failures = try_each_slice(spark, runs, stage_slice)
    manifest_df = deliver(
        create_task_df(spark, requests, f"{SLICE_COLUMNS}, {DELIVERY_REQUEST_COLUMNS}"),
        run_time,
        before_file,
    )
    manifest_df = append_failures(manifest_df, failures)
    return require_success(manifest_df) if strict else manifest_df


def try_each_slice(
    spark: SparkSession,
    runs: Iterable[SliceRun],
    func: Callable[[SliceRun], list[Fields]],
) -> tuple[list[Fields], list[Fields]]:
    """Apply ``func`` to all slices concurrently. Return the result rows, and the status and error of each failure."""

    def try_slice(run: SliceRun) -> list[Fields]:
        slice_keys = dict(
            feed_name=run.feed.name, slice_id=run.part.slice_id, stem=run.part.stem
        )
        try:
            return [slice_keys | row for row in func(run)]
        except tuple(_STATUS_BY_ERROR_TYPE) as error:
            status = next(
                status
                for error_type, status in _STATUS_BY_ERROR_TYPE.items()
                if isinstance(error, error_type)
            )
            summary = " ".join(str(error).strip().split("\n")[:2])
            _log.warning(
                "Slice %s of feed %s is not delivered: %s",
                run.part.stem,
                run.feed.name,
                summary,
            )
            return [dict(slice_keys, status=status, error=summary)]

    rows = list(
        chain.from_iterable(
            run_concurrently(spark, (partial(try_slice, run) for run in runs))
        )
    )
    return [row for row in rows if "error" not in row], [
        row for row in rows if "error" in row
    ]


def append_failures(manifest_df: DataFrame, failures: list[Fields]) -> DataFrame:
    """Append a manifest row for each failure returned by ``try_each_slice``."""
    if not failures:
        return manifest_df
    failures_df = create_local_df(
        manifest_df.sparkSession,
        failures,
        f"{SLICE_COLUMNS}, stem string, status string, error string",
    )
    return manifest_df.unionByName(failures_df, allowMissingColumns=True)
