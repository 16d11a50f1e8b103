"""Spark session setup and the shared directory for data that must survive executor loss."""

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedwright import storage
from feedwright.errors import SpecError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    # Joins on skewed keys and writes of skewed slices rely on adaptive query execution to split large partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Encoding and parsing are expensive per shuffled byte, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Capturing the Python call site of every expression slows down planning for wide schemas.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

Result = TypeVar("Result")


def build_session(
    app_name: str = "feedwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for. Any other session gives the same results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, so small jobs keep the cluster busy."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def qualify_path(spark: SparkSession, location: str | os.PathLike) -> str:
    """Qualify a bare path with the default file system, so Spark and direct file I/O in tasks resolve it alike."""
    location = os.fspath(location).rstrip("/")
    if storage.has_scheme(location):
        return location
    default_fs = _default_file_system(spark)
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise SpecError(f"{location!r} must be an absolute path or a URI")
    return default_fs.rstrip("/") + location


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise SpecError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="feedwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return qualify_path(spark, checkpoint_dir)


def new_shared_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output that the caller will read later."""
    return storage.unique_location(shared_folder(spark), prefix)


def scratch_folder(spark: SparkSession, prefix: str) -> storage.ScratchFolder:
    """Return a context manager for a temporary directory under the shared directory."""
    return storage.ScratchFolder(shared_folder(spark), prefix)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, so its side effects are not rerun and its partitions are fixed."""
    if frame.sparkSession.sparkContext.getCheckpointDir() is None:
        shared_folder(frame.sparkSession)
    return frame.checkpoint()


def saved(frame: DataFrame, location: str, compression: str | None = None) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back, giving the optimizer accurate size statistics."""
    frame.write.parquet(location, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes intermediate DataFrames as tables, which are deleted on exit."""
    with scratch_folder(spark, "steps") as temp_dir:
        yield lambda frame: saved(frame, storage.unique_location(temp_dir, "table"))


@lru_cache(maxsize=1)
def _default_file_system(spark: SparkSession) -> str:
    return spark.sql("SET fs.defaultFS").first().value
