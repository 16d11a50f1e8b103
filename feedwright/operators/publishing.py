"""Copy finished bundles to a target, preserving file names and contents."""

import hashlib
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedwright import storage
from feedwright.errors import FeedError, NoInputError
from feedwright.formats import bundle
from feedwright.frames import (
    Fields,
    repartition_across_cores,
    flat_map_rows,
    map_partitions,
)
from feedwright.functions.names import filter_bundle_files
from feedwright.operators.delivery import (
    CONTROL_COLUMNS,
    DELIVERED,
    INCOMPLETE,
    KEPT,
    is_delivered,
    require_success,
)
from feedwright.operators.sealing import write_bundle
from feedwright.session import checkpoint, qualify_path, scratch_folder
from feedwright.sources.bundles import StoredBundle
from feedwright.sources.files import iter_file_chunks, list_folder

UPLOAD_FAILED = "upload_failed"
BUNDLES_PER_WORK_FOLDER = 256

_OUTCOME_COLUMNS = "status string, error string"


def publish_folder(
    spark: SparkSession, work_folder: str, target: str, run_time: datetime | None = None
) -> DataFrame:
    """Publish the bundles in ``work_folder`` and return each ``base`` with its ``status`` (see ``copy_bundles``).

    Incomplete bundles are skipped and logged. Raises if a copy fails or the work folder does not exist.
    If ``run_time`` is given, only that run's bundles are published.
    """
    work_folder = qualify_path(spark, work_folder)
    if not storage.is_folder(work_folder):
        raise NoInputError(f"there is no work folder {work_folder}")
    files = filter_bundle_files(list_folder(spark, work_folder))
    if run_time is not None:
        files = files.filter(col("run_rk") == bundle.format_run_stamp(run_time))
    return require_success(
        copy_bundles(_plan_bundle_copies(files, work_folder, target))
    )


def publish_archive(files: DataFrame, target: str) -> DataFrame:
    """Like ``publish_folder``, but for a table of ``file_name`` and ``content``. The table is not modified.

    One shuffle co-locates each bundle's files in a single partition. Each task writes a batch of bundles to its own
    work folder, publishes them and cleans up, so work folder size does not grow with the table.
    """
    spark = files.sparkSession
    bundle_files = filter_bundle_files(files).select(
        "stem", "base", "file_name", "content"
    )
    target = qualify_path(spark, target)
    with scratch_folder(spark, "unpacked") as scratch_dir:

        def publish_partition(rows: Iterator[Fields]) -> Iterator[Fields]:
            bundles = groupby(rows, itemgetter("stem", "base"))
            for first_bundle in bundles:
                with storage.ScratchFolder(scratch_dir, "work") as work_folder:
                    for (stem, base), file_rows in chain(
                        [first_bundle], islice(bundles, BUNDLES_PER_WORK_FOLDER - 1)
                    ):
                        for file in file_rows:
                            storage.write(
                                storage.join(work_folder, file["file_name"]),
                                iter_file_chunks(file),
                            )
                        outcome = _try_copy_bundle(
                            base, work_folder, target, drafts=work_folder
                        )
                        yield {"stem": stem, "base": base, "target": target, **outcome}

        by_bundle = bundle_files.repartition(
            spark.sparkContext.defaultParallelism, "base"
        ).sortWithinPartitions("base")
        outcomes = map_partitions(
            by_bundle,
            publish_partition,
            f"stem string, base string, target string, {_OUTCOME_COLUMNS}",
        )
        return require_success(checkpoint(outcomes))


def read_published_files(outcomes: DataFrame) -> DataFrame:
    """Read published bundles back from their target and return each file's ``step``, stored size and MD5."""

    def describe_files(outcome: Fields) -> Iterator[Fields]:
        for step, kind in enumerate(bundle.FILE_KINDS, 1):
            name = bundle.file_name(outcome["base"], kind)
            md5 = hashlib.md5(usedforsecurity=False)
            size = 0
            for chunk in storage.read_chunks(storage.join(outcome["target"], name)):
                md5.update(chunk)
                size += len(chunk)
            yield dict(
                file_name=name, step=step, size_bytes=size, file_md5=md5.hexdigest()
            )

    added_columns = "file_name string, step int, size_bytes bigint, file_md5 string"
    return flat_map_rows(
        outcomes.filter(is_delivered()).select("target", "base"),
        describe_files,
        added_columns,
        dropped=["target"],
    )


def read_published_controls(outcomes: DataFrame, delimiter: str) -> DataFrame:
    """Return the ``stem`` of each published bundle with its control record, read back from the target."""

    def read_control(outcome: Fields) -> Iterator[Fields]:
        yield StoredBundle(outcome["target"], outcome["base"], delimiter).control()

    published = outcomes.filter(is_delivered()).select("stem", "target", "base")
    return flat_map_rows(
        published, read_control, CONTROL_COLUMNS, dropped=["target", "base"]
    )


def copy_bundles(bundles: DataFrame) -> DataFrame:
    """Copy each row's bundle (``base``) from its ``work_folder`` to its ``target``, and add ``status`` and ``error``.

    Bundles are copied in parallel; each bundle's files are copied in order, with the marker last. The status is
    ``delivered`` on success, or ``kept`` if the target already has the marker, so a failed call is safe to retry.
    It is ``incomplete`` if a file is missing from the work folder, and ``upload_failed`` if the copy fails.
    """
    with scratch_folder(bundles.sparkSession, "work") as scratch_dir:

        def copy_bundle(row: Fields) -> Iterator[Fields]:
            yield _try_copy_bundle(
                row["base"], row["work_folder"], row["target"], scratch_dir
            )

        return checkpoint(
            flat_map_rows(
                bundles, copy_bundle, _OUTCOME_COLUMNS, dropped=["work_folder"]
            )
        )


def _plan_bundle_copies(members: DataFrame, work_folder: str, target: str) -> DataFrame:
    path_columns = {
        "work_folder": lit(work_folder),
        "target": lit(qualify_path(members.sparkSession, target)),
    }
    return repartition_across_cores(
        members.select("stem", "base").distinct()
    ).withColumns(path_columns)


def _try_copy_bundle(base: str, work_folder: str, target: str, drafts: str) -> Fields:
    try:
        return {
            "status": _copy_one(
                StoredBundle(work_folder, base), StoredBundle(target, base), drafts
            )
        }
    except (FeedError, OSError) as error:
        return {"status": UPLOAD_FAILED, "error": str(error)}


def _copy_one(source: StoredBundle, destination: StoredBundle, drafts: str) -> str:
    if not all(map(source.has, bundle.FILE_KINDS)):
        return INCOMPLETE
    if destination.has(bundle.MARKER):
        destination.require_complete()
        return KEPT
    write_bundle(
        destination, lambda kind: storage.read_chunks(source.path(kind)), drafts
    )
    return DELIVERED
