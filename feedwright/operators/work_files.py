"""Identify which files in a work folder have been delivered and are safe for their owner to expire.

The work and target folders are compared by file name and checksum. No files are decompressed, modified or deleted.
"""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    left,
    length,
    sha2,
    substring_index,
    when,
)

from feedwright import storage
from feedwright.errors import NoInputError
from feedwright.formats import bundle
from feedwright.frames import Fields, repartition_across_cores, flat_map_rows
from feedwright.functions.names import extract_base
from feedwright.operators.batch_table import store_report
from feedwright.operators.delivery import DELIVERED, INCOMPLETE
from feedwright.session import qualify_path
from feedwright.sources.files import iter_file_chunks, list_folder, stored_size

STRAY = "stray"
PENDING = "pending"
DIFFERS = "differs"


def reconcile_folders(
    spark: SparkSession, work_folder: str, target: str, report_folder: str
) -> DataFrame:
    """Run ``reconcile_files`` on a work folder, listed recursively, and a target folder.

    The target may hold years of deliveries, so only target files whose name matches a work file are read.
    """
    if not storage.is_folder(qualify_path(spark, work_folder)):
        raise NoInputError(f"there is no work folder {work_folder}")
    work_df = list_folder(spark, work_folder, recursive=True)
    names_df = work_df.select(substring_index("file_name", "/", -1).alias("file_name"))
    return reconcile_files(
        work_df,
        repartition_across_cores(
            list_folder(spark, target).join(names_df, "file_name", "semi")
        ),
        report_folder,
    )


def reconcile_files(
    work_df: DataFrame, target_df: DataFrame, report_folder: str
) -> DataFrame:
    """Return each work file's ``file_name``, ``base``, ``size_bytes`` and the first ``status`` matching its bundle:

    - ``stray``: the file does not belong to a bundle.
    - ``incomplete``: one of the bundle's four files is missing from its work folder.
    - ``pending``: one of the files is missing from the target.
    - ``differs``: one of the files has different content in the target.
    - ``delivered``: the file is safe to expire.

    The report is written to ``statuses`` under ``report_folder``, and the delivered file names to ``expirable``.
    """
    name = substring_index("file_name", "/", -1)
    work_digests_df = _compute_digests(work_df).withColumns(
        {"name": name, "base": extract_base(name)}
    )
    target_digests_df = _compute_digests(target_df).select(
        col("file_name").alias("name"), col("digest").alias("sent_digest")
    )
    # Each window partition holds a bundle's four files within one folder, or a single file that has no bundle.
    folder = left("file_name", length("file_name") - length("name"))
    bundle_window = Window.partitionBy(
        "base", when(col("base").isNull(), col("file_name")).otherwise(folder)
    )
    status = (
        when(col("base").isNull(), STRAY)
        .when(count("*").over(bundle_window) < len(bundle.FILE_KINDS), INCOMPLETE)
        .when(
            count("sent_digest").over(bundle_window) < len(bundle.FILE_KINDS), PENDING
        )
        .when(bool_or(col("digest") != col("sent_digest")).over(bundle_window), DIFFERS)
        .otherwise(DELIVERED)
    )
    status_df = work_digests_df.join(target_digests_df, "name", "left").select(
        "file_name", "base", "size_bytes", status.alias("status")
    )
    report_df = store_report(status_df, storage.join(report_folder, "statuses"))
    expirable_df = report_df.filter(col("status") == DELIVERED).select("file_name")
    store_report(expirable_df, storage.join(report_folder, "expirable"))
    return report_df


def _compute_digests(files_df: DataFrame) -> DataFrame:
    """Return each file's size and SHA-256, hashing in the task that reads it to avoid shuffling file content."""
    if "path" not in files_df.columns:
        return files_df.select(
            "file_name",
            stored_size(files_df).alias("size_bytes"),
            sha2("content", 256).alias("digest"),
        )

    def hash_file(file: Fields) -> Iterator[Fields]:
        sha256 = hashlib.sha256()
        for chunk in iter_file_chunks(file):
            sha256.update(chunk)
        yield {"digest": sha256.hexdigest()}

    return flat_map_rows(
        files_df.select("file_name", "size_bytes", "path"),
        hash_file,
        "digest string",
        dropped=["path"],
    )
