"""Jobs that process the files staged by earlier runs, stored in the staged_files table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from feedwright import storage
from feedwright.frames import as_schema
from feedwright.jobs.warehouse import EXPOSURE_COLUMNS, RUN_TIME, resolve_output_folder
from feedwright.operators import packaging, staged_text
from feedwright.operators.batch_table import store_report
from feedwright.operators.delivery import is_delivered
from feedwright.session import checkpoint
from feedwright.sources.tables import read_table


def audit_staged_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a failure, find folders with an unfinished or torn write, or stale files from an earlier write."""
    return staged_text.audit_folders(_read_staged_files(spark, data_dir))


def count_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's actual record count and the line count its control file will report."""
    return staged_text.count_folder_records(_read_staged_files(spark, data_dir))


def checksum_staged_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5 of each folder's files with the header prepended, for comparison with a delivered bundle."""
    return packaging.checksum_folders(
        _read_staged_files(spark, data_dir), as_schema(EXPOSURE_COLUMNS)
    )


def scan_staged_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse staged records into typed rows. Quarantine malformed records and report folders without data files."""
    files = _read_staged_files(spark, data_dir)
    root = resolve_output_folder(spark, out_dir)
    valid_df, malformed_df = staged_text.scan_staged(files, as_schema(EXPOSURE_COLUMNS))
    store_report(malformed_df, storage.join(root, "quarantine"))
    folders_without_data = (
        staged_text.count_data_files(files)
        .filter(col("file_count") == 0)
        .select("folder")
    )
    store_report(folders_without_data, storage.join(root, "folders_without_data"))
    return valid_df


def merge_staged_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each folder's files under a single header and return the lines of the merged files."""
    merged_root = resolve_output_folder(spark, out_dir, "merged")
    spans = packaging.merge_folders(
        _read_staged_files(spark, data_dir), as_schema(EXPOSURE_COLUMNS), merged_root
    )
    return packaging.read_lines(spans)


def package_staged_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Package each folder that contains text as a bundle, and report the rest as ``empty`` or ``no_files``."""
    files = _read_staged_files(spark, data_dir)
    work_root = resolve_output_folder(spark, out_dir, "work")
    manifest = packaging.package_folders(
        files, as_schema(EXPOSURE_COLUMNS), work_root, run_time
    )
    status = (
        when(col("file_count") == 0, "no_files")
        .when(is_delivered(), "packaged")
        .otherwise("empty")
    )
    metric_columns = ("data_filename", "data_total_records", "plain_bytes", "checksum")
    return manifest.select(
        "folder", "stem", status.alias("status"), "file_count", *metric_columns
    )


def package_last_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Package only each folder's latest write, so stale files cannot duplicate rows, and return a status per folder.

    A folder is ``packaged`` unless it has ``no_files`` or its latest write is ``torn``, ``unfinished`` or ``empty``.
    """
    files = _read_staged_files(spark, data_dir)
    work_root = resolve_output_folder(spark, out_dir, "work")
    latest_writes = checkpoint(staged_text.get_latest_writes(files))
    valid_files = staged_text.select_valid_files(files, latest_writes)
    manifest = packaging.package_folders(
        valid_files, as_schema(EXPOSURE_COLUMNS), work_root, run_time
    ).drop("file_count")
    status = (
        when(is_delivered(), "packaged")
        .otherwise(coalesce("status", "verdict"))
        .alias("status")
    )
    metric_columns = ("file_count", "data_total_records", "plain_bytes", "checksum")
    return latest_writes.join(manifest, "folder", "left").select(
        "folder", status, *metric_columns
    )


def _read_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_files")
