"""Represent files as DataFrame rows.

Each row either holds a file's bytes in ``content`` or references it by ``path``. Operators accept both, so they work
on archive tables as well as directories whose files are too large for a single column value.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, regexp_extract

from feedwright import storage
from feedwright.formats import bundle
from feedwright.frames import (
    Fields,
    repartition_across_cores,
    flat_map_rows,
    create_task_df,
)
from feedwright.functions.names import is_bundle_file
from feedwright.session import qualify_path

BYTE_SOURCE_COLUMNS = ("content", "path", "start", "end")


def list_files(folders_df: DataFrame, recursive: bool = False) -> DataFrame:
    """List each ``location`` on the executors and return one row per file, repartitioned across all cores."""

    def iter_file_entries(folder_row: Fields) -> Iterator[Fields]:
        for entry in storage.list_folder(folder_row["location"], recursive):
            if entry.is_file:
                yield dict(
                    file_name=entry.name,
                    path=entry.location,
                    size_bytes=entry.size,
                    modified_ts=entry.modified,
                )

    file_schema = (
        "file_name string, path string, size_bytes bigint, modified_ts timestamp"
    )
    return repartition_across_cores(
        flat_map_rows(folders_df, iter_file_entries, file_schema, dropped=["location"])
    )


def list_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    return list_files(
        create_task_df(
            spark, [{"location": qualify_path(spark, folder)}], "location string"
        ),
        recursive,
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a delivery directory, loading ``content`` for control and DDL files. Data files are streamed on demand."""

    def load_sidecar_content(file: Fields) -> Iterator[Fields]:
        yield {
            "content": (
                b"".join(iter_file_chunks(file)) if file["is_side_file"] else None
            )
        }

    is_sidecar = is_bundle_file(col("file_name"), bundle.CONTROL, bundle.DDL)
    files_df = list_folder(spark, folder).withColumn("is_side_file", is_sidecar)
    return flat_map_rows(
        files_df, load_sidecar_content, "content binary", dropped=["is_side_file"]
    )


def list_staging_area(spark: SparkSession, root: str) -> DataFrame:
    """List the files in the staging directories under ``root``, with a ``folder`` column relative to ``root``."""
    path_pattern = r"(?s)\A(.*)/([^/]*)\z"
    files_df = list_folder(spark, root, recursive=True).filter(
        col("file_name").contains("/")
    )
    path_columns = {
        name: regexp_extract("file_name", path_pattern, group)
        for group, name in enumerate(["folder", "file_name"], 1)
    }
    # Skip hidden directories, where Spark keeps the task attempts of uncommitted writes.
    return files_df.withColumns(path_columns).filter(~col("folder").rlike("(^|/)[_.]"))


def with_text(files_df: DataFrame) -> DataFrame:
    """Load each file's text into ``content`` for operators that inspect it. Each value is limited to 2 GB."""
    loaded_df = flat_map_rows(
        files_df,
        lambda file: [{"content": b"".join(iter_file_chunks(file))}],
        "content binary",
    )
    return loaded_df.withColumn("content", col("content").cast("string"))


def byte_source_columns(files_df: DataFrame) -> list[str]:
    """Return the BYTE_SOURCE_COLUMNS present in ``files_df``."""
    return [name for name in BYTE_SOURCE_COLUMNS if name in files_df.columns]


def stored_size(files_df: DataFrame) -> Column:
    """Return the file size from ``size_bytes`` if that column exists, otherwise from the length of ``content``."""
    return (
        col("size_bytes")
        if "size_bytes" in files_df.columns
        else octet_length("content").cast("bigint")
    )


def iter_file_chunks(file: Fields) -> Iterator[bytes]:
    """Stream raw bytes from ``content``, or from ``path`` with optional ``start`` and ``end``. Runs inside a task."""
    content = file.get("content")
    if content is None:
        return storage.read_chunks(file["path"], file.get("start", 0), file.get("end"))
    return (
        content[offset : offset + storage.CHUNK_BYTES]
        for offset in range(0, len(content), storage.CHUNK_BYTES)
    )
