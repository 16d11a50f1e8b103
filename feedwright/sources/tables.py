"""Read tables stored in a data directory as ``<name>.parquet``, either a single file or a directory of files."""

import os
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from feedwright import storage
from feedwright.session import qualify_path

STREAM_BATCH_BYTES = 256 << 30


def table_location(data_dir: str | os.PathLike, name: str) -> str:
    return storage.join(os.fspath(data_dir), f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: str | None = None
) -> DataFrame:
    """Read a Parquet table. Pass a DDL schema as ``columns`` to avoid partition column type inference."""
    reader = spark.read.schema(columns) if columns else spark.read
    return reader.parquet(table_location(data_dir, name))


def read_stored_schema(
    spark: SparkSession, data_dir: str, name: str, partition_by: Sequence[str] = ()
) -> StructType:
    """Return the Parquet file schema, appending partition columns found only in directory names as strings."""
    schema = spark.read.parquet(
        table_location(data_dir, name), recursiveFileLookup=True
    ).schema
    partition_fields = [
        StructField(column, StringType())
        for column in partition_by
        if column not in schema.names
    ]
    return StructType(schema.fields + partition_fields)


def list_partition_folders(folder: str, column: str) -> dict[str, str]:
    """Map each partition value to its directory, for Spark output partitioned by ``column``."""
    entries = (
        entry
        for entry in storage.list_folder(folder)
        if entry.name.startswith(f"{column}=")
    )
    return {unquote(entry.name.partition("=")[2]): entry.location for entry in entries}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Stream the table's existing and new files. Any backlog is processed in micro-batches of ``batch_bytes``."""
    location = qualify_path(spark, table_location(data_dir, name))
    if storage.is_file(location):
        # The file stream source accepts a directory or a glob pattern, but not a single file path.
        location = re.sub(r"(.)\Z", r"[\1]", location)
    return (
        spark.readStream.schema(columns)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(location)
    )
