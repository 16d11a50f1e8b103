"""Write records as headerless, gzipped part files. Most of an export's work happens here, in parallel on all cores.

Restaging a slice under the same name replaces its entire folder using Spark's overwrite mode.
The overwrite is rejected if the folder contains anything other than staged output.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.errors import SpecError
from feedwright.formats import members
from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.frames import as_schema, flat_map_rows, create_task_df
from feedwright.operators.slicing import (
    STEM_COLUMN,
    EncodedSlices,
    assign,
    encode_slices,
)
from feedwright.session import qualify_path
from feedwright.sources.catalog import add_partitions, scratch_table
from feedwright.sources.files import list_files
from feedwright.sources.gzipped import (
    COUNT_COLUMNS,
    explode_block_records,
    parse_block_rows,
    count_file,
    read_text_blocks,
)
from feedwright.sources.tables import list_partition_folders

# Static partition overwrite also clears slices that are now empty; dynamic mode would leave their old data in place.
_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": members.HADOOP_COMPRESSION_LEVEL,
    "partitionOverwriteMode": "static",
}
_RECORD_CHUNK_BYTES = 8 << 20
_STAGED_ENTRY_PATTERN = re.compile(
    r"part-.*\.(txt\.gz|csv)|_.*|\..*\.crc|\.spark-staging-.*"
)


def stage_rows(
    df: DataFrame,
    folder: str,
    dialect: Dialect = STANDARD_DIALECT,
    order_by: Sequence[str] = (),
    max_part_bytes: int | None = None,
) -> None:
    """Stage one slice in ``folder``. Existing row order is preserved unless ``order_by`` is given.

    If ``max_part_bytes`` is set, each task rolls over to a new part file before exceeding that uncompressed size.
    """
    encoded = encode_slices(
        assign(_with_unique_column_names(df), lit("")), dialect, order_by=order_by
    )
    records_df = encoded.records.select("record")
    writer = (
        records_df.write
        if max_part_bytes is None
        else _rolling_writer(records_df, max_part_bytes)
    )
    writer.options(**_WRITE_OPTIONS).mode("overwrite").text(
        _require_safe_to_overwrite(df.sparkSession, folder)
    )


def stage_slices(slices: EncodedSlices, folder: str) -> DataFrame:
    """Stage all slices in one write to a new ``folder``, partitioned by stem, and return the partition folders."""
    spark = slices.records.sparkSession
    folder = qualify_path(spark, folder)
    slices.records.select("stem", "record").write.options(**_WRITE_OPTIONS).partitionBy(
        "stem"
    ).text(folder)
    return staged_folders(spark, list_partition_folders(folder, "stem"))


def stage_slices_at(
    slices: EncodedSlices, root: str, folder_names: Mapping[str, str]
) -> DataFrame:
    """Stage only the slices in ``folder_names`` in one write, each to its named folder under ``root``.

    The folders are registered as partitions of a temporary table, so a single overwrite replaces them all without
    affecting sibling paths.
    """
    spark = slices.records.sparkSession
    root = qualify_path(spark, root)
    folders = {
        stem: _require_safe_to_overwrite(spark, storage.join(root, name))
        for stem, name in folder_names.items()
    }
    if not folders:
        return staged_folders(spark, {})
    with scratch_table(
        spark,
        root,
        as_schema("record string, stem string"),
        ["stem"],
        "text",
        _WRITE_OPTIONS,
    ) as table:
        add_partitions(spark, table, "stem", folders)
        slices.records.select("record", "stem").write.insertInto(table, overwrite=True)
    for folder in folders.values():
        storage.write(storage.join(folder, "_SUCCESS"), [])
    return staged_folders(spark, folders)


def read_staged(
    folders_df: DataFrame, schema: StructType, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Read staged folders as typed rows, with ``stem`` as the first column."""
    return parse_block_rows(
        _read_staged_blocks(folders_df, dialect), schema, dialect, has_header=False
    )


def read_staged_records(
    folders_df: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Return the ``stem`` and raw text of each ``record`` in the staged folders."""
    return explode_block_records(
        _read_staged_blocks(folders_df, dialect), dialect.legacy
    ).select("stem", "record")


def measure_staged(
    folders_df: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Compute ``row_count``, ``plain_bytes`` and ``stored_bytes`` for each staged folder from its part files."""
    metrics = {
        "row_count": "record_count",
        "plain_bytes": "plain_bytes",
        "stored_bytes": "size_bytes",
    }
    parts_df = flat_map_rows(
        _parts(folders_df),
        lambda part: [count_file(part, dialect.legacy)._asdict()],
        COUNT_COLUMNS,
    )
    return (
        parts_df.unionByName(folders_df.select("stem"), allowMissingColumns=True)
        .groupBy("stem")
        .agg(
            *(
                coalesce(F.sum(column), lit(0)).alias(name)
                for name, column in metrics.items()
            )
        )
    )


def staged_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Build the DataFrame of ``stem`` and ``staged`` folder that this module's functions accept and return."""
    rows = ({"stem": stem, "staged": folder} for stem, folder in folders.items())
    return create_task_df(spark, rows, "stem string, staged string")


def _rolling_writer(records_df: DataFrame, max_part_bytes: int) -> DataFrameWriter:
    """Return a writer that limits the uncompressed size of each part file.

    Spark can only limit files by row count, so records are first concatenated into size-bounded chunks, one per row.
    A record larger than a chunk is never split, so its part file may exceed the limit.
    """
    chunk_bytes = min(max_part_bytes, _RECORD_CHUNK_BYTES)

    def chunk_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, remaining_bytes = [], chunk_bytes
        for batch in batches:
            records = batch["record"].cast(pa.string())
            while len(records):
                end_offsets = np.cumsum(pc.binary_length(records).to_numpy() + 1)
                count = max(
                    np.searchsorted(end_offsets, remaining_bytes, side="right"),
                    0 if buffer else 1,
                )
                if count:
                    buffer.append(records[:count])
                    records = records[count:]
                    remaining_bytes = remaining_bytes - end_offsets[count - 1]
                if len(records):
                    yield _concat_records(buffer)
                    buffer, remaining_bytes = [], chunk_bytes
        if buffer:
            yield _concat_records(buffer)

    return records_df.mapInArrow(chunk_records, "run string").write.option(
        "maxRecordsPerFile", max_part_bytes // chunk_bytes
    )


def _concat_records(records: Sequence[pa.Array]) -> pa.RecordBatch:
    combined = pa.concat_arrays(records)
    return pa.record_batch(
        {
            "run": pc.binary_join(
                pa.ListArray.from_arrays([0, len(combined)], combined), "\n"
            )
        }
    )


def _parts(folders_df: DataFrame) -> DataFrame:
    files_df = list_files(folders_df.select("stem", col("staged").alias("location")))
    return files_df.filter(col("file_name").startswith("part-"))


def _read_staged_blocks(folders_df: DataFrame, dialect: Dialect) -> DataFrame:
    return read_text_blocks(_parts(folders_df).select("stem", "path"), dialect.legacy)


def _require_safe_to_overwrite(spark: SparkSession, folder: str) -> str:
    """Return the qualified folder path if it is new or contains only staged output; otherwise raise SpecError.

    This prevents a misconfigured path from overwriting unrelated data.
    """
    folder = qualify_path(spark, folder)
    unexpected = [
        entry.name
        for entry in storage.list_folder(folder)
        if not _STAGED_ENTRY_PATTERN.fullmatch(entry.name)
    ]
    if unexpected:
        raise SpecError(f"{folder} is not a staged folder: it holds {unexpected[0]}")
    return folder


def _with_unique_column_names(df: DataFrame) -> DataFrame:
    """Rename columns with duplicate or reserved names. Part files have no header, so the output is unaffected."""
    names = df.columns
    conflicts = [
        name == STEM_COLUMN or name.lower() in map(str.lower, names[:i])
        for i, name in enumerate(names)
    ]
    if not any(conflicts):
        return df
    return df.toDF(
        *(f"{name}Again{i}" if conflicts[i] else name for i, name in enumerate(names))
    )
