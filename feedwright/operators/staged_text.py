"""Audit and read a staging area of plain text files, given as rows of ``folder``, ``file_name`` and ``content``.

Each file is reduced in the task that scans it, so a large folder does not overload a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    nullif,
    regexp_extract,
    sha2,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.functions.columns import count_occurrences
from feedwright.functions.decoding import (
    count_records,
    explode_records,
    field_validation_error,
    parse_value,
    with_fields,
)
from feedwright.operators.skew import prepare_for_skew_join
from feedwright.session import new_shared_location, saved

TORN = "torn"
WRONG_FIELD_COUNT = "wrong_field_count"
KEEP, NO_FILES = "keep", "no_files"

_SUCCESS = "_SUCCESS"


def is_data_file() -> Column:
    return col("file_name").endswith(".csv")


def count_data_files(files: DataFrame) -> DataFrame:
    """Count each folder's data files as ``file_count``, without reading their contents."""
    return files.groupBy("folder").agg(count_if(is_data_file()).alias("file_count"))


def count_folder_records(files: DataFrame) -> DataFrame:
    """Return each folder's logical record count and the line count for its control file, which includes a header."""
    content = col("content")
    counts = (
        files.filter(is_data_file())
        .groupBy("folder")
        .agg(
            F.sum(count_records(content)).alias("row_count"),
            F.sum(count_occurrences(content, "\n")).alias("line_count"),
        )
    )
    return counts.select(
        "folder",
        "row_count",
        (col("line_count") - col("row_count")).alias("inner_lf_count"),
        (col("line_count") + 1).alias("data_total_records"),
    )


def audit_folders(files: DataFrame) -> DataFrame:
    """Check whether each folder is ``safe`` to package: produced by one completed write, with no truncated files.

    ``repeat_count`` is the number of duplicate files, identified by the SHA-256 of their content.
    """
    file_stats = files.select(
        "folder",
        is_data_file().alias("is_data"),
        (col("file_name") == _SUCCESS).alias("is_success"),
        _write_id().alias("write_id"),
        (is_data_file() & _is_truncated()).alias("is_torn"),
        when(is_data_file() & (col("content") != ""), sha2("content", 256)).alias(
            "digest"
        ),
    )
    folders = file_stats.groupBy("folder").agg(
        count_if("is_data").alias("file_count"),
        count_distinct("write_id").alias("write_count"),
        bool_or("is_success").alias("has_success"),
        count_if("is_torn").alias("torn_count"),
        (count("digest") - count_distinct("digest")).alias("repeat_count"),
    )
    return folders.withColumn(
        "safe",
        col("has_success") & (col("write_count") == 1) & (col("torn_count") == 0),
    )


def get_latest_writes(files: DataFrame) -> DataFrame:
    """Return the ``write_id`` of each folder's latest data file, with that write's ``file_count`` and ``verdict``.

    The verdict is ``torn`` if any of the write's files is truncated, ``unfinished`` if the folder's _SUCCESS marker is
    missing or older than the write, and ``keep`` otherwise. A folder without data files gets ``no_files``.
    """
    writes = files.groupBy("folder", _write_id().alias("write_id")).agg(
        count("*").alias("file_count"),
        bool_or(_is_truncated()).alias("is_torn"),
        F.max("modified_ts").alias("last_ts"),
        F.max(when(col("file_name") == _SUCCESS, col("modified_ts"))).alias(
            "success_ts"
        ),
    )
    sortable_write = when(
        col("write_id").isNotNull(),
        struct("last_ts", "write_id", "file_count", "is_torn"),
    )
    folders = writes.groupBy("folder").agg(
        F.max(sortable_write).alias("last"), F.max("success_ts").alias("success_ts")
    )
    verdict = (
        when(col("last").isNull(), NO_FILES)
        .when(col("last.is_torn"), TORN)
        .when(col("success_ts") >= col("last.last_ts"), KEEP)
        .otherwise("unfinished")
    )
    file_count = zeroifnull("last.file_count").alias("file_count")
    return folders.select(
        "folder", "last.write_id", file_count, verdict.alias("verdict")
    )


def select_valid_files(files: DataFrame, latest_writes: DataFrame) -> DataFrame:
    """Return the data files of the writes that ``get_latest_writes`` marked as ``keep``."""
    valid_writes = latest_writes.filter(col("verdict") == KEEP)
    keyed_files = files.withColumn("write_id", _write_id())
    return keyed_files.join(
        prepare_for_skew_join(valid_writes), ["folder", "write_id"], "semi"
    ).select(*files.columns)


def scan_staged(
    files: DataFrame, schema: StructType, dialect: Dialect = STANDARD_DIALECT
) -> tuple[DataFrame, DataFrame]:
    """Split the data files into valid and invalid records. They are parsed once and materialized in the shared folder.

    Valid records have ``folder`` followed by the typed columns. Invalid records have ``folder``, ``file_name``, 1-based
    ``record_no``, the raw ``record`` and the first ``reason`` that applies: torn, wrong_field_count or bad_<column>.
    """
    texts = files.filter(is_data_file()).select(
        "folder", "file_name", col("content").alias("text")
    )
    records = with_fields(explode_records(texts, dialect.legacy), dialect)
    fields = [(get("fields", index), column) for index, column in enumerate(schema)]
    reason = coalesce(
        when(col("torn"), TORN).when(size("fields") != len(schema), WRONG_FIELD_COUNT),
        *(field_validation_error(field, column, dialect) for field, column in fields),
    )
    is_invalid = col("reason").isNotNull()
    values = (
        parse_value(field, column.dataType, dialect).alias(column.name)
        for field, column in fields
    )
    error_details = struct(
        "file_name", (col("place") + 1).alias("record_no"), "record", "reason"
    )
    parsed = records.withColumn("reason", reason).select(
        "folder",
        when(~is_invalid, struct(*values)).alias("good"),
        when(is_invalid, error_details).alias("bad"),
    )
    stored = saved(parsed, new_shared_location(files.sparkSession, "records"))
    valid, invalid = (
        stored.filter(col(kind).isNotNull()).select("folder", f"{kind}.*")
        for kind in ("good", "bad")
    )
    return valid, invalid


def _write_id() -> Column:
    """Extract the ID that Spark puts in every data file name of one write, or null if the name does not match."""
    return nullif(
        regexp_extract("file_name", r"(?s)(.{36})-c[0-9]+\.csv\z", 1), lit("")
    )


def _is_truncated() -> Column:
    content = col("content")
    return (content != "") & (
        ~content.endswith("\n") | (count_occurrences(content, '"') % 2 == 1)
    )
