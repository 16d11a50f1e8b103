"""Validate data files against their control files.

The task that reads a file reduces it to a few metadata fields, so only metadata is shuffled to group files by bundle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split, substring_index, when

from feedwright.formats import bundle
from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.frames import as_schema
from feedwright.functions.columns import literal_pattern, matches_fully
from feedwright.functions.names import (
    filter_bundle_files,
    build_file_name,
    agg_for_kind,
)
from feedwright.sources.files import byte_source_columns
from feedwright.sources.gzipped import MEASURE_COLUMNS, measure_files

OK = "ok"
INCOMPLETE = "incomplete"
BAD_CONTROL = "bad_control"
UNREADABLE = "unreadable"
COUNT_MISMATCH = "count_mismatch"
CHECKSUM_MISMATCH = "checksum_mismatch"

BUNDLE_KEYS = ("base", "stem", "run_rk")


def data_files(files_df: DataFrame) -> DataFrame:
    """Select BUNDLE_KEYS and the byte source columns of each data file."""
    return (
        filter_bundle_files(files_df)
        .filter(col("kind") == bundle.DATA)
        .select(*BUNDLE_KEYS, *byte_source_columns(files_df))
    )


def extract_file_metadata(files_df: DataFrame) -> DataFrame:
    """Extract the ``text`` of control and DDL files and the metrics of data files. Also supports streaming input."""
    is_data = col("kind") == bundle.DATA
    bundle_files_df = filter_bundle_files(files_df).select(
        *BUNDLE_KEYS,
        "kind",
        "modified_ts",
        when(col("kind").isin(bundle.CONTROL, bundle.DDL), col("content")).alias(
            "text"
        ),
        *(
            when(is_data, col(name)).alias(name)
            for name in byte_source_columns(files_df)
        ),
    )
    return measure_files(bundle_files_df).withColumn("text", col("text").cast("string"))


def aggregate_bundle_metadata(files_df: DataFrame) -> DataFrame:
    """Return one row per bundle with its ``file_count``, ``control`` and ``ddl`` text, and data file metrics."""
    return (
        extract_file_metadata(files_df)
        .groupBy(*BUNDLE_KEYS)
        .agg(
            F.count("*").alias("file_count"),
            agg_for_kind(bundle.CONTROL, "text").alias("control"),
            agg_for_kind(bundle.DDL, "text").alias("ddl"),
            *(F.max(name).alias(name) for name in as_schema(MEASURE_COLUMNS).names),
        )
    )


def parse_control_values(control: Column, dialect: Dialect) -> Column:
    """Split a control file's second line into fields. Returns null unless there are exactly seven."""
    values = split(get(split(control, "\n"), 1), literal_pattern(dialect.delimiter))
    return when(size(values) == len(bundle.CONTROL_FIELDS), values)


def get_control_value(values: Column, name: str) -> Column:
    return get(values, list(bundle.CONTROL_FIELDS).index(name))


def declared_checksum(control: Column, dialect: Dialect) -> Column:
    """Extract the checksum after a control file's last delimiter. A match makes the other fields largely redundant."""
    return when(
        control.contains(dialect.delimiter),
        substring_index(control, dialect.delimiter, -1),
    )


def refusal(dialect: Dialect) -> Column:
    """Derive a bundle's rejection reason from its metadata, or null if it is complete and its checksum matches."""
    return (
        when(col("file_count") < len(bundle.FILE_KINDS), INCOMPLETE)
        .when(col("checksum").isNull(), UNREADABLE)
        .when(
            ~col("checksum").eqNullSafe(declared_checksum(col("control"), dialect)),
            CHECKSUM_MISMATCH,
        )
    )


def verify_bundles(files_df: DataFrame, dialect: Dialect = LEGACY_DIALECT) -> DataFrame:
    """Return the ``status`` (first failed check, or OK) and the actual line count and checksum for each ``base``."""
    values = parse_control_values(col("control"), dialect)
    name, count, checksum = (
        get_control_value(values, key)
        for key in ("data_filename", "data_total_records", "checksum")
    )
    is_well_formed = (
        name == build_file_name(col("base"), bundle.DATA)
    ) & matches_fully(count, "[0-9]+")
    status = (
        when(col("file_count") < len(bundle.FILE_KINDS), INCOMPLETE)
        .when(~is_well_formed.eqNullSafe(True), BAD_CONTROL)
        .when(col("line_count").isNull(), UNREADABLE)
        .when(~count.try_cast("bigint").eqNullSafe(col("line_count")), COUNT_MISMATCH)
        .when(checksum != col("checksum"), CHECKSUM_MISMATCH)
        .otherwise(OK)
    )
    return aggregate_bundle_metadata(files_df).select(
        "base",
        status.alias("status"),
        col("line_count").alias("actual_records"),
        col("checksum").alias("actual_checksum"),
    )
