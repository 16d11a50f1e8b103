"""Validate DDL files against data file headers and detect schema drift between deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    nullifzero,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from feedwright.formats import bundle
from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.functions.columns import literal_pattern
from feedwright.functions.names import filter_bundle_files, extract_run_day
from feedwright.operators.ordering import with_previous
from feedwright.receiving.verification import aggregate_bundle_metadata, data_files
from feedwright.session import checkpoint
from feedwright.sources.gzipped import measure_files


def summarize_headers(files: DataFrame, dialect: Dialect = LEGACY_DIALECT) -> DataFrame:
    """Return the column count, file count and run range of readable data files, per stem and distinct ``header``."""
    headers = measure_files(data_files(files)).filter(col("plain_bytes") > 0)
    summary = headers.groupBy("stem", col("first_line").alias("header")).agg(
        count("*").alias("file_count"),
        F.min("run_rk").alias("first_run_rk"),
        F.max("run_rk").alias("last_run_rk"),
    )
    return summary.withColumn(
        "column_count", size(split("header", literal_pattern(dialect.delimiter)))
    )


def check_ddl(files: DataFrame, dialect: Dialect = LEGACY_DIALECT) -> DataFrame:
    """Compare each DDL file's column names with its data file's header: ``same``, ``reordered`` or ``different``."""
    column_names = (
        aggregate_bundle_metadata(files)
        .filter(col("ddl").isNotNull() & (col("plain_bytes") > 0))
        .select(
            "base",
            split("first_line", literal_pattern(dialect.delimiter)).alias("header"),
            _names(array_remove(_column_lines(col("ddl")), ""), dialect).alias("ddl"),
        )
    )

    def diff_names(left: str, right: str) -> Column:
        left_only = array_except(left, right)
        return when(size(left_only) > 0, array_join(sort_array(left_only), ","))

    compared = column_names.withColumns(
        {
            "only_in_header": diff_names("header", "ddl"),
            "only_in_ddl": diff_names("ddl", "header"),
        }
    )
    verdict = (
        when(col("header") == col("ddl"), "same")
        .when(coalesce("only_in_header", "only_in_ddl").isNull(), "reordered")
        .otherwise("different")
    )
    return compared.select(
        "base", verdict.alias("verdict"), "only_in_header", "only_in_ddl"
    )


def detect_schema_drift(
    files: DataFrame, dialect: Dialect = LEGACY_DIALECT
) -> DataFrame:
    """Return the columns added, dropped, retyped or moved in each DDL file since the stem's previous one."""
    ddl_files = filter_bundle_files(files).filter(col("kind") == bundle.DDL)
    # Checkpoint because the DDL texts are used twice, and reading them from an archive table scans all its data files.
    ddl_texts = checkpoint(
        ddl_files.select("stem", "run_rk", col("content").cast("string").alias("ddl"))
    )
    paired = with_previous(
        ddl_texts, ["stem"], extract_run_day(col("run_rk")), struct("run_rk", "ddl")
    )

    def extract_declarations(ddl_column: str) -> Column:
        return F.filter(
            _column_lines(col(ddl_column)),
            lambda line: line.contains(dialect.delimiter),
        )

    changed = paired.filter(col("ddl") != col("previous.ddl")).select(
        "stem",
        "run_rk",
        extract_declarations("previous.ddl").alias("old"),
        extract_declarations("ddl").alias("new"),
    )
    columns = changed.withColumns(
        {f"{side}_names": _names(col(side), dialect) for side in ("old", "new")}
    )
    columns = columns.withColumn(
        "col_name", explode(array_union("old_names", "new_names"))
    )
    for side in ("old", "new"):
        position = nullifzero(array_position(f"{side}_names", col("col_name"))).cast(
            "int"
        )
        data_type = substr(
            get(side, position - 1), length("col_name") + len(dialect.delimiter) + 1
        )
        columns = columns.withColumns(
            {f"{side}_position": position, f"{side}_type": data_type}
        )
    change_kind = (
        when(col("old_position").isNull(), "added")
        .when(col("new_position").isNull(), "dropped")
        .when(col("old_type") != col("new_type"), "retyped")
        .when(col("old_position") != col("new_position"), "moved")
    )
    return (
        columns.withColumn("change_kind", change_kind)
        .filter(col("change_kind").isNotNull())
        .select(
            "stem",
            "run_rk",
            "col_name",
            "change_kind",
            "old_type",
            "new_type",
            "old_position",
            "new_position",
        )
    )


def _column_lines(ddl: Column) -> Column:
    """Return the lines before the first one starting with ``#``, where older senders begin the partition metadata."""
    return split(regexp_replace(ddl, r"(?s)(?:\A|\n)#.*", ""), "\n")


def _names(lines: Column, dialect: Dialect) -> Column:
    return transform(lines, lambda line: substring_index(line, dialect.delimiter, 1))
