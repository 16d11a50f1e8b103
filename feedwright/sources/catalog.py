"""Catalog helpers for managing a feed's tables and running its slice queries."""

import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import takewhile
from typing import Any
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.errors import QueryError, SpecError
from feedwright.functions.columns import quoted_name
from feedwright.session import new_shared_location, qualify_path
from feedwright.sources.tables import table_location

_TRAILING_SEMICOLON = re.compile(r""";[;\s]*+(?:--[^'"`\n]*+\s*+)*\Z""")
_PARTITION_SECTION = "# Partition Information"
_PARTITION_BATCH_SIZE = 500
_REGISTERED_PROPERTY = "feedwright.registered"
_registration_lock = threading.Lock()


def qualified_name(database: str, table: str) -> str:
    """Return the quoted, qualified table name. ``database`` may include a catalog, as in ``lake.risk``."""
    return ".".join(map(quoted_name, [*database.split("."), table]))


def sql_string(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for clauses that do not support parameter binding."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def run_query(
    spark: SparkSession, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query, binding its ``:name`` markers to the values in ``parameters``.

    Spark executes commands such as DROP eagerly. Only queries are valid inside parentheses, so wrapping the SQL
    turns any other statement into a syntax error.
    """
    with _as_query_error():
        return spark.sql(
            "(" + _TRAILING_SEMICOLON.sub("", sql) + "\n)", args=dict(parameters or {})
        )


def scan_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    with _as_query_error():
        return spark.table(qualified_name(database, table))


def table_columns(
    spark: SparkSession, database: str, table: str
) -> list[tuple[str, str]]:
    """Return column names and types from the catalog, skipping the partition section to avoid duplicates."""
    with _as_query_error():
        describe_rows = spark.sql(
            f"DESCRIBE TABLE {qualified_name(database, table)}"
        ).collect()
    return [
        (row.col_name, row.data_type)
        for row in takewhile(lambda row: row.data_type, describe_rows)
    ]


def register_table(
    spark: SparkSession,
    data_dir: str,
    database: str,
    name: str,
    columns: str | None = None,
) -> None:
    """Register a Parquet table in ``data_dir`` as an external table in ``database`` without copying data.

    A table registered by an earlier call is repointed to the new location. Any other table with the same name is
    left unchanged, and SpecError is raised if its location differs.
    """
    table = qualified_name(database, name)
    location = qualify_path(spark, table_location(data_dir, name))
    with _registration_lock:
        metadata = (
            _describe_table(spark, table) if spark.catalog.tableExists(table) else {}
        )
        location_matches = storage.is_same_location(
            metadata.get("Location", ""), location
        )
        if metadata and _REGISTERED_PROPERTY not in metadata.get(
            "Table Properties", ""
        ):
            if not location_matches:
                raise SpecError(
                    f"the catalog already has a table {table}, which does not lie in {data_dir}"
                )
            return
        if not location_matches:
            db_location = sql_string(new_shared_location(spark, database))
            schema_clause = f"({columns})" if columns else ""
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted_name(database)} LOCATION {db_location}"
            )
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(
                f"CREATE TABLE {table} {schema_clause} USING parquet LOCATION {sql_string(location)}"
                f" TBLPROPERTIES ('{_REGISTERED_PROPERTY}' = 'true')"
            )
            metadata = _describe_table(spark, table)
        if _PARTITION_SECTION in metadata:
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)


@contextmanager
def scratch_view(rows: DataFrame) -> Iterator[str]:
    """Register ``rows`` as a uniquely named temp view, yield its name and drop it on exit."""
    name = f"feedwright_{uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


@contextmanager
def scratch_table(
    spark: SparkSession,
    parent: str,
    schema: StructType,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> Iterator[str]:
    """Create an empty external table in the current database, stored under ``parent``, and delete it on exit."""
    with storage.ScratchFolder(parent, "table") as temp_dir:
        with declared_table(
            spark, temp_dir, schema, partition_by, file_format, options
        ) as name:
            yield name


@contextmanager
def declared_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> Iterator[str]:
    """Register ``folder`` as an external table and drop the table on exit. Partitions must be added explicitly."""
    name = f"feedwright_{uuid4().hex}"
    option_clauses = (
        " ".join(map(sql_string, option))
        for option in {**(options or {}), "path": folder}.items()
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING {file_format} OPTIONS ({', '.join(option_clauses)})"
        f" PARTITIONED BY ({', '.join(map(quoted_name, partition_by))})"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def add_partitions(
    spark: SparkSession, table: str, column: str, partition_locations: Mapping[str, str]
) -> None:
    """Register each partition value and its location in the catalog, in batches to limit statement size."""
    clauses = [
        f"PARTITION ({quoted_name(column)} = {sql_string(value)}) LOCATION {sql_string(location)}"
        for value, location in partition_locations.items()
    ]
    for start in range(0, len(clauses), _PARTITION_BATCH_SIZE):
        spark.sql(
            f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses[start:start + _PARTITION_BATCH_SIZE])}"
        )


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }


@contextmanager
def _as_query_error() -> Iterator[None]:
    try:
        yield
    except PySparkException as error:
        raise QueryError(str(error).strip().partition("\n")[0]) from error
