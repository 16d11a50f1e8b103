"""A queryable table of every control record received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from feedwright.formats import bundle
from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.frames import as_schema
from feedwright.functions.decoding import fitting_value
from feedwright.functions.names import filter_bundle_files
from feedwright.operators.batch_table import BatchTable
from feedwright.receiving.verification import get_control_value, parse_control_values

_CONTROL_RECORD_COLUMNS = (
    "data_filename string, data_total_records bigint, run_rk string, aws_insert_ts timestamp, snap_dt date,"
    " business_date date, checksum string"
)


def parse_control_records(
    files: DataFrame, dialect: Dialect = LEGACY_DIALECT
) -> DataFrame:
    """Parse each control file into typed columns without verifying them. Values invalid for their type become null."""
    text = col("content").cast("string")
    has_header = text.startswith(dialect.delimiter.join(bundle.CONTROL_FIELDS) + "\n")
    control_files = filter_bundle_files(files).filter(col("kind") == bundle.CONTROL)
    parsed = control_files.select(
        "base", when(has_header, parse_control_values(text, dialect)).alias("values")
    )
    typed_columns = (
        fitting_value(
            get_control_value(col("values"), column.name), column.dataType, dialect
        ).alias(column.name)
        for column in as_schema(_CONTROL_RECORD_COLUMNS)
    )
    return parsed.select(
        "base", col("values").isNotNull().alias("well_formed"), *typed_columns
    )


class ControlLedger:
    """A table of all control records loaded so far, with one row per ``base``."""

    def __init__(
        self, spark: SparkSession, folder: str, dialect: Dialect = LEGACY_DIALECT
    ):
        self._table = BatchTable(
            spark,
            folder,
            f"base string, well_formed boolean, {_CONTROL_RECORD_COLUMNS}",
        )
        self._dialect = dialect

    def load(self, files: DataFrame) -> None:
        """Append the control records that are not yet in the ledger."""
        self._table.append(
            parse_control_records(files, self._dialect).join(
                self.read(), "base", "anti"
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()
