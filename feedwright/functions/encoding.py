"""Serialize rows as feed text."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    format_number,
    greatest,
    lit,
    ltrim,
    nullif,
    nullifzero,
    octet_length,
    reflect,
    replace,
    struct,
    timestamp_seconds,
    to_csv,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

from feedwright.errors import ColumnError
from feedwright.formats.dialect import (
    TRIM_CHARS,
    STANDARD_DIALECT,
    TIMESTAMP_FORMAT,
    Dialect,
)
from feedwright.functions.columns import matches_fully, named, count_occurrences

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType, UserDefinedType)

# Above this scale, Java formats small decimals in scientific notation.
_LARGEST_PLAIN_SCALE = 6
# Before version 19, Java formats 2e23 as 1.9999999999999998E23. Jackson, which ships with Spark, produces the
# shortest round-trip representation on every JVM.
_FLOAT_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"


def validate_columns(schema: StructType, dialect: Dialect = STANDARD_DIALECT) -> None:
    """Raise ColumnError if any column has a nested type or a name that is invalid in an unquoted header."""
    reserved = (dialect.delimiter, '"', "\r", "\n")
    errors = [
        f"{field.name} is nested"
        for field in schema
        if isinstance(field.dataType, _NESTED_TYPES)
    ]
    errors += [
        f"{name!r} cannot stand in a header"
        for name in schema.names
        if any(text in name for text in reserved)
    ]
    if errors:
        raise ColumnError("; ".join(errors))


def format_header(schema: StructType, dialect: Dialect = STANDARD_DIALECT) -> str:
    return dialect.delimiter.join(schema.names)


def is_blank(text: Column) -> Column:
    return matches_fully(text, r"[\x00-\x20]*+")


def encode_record(schema: StructType, dialect: Dialect = STANDARD_DIALECT) -> Column:
    """Encode the columns in ``schema`` as a delimited record without a trailing line feed.

    A single empty field would produce an empty line, which readers skip, so it is written as two quotes. The legacy
    dialect omits such rows and returns null for them instead.
    """
    validate_columns(schema, dialect)
    values = [_to_csv_column(field, dialect) for field in schema]
    record = to_csv(struct(*values), dialect.csv_options())
    if len(values) > 1:
        return record
    return when(~is_blank(_as_text(values[0], schema[0].dataType)), record).otherwise(
        None if dialect.legacy else '""'
    )


def record_size(
    schema: StructType, delimiter: str = STANDARD_DIALECT.delimiter
) -> Column:
    """Compute a standard-dialect record's size in bytes, including its line feed, without encoding the record."""
    validate_columns(schema, Dialect(delimiter))
    sizes = [
        coalesce(_field_size(field, delimiter, index == 0), lit(0))
        for index, field in enumerate(schema)
    ]
    if len(sizes) == 1:
        sizes = [coalesce(nullifzero(sizes[0]), lit(2))]
    return reduce(
        add, sizes, lit(len(delimiter.encode()) * (len(sizes) - 1) + 1).cast("long")
    )


def normalize_as_delivered(
    field: StructField, dialect: Dialect = STANDARD_DIALECT
) -> Column:
    """Normalize a column to its delivered value: trim strings, convert empty strings to null, truncate timestamps."""
    value = named(field.name)
    if isinstance(field.dataType, StringType):
        value = nullif(btrim(value, lit(TRIM_CHARS)), lit(""))
    elif isinstance(field.dataType, TimestampType):
        value = timestamp_seconds(unix_seconds(value))
    elif isinstance(field.dataType, TimestampNTZType):
        formatted_length = len(
            TIMESTAMP_FORMAT + ".SSS" if dialect.legacy else TIMESTAMP_FORMAT
        )
        value = value.cast("string").substr(1, formatted_length).cast(field.dataType)
    return value.alias(field.name)


def _to_csv_column(field: StructField, dialect: Dialect) -> Column:
    """Return the column, preformatted as a string where Spark's CSV output would not match the dialect."""
    value = named(field.name)
    data_type = field.dataType
    if isinstance(data_type, NullType):
        return value.cast("string")
    if dialect.legacy:
        return value
    if isinstance(data_type, DecimalType) and data_type.scale > _LARGEST_PLAIN_SCALE:
        return replace(format_number(value, data_type.scale), lit(","))
    if isinstance(data_type, (DoubleType, FloatType)):
        return when(
            value.isNotNull(),
            reflect(lit(_FLOAT_FORMATTER_CLASS), lit("toString"), value, lit(True)),
        )
    return value


def _as_text(value: Column, data_type: DataType) -> Column:
    """Return a string that is blank or null if and only if the encoded field is empty."""
    return (
        value if isinstance(data_type, StringType) else when(value.isNotNull(), "value")
    )


def _field_size(field: StructField, delimiter: str, is_first: bool) -> Column:
    value = _to_csv_column(field, STANDARD_DIALECT)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        ltrimmed = ltrim(value, lit(TRIM_CHARS))
        trimmed = btrim(value, lit(TRIM_CHARS))
        is_quoted = (
            ltrimmed.contains(delimiter)
            | ltrimmed.contains('"')
            | ltrimmed.contains("\n")
            | ltrimmed.contains("\r")
        )
        if is_first:
            is_quoted |= value.startswith("#")
        return octet_length(trimmed) + when(
            is_quoted, count_occurrences(value, '"') + 2
        ).otherwise(0)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return when(value.isNotNull(), len(TIMESTAMP_FORMAT))
    if isinstance(data_type, DateType):
        return when(value.isNotNull(), len("yyyy-MM-dd"))
    if isinstance(data_type, BinaryType):
        return when(value.isNotNull(), greatest(octet_length(value) * 3 + 1, lit(2)))
    return octet_length(value.cast("string"))
