"""Parse feed text into records, fields and typed values.

Spark's CSV reader is not used: it cannot split files with multi-line values across tasks, it handles unescaped
quotes heuristically, and it accepts number and date formats that indicate corruption in a feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.functions.columns import (
    literal_pattern,
    matches_fully,
    count_occurrences,
)

_QUOTED_PATTERN = r'"[^"]*+"?+'
_LEGACY_QUOTED_PATTERN = r'(?<=\x00)"|"(?:[^"]++|(?<=\x00)")*+"?+'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TEXT_TYPES = (StringType, VarcharType, CharType)


def split_outside_quotes(text: Column, separator: str, legacy: bool = False) -> Column:
    """Split at each separator preceded by an even number of quotes. Runs in linear time.

    With ``legacy``, NUL-escaped quotes are not counted.
    """
    sep = literal_pattern(separator)
    first_char = literal_pattern(separator[0])
    token = rf'(?:[^"{first_char}]++|{_LEGACY_QUOTED_PATTERN if legacy else _QUOTED_PATTERN}|(?!{sep}){first_char})*+'
    return regexp_extract_all(concat(lit(separator), text), lit(f"{sep}({token})"), 1)


def count_records(text: Column) -> Column:
    """Count the line feeds outside quotes."""
    return count_occurrences(regexp_replace(text, _QUOTED_PATTERN, ""), "\n")


def explode_records(
    df: DataFrame, legacy: bool = False, is_whole: Column | bool = True
) -> DataFrame:
    """Explode ``text`` into one row per record, with ``place`` (zero-based position), ``record`` and ``torn``.

    ``torn`` flags an incomplete record after the last unquoted line feed. If ``is_whole`` is false, the text is a
    fragment that may start inside quotes, so it becomes a single incomplete record, even if it is null.
    """
    other_columns = [name for name in df.columns if name != "text"]
    records = when(
        lit(is_whole), split_outside_quotes(col("text"), "\n", legacy)
    ).otherwise(array("text"))
    split_df = df.select(*other_columns, records.alias("pieces"))
    # posexplode_outer prevents the optimizer from adding a size filter that would evaluate the split twice.
    records_df = split_df.withColumn("last_place", size("pieces") - 1).select(
        *other_columns,
        "last_place",
        posexplode_outer("pieces").alias("place", "record"),
    )
    is_last = col("place") == col("last_place")
    return (
        records_df.filter(~(is_last & col("record").eqNullSafe("")))
        .withColumn("torn", is_last)
        .drop("last_place")
    )


def with_fields(records_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Add ``fields``, the unquoted fields of ``record``.

    The explode blocks predicate pushdown on ``fields``, so each record is split only once.
    """
    return records_df.withColumn(
        "fields", explode(array(split_fields(col("record"), dialect)))
    )


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into unquoted fields. Most records contain no quotes and take the fast path."""
    fields = transform(
        split_outside_quotes(normalize_quoting(record, dialect), dialect.delimiter),
        _unquote,
    )
    return when(record.contains('"'), fields).otherwise(
        split(record, literal_pattern(dialect.delimiter))
    )


def normalize_quoting(record: Column, dialect: Dialect) -> Column:
    return replace(record, lit('\x00"'), lit('""')) if dialect.legacy else record


def parse_value(
    field: Column, kind: DataType, dialect: Dialect = STANDARD_DIALECT
) -> Column:
    """Parse a field as data type ``kind``, returning null if it is empty or cannot be cast."""
    if isinstance(kind, _TEXT_TYPES):
        return when(field != "", field)
    if isinstance(kind, TimestampType):
        return concat(field, lit(" " + dialect.time_zone)).try_cast(kind)
    if isinstance(kind, BinaryType):
        return when(field != "", unhex(translate(field, "[ ]", "")))
    if isinstance(kind, NullType):
        return lit(None)
    return field.try_cast(kind)


def parse_value_or_fail(
    field: Column, column: StructField, dialect: Dialect = STANDARD_DIALECT
) -> Column:
    """Parse a field from a file expected to be valid. An unparseable value fails the job instead of becoming null."""
    value = parse_value(field, column.dataType, dialect)
    if isinstance(column.dataType, _TEXT_TYPES):
        return value
    return coalesce(
        value,
        when(field != "", raise_error(f"unreadable value in column {column.name}")),
    )


def fitting_value(
    field: Column, kind: DataType, dialect: Dialect = STANDARD_DIALECT
) -> Column:
    """Parse a field strictly, returning null unless it matches the feed format for data type ``kind``."""
    value = parse_value(field, kind, dialect)
    pattern = _get_type_pattern(kind, dialect)
    return value if pattern is None else when(matches_fully(field, pattern), value)


def field_validation_error(
    field: Column, column: StructField, dialect: Dialect = STANDARD_DIALECT
) -> Column:
    """Return ``bad_<column>`` if a non-empty field fails strict parsing, otherwise null."""
    if isinstance(column.dataType, _TEXT_TYPES):
        return lit(None)
    return when(
        (field != "") & fitting_value(field, column.dataType, dialect).isNull(),
        f"bad_{column.name}",
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (octet_length(field) > 1)
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def _get_type_pattern(kind: DataType, dialect: Dialect) -> str | None:
    if isinstance(kind, IntegralType):
        return r"-?\d+"
    if isinstance(kind, DecimalType):
        return rf"-?\d+\.\d{{{kind.scale}}}" if kind.scale else r"-?\d+"
    if isinstance(kind, (DoubleType, FloatType)):
        return r"-?(?:\d+\.\d+(?:E-?\d+)?|Infinity)|NaN"
    if isinstance(kind, BooleanType):
        return "true|false"
    if isinstance(kind, DateType):
        return _DATE_PATTERN
    if isinstance(kind, TimestampNTZType) and dialect.legacy:
        return _DATE_PATTERN + r"(?: \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d\.\d{3})"
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return _DATE_PATTERN + r" \d\d:\d\d:\d\d"
    return None
