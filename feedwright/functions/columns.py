"""Column expression helpers shared across operators."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    lit,
    octet_length,
    replace,
    sequence,
    transform,
    when,
)

MONEY_TOTAL_TYPE = "decimal(28,2)"


def quoted_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return col(quoted_name(name))


def literal_pattern(text: str) -> str:
    """Escape ``text`` for use in a Java regex. A single escaped character is also valid in a character class."""
    return "".join(char if char.isalnum() else "\\" + char for char in text)


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing line feed."""
    return text.rlike(rf"\A(?:{pattern})\z")


def count_occurrences(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(char)))


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def parse_date_key(key: Column) -> Column:
    """Parse a ``yyyyMMdd`` key as a date, returning null if it is invalid."""
    iso_date = concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return when(matches_fully(key, "(?!0000)[0-9]{8}"), iso_date.try_cast("date"))


def format_date_key(day: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(day.cast("string"), lit("-"))


def date_range(start: date, end: date) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive."""
    return transform(
        sequence(lit(0), lit((end - start).days)),
        lambda days: date_add(lit(start), days),
    )
