import math
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import octet_length

from feedwright import ColumnError, Dialect
from feedwright.frames import as_schema, create_local_df
from feedwright.functions.encoding import validate_columns, encode_record, record_size
from tests.odd_tables import TEXTS

LEGACY_DIALECT = Dialect(legacy=True)

# (input value, expected field in the standard dialect, expected field in the legacy dialect)
STRING_CASES = [
    (None, "", ""),
    ("", "", ""),
    (" \t", "", ""),
    ("a|b", '"a|b"', '"a|b"'),
    ('say "hi"', '"say ""hi"""', '"say \0"hi\0""'),
    ("l1\nl2", '"l1\nl2"', '"l1\nl2"'),
    ("ends in a break\n", '"ends in a break"', '"ends in a break"'),
    ("  pad  ", "pad", "pad"),
    ("back\\slash", "back\\slash", "back\\slash"),
    ("é日本\xa0", "é日本\xa0", "é日本\xa0"),
    ("#c", "#c", "#c"),
    ("c\rd", '"c\rd"', '"c\rd"'),
]


def encode_rows(spark, schema, rows, dialect=Dialect()):
    column_names = as_schema(schema).names
    df = create_local_df(spark, (dict(zip(column_names, row)) for row in rows), schema)
    return [
        record for record, in df.select(encode_record(df.schema, dialect)).collect()
    ]


def test_encodes_strings_in_both_dialects(spark):
    rows = [(1, value) for value, _, _ in STRING_CASES]
    assert encode_rows(spark, "id int, v string", rows) == [
        f"1|{field}" for _, field, _ in STRING_CASES
    ]
    assert encode_rows(spark, "id int, v string", rows, LEGACY_DIALECT) == [
        f"1|{field}" for _, _, field in STRING_CASES
    ]


@pytest.mark.parametrize(
    ("kind", "value", "text"),
    [
        ("double", 1e7, "1.0E7"),
        ("double", 9999999.5, "9999999.5"),
        ("double", 2.5e-4, "2.5E-4"),
        ("double", -2e23, "-2.0E23"),
        ("double", 2.82879384806159e17, "2.82879384806159E17"),
        ("double", 1.2345678901234567e-10, "1.2345678901234568E-10"),
        ("double", 5.184289087584659e18, "5.184289087584659E18"),
        ("double", float("-inf"), "-Infinity"),
        ("double", float("nan"), "NaN"),
        ("float", 0.1, "0.1"),
        ("decimal(20,10)", Decimal("0"), "0.0000000000"),
        (
            "decimal(38,10)",
            Decimal("-1234567890123456789012345.00000001"),
            "-1234567890123456789012345.0000000100",
        ),
        ("binary", b"A\n", "[41 0A]"),
        ("date", date(999, 1, 2), "0999-01-02"),
        (
            "timestamp",
            datetime(2023, 11, 10, 23, 59, 59, 999999, timezone.utc),
            "2023-11-10 23:59:59",
        ),
        (
            "timestamp_ntz",
            datetime(2023, 10, 1, 2, 15, 0, 900000),
            "2023-10-01 02:15:00",
        ),
        (
            "interval day to second",
            timedelta(days=1),
            "INTERVAL '1 00:00:00' DAY TO SECOND",
        ),
    ],
)
def test_encodes_scalars(spark, kind, value, text):
    assert encode_rows(spark, f"id int, v {kind}", [(1, value), (2, None)]) == [
        f"1|{text}",
        "2|",
    ]


def test_encoded_double_digits_match_python_repr(spark):
    rng = random.Random(0)
    numbers = [
        math.ldexp(rng.uniform(0.5, 1), rng.randint(-80, 90)) for _ in range(50_000)
    ]
    numbers += [2.0**exponent for exponent in range(-1000, 1000)]
    encoded = encode_rows(spark, "v double", zip(numbers))
    assert list(map(Decimal, encoded)) == [Decimal(repr(number)) for number in numbers]
    assert ["E" not in text for text in encoded] == [
        1e-3 <= number < 1e7 for number in numbers
    ]


def test_single_empty_field_is_preserved_except_in_legacy_dialect(spark):
    rows = [("a",), (None,), ("",), (" ",), ("#b",)]
    assert encode_rows(spark, "x string", rows) == ["a", '""', '""', '""', '"#b"']
    assert encode_rows(spark, "x string", rows, LEGACY_DIALECT) == [
        "a",
        None,
        None,
        None,
        '"#b"',
    ]
    assert encode_rows(spark, "x int", [(1,), (None,)]) == ["1", '""']


def test_backslash_and_multi_character_delimiters(spark):
    assert encode_rows(spark, "a string, b string", [("x\\y", "z")], Dialect("\\")) == [
        '"x\\y"\\z'
    ]
    assert encode_rows(
        spark, "a string, b string", [("x|y", "z||")], Dialect("||")
    ) == ['x|y||"z||"']


@pytest.mark.parametrize(
    "schema",
    ["a array<int>", "a map<string,int>", "a struct<b:int>", "`a|b` int", '`a"` int'],
)
def test_rejects_unsupported_column_types_and_names(spark, schema):
    with pytest.raises(ColumnError):
        validate_columns(as_schema(schema))


@pytest.mark.parametrize(
    "columns", [["v"], ["v", "v AS w", "CAST(v AS BINARY) AS b", "length(v) / 7 AS d"]]
)
def test_record_size_matches_encoded_byte_length_plus_newline(spark, columns):
    df = create_local_df(spark, ({"v": text} for text in TEXTS), "v string").selectExpr(
        *columns
    )
    assert df.filter(
        record_size(df.schema) != octet_length(encode_record(df.schema)) + 1
    ).isEmpty()
