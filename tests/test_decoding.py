from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedwright.frames import as_schema, create_local_df
from feedwright.functions.decoding import (
    count_records,
    explode_records,
    fitting_value,
    split_outside_quotes,
)
from tests import plain

SHORT_TEXTS = [
    "".join(chars) for length in range(6) for chars in product('a"|\n\0', repeat=length)
]


def make_text_df(spark, values):
    return create_local_df(spark, ({"text": value} for value in values), "text string")


@pytest.mark.parametrize("separator", ["|", "||", "\n", "a|"])
def test_split_matches_reference_for_all_short_strings(spark, separator):
    text_col = col("text")
    split_cols = (
        split_outside_quotes(text_col, separator, legacy) for legacy in (False, True)
    )
    for value, standard_tokens, legacy_tokens in (
        make_text_df(spark, SHORT_TEXTS).select(text_col, *split_cols).collect()
    ):
        assert standard_tokens == plain.split_unquoted(value, separator)
        normalized_tokens = [token.replace('\0"', '""') for token in legacy_tokens]
        assert normalized_tokens == plain.split_unquoted(
            value.replace('\0"', '""'), separator
        )


def test_record_count_matches_reference_for_all_short_strings(spark):
    for value, count in (
        make_text_df(spark, SHORT_TEXTS)
        .select("text", count_records(col("text")))
        .collect()
    ):
        assert count == len(plain.split_unquoted(value, "\n")) - 1


def test_only_unterminated_trailing_text_is_flagged_as_truncated(spark):
    records = explode_records(
        make_text_df(spark, ["", "a\n\n", 'b\n"open\n'])
    ).collect()
    assert records == [
        (0, "a", False),
        (1, "", False),
        (0, "b", False),
        (1, '"open\n', True),
    ]


def test_million_quotes_do_not_cause_stack_overflow(spark):
    records_df = explode_records(
        make_text_df(spark, ['"' + 'x""\n' * 500_000 + '"\n']), legacy=True
    )
    assert records_df.select(F.length("record"), "torn").collect() == [
        (2_000_002, False)
    ]


@pytest.mark.parametrize(
    ("kind", "fitting", "misfits"),
    [
        ("bigint", ["0", "-12"], ["+1", " 1", "1\n", "1.0", "١", "9" * 19]),
        (
            "decimal(4,2)",
            ["-7.50", "99.99"],
            ["7.5", "7", "7.500", "100.00", "1e1", "n/a"],
        ),
        ("boolean", ["true", "false"], ["TRUE", "1", "yes"]),
        (
            "date",
            ["2024-02-29"],
            ["2023-02-29", "2023-2-1", "2023-02-01 00:00:00", "01/02/2023"],
        ),
        (
            "timestamp",
            ["2023-10-01 02:15:00"],
            ["2023-10-01", "2023-10-01 24:00:00", "2023-10-01 02:15:00.5"],
        ),
        ("double", ["1.0E7", "NaN", "-Infinity"], ["1e7", "inf", "1.0d"]),
    ],
)
def test_parses_fields_only_in_canonical_form(spark, kind, fitting, misfits):
    parsed_col = fitting_value(col("text"), as_schema(f"v {kind}")[0].dataType)
    assert [
        text
        for text, in make_text_df(spark, fitting + misfits)
        .filter(parsed_col.isNotNull())
        .collect()
    ] == fitting
