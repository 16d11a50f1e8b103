"""Profile a table or its slices without writing files. Each metric takes one scan with partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    conv,
    count,
    count_if,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    length,
    lit,
    md5,
    octet_length,
    percentile_approx,
    posexplode,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType

from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.functions.columns import named
from feedwright.functions.encoding import (
    encode_record,
    format_header,
    is_blank,
    record_size,
)
from feedwright.operators.slicing import STEM_COLUMN

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_SIZE_LOG2 = 14
RANK_ACCURACY = 10_000


def profile_text(df: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Per string column, count the values the format will blank out, trim or quote, and report the maximum byte length."""

    def profile_column(name: str) -> Column:
        text = named(name)
        checks = {
            "null": text.isNull(),
            "blank": is_blank(text),
            "padded": ((text.substr(1, 1) <= " ") | (text.substr(-1, 1) <= " "))
            & ~is_blank(text),
            "delimiter": text.contains(dialect.delimiter),
            "quote": text.contains('"'),
            "line_break": text.contains("\n") | text.contains("\r"),
            "non_ascii": octet_length(text) > length(text),
        }
        counts = (
            count_if(condition).alias(f"{label}_count")
            for label, condition in checks.items()
        )
        max_bytes = coalesce(F.max(octet_length(text)), lit(0)).cast("bigint")
        return struct(
            lit(name).alias("col_name"), *counts, max_bytes.alias("max_bytes")
        )

    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.agg(array(*map(profile_column, string_columns)).alias("profiles")).select(
        inline_outer("profiles")
    )


def content_digests(
    df: DataFrame, keys: Sequence[str], dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Compute an order-independent digest per group by summing the first 60 bits of each record's MD5."""
    record = encode_record(df.drop(STEM_COLUMN).schema, dialect)
    record_hash = conv(md5(record).substr(1, 15), 16, 10).cast("bigint")
    # A decimal sum evaluates its argument twice, so pass the hash through a generator to compute it only once.
    hashed = df.select(*keys, explode(array(record_hash)).alias("_number"))
    digest = F.sum(col("_number").cast("decimal(28,0)")).cast("string")
    return hashed.groupBy(*keys).agg(
        count("*").alias("row_count"), digest.alias("digest")
    )


def estimate_sizes(
    df: DataFrame, keys: Sequence[str], delimiter: str = STANDARD_DIALECT.delimiter
) -> DataFrame:
    """Estimate each group's uncompressed data file size. Scans every row, as sampling would miss rare, huge values."""
    header_bytes = len(format_header(df.schema, Dialect(delimiter)).encode()) + 1
    return (
        df.select(*keys, record_size(df.schema, delimiter).alias("_size"))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            (F.sum("_size") + header_bytes).alias("estimated_bytes"),
        )
    )


def estimate_distinct(
    df: DataFrame, keys: Sequence[str], columns_by_alias: dict[str, str]
) -> DataFrame:
    """Estimate distinct counts at each ``total_level`` of a rollup over ``keys``, where 0 is the finest grain.

    ``columns_by_alias`` maps output names to the columns to count. HyperLogLog sketches are built once, at the finest
    grain; the subtotals merge those sketches instead of aggregating every row at each level.
    """
    sketches = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(column, SKETCH_SIZE_LOG2).alias(name)
            for name, column in columns_by_alias.items()
        ),
    )
    totals = sketches.rollup(*keys).agg(
        bit_count(grouping_id()).alias("total_level"),
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in columns_by_alias
        ),
    )
    return totals.select("total_level", *keys, "row_count", *columns_by_alias)


def estimate_split_points(df: DataFrame, key: str, slice_count: int) -> DataFrame:
    """Return approximate quantiles of ``key`` (``cut_no``, ``cut_id``) that split the rows evenly, without sorting."""
    percentiles = [split_no / slice_count for split_no in range(1, slice_count)]
    split_points = df.agg(
        percentile_approx(key, percentiles, RANK_ACCURACY).alias("cuts")
    ).select(posexplode("cuts"))
    return split_points.select(
        (col("pos") + 1).alias("cut_no"), col("col").alias("cut_id")
    )


def sample_keys(
    df: DataFrame, key: str, fraction: float, seed: str = "trial"
) -> DataFrame:
    """Return all rows for about ``fraction`` of the keys. Hash-based, so reproducible across runs and clusters."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
    return df.filter(normalized_hash < fraction)
