"""Column expressions and DataFrame transformations shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    transform,
    translate,
)

from feedwright.operators.skew import broadcast_if_small
from feedwright.session import new_shared_location, saved

_COPIES_PER_CHUNK = 4096


def text_or_empty(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, preserving the column name."""
    return coalesce(col(name), lit("")).alias(name)


def long_id(name: str = "doc_id") -> Column:
    return col(name).cast("long").alias(name)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and once per array element inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Save ``df`` as a table in the shared folder, so it is computed once and survives executor loss."""
    return saved(df, new_shared_location(df.sparkSession, label), compression)


def repeat_rows(df: DataFrame, count: str) -> DataFrame:
    """Repeat each row ``count`` times, adding a zero-based ``copy`` column. Explodes in chunks to limit array size."""
    last_index = col(count) - 1
    chunks = df.withColumn(
        "copy", explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    return chunks.withColumn(
        "copy",
        explode(
            sequence("copy", least(col("copy") + _COPIES_PER_CHUNK - 1, last_index))
        ),
    )


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against ``excluded_keys``, a materialized single-column table."""
    return (
        _wrap_with_key(docs, key)
        .join(broadcast_if_small(excluded_keys.toDF("key")), "key", "left_anti")
        .select("row.*")
    )


def drop_duplicate_rows(
    docs: DataFrame, key: Column, duplicates: DataFrame
) -> DataFrame:
    """Drop rows whose ``key`` is in ``duplicates``, retaining one row for each key flagged ``keeps_one``.

    Rows share a key only if both their id and text are identical. If there are no such rows, ``docs`` is scanned once.
    """
    duplicates = materialize(duplicates.toDF("key", "keeps_one").distinct(), "surplus")
    unmatched_df = exclude_keys(docs, key, duplicates.select("key"))
    keep_one_keys = duplicates.filter("keeps_one").select("key")
    if keep_one_keys.isEmpty():
        return unmatched_df
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ranked_df = (
        _wrap_with_key(docs, key)
        .join(broadcast_if_small(keep_one_keys), "key", "left_semi")
        .withColumn("place", row_number)
    )
    return unmatched_df.union(ranked_df.filter(col("place") == 1).select("row.*"))


def _wrap_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Nest each row in a struct alongside its join key to avoid column name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row"))
