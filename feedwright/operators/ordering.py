"""Global sorting and row numbering without sending a whole table, or one hot key, through a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    substring,
    when,
    zeroifnull,
)

from feedwright.frames import create_local_df
from feedwright.session import checkpoint

# Prefix length of string and binary range keys. Bounded because Spark samples the keys and collects them on the driver.
RANGE_KEY_BYTES = 200


def range_sort(df: DataFrame) -> DataFrame:
    """Sort by all columns, across partitions and within them.

    Range partitioning uses a prefix of each string or binary value, and each partition is then sorted by full values.
    Columns after a truncated value are excluded from the range key, so the order stays exact.

    Rows with equal, untruncated keys are interchangeable, so their source partition id serves as a final key. This
    spreads a large group of duplicates over many ranges and, unlike a random salt, is deterministic across task retries.
    """
    range_keys, is_untruncated = [], lit(True)
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            range_keys.append(
                when(
                    is_untruncated,
                    substring(col(name).cast("binary"), 1, RANGE_KEY_BYTES + 1),
                )
            )
            is_untruncated &= zeroifnull(octet_length(name)) <= RANGE_KEY_BYTES
        else:
            range_keys.append(when(is_untruncated, col(name)))
    salted_df = df.withColumn("_origin", when(is_untruncated, spark_partition_id()))
    return (
        salted_df.repartitionByRange(*range_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*df.columns)
    )


def with_positions(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` in the current row order, and also return the row count.

    Range boundaries are sampled and may differ between evaluations, so the partitions are checkpointed before they are
    counted. Only one row per partition is collected and broadcast.
    """
    checkpointed_df = checkpoint(
        df.withColumns(
            {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        checkpointed_df.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=0))
    offsets_df = create_local_df(
        df.sparkSession,
        (
            {"_part": part_id, "_shift": start - first_id}
            for (part_id, first_id, _), start in zip(partition_stats, starts)
        ),
        "_part int, _shift bigint",
    )
    position = (col("_id") + col("_shift")).alias("position")
    return (
        checkpointed_df.join(broadcast(offsets_df), "_part").select(
            *df.columns, position
        ),
        starts[-1],
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], bucket: Column, value: Column
) -> DataFrame:
    """Add ``previous``: the preceding ``value`` in sort order among rows with the same keys, or null for the first.

    ``bucket`` must be an order-preserving grouping of ``value``, such as the date of a timestamp. The lag is computed
    within each bucket and only one row per bucket is used across buckets, so no task has to sort all rows of a hot key.
    """
    bucketed_df = df.withColumns({"_stretch": bucket, "_entry": value})
    previous_max_df = (
        bucketed_df.groupBy(*keys, "_stretch")
        .agg(F.max("_entry").alias("_carried"))
        .withColumn(
            "_carried",
            lag("_carried").over(Window.partitionBy(*keys).orderBy("_stretch")),
        )
    )
    previous_in_bucket = lag("_entry").over(
        Window.partitionBy(*keys, "_stretch").orderBy("_entry")
    )
    joined_df = bucketed_df.join(previous_max_df, [*keys, "_stretch"])
    return joined_df.select(
        *df.columns, coalesce(previous_in_bucket, "_carried").alias("previous")
    )
