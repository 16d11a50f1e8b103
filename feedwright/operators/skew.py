"""Helpers for joins on skewed keys.

Adaptive query execution (AQE) splits a partition only once it reaches hundreds of megabytes. That is fine for cheap
work, but too late when each joined row is then encoded and compressed. Such joins salt their hot keys instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from feedwright.functions.columns import named

BROADCAST_ROWS = 200_000
MAX_HOT_KEYS = 100
SALT_BUCKETS = 256


def find_hot_keys(df: DataFrame, *keys: str) -> dict[str, list]:
    """Find each column's values that occur in more than about 1% of rows, using one pass and a fixed-size sketch.

    Hot keys only affect partitioning, so an approximation error never changes a join result.
    """
    top_k_exprs = (
        call_function("approx_top_k", named(key), lit(MAX_HOT_KEYS)) for key in keys
    )
    row_count, *top_k_results = df.agg(F.count("*"), *top_k_exprs).first()
    return {
        key: [
            value
            for value, count in top_k
            if value is not None and count * MAX_HOT_KEYS > row_count
        ]
        for key, top_k in zip(keys, top_k_results)
    }


def salted_left_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``lookup``, which must have at most one row per key, salting hot keys to avoid skewed tasks.

    Rows with a hot or null key are salted by input partition ID, which also spreads identical rows and is stable
    across task retries. Only lookup rows with those keys are replicated to every salt bucket.
    """
    needs_salt = (
        named(join_key).isin(find_hot_keys(df, join_key)[join_key])
        | named(join_key).isNull()
    )
    salt = when(needs_salt, pmod(spark_partition_id(), lit(SALT_BUCKETS))).otherwise(0)
    all_salts = explode(
        sequence(lit(0), when(needs_salt, SALT_BUCKETS - 1).otherwise(0))
    )
    joined = df.withColumn("_lane", salt).join(
        lookup.withColumn("_lane", all_salts), [join_key, "_lane"], "left"
    )
    return joined.select(*map(named, df.columns + lookup.drop(join_key).columns))


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that AQE can apply its skew join optimization.

    AQE splits a partition only if both sides of the join come directly from a shuffle. An aggregate on the join key
    would skip that shuffle, so its partitioning is deliberately discarded.
    """
    return aggregated.hint("rebalance")


def broadcast_if_small(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized key set of at most ``limit`` rows; otherwise the join shuffles."""
    return broadcast(keys) if keys.count() <= limit else keys
