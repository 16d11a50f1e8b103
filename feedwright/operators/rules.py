"""Assign rows to slices using a rules table with columns ``stem``, ``dep``, ``first_day_rk`` and ``last_day_rk``.

A null in a rule is a wildcard; a null in a row fails any condition on that column. Days are compared as strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from feedwright.operators.skew import BROADCAST_ROWS, broadcast_if_small
from feedwright.operators.slicing import STEM_COLUMN
from feedwright.session import checkpoint

_WILDCARD_UNIT = "*"


def assign_by_rules(
    df: DataFrame, rules: DataFrame, max_broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the rows that match any rule, with an array of matching stems. Days outside the rules' range are pruned.

    Rules are joined to the distinct (day, unit) pairs, so each row needs one lookup regardless of the number of rules.
    """

    def null_if_unbounded(aggregate: Column, name: str) -> Column:
        return when(count(name) == count("*"), aggregate)

    bounds = null_if_unbounded(
        F.min("first_day_rk"), "first_day_rk"
    ), null_if_unbounded(F.max("last_day_rk"), "last_day_rk")
    first_day, last_day = rules.agg(*bounds).first()
    if first_day is not None:
        df = df.filter(col("day_rk") >= first_day)
    if last_day is not None:
        df = df.filter(col("day_rk") <= last_day)
    join_key = struct("day_rk", "dep")
    matched = _join_rules(df.select("day_rk", "dep").distinct(), rules, "inner")
    stems = checkpoint(
        matched.groupBy(join_key.alias("_pair")).agg(
            sort_array(collect_list(STEM_COLUMN)).alias(STEM_COLUMN)
        )
    )
    return (
        df.withColumn("_pair", join_key)
        .join(broadcast_if_small(stems, max_broadcast_rows), "_pair")
        .drop("_pair")
    )


def compute_rule_coverage(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the row count and matching slices per ``day_rk`` and ``dep``. Rows are aggregated before the join."""
    pair_counts = df.groupBy("day_rk", "dep").agg(count("*").alias("row_count"))
    return (
        _join_rules(pair_counts, rules, "left")
        .groupBy(*pair_counts.columns)
        .agg(
            count(STEM_COLUMN).cast("int").alias("slice_count"),
            when(
                count(STEM_COLUMN) > 0,
                array_join(sort_array(collect_list(STEM_COLUMN)), ","),
            ).alias("stems"),
        )
    )


def _join_rules(df: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Join rows to rules. Each row is exploded into its unit key and the wildcard key to make this an equi-join."""
    unit_key = concat(lit("="), "dep")
    keyed_rows = df.withColumn(
        "_unit_key", explode(array(unit_key, lit(_WILDCARD_UNIT)))
    )
    keyed_rules = rules.select(
        col("stem").alias(STEM_COLUMN),
        coalesce(unit_key, lit(_WILDCARD_UNIT)).alias("_rule_key"),
        col("first_day_rk").alias("_first"),
        col("last_day_rk").alias("_last"),
    )
    day = col("day_rk")
    first_day = col("_first")
    last_day = col("_last")
    in_period = (first_day.isNull() | (day >= first_day)) & (
        last_day.isNull() | (day <= last_day)
    )
    matched = keyed_rows.join(
        keyed_rules, (col("_unit_key") == col("_rule_key")) & in_period, how
    )
    return matched.drop("_unit_key", "_rule_key", "_first", "_last")
