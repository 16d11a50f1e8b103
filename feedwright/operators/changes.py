"""Change data capture (CDC) from daily snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)


def daily_changes(
    snapshots: DataFrame,
    key: str,
    value: str,
    rank_by: Sequence[str],
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return, for each day of the period, the keys whose value changed since the previous calendar day.

    A key's value on a ``day`` comes from its row with the highest ``rank_by``, with ties going to the highest value. The
    result has ``day``, the key, ``change_kind`` (I inserted, U updated, D deleted), ``old_<value>`` and
    ``new_<value>``. Rows are deduplicated first, so each window partition holds at most one row per day.
    """
    period_df = snapshots.filter(
        col("day").between(first_day - timedelta(days=1), last_day)
    )
    deduplicated_df = period_df.groupBy(key, "day").agg(
        F.max(struct(*rank_by, value))[value].alias("value")
    )
    key_window = Window.partitionBy(key).orderBy("day")
    compared_df = deduplicated_df.withColumns(
        {
            "was_there": lag("day").over(key_window).eqNullSafe(date_sub("day", 1)),
            "stays": lead("day").over(key_window).eqNullSafe(date_add("day", 1)),
            "before": lag("value").over(key_window),
        }
    )

    def build_change(change_day: Column, kind: str, old: Column, new: Column) -> Column:
        return struct(
            change_day.alias("day"),
            lit(kind).alias("change_kind"),
            old.alias("old"),
            new.alias("new"),
        )

    day = col("day")
    current_value = col("value")
    previous_value = col("before")
    null = lit(None)
    changes = array(
        when(~col("was_there"), build_change(day, "I", null, current_value)).when(
            ~previous_value.eqNullSafe(current_value),
            build_change(day, "U", previous_value, current_value),
        ),
        when(~col("stays"), build_change(date_add(day, 1), "D", current_value, null)),
    )
    changes_df = compared_df.select(key, inline(changes)).filter(
        col("day").between(first_day, last_day)
    )
    return changes_df.select(
        "day",
        key,
        "change_kind",
        *(col(side).alias(f"{side}_{value}") for side in ("old", "new")),
    )
