"""Volume anomaly detection and forecasting from each unit's daily row counts.

The table is scanned once and aggregated to a count per unit and day. Later steps work on one short time series per
unit, covering the requested period.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    date_add,
    get,
    lit,
    map_from_entries,
    median,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from feedwright.functions.columns import format_date_key, date_range

WEEK, WORKDAYS = 7, 5
BASELINE_WEEKS = 3
LEVEL_DAYS = 3
LOW_SHARE, HIGH_SHARE = 0.5, 1.5


def daily_series(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return a ``counts`` array per ``dep`` with the row count of each ``day_rk`` in the period, 0 for missing days."""
    day_keys = [
        f"{first_day + timedelta(days=offset):%Y%m%d}"
        for offset in range((last_day - first_day).days + 1)
    ]
    period_day_key = when(col("day_rk").isin(day_keys), col("day_rk")).otherwise("")
    daily_df = df.groupBy("dep", period_day_key.alias("day_rk")).count()
    count_maps = daily_df.groupBy("dep").agg(
        map_from_entries(collect_list(struct("day_rk", "count"))).alias("by_day")
    )
    counts = transform(
        date_range(first_day, last_day),
        lambda day: zeroifnull(col("by_day")[format_date_key(day)]),
    )
    return count_maps.select("dep", counts.alias("counts"))


def check_volumes(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Classify each unit's days as empty, low, high or normal against that weekday's median over the prior three weeks."""
    start = first_day - timedelta(weeks=BASELINE_WEEKS)
    daily_df = _explode_daily_counts(daily_series(df, start, last_day), start).filter(
        col("offset") >= BASELINE_WEEKS * WEEK
    )
    prior_counts = array(
        *(
            get("counts", col("offset") - WEEK * weeks)
            for weeks in range(1, BASELINE_WEEKS + 1)
        )
    )
    count = col("row_count")
    baseline = sort_array(prior_counts)[BASELINE_WEEKS // 2]
    status = (
        when(count == 0, "empty")
        .when(count < baseline * LOW_SHARE, "low")
        .when(count > baseline * HIGH_SHARE, "high")
        .otherwise("normal")
    )
    return daily_df.select(
        "dep", "day_rk", count, baseline.alias("usual_count"), status.alias("verdict")
    )


def forecast_volumes(
    df: DataFrame, first_day: date, last_known_day: date, horizon_days: int = WEEK
) -> DataFrame:
    """Return ``predicted_rows`` and ``actual_rows`` for the days after ``last_known_day``, fitted on the days up to it.

    Some units are inactive at weekends, so each unit has separate baselines for workdays and weekend days. These are
    adjusted halfway towards the unit's level over the last few days. Medians make this robust to outages and replays.
    """
    history_days = (last_known_day - first_day).days + 1
    series = daily_series(df, first_day, last_known_day + timedelta(days=horizon_days))
    daily_df = _explode_daily_counts(
        series.filter(array_max(F.slice("counts", 1, history_days)) > 0), first_day
    ).drop("counts")

    offset = col("offset")
    past_count = when(offset < history_days, col("row_count"))
    is_weekend = (offset + first_day.weekday()) % WEEK >= WORKDAYS
    baseline_df = daily_df.withColumn(
        "typical",
        zeroifnull(median(past_count).over(Window.partitionBy("dep", is_weekend))),
    )
    recent_ratio = when(
        offset >= history_days - LEVEL_DAYS, try_divide(past_count, "typical")
    )
    level = coalesce(median(recent_ratio).over(Window.partitionBy("dep")), lit(1.0))
    forecast_df = baseline_df.withColumn(
        "predicted_rows", col("typical") * (1 + level) / 2
    ).filter(offset >= history_days)
    return forecast_df.select(
        "dep", "day_rk", col("row_count").alias("actual_rows"), "predicted_rows"
    )


def _explode_daily_counts(series: DataFrame, first_day: date) -> DataFrame:
    daily_df = series.select(
        "dep", "counts", posexplode_outer("counts").alias("offset", "row_count")
    )
    return daily_df.withColumn(
        "day_rk", format_date_key(date_add(lit(first_day), col("offset")))
    )
