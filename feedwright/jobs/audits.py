"""Read-only data quality checks and estimates on exposures, run before or alongside an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedwright.jobs.warehouse import exposures, has_valid_unit
from feedwright.operators import daily_counts, profiling, rules
from feedwright.sources.tables import read_table


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per text column, the values that the format will trim, blank out or quote."""
    return profiling.profile_text(exposures(spark, data_dir))


def check_slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows match no slice rule and which match more than one."""
    return rules.compute_rule_coverage(
        exposures(spark, data_dir), read_table(spark, data_dir, "slice_rules")
    )


def digest_daily_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a digest per day and unit for change detection. Unlike a file checksum, it ignores row order."""
    return profiling.content_digests(exposures(spark, data_dir), ["day_rk", "dep"])


def estimate_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncompressed size of each unit's data file for storage and transfer planning."""
    return profiling.estimate_sizes(
        exposures(spark, data_dir).filter(has_valid_unit()), ["dep"]
    )


def estimate_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct exposure and obligor counts per daily slice, per unit and for the whole table."""
    columns_by_alias = {
        "exposure_estimate": "exposure_id",
        "obligor_estimate": "obligor_id",
    }
    return profiling.estimate_distinct(
        exposures(spark, data_dir), ["dep", "day_rk"], columns_by_alias
    )


def propose_split_points(
    spark: SparkSession, data_dir: str, slice_count: int = 16
) -> DataFrame:
    """Estimate exposure ID boundaries that split the table into balanced ranges, keeping each exposure in one range."""
    return profiling.estimate_split_points(
        exposures(spark, data_dir), "exposure_id", slice_count
    )


def check_daily_volumes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 10, 31),
    last_day: date = date(2023, 11, 13),
) -> DataFrame:
    """Flag days on which a unit's row count is abnormally low or high for that weekday."""
    return daily_counts.check_volumes(
        exposures(spark, data_dir).filter(has_valid_unit()), first_day, last_day
    )


def forecast_daily_volumes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 10, 10),
    last_known_day: date = date(2023, 11, 6),
) -> DataFrame:
    """Forecast next week's row counts per unit from four weeks of history, and return them with the actuals."""
    return daily_counts.forecast_volumes(
        exposures(spark, data_dir).filter(has_valid_unit()), first_day, last_known_day
    )
