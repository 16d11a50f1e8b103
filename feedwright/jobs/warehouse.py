"""Shared definitions for credit-risk warehouse jobs: the exposures table, naming conventions and closing run time."""

from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from feedwright import storage
from feedwright.formats import bundle
from feedwright.functions.columns import matches_fully, parse_date_key
from feedwright.operators.slicing import assign
from feedwright.plans.spec import FeedSpec
from feedwright.session import new_shared_location, qualify_path
from feedwright.sources.bundles import StoredBundle
from feedwright.sources.catalog import register_table
from feedwright.sources.tables import read_table

DATABASE = "db"
VARIABLES = {"ENV": "", "aws_acct_id": "000000000000"}

# Time of the nightly run that closes the warehouse's last business day.
RUN_TIME = datetime(2023, 11, 14, 4, 43, tzinfo=timezone.utc)

EXPOSURE_COLUMNS = (
    "exposure_id bigint, obligor_id bigint, product string, currency string, amount decimal(18,2),"
    " default_prob decimal(7,6), defaulted boolean, maturity_dt date, note string, booked_ts timestamp_ntz,"
    " updated_ts timestamp, loaded_ts timestamp, dep string, day_rk string"
)

# When deduplicating an exposure's reports, keep the one that sorts highest by these columns.
REPORT_ORDER_COLUMNS = ("updated_ts", "loaded_ts")

# Intraday feed slices: maps each unit to the business day it reports.
INTRADAY_DAYS = {
    "sales": "20231110",
    "analytics": "20231111",
    "de": "20231112",
    "ds": "20231113",
}

FILE_METRICS = ("row_count", "data_total_records", "plain_bytes", "checksum")


def exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exposures", EXPOSURE_COLUMNS)


def register_source_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> None:
    """Register the named tables from ``data_dir`` in the catalog so that slice queries can reference them."""
    for name in table_names:
        register_table(
            spark,
            data_dir,
            DATABASE,
            name,
            EXPOSURE_COLUMNS if name == "exposures" else None,
        )


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, *path_parts: str
) -> str:
    """Return a path under the job's output folder. Without ``out_dir``, each call uses a new root folder."""
    root = (
        qualify_path(spark, out_dir) if out_dir else new_shared_location(spark, "job")
    )
    return storage.join(root, *path_parts) if path_parts else root


def define_feed(
    root: str,
    name: str,
    sql_by_stem: Mapping[str, str] | None = None,
    table: str = "exposures",
    **options: Any,
) -> FeedSpec:
    """Build a feed spec with warehouse defaults, staged in ``<root>/staging`` and delivered to ``<root>/outbox``."""
    return FeedSpec.from_mapping(
        name, build_feed_settings(sql_by_stem, table) | options, VARIABLES
    ).placed_under(root)


def build_feed_settings(
    sql_by_stem: Mapping[str, str] | None, table: str = "exposures"
) -> dict[str, Any]:
    """Build a feed's config entry with warehouse defaults and relative locations."""
    return {
        "tmp_location": "staging",
        "feed_location": "outbox",
        "feed_table_db": DATABASE,
        "table_name": table + "{ENV}",
        "delimiter": "|",
        "sqls": {
            f"sql{index}": {stem: sql}
            for index, (stem, sql) in enumerate((sql_by_stem or {}).items(), 1)
        },
    }


def get_stored_bundle(feed: FeedSpec, stem: str, run_time: datetime) -> StoredBundle:
    return StoredBundle(
        feed.feed_location, bundle.build_base_name(stem, run_time), feed.delimiter
    )


def intraday_stem(dep: str) -> str:
    return f"feed_intra_day_{dep}"


def intraday_filters() -> dict[str, str]:
    """Return the SQL predicate of each intraday slice, keyed by stem."""
    return {
        intraday_stem(dep): f"day_rk = '{day}' AND dep = '{dep}'"
        for dep, day in INTRADAY_DAYS.items()
    }


def intraday_conditions() -> dict[str, Column]:
    return {stem: expr(condition) for stem, condition in intraday_filters().items()}


def build_intraday_feed(root: str, **options: Any) -> FeedSpec:
    queries = {
        stem: f"SELECT * FROM db.exposures WHERE {condition}"
        for stem, condition in intraday_filters().items()
    }
    return define_feed(root, "intraday", queries, **options)


def has_valid_unit() -> Column:
    """Check whether ``dep`` is a valid unit code (lowercase letters only)."""
    return matches_fully(col("dep"), "[a-z]+")


def business_day() -> Column:
    return parse_date_key(col("day_rk"))


def read_unit_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read exposures with a valid unit code and assign each to the slice ``feed_<dep>``."""
    return assign(
        exposures(spark, data_dir).filter(has_valid_unit()), concat(lit("feed_"), "dep")
    )
