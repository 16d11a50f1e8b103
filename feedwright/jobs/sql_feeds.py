"""Feeds whose slice is an arbitrary SQL query. Each job exports its result and reads back the delivered bundle."""

from importlib.resources import files
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from feedwright.formats import bundle
from feedwright.jobs.warehouse import (
    RUN_TIME,
    define_feed,
    exposures,
    resolve_output_folder,
    register_source_tables,
)
from feedwright.operators.skew import SALT_BUCKETS, broadcast_if_small, find_hot_keys
from feedwright.plans.export import export_feeds
from feedwright.session import checkpoint
from feedwright.sources.bundles import read_bundle
from feedwright.sources.catalog import run_query, scratch_view

MASK_NAME_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION mask_name(name STRING) RETURNS STRING
RETURN left(name, 1) || regexp_replace(substr(name, 2), '[^ ]', '*')
"""


def load_slice_sql(name: str) -> str:
    """Return the contents of ``slices/<name>.sql``."""
    return (files(__package__) / "slices" / f"{name}.sql").read_text(encoding="utf-8")


def get_salting_parameters(spark: SparkSession, data_dir: str) -> dict[str, Any]:
    """Return the SQL parameters a slice uses to salt the hot join keys of the exposures table."""
    hot_keys = find_hot_keys(exposures(spark, data_dir), "obligor_id", "exposure_id")
    # Spark cannot bind a plain list that mixes small and large integers.
    return {
        "lanes": SALT_BUCKETS,
        **{f"dominant_{key}": np.array(ids, np.int64) for key, ids in hot_keys.items()},
    }


def export_expected_losses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the expected loss and tenor of November's performing loans."""
    return _export_sql_slice(spark, data_dir, out_dir, "expected_losses", "exposures")


def export_enriched_exposures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every exposure report, enriched with its obligor and collateral count."""
    tables = ("exposures", "obligors", "collateral")
    salt_params = get_salting_parameters(spark, data_dir)
    return _export_sql_slice(
        spark, data_dir, out_dir, "enriched_exposures", *tables, parameters=salt_params
    )


def export_risk_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every combination of unit, day and risk band, zero-filled where nothing was reported."""
    return _export_sql_slice(spark, data_dir, out_dir, "risk_grid", "exposures")


def export_unsecured_exposures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the uncollateralized exposures of obligors with at least one default."""
    salt_params = get_salting_parameters(spark, data_dir)
    return _export_sql_slice(
        spark,
        data_dir,
        out_dir,
        "unsecured_exposures",
        "exposures",
        "collateral",
        parameters=salt_params,
    )


def export_control_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export daily totals by unit and currency, with all subtotals."""
    return _export_sql_slice(spark, data_dir, out_dir, "control_totals", "exposures")


def export_daily_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each exposure's end-of-day balance, with its change and rolling maximum."""
    return _export_sql_slice(spark, data_dir, out_dir, "daily_balances", "exposures")


def export_largest_obligors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the top 20 obligors per day in order, and return them with their record numbers in the delivered file."""
    return _export_sql_slice(
        spark, data_dir, out_dir, "largest_obligors", "exposures", position="record_no"
    )


def export_month_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the balances reported in October or November, in both, only in November, or more often in November."""
    return _export_sql_slice(
        spark, data_dir, out_dir, "month_reconciliation", "exposures"
    )


def export_collateral_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each collateral asset's lien rank, insurer, tags and valuation dates, extracted from JSON and arrays."""
    return _export_sql_slice(spark, data_dir, out_dir, "collateral_terms", "collateral")


def export_dollar_amounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export exposures converted to dollars at the latest FX rate as of their business day.

    Rates are first resolved for the currencies and days in the data, and broadcast only if the result is small.
    """
    register_source_tables(spark, data_dir, "exposures", "fx_rates")
    rates = checkpoint(run_query(spark, load_slice_sql("rates_in_force")))
    with scratch_view(broadcast_if_small(rates)) as view:
        return _export_sql_slice(
            spark,
            data_dir,
            out_dir,
            "dollar_amounts",
            "exposures",
            parameters={"rates": view},
        )


def export_masked_obligors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export obligors with names masked by a SQL UDF that this job registers independently of the exporter."""
    spark.sql(MASK_NAME_FUNCTION)
    return _export_sql_slice(spark, data_dir, out_dir, "masked_obligors", "obligors")


def _export_sql_slice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    *tables: str,
    parameters: dict[str, Any] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Export a slice and read it back. The checksum was just computed from the same bytes, so it is not verified."""
    register_source_tables(spark, data_dir, *tables)
    stem = f"feed_{name}"
    feed = define_feed(
        resolve_output_folder(spark, out_dir),
        name,
        {stem: load_slice_sql(name)},
        tables[0],
        allow_empty=True,
    )
    export_feeds(spark, [feed], RUN_TIME, parameters=parameters)
    return read_bundle(
        spark,
        feed.feed_location,
        bundle.build_base_name(stem, RUN_TIME),
        verify=False,
        position=position,
    )
