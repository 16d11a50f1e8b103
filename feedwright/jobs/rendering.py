"""Jobs that exercise the text format: value serialization and round-trip fidelity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from feedwright import storage
from feedwright.formats import bundle
from feedwright.formats.dialect import Dialect
from feedwright.functions.encoding import encode_record
from feedwright.jobs.sql_feeds import load_slice_sql
from feedwright.jobs.warehouse import (
    RUN_TIME,
    define_feed,
    exposures,
    resolve_output_folder,
    register_source_tables,
)
from feedwright.operators.batch_table import store_report
from feedwright.operators.delivery import require_success
from feedwright.operators.reconciling import require_same_rows
from feedwright.plans.export import BAD_COLUMNS, export_feeds
from feedwright.sources.bundles import read_delivered_records, read_bundle
from feedwright.sources.tables import read_table

RECEIVER_ZONE = "America/New_York"
DELIMITERS = {"pipe": "|", "comma": ",", "tab": "\t"}


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each exposure row as a feed record."""
    df = exposures(spark, data_dir)
    return df.select("exposure_id", encode_record(df.schema).alias("record"))


def render_times(
    spark: SparkSession, data_dir: str, time_zone: str = RECEIVER_ZONE
) -> DataFrame:
    """Encode each row's dates and timestamps in both UTC and the receiver's time zone."""
    df = exposures(spark, data_dir).select(
        "exposure_id", "maturity_dt", "booked_ts", "updated_ts", "loaded_ts"
    )
    return df.select(
        "exposure_id",
        encode_record(df.schema).alias("utc_record"),
        encode_record(df.schema, Dialect(time_zone=time_zone)).alias("local_record"),
    )


def render_with_each_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's free-text columns once per delimiter, quoting values as that delimiter requires."""
    df = exposures(spark, data_dir).select("note", "exposure_id", "product")
    records = (
        encode_record(df.schema, Dialect(delimiter)).alias(f"{name}_record")
        for name, delimiter in DELIMITERS.items()
    )
    return df.select("exposure_id", *records)


def render_floats_and_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the floating-point and binary columns of each collateral row as a feed record."""
    df = read_table(spark, data_dir, "collateral").select(
        "collateral_id", "haircut", "market_value", "deed_ref"
    )
    return df.select("collateral_id", encode_record(df.schema).alias("record"))


def export_sparse_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver two narrow slices that are mostly null or blank, and count their records to show that none is lost."""
    register_source_tables(spark, data_dir, "exposures")
    queries = {
        "feed_pair": "SELECT note, maturity_dt FROM db.exposures",
        "feed_single": "SELECT note FROM db.exposures",
    }
    manifest = export_feeds(
        spark,
        [define_feed(resolve_output_folder(spark, out_dir), "notes", queries)],
        run_time,
    )
    return (
        read_delivered_records(manifest)
        .filter(col("record_no") > 0)
        .groupBy("stem", "record")
        .agg(count("*").alias("row_count"))
    )


def export_flattened_collateral(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run nested and flattened collateral feeds. The nested one is rejected before writing; the other is read back."""
    register_source_tables(spark, data_dir, "collateral")
    root = resolve_output_folder(spark, out_dir)
    stem = "feed_valuations"
    nested_feed = define_feed(root, "collateral_copy", table="collateral")
    flat_feed = define_feed(
        root,
        "valuations",
        {stem: load_slice_sql("valuations")},
        table="collateral",
        allow_empty=True,
    )
    manifest = export_feeds(spark, [nested_feed, flat_feed], run_time, strict=False)
    require_success(
        manifest.filter(
            (col("feed_name") == flat_feed.name) | (col("status") != BAD_COLUMNS)
        )
    )
    return read_bundle(
        spark,
        flat_feed.feed_location,
        bundle.build_base_name(stem, run_time),
        verify=False,
    )


def prove_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver exposures, reload them using only the verified bundle, and fail if they differ from the source rows.

    The bundle is parsed once and materialized as a table, which is used for both the comparison and the result.
    """
    register_source_tables(spark, data_dir, "exposures")
    root = resolve_output_folder(spark, out_dir)
    feed = define_feed(root, "exposure_copy", allow_empty=True)
    export_feeds(spark, [feed], run_time)
    parsed_df = read_bundle(
        spark, feed.feed_location, bundle.build_base_name(feed.table_name, run_time)
    )
    received_df = store_report(parsed_df, storage.join(root, "received"))
    require_same_rows(exposures(spark, data_dir), received_df)
    return received_df
