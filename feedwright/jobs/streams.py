"""Jobs that read a table as a stream. A rerun with the same ``out_dir`` processes only new files.

Jobs that deliver bundles require a new ``run_time`` on a rerun, and fail without one.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, unix_micros

from feedwright import storage
from feedwright.functions.columns import total
from feedwright.jobs import warehouse
from feedwright.jobs.warehouse import RUN_TIME, resolve_output_folder
from feedwright.sources.tables import stream_table
from feedwright.streaming.arrivals import BundleArrivals
from feedwright.streaming.snapshot import LatestSnapshot
from feedwright.streaming.staging import StreamedSlices
from feedwright.streaming.totals import HourlyTotals

FILE_COLUMNS = "file_name string, modified_ts timestamp, content binary"
LATE_AFTER = timedelta(hours=6)


def stream_intraday_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stage the intraday slices as rows arrive, then deliver them in a deterministic order."""
    root = resolve_output_folder(spark, out_dir)
    conditions = warehouse.intraday_conditions()
    slices = StreamedSlices(
        _stream_exposures(spark, data_dir),
        storage.join(root, "staging"),
        conditions,
        ["exposure_id"],
    )
    slices.catch_up()
    return slices.deliver(storage.join(root, "outbox"), run_time).select(
        "stem", *warehouse.FILE_METRICS
    )


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain control totals per hour and unit, including a count of late-arriving reports."""
    delay_micros = unix_micros("loaded_ts") - unix_micros("updated_ts")
    aggregations = [
        count("*").alias("row_count"),
        total("amount").alias("amount_sum"),
        count_if(delay_micros > LATE_AFTER // timedelta(microseconds=1)).alias(
            "late_count"
        ),
    ]
    folder = resolve_output_folder(spark, out_dir, "hourly_totals")
    totals = HourlyTotals(
        _stream_exposures(spark, data_dir), folder, "updated_ts", ["dep"], aggregations
    )
    totals.catch_up()
    return totals.read()


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Maintain a table of the latest report per exposure and deliver it as a snapshot feed."""
    root = resolve_output_folder(spark, out_dir)
    reports = _stream_exposures(spark, data_dir).select(
        "exposure_id", "amount", "updated_ts", "loaded_ts"
    )
    snapshot = LatestSnapshot(
        reports,
        storage.join(root, "latest_reports"),
        "exposure_id",
        warehouse.REPORT_ORDER_COLUMNS,
    )
    snapshot.catch_up()
    snapshot.deliver("feed_latest_reports", storage.join(root, "outbox"), run_time)
    return snapshot.read()


def stream_bundle_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one record per bundle, with its checksum verification result, as soon as all four files have arrived."""
    files = stream_table(spark, data_dir, "bundle_files", FILE_COLUMNS)
    arrivals = BundleArrivals(files, resolve_output_folder(spark, out_dir, "arrivals"))
    arrivals.catch_up()
    return arrivals.read()


def _stream_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "exposures", warehouse.EXPOSURE_COLUMNS)
