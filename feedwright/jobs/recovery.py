"""Crash recovery jobs that inject a failure into a run and then restart it."""

from contextlib import suppress
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from feedwright import storage
from feedwright.errors import DeliveryError
from feedwright.formats import bundle
from feedwright.frames import create_local_df
from feedwright.functions.columns import total
from feedwright.jobs import warehouse
from feedwright.jobs.warehouse import (
    RUN_TIME,
    get_stored_bundle,
    define_feed,
    resolve_output_folder,
    register_source_tables,
)
from feedwright.operators.sealing import BeforeFileHook
from feedwright.plans.export import export_feeds
from feedwright.plans.incremental import IncrementalFeed

INCREMENT_STEM = "feed_increment"
INCREMENT_SQL = "SELECT * FROM db.exposures WHERE (:since IS NULL OR loaded_ts > :since) AND loaded_ts <= :until"
INCREMENT_RUN_TIMES = (
    datetime(2023, 10, 20, 12, 0, tzinfo=timezone.utc),
    datetime(2023, 11, 1, 12, 0, tzinfo=timezone.utc),
    datetime(2023, 11, 1, 12, 1, tzinfo=timezone.utc),
    RUN_TIME,
)


def restart_intraday_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stop the intraday feed with one bundle half delivered and one only staged, and let a second attempt finish."""
    register_source_tables(spark, data_dir, "exposures")
    feed = warehouse.build_intraday_feed(resolve_output_folder(spark, out_dir))
    failure_points = {
        warehouse.intraday_stem("de"): bundle.CONTROL,
        warehouse.intraday_stem("ds"): bundle.DATA,
    }
    with suppress(DeliveryError):
        export_feeds(
            spark,
            [feed],
            run_time,
            before_file=_fail_before_file(failure_points, run_time),
        )
    manifest = export_feeds(spark, [feed], run_time)

    file_counts = [
        {
            "stem": feed_slice.stem,
            "file_count": sum(
                map(
                    get_stored_bundle(feed, feed_slice.stem, run_time).has,
                    bundle.FILE_KINDS,
                )
            ),
        }
        for feed_slice in feed.slices()
    ]
    report = manifest.join(
        create_local_df(spark, file_counts, "stem string, file_count int"), "stem"
    )
    outcome = col("status").alias("outcome")
    return report.select(
        "stem", outcome, "file_count", "row_count", "data_total_records", "plain_bytes"
    ).fillna(0)


def export_increments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deliver newly loaded rows in four incremental runs. The last fails before writing its marker and is retried."""
    register_source_tables(spark, data_dir, "exposures")
    root = resolve_output_folder(spark, out_dir)
    feed = define_feed(root, "increments", {INCREMENT_STEM: INCREMENT_SQL})
    incremental_feed = IncrementalFeed(spark, feed, storage.join(root, "state"))
    *earlier_run_times, last_run_time = INCREMENT_RUN_TIMES
    manifests = [incremental_feed.run(run_time) for run_time in earlier_run_times]
    try:
        manifests.append(
            incremental_feed.run(
                last_run_time,
                _fail_before_file({INCREMENT_STEM: bundle.MARKER}, last_run_time),
            )
        )
    except DeliveryError:
        manifests.append(incremental_feed.run(last_run_time))

    run_reports = (
        manifest.select(
            lit(bundle.format_run_stamp(run_time)).alias("run_rk"),
            lit(
                get_stored_bundle(feed, INCREMENT_STEM, run_time).has(bundle.MARKER)
            ).alias("delivered"),
            "row_count",
            "plain_bytes",
        )
        for run_time, manifest in zip(INCREMENT_RUN_TIMES, manifests)
    )
    run_rk = coalesce(
        *(
            when(col("loaded_ts") <= cutoff, bundle.format_run_stamp(cutoff))
            for cutoff in INCREMENT_RUN_TIMES
        )
    )
    run_totals = (
        warehouse.exposures(spark, data_dir)
        .groupBy(run_rk.alias("run_rk"))
        .agg(total("amount").alias("amount_sum"))
    )
    report = reduce(DataFrame.union, run_reports).join(run_totals, "run_rk", "left")
    return report.select(
        "run_rk", "delivered", "row_count", "amount_sum", "plain_bytes"
    ).fillna(0)


def _fail_before_file(
    kind_by_stem: dict[str, str], run_time: datetime
) -> BeforeFileHook:
    failing_files = {
        bundle.file_name(bundle.build_base_name(stem, run_time), kind)
        for stem, kind in kind_by_stem.items()
    }

    def inject_failure(file_name: str) -> None:
        if file_name in failing_files:
            raise DeliveryError("this is a drill")

    return inject_failure
