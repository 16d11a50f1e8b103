"""Deliver a DataFrame as a single bundle, or split it into any number of data-driven slices in one scan."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit, raise_error, when

from feedwright import storage
from feedwright.formats import bundle
from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.frames import repartition_across_cores, create_task_df
from feedwright.functions.names import filter_bundle_files
from feedwright.operators.batch_table import BatchTable
from feedwright.operators.delivery import (
    KEPT,
    DELIVERY_REQUEST_COLUMNS,
    build_delivery_requests,
    deliver,
    layout_fields,
    require_success,
)
from feedwright.operators.profiling import content_digests
from feedwright.operators.skew import broadcast_if_small
from feedwright.operators.slicing import STEM_COLUMN, EncodedSlices, encode_slices
from feedwright.operators.staging import stage_rows, stage_slices
from feedwright.session import checkpoint, qualify_path, scratch_folder, shared_folder
from feedwright.sources.files import list_folder


def deliver_rows(
    df: DataFrame,
    stem: str,
    target: str,
    run_time: datetime,
    dialect: Dialect = STANDARD_DIALECT,
    *,
    order_by: Sequence[str] = (),
    allow_empty: bool = False,
) -> DataFrame:
    """Deliver a DataFrame as one bundle and return its manifest."""
    spark = df.sparkSession
    with scratch_folder(spark, "staging") as staging_folder:
        stage_rows(df, staging_folder, dialect, order_by)
        request = dict(
            stem=stem,
            target=qualify_path(spark, target),
            staged=staging_folder,
            allow_empty=allow_empty,
        )
        requests_df = create_task_df(
            spark,
            [request | layout_fields(df.schema, dialect)],
            DELIVERY_REQUEST_COLUMNS,
        )
        return require_success(deliver(requests_df, run_time))


def deliver_slices(
    slices: EncodedSlices,
    target: str,
    run_time: datetime,
    *,
    declared: DataFrame | None = None,
    subfolder: Column | None = None,
    business_date: Column | None = None,
    staging_root: str | None = None,
) -> DataFrame:
    """Deliver a bundle for each non-empty slice and return the manifest.

    Runs one write and one sealing job regardless of the number of slices. Part files are staged in a temporary
    folder under ``staging_root`` (default: the shared folder) and deleted afterwards.

    Empty slices do not appear in the data, so use ``declared`` to list stems that must be reported even when empty.
    ``subfolder`` (relative to the target) and ``business_date`` are expressions over the ``stem`` column.
    """
    spark = slices.records.sparkSession
    root = qualify_path(spark, staging_root) if staging_root else shared_folder(spark)
    with storage.ScratchFolder(root, "staging") as staging_folder:
        folders_df = stage_slices(slices, storage.join(staging_folder, "slices"))
        if declared is not None:
            folders_df = repartition_across_cores(
                folders_df.join(declared.select("stem"), "stem", "full")
            )
        path_segment = lit(None) if subfolder is None else _safe_path_segment(subfolder)
        folders_df = folders_df.withColumn(
            "target", concat_ws("/", lit(qualify_path(spark, target)), path_segment)
        )
        return require_success(
            deliver(
                build_delivery_requests(
                    folders_df, slices.schema, slices.dialect, business_date
                ),
                run_time,
            )
        )


def deliver_missing_slices(
    assigned_df: DataFrame,
    target: str,
    run_time: datetime,
    dialect: Dialect = STANDARD_DIALECT,
    *,
    business_date: Column | None = None,
) -> DataFrame:
    """Deliver the slices this run has not yet delivered, so that large runs such as backfills can resume.

    Rows for bundles that already have a marker file are filtered out before shuffling and encoding. The manifest
    still lists those bundles, with status ``kept``.
    """
    spark = assigned_df.sparkSession
    completed_df = None
    if storage.is_folder(qualify_path(spark, target)):
        files_df = filter_bundle_files(list_folder(spark, target))
        markers_df = files_df.filter(
            (col("kind") == bundle.MARKER)
            & (col("run_rk") == bundle.format_run_stamp(run_time))
        )
        completed_df = checkpoint(markers_df.select("stem"))
        assigned_df = assigned_df.join(
            broadcast_if_small(completed_df.toDF(STEM_COLUMN)), STEM_COLUMN, "anti"
        )
    slices = encode_slices(assigned_df, dialect, gather=True)
    return deliver_slices(
        slices, target, run_time, declared=completed_df, business_date=business_date
    )


def deliver_changed_slices(
    assigned_df: DataFrame,
    target: str,
    run_time: datetime,
    state_folder: str,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Deliver only the slices whose records have changed since the last delivery, ignoring row order.

    Unlike comparing load timestamps, this also detects updated and deleted rows. Content digests are stored in
    ``state_folder``. Digests of changed slices are set to null before delivery and updated afterwards, so the next
    run retries a failed delivery. The manifest includes ``previous_row_count`` and lists deleted slices as ``empty``.
    """
    current_df = checkpoint(content_digests(assigned_df, [STEM_COLUMN], dialect))
    state = BatchTable(assigned_df.sparkSession, state_folder, current_df.schema)
    comparison_df = current_df.join(
        state.read().toDF(STEM_COLUMN, "previous_row_count", "previous_digest"),
        STEM_COLUMN,
        "full",
    )
    is_unchanged = (col("digest") == col("previous_digest")) & (
        col("row_count") == col("previous_row_count")
    )
    changed_df = checkpoint(
        comparison_df.filter(~is_unchanged.eqNullSafe(True)).select(
            col(STEM_COLUMN).alias("stem"), "previous_row_count"
        )
    )
    previously_delivered_df = comparison_df.filter(
        col("previous_row_count").isNotNull()
    )
    state.replace(
        previously_delivered_df.select(
            STEM_COLUMN, "previous_row_count", when(is_unchanged, col("digest"))
        ).toDF(*current_df.columns)
    )

    export_df = assigned_df.join(
        broadcast_if_small(changed_df.select(col("stem").alias(STEM_COLUMN))),
        STEM_COLUMN,
        "semi",
    )
    manifest_df = deliver_slices(
        encode_slices(export_df, dialect, gather=True),
        target,
        run_time,
        declared=changed_df,
    )
    skipped_df = manifest_df.filter(col("status") == KEPT).select(
        col("stem").alias(STEM_COLUMN)
    )
    # A bundle kept from an earlier attempt may be stale, so omit its digest to make the next run redeliver it.
    state.replace(current_df.join(skipped_df, STEM_COLUMN, "anti"))
    return manifest_df.join(changed_df, "stem")


def _safe_path_segment(name: Column) -> Column:
    """Validate a folder name derived from data to prevent path traversal outside the target."""
    is_unsafe = name.isNull() | name.isin("", ".", "..") | name.contains("/")
    return when(
        is_unsafe, raise_error(format_string("'%s' cannot name a folder", name))
    ).otherwise(name)
