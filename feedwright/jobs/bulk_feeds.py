"""Feeds with data-driven slices. Each job encodes all of its bundles in a single pass."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    split,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
    zeroifnull,
)

from feedwright import storage
from feedwright.formats import bundle
from feedwright.functions.columns import (
    format_date_key,
    matches_fully,
    parse_date_key,
    total,
)
from feedwright.functions.names import filter_bundle_files
from feedwright.jobs import warehouse
from feedwright.jobs.warehouse import (
    RUN_TIME,
    business_day,
    exposures,
    has_valid_unit,
    resolve_output_folder,
    read_unit_slices,
)
from feedwright.operators.batch_table import store_report
from feedwright.operators.changes import daily_changes
from feedwright.operators.ownership import find_ultimate_owners
from feedwright.operators.profiling import sample_keys
from feedwright.operators.rules import assign_by_rules
from feedwright.operators.skew import broadcast_if_small, salted_left_join
from feedwright.operators.slicing import assign, encode_slices, split_into_volumes
from feedwright.operators.staging import read_staged, stage_slices
from feedwright.plans.bulk import (
    deliver_changed_slices,
    deliver_missing_slices,
    deliver_rows,
    deliver_slices,
)
from feedwright.receiving.verification import OK, verify_bundles
from feedwright.session import checkpoint
from feedwright.sources.bundles import read_delivered_rows
from feedwright.sources.files import list_folder, read_folder
from feedwright.sources.tables import read_table

VOLUME_COUNT = 16
TRIAL_SAMPLE_FRACTION = 0.05
FIRST_CHANGE_DAY = date(2023, 10, 11)
LAST_DAY = date(2023, 11, 13)

# Deadline for a day's slices, as an offset from the start of that day in UTC: the next day's nightly run.
DUE_AFTER = timedelta(days=1, hours=4, minutes=43)


def stage_rule_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the possibly overlapping slices of slice_rules, and read their rows back from the staged files."""
    rules = read_table(spark, data_dir, "slice_rules")
    slices = encode_slices(assign_by_rules(exposures(spark, data_dir), rules))
    folders = stage_slices(
        slices,
        storage.unique_location(resolve_output_folder(spark, out_dir), "staging"),
    )
    return read_staged(folders, slices.schema).select(
        "stem", "exposure_id", "amount", "dep", "day_rk"
    )


def deliver_rule_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver the non-empty slices of slice_rules, and report whether each rule's marker file exists."""
    rules = read_table(spark, data_dir, "slice_rules")
    target = resolve_output_folder(spark, out_dir, "outbox")
    slices = encode_slices(assign_by_rules(exposures(spark, data_dir), rules))
    manifest = deliver_slices(slices, target, run_time, declared=rules)
    markers = (
        filter_bundle_files(list_folder(spark, target))
        .filter(col("kind") == bundle.MARKER)
        .select("base", "kind")
    )
    return manifest.join(markers, "base", "left").select(
        "stem",
        "row_count",
        (col("row_count") > 0).alias("ok"),
        col("kind").isNotNull().alias("has_marker"),
    )


def export_units_in_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver one sorted bundle per unit, with identical bytes and checksum on every rerun."""
    slices = encode_slices(read_unit_slices(spark, data_dir), order_by=["exposure_id"])
    manifest = deliver_slices(
        slices, resolve_output_folder(spark, out_dir, "outbox"), run_time
    )
    return manifest.select("stem", *warehouse.FILE_METRICS)


def export_units_to_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    account_id: str = warehouse.VARIABLES["aws_acct_id"],
) -> DataFrame:
    """Stage and deliver one bundle per unit under an account-specific prefix, then verify the uploaded files.

    ``out_dir`` may be a bucket, such as ``s3a://bucket``. Failed uploads are retried, and a rerun keeps
    bundles that are already complete.
    """
    prefix = f"store-{account_id}"
    root = resolve_output_folder(spark, out_dir, prefix)
    slices = encode_slices(read_unit_slices(spark, data_dir))
    target = storage.join(root, "outbox")
    manifest = deliver_slices(
        slices, target, run_time, staging_root=storage.join(root, "work")
    )
    checks = verify_bundles(read_folder(spark, target)).select(
        "base", (col("status") == OK).alias("verified")
    )
    object_key = concat(lit(f"{prefix}/outbox/"), "data_filename").alias("object_key")
    return manifest.join(checks, "base").select(
        "stem", object_key, "status", "verified", *warehouse.FILE_METRICS
    )


def export_in_volumes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver exposures as 16 sorted, equal-sized volumes, each an independently verifiable bundle."""
    volumes = split_into_volumes(
        exposures(spark, data_dir), "exposures", VOLUME_COUNT, order_by=["exposure_id"]
    )
    manifest = deliver_slices(
        volumes, resolve_output_folder(spark, out_dir, "outbox"), run_time
    )
    id_ranges = volumes.records.groupBy("stem", "volume").agg(
        F.min("key_0").alias("first_id"), F.max("key_0").alias("last_id")
    )
    return manifest.join(id_ranges, "stem").select(
        "volume", "row_count", "first_id", "last_id", "plain_bytes", "checksum"
    )


def export_by_country(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver exposures to one folder per obligor country, routing unmatched rows to ``unassigned``.

    The data is heavily skewed. Hot obligor keys are salted in the join, and hot countries are split when rows are
    repartitioned, so even the largest bundle is encoded and compressed by many tasks.
    """
    exposures_df = exposures(spark, data_dir)
    obligors = read_table(spark, data_dir, "obligors")
    countries = obligors.filter(matches_fully(col("country"), "[A-Z]{2}")).select(
        "obligor_id", "country"
    )
    stem = concat(lit("feed_"), coalesce("country", lit("unassigned")))
    slices = encode_slices(
        assign(salted_left_join(exposures_df, countries, "obligor_id"), stem).drop(
            "country"
        ),
        gather=True,
    )
    recipient = substring_index("stem", "_", -1)
    manifest = deliver_slices(
        slices,
        resolve_output_folder(spark, out_dir, "outbox"),
        run_time,
        subfolder=recipient,
    )

    obligor_totals = (
        exposures_df.groupBy("obligor_id")
        .agg(F.sum("amount").alias("amount"))
        .join(countries, "obligor_id", "left")
    )
    country_totals = obligor_totals.groupBy(stem.alias("stem")).agg(
        total("amount").alias("amount_sum")
    )
    return manifest.join(country_totals, "stem").select(
        recipient.alias("recipient"),
        "data_filename",
        "data_total_records",
        "row_count",
        "amount_sum",
        "plain_bytes",
    )


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill one bundle per business day and unit, dated by that day. Reruns skip completed bundles.

    Rows with an invalid unit or day are written unchanged to a quarantine table.
    """
    exposures_df = exposures(spark, data_dir)
    root = resolve_output_folder(spark, out_dir)
    reason = when(has_valid_unit(), "bad_day_rk").otherwise("bad_dep")
    quarantined_df = exposures_df.filter(_daily_stem().isNull()).withColumn(
        "reason", reason
    )
    store_report(quarantined_df.hint("rebalance"), storage.join(root, "set_aside"))

    dep, day_rk = (split("stem", "_")[index] for index in (1, 2))
    target = storage.join(root, "outbox")
    manifest = deliver_missing_slices(
        assign(exposures_df, _daily_stem()),
        target,
        run_time,
        business_date=parse_date_key(day_rk),
    )
    report_columns = (
        "data_filename",
        "business_date",
        "data_total_records",
        "row_count",
        "plain_bytes",
    )
    return manifest.select(day_rk.alias("day_rk"), dep.alias("dep"), *report_columns)


def redeliver_late_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Find the daily slices with late-arriving rows, and redeliver only those slices in full."""
    exposures_df = exposures(spark, data_dir)
    deadline = timestamp_seconds(
        unix_date(business_day()).cast("bigint") * 86_400
        + int(DUE_AFTER.total_seconds())
    )
    is_late = col("late")
    counts = (
        exposures_df.withColumn("late", col("loaded_ts") > deadline)
        .groupBy("day_rk", "dep")
        .agg(
            count_if(~is_late).alias("on_time_count"),
            count_if(is_late).alias("late_count"),
            total(when(is_late, col("amount"))).alias("late_amount"),
        )
    )
    late_slices = checkpoint(counts.filter(has_valid_unit() & (col("late_count") > 0)))
    join_keys = ["day_rk", "dep"]
    redelivery_df = exposures_df.join(
        broadcast_if_small(late_slices.select(*join_keys)), join_keys, "semi"
    ).select(*exposures_df.columns)
    slices = encode_slices(assign(redelivery_df, _daily_stem()), gather=True)
    manifest = deliver_slices(
        slices, resolve_output_folder(spark, out_dir, "outbox"), run_time
    )
    return (
        late_slices.withColumn("stem", _daily_stem())
        .join(manifest, "stem")
        .select(*late_slices.columns, "plain_bytes")
    )


def redeliver_changed_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver one bundle per business day in two nightly runs. The second delivers and reports only changed days."""
    root = resolve_output_folder(spark, out_dir)
    stem = concat(lit("feed_day_"), format_date_key(business_day()))
    target = storage.join(root, "outbox")
    state_folder = storage.join(root, "digests")
    for batch_time in (run_time - timedelta(days=1), run_time):
        loaded_df = exposures(spark, data_dir).filter(col("loaded_ts") <= batch_time)
        manifest = deliver_changed_slices(
            assign(loaded_df, stem), target, batch_time, state_folder
        )
    return manifest.select(
        "stem", "previous_row_count", "row_count", "data_total_records", "plain_bytes"
    )


def export_daily_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver a daily change feed of exposure inserts, balance updates and deletes, and read it back."""
    exposures_df = exposures(spark, data_dir).withColumn("day", business_day())
    changes = daily_changes(
        exposures_df,
        "exposure_id",
        "amount",
        warehouse.REPORT_ORDER_COLUMNS,
        FIRST_CHANGE_DAY,
        LAST_DAY,
    )
    feed_df = changes.select(format_date_key(col("day")).alias("day_rk"), "*").drop(
        "day"
    )
    slices = encode_slices(
        assign(feed_df, concat(lit("feed_changes_"), "day_rk")), gather=True
    )
    manifest = deliver_slices(
        slices, resolve_output_folder(spark, out_dir, "outbox"), run_time
    )
    return read_delivered_rows(manifest, slices.schema).drop("stem")


def export_ownership_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver each obligor with its ultimate owner and the group's total exposure on the last business day."""
    owners = find_ultimate_owners(
        read_table(spark, data_dir, "obligors"), "obligor_id", "parent_id"
    )
    last_day_df = exposures(spark, data_dir).filter(
        col("day_rk") == f"{LAST_DAY:%Y%m%d}"
    )
    obligor_totals = last_day_df.groupBy("obligor_id").agg(
        total("amount").alias("own_amount")
    )
    members = owners.join(obligor_totals, "obligor_id", "left").fillna(0, "own_amount")
    # Aggregate and join back instead of using a window, so a skewed group is still spread across tasks.
    group_totals = members.groupBy("top_id").agg(
        total("own_amount").alias("group_amount")
    )
    report = salted_left_join(members, group_totals, "top_id")
    manifest = deliver_rows(
        report,
        "feed_ownership_groups",
        resolve_output_folder(spark, out_dir, "outbox"),
        run_time,
    )
    return read_delivered_rows(manifest, report.schema).drop("stem")


def export_trial_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deliver the full history of a deterministic 5% sample of exposures, and reconcile it with the source table."""
    exposures_df = exposures(spark, data_dir)
    sample_df = sample_keys(exposures_df, "exposure_id", TRIAL_SAMPLE_FRACTION)
    manifest = deliver_rows(
        sample_df,
        "feed_trial",
        resolve_output_folder(spark, out_dir, "outbox"),
        run_time,
        allow_empty=True,
    )
    delivered_df = read_delivered_rows(manifest, exposures_df.schema).select(
        "exposure_id", lit(True).alias("sent")
    )
    counts_by_id = (
        delivered_df.union(exposures_df.select("exposure_id", lit(False)))
        .groupBy("exposure_id")
        .agg(
            count_if(~col("sent")).alias("in_table"), count_if("sent").alias("in_file")
        )
    )
    source_count = col("in_table")
    delivered_count = col("in_file")
    return counts_by_id.agg(
        count_if(source_count > 0).alias("total_ids"),
        zeroifnull(F.sum(source_count)).alias("total_rows"),
        count_if(delivered_count > 0).alias("sampled_ids"),
        zeroifnull(F.sum(delivered_count)).alias("sampled_rows"),
        count_if((delivered_count > 0) & (delivered_count != source_count)).alias(
            "split_ids"
        ),
    )


def _daily_stem() -> Column:
    """Return ``feed_<dep>_<day_rk>``, or null if the row's unit or business day is invalid."""
    return when(
        has_valid_unit() & business_day().isNotNull(),
        concat_ws("_", lit("feed"), "dep", "day_rk"),
    )
