"""Jobs that process bundles from earlier runs, stored in the bundle_files and restored_files tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.formats import bundle
from feedwright.frames import as_schema
from feedwright.functions.names import filter_bundle_files
from feedwright.jobs.warehouse import EXPOSURE_COLUMNS, resolve_output_folder
from feedwright.operators.batch_table import store_report
from feedwright.operators.publishing import publish_archive, read_published_files
from feedwright.receiving import inventory, layouts, verification
from feedwright.receiving.history import write_history
from feedwright.receiving.ledger import ControlLedger
from feedwright.receiving.loading import BundleLoader, LatestState
from feedwright.receiving.redelivery import compare_redeliveries
from feedwright.receiving.repair import reissue_legacy_bundles
from feedwright.receiving.salvage import Expectations, salvage_records
from feedwright.sources.tables import read_table

# Cutoff for the initial load of the receiver's tables. A second load then catches up from the whole folder.
FIRST_LOAD_CUTOFF = datetime(2023, 9, 26, tzinfo=timezone.utc)


def publish_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy every complete bundle to the target, marker last, and return file metadata read from the target."""
    results = publish_archive(
        _read_bundle_files(spark, data_dir),
        resolve_output_folder(spark, out_dir, "outbox"),
    )
    return read_published_files(results).select(
        "file_name", "base", "step", "size_bytes", "file_md5"
    )


def list_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all bundles, flagging incomplete ones, invalid markers and each stem's latest complete bundle."""
    return inventory.build_inventory(_read_bundle_files(spark, data_dir))


def find_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges in which a daily stem has no usable delivery, so they can be rerun."""
    return inventory.delivery_gaps(_read_bundle_files(spark, data_dir))


def verify_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Verify every data file against its control file, and store the results and a list of rejected bundles."""
    root = resolve_output_folder(spark, out_dir)
    results = store_report(
        verification.verify_bundles(_read_bundle_files(spark, data_dir)),
        storage.join(root, "verdicts"),
    )
    rejected_df = results.filter(col("status") != verification.OK).select(
        "base", "status"
    )
    store_report(rejected_df, storage.join(root, "rejected"))
    return results


def keep_control_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load control files into the ledger in an initial load and a catch-up load, and return the ledger."""
    files = _read_bundle_files(spark, data_dir)
    ledger = ControlLedger(spark, resolve_output_folder(spark, out_dir, "ledger"))
    ledger.load(files.filter(col("modified_ts") < FIRST_LOAD_CUTOFF))
    ledger.load(files)
    return ledger.read()


def list_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the headers delivered for each stem, with the first and last run that used each."""
    return layouts.summarize_headers(_read_bundle_files(spark, data_dir))


def check_ddl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bundles whose DDL file does not describe the columns of their data file."""
    return layouts.check_ddl(_read_bundle_files(spark, data_dir))


def find_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that were added, dropped, retyped or reordered between a stem's consecutive deliveries."""
    return layouts.detect_schema_drift(_read_bundle_files(spark, data_dir))


def compare_second_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a same-day rerun changed a stem's records or only their order."""
    return compare_redeliveries(_read_bundle_files(spark, data_dir))


def load_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load valid bundles into a table partitioned by business day, quarantine the rest, and return the table."""
    schema = _position_schema(
        "product", "currency", "amount", "note", "updated_ts", "day_rk"
    )
    loader = BundleLoader(
        spark,
        resolve_output_folder(spark, out_dir, "positions"),
        schema,
        "exposure_id",
        ["day_rk"],
    )
    loader.load(_read_bundle_files(spark, data_dir))
    return loader.rows()


def merge_latest_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each position's latest amount in an initial load and a catch-up load, and return the table."""
    files = _read_bundle_files(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "latest_positions")
    positions = LatestState(spark, folder, _position_schema("amount"), "exposure_id")
    bundle_files = filter_bundle_files(files)
    initial_bundles = bundle_files.filter(
        (col("kind") == bundle.MARKER) & (col("modified_ts") < FIRST_LOAD_CUTOFF)
    ).select("base")
    positions.merge(
        bundle_files.join(initial_bundles, "base", "semi").select(*files.columns)
    )
    positions.merge(files)
    return positions.read()


def keep_position_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a history table of when each position opened, changed amount and closed, for queries as of any run."""
    folder = resolve_output_folder(spark, out_dir, "position_history")
    return write_history(
        _read_bundle_files(spark, data_dir),
        _position_schema("amount"),
        "exposure_id",
        folder,
    )


def repair_legacy_bundles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reissue valid bundles that use NUL-escaped quotes, so standard readers can load them."""
    return reissue_legacy_bundles(
        _read_bundle_files(spark, data_dir),
        resolve_output_folder(spark, out_dir, "reissued"),
    )


def salvage_damaged_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover valid records from corrupt data files, and quarantine the rest with a rejection reason."""
    return _recover_records(
        _read_bundle_files(spark, data_dir),
        resolve_output_folder(spark, out_dir, "withheld"),
    )


def salvage_restored_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover valid records from bundles restored from a corrupt backup, and quarantine the rest."""
    return _recover_records(
        read_table(spark, data_dir, "restored_files"),
        resolve_output_folder(spark, out_dir, "withheld"),
    )


def _recover_records(files: DataFrame, quarantine_folder: str) -> DataFrame:
    per_file_columns = ("dep", "day_rk")
    per_key_columns = ("obligor_id", "product", "currency", "note")
    schema = _position_schema(
        *per_key_columns, "amount", "updated_ts", *per_file_columns
    )
    recovered_df, quarantined_df = salvage_records(
        files, Expectations(schema, "exposure_id", per_file_columns, per_key_columns)
    )
    store_report(quarantined_df, quarantine_folder)
    return recovered_df


def _read_bundle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bundle_files")


def _position_schema(*column_names: str) -> StructType:
    """Build a schema of ``exposure_id`` and the given columns, using their types from the exposures table."""
    exposure_schema = as_schema(EXPOSURE_COLUMNS)
    return StructType(
        [exposure_schema[name] for name in ("exposure_id", *column_names)]
    )
