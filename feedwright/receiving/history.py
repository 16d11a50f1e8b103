"""Build a slowly changing dimension (SCD Type 2) history from successive full snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, struct, when
from pyspark.sql.types import StructType

from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.functions.names import extract_run_day
from feedwright.operators.batch_table import store_report
from feedwright.operators.ordering import with_previous
from feedwright.operators.skew import salted_left_join
from feedwright.receiving.intake import is_verdict_row, ingest_bundles
from feedwright.session import scratch_tables

CHANGED, CLOSED = "changed", "closed"


def write_history(
    files: DataFrame,
    schema: StructType,
    key: str,
    folder: str,
    dialect: Dialect = LEGACY_DIALECT,
) -> DataFrame:
    """Write the history to ``folder`` and return it, with one row per stem, key and interval of unchanged values.

    Every valid bundle, even an empty one, is a snapshot of its stem. Snapshots are ordered by run timestamp. If a key
    repeats within a file, its last record is used. Values invalid for their type become null, and nulls compare equal.

    ``from_run_rk`` is the interval's first snapshot and ``to_run_rk`` is the stem's first snapshot after the interval.
    ``end_reason`` is ``changed`` if that snapshot contains the key and ``closed`` otherwise. Both ``to_run_rk`` and
    ``end_reason`` are null while the interval is open.
    """
    with scratch_tables(files.sparkSession) as materialize:
        ingested = materialize(
            ingest_bundles(files, schema, key, dialect, lenient=True).drop("record")
        )
        valid = ingested.filter(col("reason").isNull())
        records = salted_left_join(
            valid.filter(~is_verdict_row()),
            _next_snapshot_runs(valid.filter(is_verdict_row())),
            "base",
        )
        return store_report(
            _build_validity_intervals(
                records, key, [name for name in schema.names if name != key]
            ),
            folder,
        )


def as_of(history: DataFrame, run_rk: str) -> DataFrame:
    """Return the history rows valid at ``run_rk``, which form each stem's latest snapshot at or before that time."""
    return history.filter(
        (col("from_run_rk") <= run_rk) & ~(col("to_run_rk") <= run_rk).eqNullSafe(True)
    )


def _next_snapshot_runs(snapshots: DataFrame) -> DataFrame:
    """Map each snapshot's ``base`` to the next run as ``to_run_rk``, omitting each stem's latest snapshot."""
    runs = snapshots.select("stem", "run_rk", "base")
    paired = with_previous(
        runs, ["stem"], extract_run_day(col("run_rk")), struct("run_rk", "base")
    )
    return paired.filter(col("previous").isNotNull()).select(
        "previous.base", col("run_rk").alias("to_run_rk")
    )


def _build_validity_intervals(
    records: DataFrame, key: str, value_columns: list[str]
) -> DataFrame:
    """Collapse consecutive snapshots in which a key's values are unchanged into validity intervals.

    Duplicates are aggregated before the shuffle, so a key's window has at most one row per snapshot of its stem.
    """
    deduplicated = records.groupBy(
        "stem", col("values")[key].alias("key"), "run_rk", "to_run_rk"
    ).agg(max_by("values", "record_no").alias("values"))
    key_window = Window.partitionBy("stem", "key").orderBy("run_rk")
    in_next_snapshot = (lead("run_rk").over(key_window) == col("to_run_rk")).eqNullSafe(
        True
    )
    flagged = deduplicated.withColumns(
        {
            "is_held_next": in_next_snapshot,
            "goes_on": in_next_snapshot
            & (lead("values").over(key_window) == col("values")),
        }
    )
    is_start = ~lag("goes_on", default=False).over(key_window)
    intervals = flagged.withColumn(
        "from_run_rk", F.max(when(is_start, col("run_rk"))).over(key_window)
    ).filter("NOT goes_on")
    return intervals.select(
        "stem",
        col("key").alias(key),
        "from_run_rk",
        "to_run_rk",
        *(col("values")[name].alias(name) for name in value_columns),
        when(col("is_held_next"), CHANGED)
        .when(col("to_run_rk").isNotNull(), CLOSED)
        .alias("end_reason"),
    )
