"""Compare a stem's same-day runs to distinguish data corrections from reordered records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lag, lit, struct, when

from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.functions.decoding import normalize_quoting
from feedwright.functions.names import extract_run_day
from feedwright.receiving.verification import data_files
from feedwright.session import checkpoint
from feedwright.sources.gzipped import (
    explode_block_records,
    measure_files,
    read_text_blocks,
)


def compare_redeliveries(
    files: DataFrame, dialect: Dialect = LEGACY_DIALECT
) -> DataFrame:
    """Count the records added and removed in each readable data file since the previous one for its stem and day.

    The ``verdict`` is ``identical``, ``reordered`` or ``changed``. Candidates are pruned in stages: file names identify
    days with multiple runs, checksums identify the runs that differ, and only those are compared record by record.
    """
    deliveries = (
        data_files(files).drop("base").withColumn("day", extract_run_day(col("run_rk")))
    )
    pairs = checkpoint(_pair_with_previous_delivery(deliveries))
    differences = _diff_records(
        deliveries.drop("day"), pairs.filter(~col("same_bytes")), dialect
    )
    compared = pairs.join(differences, ["stem", "run_rk"], "left").fillna(0)
    verdict = (
        when(col("same_bytes"), "identical")
        .when(
            col("added_count") + col("removed_count") + col("header_changes") == 0,
            "reordered",
        )
        .otherwise("changed")
        .alias("verdict")
    )
    return compared.select(
        "stem", "run_rk", "previous_run_rk", "added_count", "removed_count", verdict
    )


def _pair_with_previous_delivery(deliveries: DataFrame) -> DataFrame:
    multi_run_days = deliveries.groupBy("stem", "day").count().filter(col("count") > 1)
    file_stats = measure_files(deliveries.join(multi_run_days, ["stem", "day"], "semi"))
    # Run timestamps have minute granularity, so a window partition for one stem and day is small.
    day_window = Window.partitionBy("stem", "day").orderBy("run_rk")
    fingerprint = struct("checksum", "plain_bytes")
    pairs = file_stats.filter(col("plain_bytes") > 0).select(
        "stem",
        "run_rk",
        lag("run_rk").over(day_window).alias("previous_run_rk"),
        (lag(fingerprint).over(day_window) == fingerprint).alias("same_bytes"),
    )
    return pairs.filter(col("previous_run_rk").isNotNull())


def _diff_records(
    deliveries: DataFrame, pairs: DataFrame, dialect: Dialect
) -> DataFrame:
    """Count added records, removed records and header changes for each pair of deliveries.

    Each record counts +1 in the later file and -1 in the earlier one. Duplicates are summed before the shuffle.
    """
    later = pairs.select(
        "stem", "run_rk", col("run_rk").alias("later_run_rk"), lit(1).alias("sign")
    )
    earlier = pairs.select("stem", "previous_run_rk", "run_rk", lit(-1))
    blocks = read_text_blocks(
        deliveries.join(later.union(earlier), ["stem", "run_rk"]), dialect.legacy
    )
    # Spread large files across partitions while co-locating corresponding blocks, which share most of their records.
    blocks = blocks.hint("rebalance", "stem", "later_run_rk", "block_no")
    records = (
        explode_block_records(blocks, dialect.legacy)
        .filter(~col("torn"))
        .withColumns(
            {
                "is_header": col("record_no") == 0,
                "record": normalize_quoting(col("record"), dialect),
            }
        )
    )
    net_counts = records.groupBy("stem", "later_run_rk", "is_header", "record").agg(
        F.sum("sign").alias("balance")
    )
    record_delta = when(~col("is_header"), col("balance"))
    return net_counts.groupBy("stem", col("later_run_rk").alias("run_rk")).agg(
        F.sum(greatest(record_delta, lit(0))).alias("added_count"),
        F.sum(greatest(-record_delta, lit(0))).alias("removed_count"),
        count_if(col("is_header") & (col("balance") != 0)).alias("header_changes"),
    )
