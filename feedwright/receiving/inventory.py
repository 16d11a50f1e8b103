"""Inventory a delivery folder from file names and arrival times, without reading file contents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    when,
)

from feedwright.formats import bundle
from feedwright.functions.columns import parse_date_key
from feedwright.functions.names import (
    filter_bundle_files,
    agg_for_kind,
    extract_run_day,
)


def find_complete_bundles(files: DataFrame) -> DataFrame:
    """Return the ``stem`` and ``run_rk`` of each bundle that has all four files."""
    file_counts = filter_bundle_files(files).groupBy("stem", "run_rk").count()
    return file_counts.filter(col("count") == len(bundle.FILE_KINDS)).drop("count")


def build_inventory(files: DataFrame) -> DataFrame:
    """List each bundle with the files present, its ``status`` and whether it is its stem's latest complete bundle.

    The status is ``unfinished`` if the marker is missing, ``broken`` if the marker exists but another file is missing,
    ``early_marker`` if the marker arrived before another file, and otherwise ``complete``.
    """
    bundles = (
        filter_bundle_files(files)
        .groupBy("stem", "run_rk")
        .agg(
            *(
                bool_or(col("kind") == kind).alias(f"has_{kind}")
                for kind in bundle.FILE_KINDS
            ),
            when(agg_for_kind(bundle.MARKER, "kind").isNull(), "unfinished")
            .when(count("*") < len(bundle.FILE_KINDS), "broken")
            .when(
                agg_for_kind(bundle.MARKER, "modified_ts") < F.max("modified_ts"),
                "early_marker",
            )
            .otherwise("complete")
            .alias("status"),
        )
    )
    # Join on stem and run instead of using a window over the stem, to avoid skew from stems with many runs.
    latest = (
        find_complete_bundles(files)
        .groupBy("stem")
        .agg(F.max("run_rk").alias("run_rk"), lit(True).alias("is_latest"))
    )
    return bundles.join(latest, ["stem", "run_rk"], "left").fillna({"is_latest": False})


def delivery_gaps(files: DataFrame) -> DataFrame:
    """Return the date ranges between two deliveries of a stem that have no complete bundle."""
    run_date = parse_date_key(concat(lit("20"), extract_run_day(col("run_rk"))))
    days = (
        find_complete_bundles(files)
        .select("stem", run_date.alias("day"))
        .dropna()
        .distinct()
    )
    paired = days.withColumn(
        "previous", lag("day").over(Window.partitionBy("stem").orderBy("day"))
    )
    gaps = paired.select(
        "stem",
        date_add("previous", 1).alias("first_missing_dt"),
        date_sub("day", 1).alias("last_missing_dt"),
        (datediff("day", "previous") - 1).alias("day_count"),
    )
    return gaps.filter(col("day_count") > 0)
