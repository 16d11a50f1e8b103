"""Scalability tests for predicate pushdown, shuffle avoidance and data skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from feedwright import assign, deliver_rows, encode_slices, fan_out, read_bundle
from feedwright.jobs import deliveries
from feedwright.jobs.sql_feeds import get_salting_parameters, load_slice_sql
from feedwright.jobs.warehouse import register_source_tables
from feedwright.operators.ordering import RANGE_KEY_BYTES, range_sort
from feedwright.operators.rules import assign_by_rules
from feedwright.operators.skew import (
    broadcast_if_small,
    salted_left_join,
    prepare_for_skew_join,
)
from feedwright.sources.catalog import run_query
from feedwright.sources.tables import read_table
from tests.plain import RUN_TIME


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so that the test tables are treated as large."""
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.files.minPartitionNum": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8_000,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1_000,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 8_000,
        }
    )


@pytest.fixture(scope="module")
def skewed_dir(spark, sample_dir, tmp_path_factory):
    """Write exposures partitioned by day, with one obligor ID and one exposure ID each covering a third of the rows."""
    folder = tmp_path_factory.mktemp("skewed")
    hash_bucket = pmod(xxhash64("amount", "day_rk"), 3)
    skewed_cols = {
        name: when(hash_bucket == n, 7).otherwise(col(name))
        for n, name in enumerate(["obligor_id", "exposure_id"])
    }
    skewed_df = read_table(spark, sample_dir, "exposures").withColumns(skewed_cols)
    skewed_df.write.partitionBy("day_rk").parquet(str(folder / "exposures.parquet"))
    return str(folder)


def largest_partition_fraction(df):
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_fan_out_uses_single_filtered_scan_without_shuffle_or_python_udfs(
    spark, sample_dir, plan
):
    conditions = {dep: col("dep") == dep for dep in ("de", "ds")}
    plan_text = plan(
        encode_slices(
            fan_out(read_table(spark, sample_dir, "exposures"), conditions)
        ).records
    )
    assert (
        plan_text.count("PushedFilters") == 1
        and "Or(EqualTo(dep,de),EqualTo(dep,ds))" in plan_text
    )
    assert (
        "Exchange" not in plan_text
        and "Python" not in plan_text
        and "Arrow" not in plan_text
    )


def test_rule_assignment_uses_equi_join_and_pushes_down_day_range(
    spark, sample_dir, plan
):
    rules_df = read_table(spark, sample_dir, "slice_rules").dropna(
        subset=["first_day_rk", "last_day_rk"]
    )
    plan_text = plan(
        assign_by_rules(read_table(spark, sample_dir, "exposures"), rules_df)
    )
    assert "BroadcastHashJoin" in plan_text and "LessThanOrEqual(day_rk," in plan_text


@pytest.mark.parametrize(
    "job", [deliveries.list_bundles, deliveries.find_delivery_gaps]
)
def test_inventory_jobs_prune_content_column(spark, sample_dir, plan, job):
    assert "content" not in plan(job(spark, sample_dir))


def test_broadcasts_only_within_row_limit(spark, as_if_large, plan):
    plans = [
        plan(spark.range(9).join(broadcast_if_small(spark.range(size), limit=5), "id"))
        for size in (5, 6)
    ]
    assert ["Broadcast" in plan_text for plan_text in plans] == [True, False]


@pytest.mark.parametrize("name", ["enriched_exposures", "unsecured_exposures"])
def test_salted_sql_joins_distribute_hot_keys_without_aqe(
    spark, sample_dir, skewed_dir, as_if_large, settings, name
):
    settings({"spark.sql.adaptive.enabled": False})
    register_source_tables(spark, sample_dir, "obligors", "collateral")
    register_source_tables(spark, skewed_dir, "exposures")
    params = get_salting_parameters(spark, skewed_dir)
    salted_df, unsalted_df = (
        run_query(spark, load_slice_sql(name), params | overrides)
        for overrides in ({}, {"lanes": 1})
    )
    assert 7 in params["dominant_obligor_id"] and params["dominant_exposure_id"] == [7]
    assert (
        largest_partition_fraction(salted_df)
        < 0.1
        < largest_partition_fraction(unsalted_df)
    )
    assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_salted_left_join_distributes_hot_and_null_keys(spark, as_if_large, settings):
    settings({"spark.sql.adaptive.enabled": False})
    df = spark.range(0, 30_000, 1, 30).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_left_join(df, lookup_df, "key")
    assert largest_partition_fraction(joined_df) < 0.15
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )


def test_aqe_splits_skewed_join_with_aggregate(spark, skewed_dir, as_if_large, plan):
    df = read_table(spark, skewed_dir, "exposures")
    joined_df = df.join(
        prepare_for_skew_join(df.groupBy("exposure_id").count()), "exposure_id", "left"
    )
    joined_df.collect()
    assert "(skew=true)" in plan(joined_df)


def test_rank_limit_is_applied_before_shuffle(spark, sample_dir, plan):
    register_source_tables(spark, sample_dir, "exposures")
    assert "row_number(), 20, Partial" in plan(
        run_query(spark, load_slice_sql("largest_obligors"))
    )


@pytest.mark.parametrize("name", ["risk_grid", "rates_in_force"])
def test_grids_and_rate_lookups_avoid_cartesian_and_nested_loop_joins(
    spark, sample_dir, plan, name
):
    register_source_tables(spark, sample_dir, "exposures", "fx_rates")
    plan_text = plan(run_query(spark, load_slice_sql(name)))
    assert "Cartesian" not in plan_text and "NestedLoop" not in plan_text


def test_range_sort_distributes_duplicate_rows_across_partitions(
    spark, as_if_large, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 60_000, 1, 12).select(
        when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("key")
    )
    assert (
        largest_partition_fraction(
            range_sort(df.withColumn("text", md5(col("key").cast("string"))))
        )
        < 0.1
    )


def test_range_sort_distributes_long_strings_sharing_hot_key(
    spark, as_if_large, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 20_000, 1, 12).selectExpr(
        "7 AS key", "repeat(md5(string(id)), 20) AS text"
    )
    assert largest_partition_fraction(range_sort(df)) < 0.1


def test_range_sort_partitions_by_string_prefix_and_sorts_by_full_value(
    spark, as_if_large, settings
):
    settings({"spark.sql.adaptive.enabled": False})
    suffixes = ("", "a", "ab", "abc", "abd", "abca", "abcb", "é", "日")
    texts = ["é" * (RANGE_KEY_BYTES // 2 - 1) + suffix for suffix in suffixes]
    rows = [
        (first, number, last)
        for first in [*texts, ""]
        for number in range(3)
        for last in texts
    ] * 2
    sorted_df = range_sort(
        spark.createDataFrame(rows, "first string, number int, last string")
    )
    assert sorted_df.collect() == sorted(rows)
    [partitioning] = re.findall(
        "rangepartitioning.*", sorted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search(
        r"(?<!substring\(cast\()(?<!octet_length\()(first|last)#", partitioning
    )


def test_gather_distributes_skewed_slice_across_partitions(
    spark, skewed_dir, as_if_large
):
    assigned = assign(
        read_table(spark, skewed_dir, "exposures"), col("obligor_id").cast("string")
    )
    assert (
        largest_partition_fraction(encode_slices(assigned, gather=True).records) < 0.15
    )


def test_surplus_duplicates_are_split_across_tasks_with_single_scan(
    spark, sample_dir, tmp_path, plan
):
    report_df = (
        read_table(spark, sample_dir, "exposures")
        .filter("day_rk = '20231102'")
        .limit(1)
    )
    duplicates_df = report_df.withColumn(
        "copy", explode(sequence(lit(1), lit(45_000)))
    ).drop("copy")
    duplicates_df.write.parquet(str(tmp_path / "exposures.parquet"))
    register_source_tables(spark, str(tmp_path), "exposures")
    result_df = run_query(spark, load_slice_sql("month_reconciliation")).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(
        row.task for row in result_df.collect() if row.section == "surplus"
    )
    assert sorted(rows_per_task.values()) == [5_000, 10_000, 10_000, 10_000, 10_000]
    assert plan(result_df).partition("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_rule_matches_over_broadcast_limit_use_shuffle_join_with_same_result(
    spark, odd_dir, as_if_large, plan
):
    tables = read_table(spark, odd_dir, "exposures").select(
        "dep", "day_rk"
    ), read_table(spark, odd_dir, "slice_rules")
    broadcast_df, shuffled_df = (
        encode_slices(assign_by_rules(*tables, limit)).records for limit in (1000, 3)
    )
    assert "Broadcast" in plan(broadcast_df) and "Broadcast" not in plan(shuffled_df)
    assert Counter(shuffled_df.collect()) == Counter(broadcast_df.collect())


def test_bundle_is_not_broadcast_based_on_file_listing_size(spark, tmp_path, plan):
    deliver_rows(spark.range(5), "ids", tmp_path, RUN_TIME)
    bundle_df = read_bundle(spark, tmp_path, "ids_back_feed_2311140443")
    assert "Broadcast" not in plan(bundle_df.join(spark.range(10**12), "id"))


def test_large_unindexed_file_can_be_parsed_in_parallel(spark, tmp_path, as_if_large):
    source_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "repeat(md5(string(id)), 16) AS text"
    )
    deliver_rows(source_df, "a", tmp_path, RUN_TIME)
    bundle_df = read_bundle(
        spark, tmp_path, "a_back_feed_2311140443", position="place", share_parsing=True
    )
    stats = (
        bundle_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.sum("place"))
        .collect()
    )
    assert max(count for _, count, _ in stats) < 7_000 and sum(
        pos_sum for *_, pos_sum in stats
    ) == sum(range(20_001))
