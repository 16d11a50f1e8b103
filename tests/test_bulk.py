"""Tests for delivering DataFrames and slices with data-derived stems, and for reading them back."""

import gzip
from collections import Counter
from datetime import timedelta

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, concat, desc, least, lit, to_date, when

from feedwright import (
    BundleError,
    DeliveryError,
    Dialect,
    SpecError,
    assign,
    deliver_changed_slices,
    deliver_missing_slices,
    deliver_rows,
    deliver_slices,
    encode_slices,
    fan_out,
    read_bundle,
    split_into_volumes,
)
from feedwright.operators.reconciling import require_same_rows
from feedwright.operators.sealing import list_staged_parts
from feedwright.operators.staging import measure_staged, stage_rows, stage_slices_at
from feedwright.sources.tables import read_table
from tests import plain
from tests.plain import RUN_TIME, count_rows

BASE = "all_back_feed_2311140443"


@pytest.fixture
def many_parts(settings):
    """Simulate a large dataset by running many tasks that each write several part files."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.maxRecordsPerFile": 100,
        }
    )


@pytest.fixture
def numbers(spark):
    return spark.range(0, 3000, 1, 5).select(
        (col("id") * 7919 % 3000).alias("n"), lit("x\ny").alias("text")
    )


def make_feed_bytes(values):
    return ("n|text\n" + "".join(f'{value}|"x\ny"\n' for value in values)).encode()


@pytest.mark.parametrize(
    "dialect",
    [Dialect(), Dialect("\t"), Dialect("~~"), Dialect(",", legacy=True)],
    ids=str,
)
def test_round_trip_of_edge_case_rows(spark, odd_dir, tmp_path, many_parts, dialect):
    source_df = read_table(spark, odd_dir, "exposures")
    deliver_rows(source_df, "all", tmp_path, RUN_TIME, dialect)
    received_df = read_bundle(spark, tmp_path, BASE, dialect)
    require_same_rows(source_df, received_df, dialect)
    assert received_df.rdd.getNumPartitions() > 1


def test_round_trip_of_floats_and_bytes(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "collateral").select(
        "haircut", col("market_value").cast("float"), "deed_ref"
    )
    deliver_rows(source_df, "all", tmp_path, RUN_TIME)
    require_same_rows(source_df, read_bundle(spark, tmp_path, BASE))


@pytest.mark.parametrize(
    "other",
    ["VALUES ('a', NULL), ('b', 'c')", "VALUES (NULL, 'a'), (NULL, 'a'), ('b', 'c')"],
)
def test_reconciliation_detects_missing_duplicate_and_shifted_null(spark, other):
    with pytest.raises(BundleError, match="differs from its source"):
        require_same_rows(
            spark.sql("VALUES ('a', NULL), ('a', NULL), ('b', 'c')"), spark.sql(other)
        )


@pytest.mark.parametrize("text", [b"id\n1\nx\n", b"id\n1\n2|3\n", b"id\n1\n2"])
def test_read_bundle_raises_on_malformed_records(spark, tmp_path, text):
    for kind, content in plain.make_bundle(BASE, text, b"id|int").items():
        (tmp_path / plain.FILE_NAME_TEMPLATES[kind].format(BASE)).write_bytes(content)
    with pytest.raises(PySparkException):
        read_bundle(spark, tmp_path, BASE).collect()


def test_preserves_row_order_and_positions_across_part_files(
    spark, numbers, tmp_path, many_parts
):
    deliver_rows(numbers.orderBy("n"), "all", tmp_path / "own", RUN_TIME)
    deliver_rows(numbers, "all", tmp_path / "asked", RUN_TIME, order_by=["n"])
    assert (
        plain.delivered(tmp_path / "own")
        == plain.delivered(tmp_path / "asked")
        == {"all": make_feed_bytes(range(3000))}
    )
    positions_df = read_bundle(spark, tmp_path / "own", BASE, position="place").select(
        "n", "place"
    )
    assert sorted(positions_df.collect()) == [
        (number, number + 1) for number in range(3000)
    ]


def test_duckdb_and_spark_csv_readers_accept_indexed_file(spark, numbers, tmp_path):
    deliver_rows(numbers, "all", tmp_path, RUN_TIME)
    path = str(tmp_path / f"{BASE}.txt.gz")
    assert count_rows(duckdb.read_csv(path, sep="|").to_arrow_table()) == count_rows(
        numbers
    )
    assert count_rows(
        spark.read.csv(path, numbers.schema, sep="|", header=True, multiLine=True)
    ) == count_rows(numbers)


def test_overlapping_slices_are_each_complete_and_ordered(
    numbers, tmp_path, many_parts
):
    conditions = {
        "even": col("n") % 2 == 0,
        "small": col("n") < 1000,
        "none": col("n") < 0,
    }
    deliver_slices(
        encode_slices(fan_out(numbers, conditions), order_by=["n"]), tmp_path, RUN_TIME
    )
    assert plain.delivered(tmp_path) == {
        "even": make_feed_bytes(range(0, 3000, 2)),
        "small": make_feed_bytes(range(1000)),
    }


def test_slice_with_constant_stem_preserves_order(numbers, tmp_path, many_parts):
    deliver_slices(
        encode_slices(assign(numbers, lit("all")), order_by=["n"]), tmp_path, RUN_TIME
    )
    assert plain.delivered(tmp_path) == {"all": make_feed_bytes(range(3000))}


def test_checksums_of_event_slices(spark, sample_dir, tmp_path):
    events_df = read_table(spark, sample_dir, "events").withColumn(
        "value", col("value").cast("decimal(18,2)")
    )
    event_dates = {"purchase": "2024-01-10", "click": "2024-01-11"}
    conditions = {
        event_type: (to_date("ts") == day) & (col("event_type") == event_type)
        for event_type, day in event_dates.items()
    }
    manifest_df = deliver_slices(
        encode_slices(fan_out(events_df, conditions), order_by=["event_id"]),
        tmp_path,
        RUN_TIME,
    )
    assert sorted(
        manifest_df.select("stem", "data_total_records", "checksum").collect()
    ) == [
        ("click", 66, "6fb7008a6b288edc5d98c06386e0a1d4"),
        ("purchase", 64, "9b37f215409e57ce0af38c3dd2d90e62"),
    ]


@pytest.mark.parametrize("row_count", [0, 3, 3000])
def test_volumes_are_balanced_when_half_the_rows_are_duplicates(
    numbers, tmp_path, many_parts, row_count
):
    skewed_df = numbers.filter(col("n") < row_count).withColumn(
        "n", least("n", lit(1500))
    )
    deliver_slices(split_into_volumes(skewed_df, "all", 7, ["n"]), tmp_path, RUN_TIME)
    expected_volumes = {}
    for position in range(row_count):
        expected_volumes.setdefault(
            f"all_v0{7 * position // row_count + 1}", []
        ).append(min(position, 1500))
    assert plain.delivered(tmp_path) == {
        stem: make_feed_bytes(values) for stem, values in expected_volumes.items()
    }


def test_rerun_delivers_only_missing_slices(numbers, tmp_path):
    stem = concat(lit("s"), col("n") % 3)
    deliver_missing_slices(assign(numbers.filter("n = 0"), stem), tmp_path, RUN_TIME)
    (tmp_path / "s1_back_feed_2311140443.txt.gz").write_bytes(
        b"left by an attempt that stopped"
    )
    manifest_df = deliver_missing_slices(assign(numbers, stem), tmp_path, RUN_TIME)
    results = sorted(manifest_df.select("stem", "status", "row_count").collect())
    assert results == [
        ("s0", "kept", 1),
        ("s1", "delivered", 1000),
        ("s2", "delivered", 1000),
    ]
    assert len(plain.delivered(tmp_path)) == 3 and len(list(tmp_path.iterdir())) == 12


def test_redelivers_only_changed_slices(numbers, tmp_path):
    def run_delivery(df, day_offset):
        assigned_df = assign(df, concat(lit("s"), col("n") % 4))
        run_time = RUN_TIME + timedelta(days=day_offset)
        manifest_df = deliver_changed_slices(
            assigned_df, tmp_path / "target", run_time, tmp_path / "state"
        )
        return sorted(
            manifest_df.select(
                "stem", "status", "previous_row_count", "row_count"
            ).collect()
        )

    assert run_delivery(numbers, 0) == [
        (f"s{remainder}", "delivered", None, 750) for remainder in range(4)
    ]
    corrected_df = numbers.withColumn(
        "text", when(col("n") == 1, "corrected").otherwise(col("text"))
    )
    revised_df = corrected_df.filter("n <> 2 AND n % 4 <> 3").orderBy(desc("n"))
    assert run_delivery(revised_df, 1) == [
        ("s1", "delivered", 750, 750),
        ("s2", "delivered", 750, 749),
        ("s3", "empty", 750, 0),
    ]
    assert run_delivery(revised_df, 2) == []


def test_redelivers_slice_reverted_after_partially_failed_run(spark, tmp_path):
    def run_delivery(day_offset, values_sql):
        assigned_df = assign(
            spark.sql(f"VALUES {values_sql} AS t(name, n)"), col("name")
        )
        return deliver_changed_slices(
            assigned_df,
            tmp_path / "target",
            RUN_TIME + timedelta(days=day_offset),
            tmp_path / "state",
        )

    run_delivery(0, "('a', 1)")
    with pytest.raises(DeliveryError):
        run_delivery(1, "('a', 2), ('not/a/name', 0)")
    assert [row.stem for row in run_delivery(2, "('a', 1)").collect()] == ["a"]


def test_rejects_path_traversal_in_stem_and_subfolder(numbers, tmp_path):
    with pytest.raises(DeliveryError):
        deliver_slices(
            encode_slices(assign(numbers, lit("../a"))), tmp_path / "target", RUN_TIME
        )
    with pytest.raises(PySparkException):
        deliver_slices(
            encode_slices(assign(numbers, lit("a"))),
            tmp_path / "target",
            RUN_TIME,
            subfolder=lit(".."),
        )
    assert not list(tmp_path.iterdir())


def test_cleans_up_temporary_directories(numbers, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "feedwright.session.shared_folder", lambda spark: str(tmp_path / "shared")
    )
    deliver_rows(numbers, "all", tmp_path / "target", RUN_TIME)
    assert not list((tmp_path / "shared").iterdir())


def test_restaging_clears_only_the_emptied_slice(numbers, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    previous_day_file = tmp_path / "named" / "s0_yesterday" / "part-00000.txt.gz"
    previous_day_file.parent.mkdir(parents=True)
    previous_day_file.write_bytes(gzip.compress(b"kept\n"))
    for df in (numbers, numbers.filter("n = 1")):
        slices = encode_slices(assign(df, concat(lit("s"), col("n") % 2)))
        staged = stage_slices_at(
            slices, tmp_path / "named", {"s0": "s0_today", "s1": "s1_today"}
        )
    assert count_rows(measure_staged(staged).select("stem", "row_count")) == Counter(
        [("s0", 0), ("s1", 1)]
    )
    assert previous_day_file.exists()


def test_staging_rejects_directory_with_unrelated_data(numbers, tmp_path):
    numbers.write.parquet(str(tmp_path / "table"))
    with pytest.raises(SpecError, match="not a staged folder"):
        stage_rows(numbers, tmp_path / "table")
    assert list((tmp_path / "table").glob("*.parquet"))


def test_lists_part_files_in_numeric_order(tmp_path):
    part_names = [
        "part-00002-u.c999.txt.gz",
        "part-00002-u.c1000.txt.gz",
        "part-99999-u-c000.txt.gz",
        "part-100000.txt.gz",
    ]
    for name in [*part_names, "_SUCCESS", ".part-00001-u-c000.txt.gz.crc"]:
        (tmp_path / name).touch()
    assert [part.name for part in list_staged_parts(str(tmp_path))] == part_names
