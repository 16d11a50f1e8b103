"""Tests that streams with incremental input and lost checkpoint commits produce the same result as a single run."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwright import DeliveryError
from feedwright.jobs import streams, warehouse
from feedwright.jobs.expected import load_expected_sql
from feedwright.sources.tables import stream_table
from feedwright.streaming.snapshot import LatestSnapshot
from feedwright.streaming.staging import StreamedSlices
from tests import plain
from tests.plain import RUN_TIME, assert_rows_equal, count_rows

BATCH_COUNT = 3


def write_incremental_batches(source_dir, name, tmp_path):
    """Write the table to ``tmp_path`` in randomized batches, yielding the cumulative rows after each one.

    On resuming, delete the batch's checkpoint commit to simulate a crash.
    """
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    indices = random.Random(name).sample(range(table.num_rows), table.num_rows)
    (tmp_path / f"{name}.parquet").mkdir()
    for batch_id in range(BATCH_COUNT):
        pq.write_table(
            table.take(indices[batch_id::BATCH_COUNT]),
            tmp_path / f"{name}.parquet" / f"{batch_id}.parquet",
        )
        yield pq.read_table(tmp_path / f"{name}.parquet")
        [commits_dir] = tmp_path.glob("out/*/checkpoint/commits")
        for commit_file in [
            commits_dir / str(batch_id),
            *commits_dir.glob(f".{batch_id}.crc"),
        ]:
            commit_file.unlink()


@pytest.mark.parametrize(
    "job", [streams.stream_hourly_totals, streams.stream_latest_reports]
)
def test_tables_are_up_to_date_after_each_batch(spark, odd_dir, tmp_path, job):
    (tmp_path / "so_far").mkdir()
    for batch_id, cumulative_table in enumerate(
        write_incremental_batches(odd_dir, "exposures", tmp_path)
    ):
        pq.write_table(cumulative_table, tmp_path / "so_far" / "exposures.parquet")
        expected = plain.query(tmp_path / "so_far", load_expected_sql(job))
        kwargs = (
            {"run_time": RUN_TIME + timedelta(hours=batch_id)}
            if job is streams.stream_latest_reports
            else {}
        )
        assert_rows_equal(
            count_rows(job(spark, str(tmp_path), str(tmp_path / "out"), **kwargs)),
            count_rows(expected),
        )
        if kwargs:
            assert (
                len(plain.records(plain.delivered(tmp_path)["feed_latest_reports"]))
                == 1 + expected.num_rows
            )


@pytest.mark.parametrize(
    "job", [streams.stream_intraday_feed, streams.stream_latest_reports]
)
def test_rerun_with_same_run_time_is_idempotent_and_rejects_new_rows(
    spark, odd_dir, tmp_path, job
):
    batches = write_incremental_batches(odd_dir, "exposures", tmp_path)
    folders = (str(tmp_path), str(tmp_path / "out"))
    next(batches)
    assert count_rows(job(spark, *folders)) == count_rows(job(spark, *folders))
    next(batches)
    with pytest.raises(DeliveryError, match="new run time"):
        job(spark, *folders)


def test_incrementally_staged_slices_produce_same_bundles_as_batch_run(
    spark, odd_dir, tmp_path
):
    for _ in write_incremental_batches(odd_dir, "exposures", tmp_path):
        stream = stream_table(
            spark, str(tmp_path), "exposures", warehouse.EXPOSURE_COLUMNS
        )
        slices = StreamedSlices(
            stream,
            tmp_path / "out" / "staging",
            warehouse.intraday_conditions(),
            ["exposure_id"],
        )
        slices.catch_up()
    manifest_df = slices.deliver(tmp_path / "outbox", RUN_TIME).select(
        "stem", *warehouse.FILE_METRICS
    )
    assert count_rows(manifest_df) == count_rows(
        plain.query(odd_dir, load_expected_sql(streams.stream_intraday_feed))
    )


def test_bundle_arrival_is_emitted_exactly_once_on_completion(spark, odd_dir, tmp_path):
    def collect_arrivals():
        return count_rows(
            streams.stream_bundle_arrivals(spark, str(tmp_path), str(tmp_path / "out"))
        )

    expected = count_rows(
        streams.stream_bundle_arrivals(spark, odd_dir, str(tmp_path / "at_once"))
    )
    for cumulative_table in write_incremental_batches(
        odd_dir, "bundle_files", tmp_path
    ):
        bundles = plain.group_files_by_bundle(
            dict.fromkeys(cumulative_table["file_name"].to_pylist())
        )
        assert sorted(collect_arrivals().elements()) == sorted(
            row for row in expected if len(bundles.get(row[0], ())) == 4
        )
    pq.write_table(
        cumulative_table, tmp_path / "bundle_files.parquet" / "sent_again.parquet"
    )
    assert collect_arrivals() == expected


def test_running_stream_preserves_snapshot_across_compaction(spark, tmp_path):
    (tmp_path / "reports.parquet").mkdir()
    for version in random.Random(3).sample(range(10), 10):
        table = pa.table(
            {"id": [0, version], "version": [version] * 2, "text": [f"v{version}"] * 2}
        )
        pq.write_table(table, tmp_path / "reports.parquet" / f"{version}.parquet")
    stream = stream_table(
        spark,
        tmp_path,
        "reports",
        "id bigint, version bigint, text string",
        batch_bytes=1,
    )
    snapshot = LatestSnapshot(stream, tmp_path / "out", "id", ["version"])
    query = snapshot.start("0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(snapshot.read().collect()) == [
        (0, 9, "v9", 11),
        *((key, key, f"v{key}", 1) for key in range(1, 10)),
    ]
    assert list(tmp_path.glob("out/output/_commits/*replace*"))
