"""Tests for receiver tables under replayed, late-arriving and interrupted loads."""

import gzip
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import length, lit, replace

from feedwright import read_folder
from feedwright.formats import members
from feedwright.frames import as_schema
from feedwright.operators.batch_table import BatchTable, UpsertTable
from feedwright.receiving.history import as_of, write_history
from feedwright.receiving.loading import BundleLoader, LatestState
from tests import plain
from tests.plain import count_rows, make_files_df, make_bundle

EARLY = "a_back_feed_2309190400"
LATE = "a_back_feed_2309200400"

# The malformed records are synthetic test data.
BUNDLES = {
    EARLY: make_bundle(EARLY, b"id|day\n1|mon\n2|mon\nx|mon\n"),
    LATE: make_bundle(LATE, b'day|id\ntue|1\nwed|1\ntue|\n3\n"tue'),
}
EXPECTED_ROWS = Counter(
    [
        ("2309190400", 1, "mon"),
        ("2309190400", 2, "mon"),
        ("2309200400", 1, "tue"),
        ("2309200400", 1, "wed"),
    ]
)


@pytest.fixture
def loader(spark, tmp_path):
    return BundleLoader(
        spark, str(tmp_path / "tables"), as_schema("id int, day string"), "id", ["day"]
    )


def test_bundle_is_loaded_once_and_only_when_complete(spark, loader):
    files_without_marker = {
        kind: content for kind, content in BUNDLES[LATE].items() if kind != "marker"
    }
    for _ in range(2):
        loader.load(make_files_df(spark, BUNDLES | {LATE: files_without_marker}))
        assert (
            loader.refused_bundles().collect() == [(LATE, "incomplete")]
            and loader.rows().count() == 2
        )
    loader.load(make_files_df(spark, BUNDLES))
    assert (
        count_rows(loader.rows().drop("stem")) == EXPECTED_ROWS
        and loader.refused_bundles().isEmpty()
    )
    assert dict(loader.rejected_records().select("record", "reason").collect()) == {
        "x|mon": "bad_id",
        "tue|": "no_id",
        "3": "wrong_field_count",
        '"tue': "torn",
    }


def write_bundle_files(folder, base, files):
    folder.mkdir(exist_ok=True)
    for kind, content in files.items():
        (folder / plain.FILE_NAME_TEMPLATES[kind].format(base)).write_bytes(content)


def with_unreadable_data(spark, folder, unreadable_base):
    """Write all bundles and return a file listing in which opening the given bundle's data file fails the job."""
    for base, files in BUNDLES.items():
        write_bundle_files(folder, base, files)
    return read_folder(spark, folder).withColumn(
        "path", replace("path", lit(unreadable_base), lit("gone"))
    )


def test_interrupted_load_commits_nothing_and_retry_loads_all_rows(
    spark, loader, tmp_path
):
    with pytest.raises(Exception, match="gone.txt.gz"):
        loader.load(with_unreadable_data(spark, tmp_path / "inbox", LATE))
    assert loader.rows().isEmpty()
    loader.load(make_files_df(spark, BUNDLES))
    assert (
        count_rows(loader.rows().drop("stem")) == EXPECTED_ROWS
        and loader.rejected_records().count() == 4
    )


def test_merge_does_not_reread_already_merged_bundles(spark, tmp_path):
    state = LatestState(
        spark, tmp_path / "tables", as_schema("id int, day string"), "id"
    )
    state.merge(make_files_df(spark, {EARLY: BUNDLES[EARLY]}))
    state.merge(with_unreadable_data(spark, tmp_path / "inbox", EARLY))
    assert sorted(state.read().select("id", "day").collect()) == [
        (1, "wed"),
        (2, "mon"),
    ]
    assert not list(tmp_path.rglob("*replace*"))


def test_oversized_record_from_stray_quote_is_quarantined_in_bounded_fragments(
    spark, loader, monkeypatch
):
    monkeypatch.setattr(
        "feedwright.formats.text.LONGEST_RECORD_BYTES", members.MAX_CHUNK_BYTES
    )
    oversized_record = b'"' + b"3|tue\n" * 900_000 + b'"\n'
    loader.load(
        make_files_df(
            spark,
            {
                EARLY: make_bundle(
                    EARLY, b"id|day\n1|mon\n" + oversized_record + b"2|mon\n"
                )
            },
        )
    )
    assert sorted(loader.rows().select("id").collect()) == [(1,), (2,)]
    fragments = (
        loader.rejected_records()
        .select("record_no", "reason", length("record").alias("size"))
        .collect()
    )
    assert {fragment[:2] for fragment in fragments} == {(2, "torn")}
    assert sum(fragment.size for fragment in fragments) == len(oversized_record)
    assert max(fragment.size for fragment in fragments) <= members.MAX_CHUNK_BYTES


def test_history_handles_changes_gaps_and_empty_snapshots(spark, tmp_path):
    snapshots = [
        b"1|1.00\n2|2.00\n3|\n",
        b"1|9.00\n1|1.00\n2|2.50\n3|3.5\n",
        b"1|7.00\n",
        b"",
        b"1|1.00\nx|1.00\n",
    ]
    runs = [f"23091{day}0400" for day in range(5)]
    bases = [f"a_back_feed_{run}" for run in runs]
    bundles = {
        base: make_bundle(base, b"id|amount\n" + text)
        for base, text in zip(bases, snapshots)
    }
    del bundles[bases[2]]["marker"]
    history_df = write_history(
        make_files_df(spark, bundles),
        as_schema("id int, amount decimal(9,2)"),
        "id",
        tmp_path,
    )
    assert set(history_df.collect()) == {
        ("a", 1, runs[0], runs[3], 1, "closed"),
        ("a", 1, runs[4], None, 1, None),
        ("a", 2, runs[0], runs[1], 2, "changed"),
        ("a", 2, runs[1], runs[3], 2.5, "closed"),
        ("a", 3, runs[0], runs[3], None, "closed"),
    }
    assert dict(as_of(history_df, runs[2]).select("id", "amount").collect()) == {
        1: 1,
        2: 2.5,
        3: None,
    }


def test_large_file_on_disk_is_loaded_in_blocks(spark, loader, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "feedwright.receiving.intake._HELD_BYTES", members.MAX_CHUNK_BYTES
    )
    text = b"day|id|note\n" + b"".join(
        b'mon|%d|"a\n\0"b"\n' % i for i in range(200_000)
    )
    write_bundle_files(
        tmp_path,
        EARLY,
        make_bundle(EARLY, text) | {"data": gzip.compress(text, compresslevel=0)},
    )
    loader.load(read_folder(spark, tmp_path))
    assert sorted(loader.rows().toArrow()["id"].to_pylist()) == list(range(200_000))


@pytest.mark.parametrize("arrivals", [[EARLY, LATE], [LATE, EARLY, LATE]])
def test_latest_state_ignores_arrival_order_and_replays(spark, tmp_path, arrivals):
    state = LatestState(spark, tmp_path, as_schema("id int, day string"), "id")
    for base in arrivals:
        state.merge(make_files_df(spark, {base: BUNDLES[base]}))
    expected = [
        ("a", 1, "wed", "2309190400", "2309200400"),
        ("a", 2, "mon", "2309190400", "2309190400"),
    ]
    assert sorted(state.read().collect()) == expected


def test_failed_or_replayed_batch_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, tmp_path, "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), batch_no=0)
    table.append(spark.range(9), batch_no=0)
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).selectExpr("id DIV (id - 8) AS id"))
    assert sorted(table.read().collect()) == [(0,), (1,)]


def test_upsert_compaction_preserves_reader_snapshots(spark, tmp_path):
    batch_table = BatchTable(spark, tmp_path, "id bigint")
    table = UpsertTable(batch_table, lambda df: df.distinct(), max_batches=2)
    snapshot_dfs = []
    for row_count in range(1, 5):
        table.upsert(spark.range(row_count))
        snapshot_dfs.append(table.read())
    assert [df.count() for df in snapshot_dfs] == [1, 2, 3, 4]
    assert (
        batch_table.live_batch_nos() == [2, 3]
        and len(batch_table.superseded_folders()) == 2
    )
