"""Tests for merging and packaging a folder whose files are distributed across many tasks."""

import random

import pytest

from feedwright import Dialect
from feedwright.frames import as_schema, create_local_df
from feedwright.operators.packaging import merge_folders, package_folders, read_lines
from feedwright.operators.staged_text import audit_folders, scan_staged
from feedwright.sources.files import list_staging_area, with_text
from tests import plain
from tests.plain import RUN_TIME


@pytest.fixture(params=["table", "folder"])
def staged(spark, settings, tmp_path_factory, request):
    """Return a DataFrame of unordered part files and the expected merged text for each folder."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(1)
    rows = [
        dict(
            folder=folder,
            file_name=f"part-{index}.csv",
            content="".join(rng.choices('é"\r\n\n', k=index % 7)),
        )
        for folder, file_count in {"a/big_20230919": 300, "small_20230919": 3}.items()
        for index in range(file_count)
    ]
    expected_texts = dict.fromkeys((row["folder"] for row in rows), "id|name\n")
    for row in sorted(rows, key=lambda row: row["file_name"]):
        expected_texts[row["folder"]] += row["content"]
    rng.shuffle(rows)
    if request.param == "table":
        return (
            create_local_df(
                spark, rows, "folder string, file_name string, content string"
            ),
            expected_texts,
        )
    root = tmp_path_factory.mktemp("staging")
    for row in [
        *rows,
        dict(
            folder="a/big_20230919/_temporary/0",
            file_name="part-1.csv",
            content="abandoned",
        ),
    ]:
        (root / row["folder"]).mkdir(parents=True, exist_ok=True)
        (root / row["folder"] / row["file_name"]).write_bytes(row["content"].encode())
    return list_staging_area(spark, root), expected_texts


@pytest.mark.parametrize("span_bytes", [1, 200, 10_000])
def test_merges_part_files_and_numbers_lines(staged, tmp_path, span_bytes):
    files_df, expected_texts = staged
    (tmp_path / "small_20230919.txt").write_text("an earlier, longer merge\n" * 9)
    spans_df = merge_folders(
        files_df, as_schema("id int, name string"), tmp_path, span_bytes=span_bytes
    )
    lines = read_lines(spans_df).collect()
    for folder, text in expected_texts.items():
        assert (tmp_path / f"{folder}.txt").read_bytes() == text.encode()
        expected_lines = list(enumerate(text.removesuffix("\n").split("\n"), 1))
        assert (
            sorted(line[1:] for line in lines if line.folder == folder)
            == expected_lines
        )


def test_packaging_is_idempotent(staged, tmp_path):
    files_df, expected_texts = staged
    for _ in range(2):
        package_folders(files_df, as_schema("id int, name string"), tmp_path, RUN_TIME)
        assert plain.delivered(tmp_path) == dict(
            zip(["big", "small"], map(str.encode, expected_texts.values()))
        )


def test_audits_and_reads_spark_csv_part_files(spark, tmp_path):
    df = spark.range(0, 40, 1, 4).selectExpr(
        "id", """concat('say "', id, '"\\n|') AS name"""
    )
    df.write.csv(
        str(tmp_path / "sql1" / "old_20230919"), sep="|", escape="", emptyValue=""
    )
    files_df = with_text(list_staging_area(spark, tmp_path))
    assert audit_folders(files_df).collect() == [
        ("sql1/old_20230919", 4, 1, True, 0, 0, True)
    ]
    valid_df, invalid_df = scan_staged(files_df, df.schema, Dialect(legacy=True))
    assert (
        sorted(valid_df.drop("folder").collect()) == df.collect()
        and invalid_df.isEmpty()
    )
