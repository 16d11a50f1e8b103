import gzip
from datetime import datetime
from functools import reduce
from itertools import pairwise
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedwright import BundleError
from feedwright.formats import bundle, members
from feedwright.formats.members import SplitPoint
from feedwright.formats.text import Counts, Tally, iter_record_blocks
from tests import plain

feed_bytes = st.text('a"\n\0', max_size=60).map(str.encode)
cut_points = st.lists(st.integers(0, 200), max_size=8)


def split_into_chunks(data, offsets):
    return [data[start:end] for start, end in pairwise([0, *sorted(offsets), None])]


@given(feed_bytes, cut_points)
def test_tally_is_independent_of_chunk_boundaries(text, offsets):
    tally = Tally.of(split_into_chunks(text, offsets))
    assert (tally.line_count, tally.plain_bytes, tally.checksum) == (
        text.count(b"\n"),
        len(text),
        plain.md5(text),
    )
    assert (tally.first_line, tally.nul_quote_count) == (
        text.split(b"\n")[0],
        text.count(b'\0"'),
    )


@given(feed_bytes, cut_points, st.booleans())
def test_records_are_counted_across_chunk_boundaries(text, offsets, legacy):
    counts = Counts.of(split_into_chunks(text, offsets), legacy)
    *records, remainder = plain.split_unquoted(
        (text.replace(b'\0"', b'""') if legacy else text).decode(), "\n"
    )
    assert (counts.record_count, counts.at_record_end) == (len(records), not remainder)
    assert (counts.line_count, counts.plain_bytes) == (text.count(b"\n"), len(text))


@given(feed_bytes, cut_points)
def test_merged_chunk_counts_match_full_text_counts(text, offsets):
    assert reduce(
        Counts.followed_by,
        (Counts.of([chunk]) for chunk in split_into_chunks(text, offsets)),
    ) == Counts.of([text])


@given(feed_bytes, cut_points)
def test_blocks_align_with_record_boundaries_without_data_loss(text, offsets):
    blocks = list(iter_record_blocks(split_into_chunks(text, offsets), legacy=True))
    records = []
    for block in blocks:
        assert block.records_before == len(records)
        records += plain.records(block.text)
    assert records == plain.records(text)
    assert b"".join(block.text for block in blocks) == text


@given(feed_bytes)
def test_oversized_record_is_fragmented_without_shifting_record_numbers(text):
    with patch("feedwright.formats.text.LONGEST_RECORD_BYTES", 6):
        blocks = list(
            iter_record_blocks(split_into_chunks(text, range(2, 60, 2)), legacy=True)
        )
    assert b"".join(block.text for block in blocks) == text and all(
        len(block.text) <= 8 for block in blocks
    )
    intact_records = {
        pair
        for start, data, is_intact in blocks
        if is_intact
        for pair in enumerate(plain.records(data), start)
    }
    all_records = set(enumerate(plain.records(text)))
    assert (
        {pair for pair in all_records if len(pair[1]) <= 6}
        <= intact_records
        <= all_records
    )


@given(st.lists(feed_bytes, min_size=1, max_size=4), cut_points, st.integers(0, 30))
def test_inflate_matches_standard_library(texts, offsets, truncated_bytes):
    compressed = b"".join(map(gzip.compress, texts))[: -truncated_bytes or None]
    try:
        decompressed = b"".join(members.inflate(split_into_chunks(compressed, offsets)))
    except BundleError:
        decompressed = None
    assert decompressed == plain.try_decompress(compressed)


def test_highly_compressed_data_inflates_in_bounded_chunks():
    sizes = [
        len(chunk)
        for chunk in members.inflate(
            [gzip.compress(bytes(20 * members.MAX_CHUNK_BYTES))]
        )
    ]
    assert (
        max(sizes) <= members.MAX_CHUNK_BYTES
        and sum(sizes) == 20 * members.MAX_CHUNK_BYTES
    )


@pytest.mark.parametrize("mark_count", [2, 2000, 2001, 500_000])
def test_index_is_empty_gzip_member_of_bounded_size(mark_count):
    split_points = [SplitPoint(100 * i, 7 * i) for i in range(mark_count)]
    size = 100 * mark_count
    index = members.build_index_member(split_points, size)
    actual = members.read_index(b"before" + index, size + len(index))
    assert gzip.decompress(index) == b"" and len(index) <= members.INDEX_MAX_BYTES
    assert (
        actual[0] == SplitPoint(0, 0)
        and set(actual) <= set(split_points)
        and len(actual) >= min(mark_count, 1000)
    )


def test_index_is_ignored_when_file_is_concatenated_with_itself():
    member = gzip.compress(b"a\n")
    data = (
        member
        + member
        + members.build_index_member(
            [SplitPoint(0, 0), SplitPoint(len(member), 1)], 2 * len(member)
        )
    )
    assert len(members.read_index(data, len(data))) == 2
    assert members.read_index(data * 2, len(data) * 2) == [SplitPoint(0, 0)]


@pytest.mark.parametrize("delimiter", ["|", ",", " ", "-", "_", "||"])
def test_control_file_round_trips_with_any_delimiter(delimiter):
    run_time = datetime(2023, 11, 14, 23, 59, 59)
    record = bundle.build_control_record(
        bundle.build_base_name("a-b.v2", run_time), run_time, 5, "0" * 32
    )
    assert (
        bundle.parse_control(bundle.format_control(record, delimiter), delimiter)
        == record
    )


def test_parse_ddl_ignores_partition_section():
    text = "amount,decimal(18,2)\nday,string\n# Partition Information,\n# col_name,data_type\nday,string"
    assert bundle.parse_ddl(text, ",") == [
        ("amount", "decimal(18,2)"),
        ("day", "string"),
    ]
