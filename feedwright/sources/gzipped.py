"""Read gzipped feed text. Python only decompresses it and splits it into blocks; Spark does all parsing."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.errors import BundleError
from feedwright.formats import members
from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.formats.text import Counts, Tally, get_first_record, iter_record_blocks
from feedwright.frames import Fields, as_schema, flat_map_rows
from feedwright.functions.decoding import (
    explode_records,
    parse_value_or_fail,
    with_fields,
)
from feedwright.sources.files import BYTE_SOURCE_COLUMNS, iter_file_chunks

SPAN_COLUMNS = "start bigint, end bigint, first_record_no bigint"
BLOCK_COLUMNS = (
    "block_no int, first_record_no bigint, header binary, text binary, is_whole boolean"
)
MEASURE_COLUMNS = "plain_bytes bigint, line_count bigint, nul_quote_count bigint, checksum string, first_line string"
COUNT_COLUMNS = "plain_bytes bigint, line_count bigint, record_count bigint, opens_quote boolean, ends_line boolean"


def measure_files(files_df: DataFrame) -> DataFrame:
    """Replace the byte source columns with metrics of the decompressed data, all null for truncated or invalid gzip."""

    def compute_metrics(file: Fields) -> list[Fields]:
        if file.get("content") is None and file.get("path") is None:
            return [{}]
        try:
            stats = Tally.of_gzip(iter_file_chunks(file))
        except BundleError:
            return [{}]
        return [
            dict(
                plain_bytes=stats.plain_bytes,
                line_count=stats.line_count,
                nul_quote_count=stats.nul_quote_count,
                checksum=stats.checksum,
                first_line=stats.first_line.decode(errors="replace"),
            )
        ]

    return flat_map_rows(
        files_df, compute_metrics, MEASURE_COLUMNS, dropped=BYTE_SOURCE_COLUMNS
    )


def count_file(file: Fields, legacy: bool) -> Counts:
    """Count the lines and records in a gzipped file. Runs inside a task."""
    return Counts.of(members.inflate(iter_file_chunks(file)), legacy)


def file_spans(file: Fields) -> list[Fields]:
    """Use the index of the file at ``path`` to find byte ranges that can be decompressed independently."""
    size = storage.get_file_size(file["path"])
    if size is None:
        raise BundleError(f"{file['path']} is missing")
    tail = b"".join(
        storage.read_chunks(file["path"], max(size - members.INDEX_MAX_BYTES, 0))
    )
    index = members.read_index(tail, size)
    end_offsets = [entry.offset for entry in index[1:]] + [size]
    return [
        dict(start=entry.offset, end=end, first_record_no=entry.record_no)
        for entry, end in zip(index, end_offsets)
    ]


def split_into_blocks(
    chunks: Iterable[bytes], legacy: bool, first_record_no: int = 0
) -> Iterator[Fields]:
    """Split uncompressed text into BLOCK_COLUMNS rows inside a task. ``header`` is the stream's first record."""
    header = None
    for block_no, (record_offset, text, is_complete) in enumerate(
        iter_record_blocks(chunks, legacy)
    ):
        if block_no == 0:
            header = get_first_record(text, legacy)
        start_record_no = first_record_no + record_offset
        yield dict(
            block_no=block_no,
            first_record_no=start_record_no,
            header=header,
            text=text,
            is_whole=is_complete,
        )


def read_text_blocks(files_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Replace the byte source columns with decompressed blocks of about 1 MB, split on record boundaries."""

    def decompress_to_blocks(file: Fields) -> Iterator[Fields]:
        return split_into_blocks(
            members.inflate(iter_file_chunks(file)),
            legacy,
            file.get("first_record_no", 0),
        )

    return flat_map_rows(
        files_df,
        decompress_to_blocks,
        BLOCK_COLUMNS,
        dropped=[*BYTE_SOURCE_COLUMNS, "first_record_no"],
    )


def explode_block_records(blocks_df: DataFrame, legacy: bool = False) -> DataFrame:
    """Explode blocks into one row per record, with ``record_no`` (0-based within its file), ``record`` and ``torn``."""
    text_df = blocks_df.drop("block_no", "header").withColumn(
        "text", col("text").cast("string")
    )
    records_df = explode_records(text_df, legacy, is_whole=col("is_whole"))
    numbered_df = records_df.withColumn(
        "record_no", col("first_record_no") + col("place")
    )
    return numbered_df.drop("first_record_no", "place", "is_whole")


def parse_block_rows(
    blocks_df: DataFrame,
    schema: StructType,
    dialect: Dialect = STANDARD_DIALECT,
    *,
    has_header: bool,
    position: str | None = None,
) -> DataFrame:
    """Parse blocks into typed rows, with file-level columns first. Any malformed record fails the job.

    ``position`` names an extra column holding each record's number within its file, where the header is 0.
    """
    passthrough_columns = blocks_df.drop(*as_schema(BLOCK_COLUMNS).names).columns
    records_df = explode_block_records(blocks_df, dialect.legacy).filter(
        col("record_no") >= int(has_header)
    )
    fields = col("fields")
    is_well_formed = ~col("torn") & (F.size(fields) == len(schema))
    error_message = format_string(
        f"record %d is torn or does not have {len(schema)} fields", "record_no"
    )
    columns = [
        parse_value_or_fail(fields[index], column, dialect).alias(column.name)
        for index, column in enumerate(schema)
    ]
    if position:
        columns.append(col("record_no").alias(position))
    validated_df = with_fields(records_df, dialect).filter(
        assert_true(is_well_formed, error_message).isNull()
    )
    return validated_df.select(*passthrough_columns, *columns)
