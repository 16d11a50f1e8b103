"""Concatenate the plain text files of each staged folder into one file, in file name order and without parsing.

Files are range-partitioned by folder and name, so a large folder is split across many tasks, each of which writes
(and compresses) one segment. The final task for a folder only concatenates those segments as a stream.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import groupby
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.formats import members
from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.formats.text import Tally
from feedwright.frames import (
    TASKS_PER_CORE,
    Fields,
    repartition_across_cores,
    flat_map_rows,
    map_partitions,
)
from feedwright.functions.encoding import format_header
from feedwright.operators.delivery import (
    build_delivery_requests,
    deliver,
    require_success,
)
from feedwright.operators.sealing import list_staged_parts
from feedwright.operators.staged_text import is_data_file
from feedwright.session import checkpoint, qualify_path, scratch_folder
from feedwright.sources.files import BYTE_SOURCE_COLUMNS, iter_file_chunks

SPAN_BYTES = 4 << 20


def package_folders(
    files: DataFrame,
    schema: StructType,
    work_root: str,
    run_time: datetime,
    dialect: Dialect = STANDARD_DIALECT,
) -> DataFrame:
    """Build a bundle in ``<work_root>/<folder>`` for each staged folder that contains text.

    The manifest has a row for every folder, with its ``file_count``. The stem is the folder's basename without the
    date suffix.
    """
    work_root = qualify_path(files.sparkSession, work_root)
    with scratch_folder(files.sparkSession, "stretches") as scratch_dir:
        folders = _write_segments(files, scratch_dir, compress=True)
        folder_targets = folders.withColumns(
            {
                "stem": regexp_replace(
                    substring_index("folder", "/", -1), r"_[0-9]{8}\z", ""
                ),
                "target": concat(lit(f"{work_root}/"), "folder"),
            }
        )
        return require_success(
            deliver(build_delivery_requests(folder_targets, schema, dialect), run_time)
        )


def merge_folders(
    files: DataFrame,
    schema: StructType,
    merged_root: str,
    dialect: Dialect = STANDARD_DIALECT,
    span_bytes: int = SPAN_BYTES,
) -> DataFrame:
    """Write an uncompressed ``<merged_root>/<folder>.txt`` with a header for each folder that has a data file.

    Returns line-aligned byte spans of the merged files, each with its first line number, for use by ``read_lines``.
    """
    merged_root, header = qualify_path(files.sparkSession, merged_root), format_header(
        schema, dialect
    )
    with scratch_folder(files.sparkSession, "stretches") as scratch_dir:

        def merge_folder(folder: Fields) -> Iterator[Fields]:
            path = storage.join(merged_root, folder["folder"] + ".txt")
            span_tracker = _LineSpanTracker(span_bytes)
            storage.write(
                path,
                map(span_tracker.add, _iter_merged_text(header, folder["staged"])),
                drafts=scratch_dir,
            )
            return ({"path": path, **span} for span in span_tracker.finish())

        folders = _write_segments(
            files.filter(is_data_file()), scratch_dir, compress=False
        )
        added_columns = "path string, start bigint, end bigint, first_line_no bigint"
        return checkpoint(
            flat_map_rows(
                folders, merge_folder, added_columns, dropped=["staged", "file_count"]
            )
        )


def checksum_folders(
    files: DataFrame, schema: StructType, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Compute the bundle ``checksum`` for each folder that has a data file, without building the bundle."""
    header = format_header(schema, dialect)

    def compute_checksum(folder: Fields) -> Iterator[Fields]:
        yield {
            "checksum": Tally.of(_iter_merged_text(header, folder["staged"])).checksum
        }

    with scratch_folder(files.sparkSession, "stretches") as scratch_dir:
        folders = _write_segments(
            files.filter(is_data_file()), scratch_dir, compress=False
        )
        return checkpoint(
            flat_map_rows(
                folders, compute_checksum, "checksum string", dropped=["staged"]
            )
        )


def read_lines(spans: DataFrame) -> DataFrame:
    """Read merged files by span, returning ``folder``, 1-based ``line_no`` and ``line`` for each physical line."""

    def read_span(span: Fields) -> Iterator[Fields]:
        yield {"text": b"".join(iter_file_chunks(span)).removesuffix(b"\n")}

    texts = flat_map_rows(
        repartition_across_cores(spans), read_span, "text binary", BYTE_SOURCE_COLUMNS
    )
    lines = posexplode(split(col("text").cast("string"), "\n")).alias("place", "line")
    line_no = (col("first_line_no") + col("place")).alias("line_no")
    return texts.select("folder", "first_line_no", lines).select(
        "folder", line_no, "line"
    )


def _write_segments(files: DataFrame, scratch_dir: str, compress: bool) -> DataFrame:
    """Write each folder's segments and return one row per folder with its ``file_count`` and ``staged`` segment folder.

    The segments are written lazily, when the result is computed. They are named by partition ID, so a retried task
    overwrites its own output.
    """

    def write_partition(rows: Iterator[Fields]) -> Iterator[Fields]:
        part_name = (
            f"part-{TaskContext.get().partitionId():05d}.txt{'.gz' if compress else ''}"
        )
        for folder, folder_rows in groupby(rows, itemgetter("folder")):
            segment = {
                "folder": folder,
                "staged": storage.join(scratch_dir, folder),
                "file_count": 0,
            }
            chunks = _iter_file_contents(folder_rows, segment)
            path = storage.join(segment["staged"], part_name)
            storage.write(
                path,
                members.deflate(chunks) if compress else chunks,
                drafts=scratch_dir,
            )
            yield segment

    segments = map_partitions(
        _sort_files(files),
        write_partition,
        "folder string, staged string, file_count bigint",
    )
    return repartition_across_cores(
        segments.groupBy("folder", "staged").agg(
            F.sum("file_count").alias("file_count")
        )
    )


def _iter_merged_text(header: str, segment_dir: str) -> Iterator[bytes]:
    yield f"{header}\n".encode()
    for segment in list_staged_parts(segment_dir):
        yield from storage.read_chunks(segment.location)


def _sort_files(files: DataFrame) -> DataFrame:
    """Range-partition and sort files by folder and name. Files with a ``path`` are read only after the shuffle."""
    sort_keys = ("folder", "file_name")
    is_data = is_data_file().alias("is_data")
    if "path" in files.columns:
        num_partitions = (
            TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
        )
        partitioned = files.select(*sort_keys, is_data, "path").repartitionByRange(
            num_partitions, *sort_keys
        )
    else:
        content = when(is_data_file(), col("content").cast("binary")).alias("content")
        partitioned = files.select(*sort_keys, is_data, content).repartitionByRange(
            *sort_keys
        )
    return partitioned.sortWithinPartitions(*sort_keys)


def _iter_file_contents(files: Iterable[Fields], segment: dict) -> Iterator[bytes]:
    for file in files:
        if file["is_data"]:
            segment["file_count"] += 1
            yield from iter_file_chunks(file)


class _LineSpanTracker:
    """Track the line boundaries that split a streamed file into spans of about ``span_bytes``."""

    def __init__(self, span_bytes: int):
        self._span_bytes = span_bytes
        self._cuts = [(0, 1)]
        self._size, self._line_no = 0, 1

    def add(self, chunk: bytes) -> bytes:
        line_end = chunk.rfind(b"\n") + 1
        self._line_no += chunk.count(b"\n")
        if line_end and self._size + line_end - self._cuts[-1][0] >= self._span_bytes:
            self._cuts.append((self._size + line_end, self._line_no))
        self._size += len(chunk)
        return chunk

    def finish(self) -> list[Fields]:
        ends = [start for start, _ in self._cuts[1:]] + [self._size]
        spans = zip(self._cuts, ends)
        return [
            dict(start=start, end=end, first_line_no=line_no)
            for (start, line_no), end in spans
            if start < end
        ]
