"""Verify bundles and parse the valid ones, opening each data file in only one task.

The metadata files of all bundles are read first. Each data file is then checked against its declared checksum and
yields records only if it matches. Incomplete or already processed bundles are never decompressed.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from feedwright.errors import BundleError
from feedwright.formats import bundle, members
from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.formats.text import Tally
from feedwright.frames import Fields, flat_map_rows
from feedwright.functions.names import filter_bundle_files
from feedwright.operators.skew import broadcast_if_small
from feedwright.receiving.records import parse_by_header
from feedwright.receiving.verification import (
    BUNDLE_KEYS,
    CHECKSUM_MISMATCH,
    INCOMPLETE,
    UNREADABLE,
    declared_checksum,
)
from feedwright.session import checkpoint
from feedwright.sources.files import (
    BYTE_SOURCE_COLUMNS,
    byte_source_columns,
    iter_file_chunks,
    stored_size,
)
from feedwright.sources.gzipped import BLOCK_COLUMNS, split_into_blocks

# Maximum text a task buffers while computing the checksum. Larger files are decompressed again after verification.
_HELD_BYTES = 32 << 20


def ingest_bundles(
    files: DataFrame,
    schema: StructType,
    key: str,
    dialect: Dialect = LEGACY_DIALECT,
    *,
    known: DataFrame | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Return a verdict row for each bundle whose ``base`` is not in ``known``, plus the records of the valid ones.

    Records have ``base``, ``stem`` and ``run_rk``, followed by the columns from ``parse_by_header``. A verdict row has
    a null ``record_no``; its ``reason`` is null if the bundle is valid.

    Small files are parsed in the task that decompresses them. Only the blocks of larger files are shuffled, to
    parallelize their parsing.
    """
    bundle_files = filter_bundle_files(files)
    expected_checksum = when(
        col("kind") == bundle.CONTROL,
        declared_checksum(col("content").cast("string"), dialect),
    )
    is_complete = (count("*") >= len(bundle.FILE_KINDS)).alias("is_complete")
    bundles = bundle_files.groupBy(*BUNDLE_KEYS).agg(
        is_complete, F.max(expected_checksum).alias("claim")
    )
    bundles = checkpoint(
        bundles if known is None else bundles.join(known, "base", "anti")
    )
    checksums = broadcast_if_small(
        bundles.filter("is_complete").select("base", "claim")
    )

    def read_blocks(condition: Column) -> DataFrame:
        data = bundle_files.filter((col("kind") == bundle.DATA) & condition).select(
            *BUNDLE_KEYS, *byte_source_columns(files)
        )
        split_file = partial(_verify_and_split_file, legacy=dialect.legacy)
        added_columns = f"refusal string, {BLOCK_COLUMNS}"
        return flat_map_rows(
            data.join(checksums, "base"),
            split_file,
            added_columns,
            dropped=[*BYTE_SOURCE_COLUMNS, "claim"],
        )

    is_small = stored_size(files) <= members.MAX_CHUNK_BYTES
    blocks = read_blocks(is_small).union(
        read_blocks(~is_small).hint("rebalance", "base", "block_no")
    )
    reason = when(is_verdict_row(), col("refusal")).otherwise(col("reason"))
    parsed = (
        parse_by_header(blocks, schema, key, dialect, lenient)
        .withColumn("reason", reason)
        .drop("refusal")
    )
    incomplete = bundles.filter(~col("is_complete")).select(
        *BUNDLE_KEYS, lit(INCOMPLETE).alias("reason")
    )
    return parsed.unionByName(incomplete, allowMissingColumns=True)


def is_verdict_row() -> Column:
    return col("record_no").isNull()


def _verify_and_split_file(file: Fields, legacy: bool) -> Iterator[Fields]:
    tally = Tally()
    try:
        chunks = map(tally.add, members.inflate(iter_file_chunks(file)))
        buffer = [chunk for chunk in chunks if tally.plain_bytes <= _HELD_BYTES]
    except BundleError:
        yield {"refusal": UNREADABLE}
        return
    if tally.checksum != file["claim"]:
        yield {"refusal": CHECKSUM_MISMATCH}
        return
    yield {"refusal": None}
    yield from split_into_blocks(
        (
            buffer
            if tally.plain_bytes <= _HELD_BYTES
            else members.inflate(iter_file_chunks(file))
        ),
        legacy,
    )
