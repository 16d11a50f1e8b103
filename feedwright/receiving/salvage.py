"""Recover records from damaged data files, labeling each with the evidence for its integrity.

A file's ``damage`` is the first of these that applies:

- ``not_gzipped``: the file was sent uncompressed.
- ``cut_off``: the gzip stream is truncated. Data decompressed before that point is intact.
- ``corrupt``: a gzip member is invalid or fails its CRC. Earlier members are intact, but this one may be wrong.
- ``doubled``: the header repeats because the file was written twice. Either copy may be incomplete.
- ``shortened``: the checksum does not match and there are fewer lines than the control file declares.
- ``altered``: the checksum does not match.

A record is recovered only with one of these kinds of ``evidence``, from strongest to weakest:

- ``checksum``: the file's text, or the copy containing the record, matches the control file's checksum.
- ``intact``: text is missing or duplicated, but nothing suggests that the part containing the record was modified.
- ``corroborated``: the file was modified somewhere, but a valid delivery of the stem contains the same record.

Any other record in a modified file could be the modified one. It is quarantined as ``contradicted`` if it violates the
feed's expectations, and otherwise as ``unconfirmed``.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    min_by,
    mode,
    nullifzero,
    struct,
    when,
)
from pyspark.sql.types import StructType

from feedwright.errors import BundleError
from feedwright.formats import bundle, members
from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.formats.text import Counts, Tally
from feedwright.frames import Fields, flat_map_rows
from feedwright.functions.columns import matches_fully
from feedwright.operators.skew import prepare_for_skew_join
from feedwright.receiving.ledger import parse_control_records
from feedwright.receiving.records import parse_by_header
from feedwright.receiving.verification import data_files
from feedwright.session import checkpoint
from feedwright.sources.files import BYTE_SOURCE_COLUMNS, iter_file_chunks
from feedwright.sources.gzipped import BLOCK_COLUMNS, split_into_blocks

NOT_GZIPPED = "not_gzipped"
CUT_OFF = "cut_off"
CORRUPT = "corrupt"
SHORTENED = "shortened"
ALTERED = "altered"
DOUBLED = "doubled"
CHECKSUM = "checksum"
INTACT = "intact"
CORROBORATED = "corroborated"
SECOND_COPY = "second_copy"
CONTRADICTED = "contradicted"
UNCONFIRMED = "unconfirmed"

_GZIP_MAGIC = b"\x1f\x8b"
_FILE_KEYS = ["stem", "run_rk"]
_COPY_BLOCK_COLUMNS = f"copy_no int, is_surplus boolean, {BLOCK_COLUMNS}"


@dataclass(frozen=True)
class Expectations:
    """Known constraints on a feed's records, used to detect altered ones.

    ``per_file`` columns are constant within a delivery. ``per_key`` columns are constant for a key across runs.
    """

    schema: StructType
    key: str
    per_file: Sequence[str] = ()
    per_key: Sequence[str] = ()


def salvage_records(
    files: DataFrame, expectations: Expectations, dialect: Dialect = LEGACY_DIALECT
) -> tuple[DataFrame, DataFrame]:
    """Split the records of damaged data files into recovered and quarantined DataFrames.

    Both have ``stem``, ``run_rk``, ``record_no`` and ``damage``. Recovered rows add ``evidence`` and the typed columns;
    quarantined rows add ``record``, ``values`` and ``reason``. Undamaged files are left to the regular load.
    """

    def read_records(selected: DataFrame) -> DataFrame:
        split_file = partial(_iter_copy_blocks, legacy=dialect.legacy)
        dropped = [*BYTE_SOURCE_COLUMNS, "restart", "sound_copy"]
        blocks = flat_map_rows(
            data_files(files).drop("base").join(selected, _FILE_KEYS),
            split_file,
            _COPY_BLOCK_COLUMNS,
            dropped,
        )
        records = parse_by_header(
            blocks.hint("rebalance", *_FILE_KEYS, "block_no"),
            expectations.schema,
            expectations.key,
            dialect,
        )
        intact_evidence = when(col("record_no") < col("exact_records"), INTACT)
        return records.withColumn(
            "evidence", coalesce("evidence", intact_evidence)
        ).drop("exact_records")

    diagnoses = checkpoint(diagnose_files(files, dialect))
    records = checkpoint(
        _flag_duplicate_copies(
            read_records(diagnoses.filter(col("damage").isNotNull()))
        )
    )
    unverified_stems = diagnoses.filter(col("evidence").isNull()).select("stem")
    reference_records = read_records(
        diagnoses.filter(col("evidence") == CHECKSUM).join(
            unverified_stems, "stem", "semi"
        )
    )
    checked = checkpoint(
        _cross_check(
            records, reference_records.filter(col("reason").isNull()), expectations
        )
    )

    common_columns = (*_FILE_KEYS, "record_no", "damage")
    recovered = checked.filter(col("reason").isNull()).select(
        *common_columns, "evidence", "values.*"
    )
    return recovered, checked.filter(col("reason").isNotNull()).select(
        *common_columns, "record", "values", "reason"
    )


def diagnose_files(files: DataFrame, dialect: Dialect = LEGACY_DIALECT) -> DataFrame:
    """Return each data file's ``damage``, if any, and its file-level ``evidence``, which is null if unverified.

    In a corrupt file, the first ``exact_records`` records are known to be intact. In a file written twice, ``restart``
    is the offset of the second header in the text, and ``sound_copy`` is the index of a copy that matches the control
    checksum.
    """
    declared = parse_control_records(files, dialect).filter(
        matches_fully(col("checksum"), bundle.CONTROL_FIELDS["checksum"])
    )
    added_columns = "fault string, found string, line_count bigint, exact_records bigint, restart bigint, copies array<string>"
    stats = flat_map_rows(
        data_files(files),
        partial(_diagnose_file, legacy=dialect.legacy),
        added_columns,
        BYTE_SOURCE_COLUMNS,
    ).join(declared.select("base", "data_total_records", "checksum"), "base", "left")

    is_mismatch = col("found") != col("checksum")
    is_doubled = col("restart").isNotNull()
    is_short = col("line_count") < col("data_total_records")
    valid_copy_no = nullifzero(array_position("copies", col("checksum"))) - 1
    damage = coalesce(
        "fault",
        when(is_doubled, DOUBLED)
        .when(is_mismatch & is_short, SHORTENED)
        .when(is_mismatch, ALTERED),
    )
    evidence = (
        when(~is_mismatch | valid_copy_no.isNotNull(), CHECKSUM)
        .when(col("fault") == CORRUPT, None)
        .when((col("fault") == CUT_OFF) | is_short | is_mismatch.isNull(), INTACT)
    )
    diagnosis_columns = {
        "sound_copy": valid_copy_no,
        "damage": damage,
        "evidence": evidence,
    }
    return stats.withColumns(diagnosis_columns).select(
        *_FILE_KEYS, "exact_records", "restart", *diagnosis_columns
    )


class _TolerantGzipReader:
    """Reads as much uncompressed text as possible from a data file that may be damaged.

    After iteration, ``fault`` holds the type of damage, if any, and ``checked_bytes`` the number of bytes that passed
    the gzip CRC check.
    """

    def __init__(self, file: Fields):
        self._file = file
        self.fault: str | None = None
        self.checked_bytes = 0

    def __iter__(self) -> Iterator[bytes]:
        if not _GZIP_MAGIC.startswith(next(iter_file_chunks(self._file), b"")[:2]):
            self.fault = NOT_GZIPPED
            yield from iter_file_chunks(self._file)
            return
        inflater = members.Inflater()
        try:
            for chunk in iter_file_chunks(self._file):
                yield from inflater.feed(chunk)
            inflater.finish()
        except BundleError as error:
            self.fault = (
                CUT_OFF if isinstance(error, members.TruncatedGzipError) else CORRUPT
            )
        self.checked_bytes = inflater.checked_bytes


def _diagnose_file(file: Fields, legacy: bool) -> Iterator[Fields]:
    reader, tally = _TolerantGzipReader(file), Tally()
    restart_offset = _find_repeated_header(reader, tally)
    diagnosis = dict(
        fault=reader.fault,
        found=tally.checksum,
        line_count=tally.line_count,
        restart=restart_offset,
    )
    if restart_offset:
        diagnosis["copies"] = [
            Tally.of(copy).checksum for copy in _split_copies(file, restart_offset)
        ]
    elif reader.fault == CORRUPT:
        diagnosis["exact_records"] = Counts.of(
            _stretch(file, 0, reader.checked_bytes), legacy
        ).record_count
    yield diagnosis


def _find_repeated_header(chunks: Iterable[bytes], tally: Tally) -> int | None:
    """Add all chunks to ``tally`` and return the offset where the header repeats (even mid-line), or None."""
    restart_offset, window = None, b""
    for chunk in map(tally.add, chunks):
        if restart_offset is None and tally.line_count and tally.first_line:
            window = window[-len(tally.first_line) :] + chunk
            offset = tally.plain_bytes - len(window)
            match_index = window.find(tally.first_line + b"\n", int(offset == 0))
            restart_offset = offset + match_index if match_index >= 0 else None
    return restart_offset


def _split_copies(file: Fields, restart_offset: int | None) -> list[Iterator[bytes]]:
    return (
        [_stretch(file, 0, restart_offset), _stretch(file, restart_offset)]
        if restart_offset
        else [_stretch(file, 0)]
    )


def _stretch(file: Fields, start: int, end: float = math.inf) -> Iterator[bytes]:
    offset = 0
    for chunk in _TolerantGzipReader(file):
        if offset >= end:
            return
        yield chunk[max(start - offset, 0) : min(end - offset, len(chunk))]
        offset += len(chunk)


def _iter_copy_blocks(file: Fields, legacy: bool) -> Iterator[Fields]:
    """Split each copy into blocks separately, so an unclosed quote in the first cannot break parsing of the second."""
    first_record_no, copies = 0, _split_copies(file, file["restart"])
    for copy_no, chunks in enumerate(copies):
        copy_fields = (
            dict(copy_no=copy_no, is_surplus=file["sound_copy"] not in (None, copy_no))
            if file["restart"]
            else {}
        )
        yield from (
            block | copy_fields
            for block in split_into_blocks(chunks, legacy, first_record_no)
        )
        if copy_no + 1 < len(copies):
            counts = Counts.of(_stretch(file, 0, file["restart"]), legacy)
            first_record_no = counts.record_count + (not counts.at_record_end)


def _flag_duplicate_copies(records: DataFrame) -> DataFrame:
    """Flag duplicate records in files that were written twice.

    Each record is kept only in the earliest copy where it occurs most often, which preserves duplicates in the source
    data. If one copy matches the control checksum, the other is rejected entirely.
    """
    counts = (
        records.filter(~col("is_surplus"))
        .groupBy(*_FILE_KEYS, "record", "copy_no")
        .count()
    )
    best_copies = counts.groupBy(*_FILE_KEYS, "record").agg(
        min_by("copy_no", struct(-col("count"), "copy_no")).alias("best")
    )
    reason = coalesce(
        "reason", when(col("is_surplus") | (col("copy_no") != col("best")), SECOND_COPY)
    )
    flagged = records.join(
        prepare_for_skew_join(best_copies), [*_FILE_KEYS, "record"], "left"
    ).withColumn("reason", reason)
    return flagged.drop("is_surplus", "copy_no", "best")


def _cross_check(
    records: DataFrame, reference_records: DataFrame, expectations: Expectations
) -> DataFrame:
    """Validate each unverified record against the rest of its file and against the stem's valid deliveries."""
    values = col("values")
    match_columns = (
        values[name].alias(name)
        for name in expectations.schema.names
        if name not in expectations.per_file
    )
    join_keys = {"key": values[expectations.key], "lasting": struct(*match_columns)}
    reference_keys = reference_records.withColumns(join_keys).select(
        "stem", *join_keys, lit(True).alias("is_seen")
    )
    lookup = checkpoint(reference_keys.distinct())

    is_unverified = col("evidence").isNull() & col("reason").isNull()
    unverified = records.filter(is_unverified)
    joined = unverified.withColumns(join_keys).join(
        prepare_for_skew_join(lookup), ["stem", *join_keys], "left"
    )
    conflicts = [lit(False)]
    if expectations.per_file:
        mode_columns = (
            mode(values[name], deterministic=True).alias(name)
            for name in expectations.per_file
        )
        file_modes = unverified.groupBy(*_FILE_KEYS).agg(
            struct(*mode_columns).alias("usual")
        )
        joined = joined.join(prepare_for_skew_join(file_modes), _FILE_KEYS, "left")
        conflicts += [
            ~values[name].eqNullSafe(col("usual")[name])
            for name in expectations.per_file
        ]
    if expectations.per_key:
        unique_values = (
            _unique_value_or_null(col("lasting")[name]).alias(name)
            for name in expectations.per_key
        )
        expected_by_key = lookup.groupBy("stem", "key").agg(
            struct(*unique_values).alias("settled")
        )
        joined = joined.join(
            prepare_for_skew_join(expected_by_key), ["stem", "key"], "left"
        )
        conflicts += [
            values[name] != col("settled")[name] for name in expectations.per_key
        ]

    result_columns = {
        "reason": when(reduce(or_, conflicts), CONTRADICTED).when(
            col("is_seen").isNull(), UNCONFIRMED
        ),
        "evidence": when(col("is_seen"), CORROBORATED),
    }
    return records.filter(~is_unverified).union(
        joined.withColumns(result_columns).select(*records.columns)
    )


def _unique_value_or_null(value: Column) -> Column:
    return when(F.min(value) == F.max(value), F.min(value))
