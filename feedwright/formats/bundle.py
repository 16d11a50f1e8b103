"""File naming and sidecar formats for bundles. A bundle is the four files that deliver one slice in one run."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import takewhile

from feedwright.errors import BundleError

DATA = "data"
CONTROL = "control"
DDL = "ddl"
MARKER = "marker"

# File name prefix and suffix for each file kind, in delivery order.
AFFIXES = {
    DATA: ("", ".txt.gz"),
    CONTROL: ("ctl_", ".txt"),
    DDL: ("ddl_", ".txt"),
    MARKER: ("", ".ok"),
}
FILE_KINDS = tuple(AFFIXES)

# Separates the stem from the run stamp in a base name.
BASE_INFIX = "_back_feed_"

# Control file fields in order, mapped to the regex each value must match.
CONTROL_FIELDS = {
    "data_filename": r".+\.txt\.gz",
    "data_total_records": r"\d+",
    "run_rk": r"\d{10}",
    "aws_insert_ts": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "snap_dt": r"\d{4}-\d\d-\d\d",
    "business_date": r"\d{4}-\d\d-\d\d",
    "checksum": r"[0-9a-f]{32}",
}


def format_run_stamp(run_time: datetime) -> str:
    return f"{run_time:%y%m%d%H%M}"


def build_base_name(stem: str, run_time: datetime) -> str:
    return stem + BASE_INFIX + format_run_stamp(run_time)


def build_volume_stem(stem: str, volume_number: int, volume_count: int) -> str:
    return f"{stem}_v{volume_number:04d}of{volume_count:04d}"


def parse_marker_volume_counts(
    file_names: Iterable[str], stem: str, run_time: datetime
) -> set[int]:
    """Return the distinct volume counts in the marker file names for the given stem and run."""
    marker_regex = re.compile(
        re.escape(stem)
        + r"_v\d+of(\d+)"
        + re.escape(file_name(build_base_name("", run_time), MARKER))
    )
    return {int(match[1]) for match in map(marker_regex.fullmatch, file_names) if match}


def file_name(base: str, kind: str) -> str:
    prefix, suffix = AFFIXES[kind]
    return prefix + base + suffix


def build_control_record(
    base: str,
    run_time: datetime,
    line_count: int,
    checksum: str,
    business_date: str | None = None,
) -> dict[str, str | int]:
    """Build a data file's control record. All dates derive from ``run_time``, except an explicit ``business_date``."""
    run_date = f"{run_time:%Y-%m-%d}"
    values = (
        file_name(base, DATA),
        line_count,
        format_run_stamp(run_time),
        f"{run_date} {run_time:%H:%M:%S}",
        run_date,
        business_date or run_date,
        checksum,
    )
    return dict(zip(CONTROL_FIELDS, values))


def format_control(record: Mapping[str, str | int], delimiter: str) -> str:
    return (
        delimiter.join(CONTROL_FIELDS)
        + "\n"
        + delimiter.join(str(record[name]) for name in CONTROL_FIELDS)
    )


def parse_control(text: str, delimiter: str) -> dict[str, str | int]:
    """Parse a control file into a record. Values are matched by regex, so they may contain the delimiter."""
    record_pattern = re.escape(delimiter).join(
        f"(?P<{name}>{pattern})" for name, pattern in CONTROL_FIELDS.items()
    )
    match = re.fullmatch(
        re.escape(delimiter.join(CONTROL_FIELDS)) + "\n" + record_pattern,
        text,
        re.ASCII,
    )
    if match is None:
        raise BundleError(f"malformed control file: {text!r}")
    return {**match.groupdict(), "data_total_records": int(match["data_total_records"])}


def format_ddl(columns: Iterable[tuple[str, str]], delimiter: str) -> str:
    return "\n".join(map(delimiter.join, columns))


def parse_ddl(text: str, delimiter: str) -> list[tuple[str, str]]:
    """Parse column names and types from a DDL file, ignoring the partition section that older senders append."""
    lines = list(
        takewhile(
            lambda line: not line.startswith("# Partition"),
            filter(None, text.split("\n")),
        )
    )
    if not lines or not all(delimiter in line for line in lines):
        raise BundleError(f"malformed DDL file: {text!r}")
    return [tuple(line.split(delimiter, 1)) for line in lines]
