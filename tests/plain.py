"""A simple, unoptimized pure-Python reference implementation of the format, written independently to test the library."""

import gzip
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

RUN_TIME = datetime(2023, 11, 14, 4, 43)
CONTROL_HEADER = "data_filename|data_total_records|run_rk|aws_insert_ts|snap_dt|business_date|checksum"
FILE_NAME_TEMPLATES = {
    "data": "{}.txt.gz",
    "control": "ctl_{}.txt",
    "ddl": "ddl_{}.txt",
    "marker": "{}.ok",
}


def md5(data: bytes) -> str:
    return hashlib.md5(data).hexdigest()


def try_decompress(content: bytes | None) -> bytes | None:
    try:
        return gzip.decompress(content) if content else None
    except (OSError, EOFError, zlib.error):
        return None


def split_unquoted(text: str, separator: str) -> list[str]:
    tokens, start, position, quote_count = [], 0, 0, 0
    while position < len(text):
        if quote_count % 2 == 0 and text.startswith(separator, position):
            tokens.append(text[start:position])
            start = position = position + len(separator)
        else:
            quote_count += text[position] == '"'
            position += 1
    return [*tokens, text[start:]]


def records(payload: bytes) -> list[str]:
    """Return the complete records of an uncompressed data file in either dialect, starting with the header."""
    return split_unquoted(payload.decode().replace('\0"', '""'), "\n")[:-1]


def fields(record: str, delimiter: str = "|") -> list[str | None]:
    tokens = split_unquoted(record, delimiter)
    return [
        (token[1:-1].replace('""', '"') if re.fullmatch(r'(?s)".*"', token) else token)
        or None
        for token in tokens
    ]


def make_bundle(
    base_name: str, payload: bytes, ddl: bytes = b"exposure_id|bigint"
) -> dict[str, bytes]:
    """Return the contents of a valid bundle's four files, keyed by file kind."""
    line_count = payload.count(b"\n")
    control_record = f"{base_name}.txt.gz|{line_count}|{base_name[-10:]}|2023-09-20 04:00:00|2023-09-20|2023-09-20|{md5(payload)}"
    return {
        "data": gzip.compress(payload),
        "control": f"{CONTROL_HEADER}\n{control_record}".encode(),
        "ddl": ddl,
        "marker": b"",
    }


def make_file_rows(
    bundles: dict[str, dict[str, bytes]], modified_ts: datetime
) -> list[dict]:
    return [
        {
            "file_name": FILE_NAME_TEMPLATES[kind].format(base_name),
            "modified_ts": modified_ts,
            "content": content,
        }
        for base_name, files in bundles.items()
        for kind, content in files.items()
    ]


def make_files_df(
    spark: SparkSession, bundles: dict[str, dict[str, bytes]]
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(
            make_file_rows(bundles, RUN_TIME.replace(tzinfo=timezone.utc))
        )
    )


def group_files_by_bundle(contents: dict[str, bytes]) -> dict[str, dict[str, bytes]]:
    bundles = defaultdict(dict)
    for name, content in contents.items():
        for kind, template in FILE_NAME_TEMPLATES.items():
            match = re.fullmatch(
                template.replace(".", r"\.").format("(.+_back_feed_[0-9]{10})"), name
            )
            if match:
                bundles[match[1]][kind] = content
    return dict(bundles)


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in directory.glob("*") if path.is_file()
    }


def delivered(directory: Path) -> dict[str, bytes]:
    """Validate each bundle that has a marker file as a consumer would, and return the uncompressed data by stem."""
    payloads = {}
    for marker in sorted(directory.rglob("*.ok")):
        base_name = marker.name.removesuffix(".ok")
        paths = {
            kind: marker.with_name(template.format(base_name))
            for kind, template in FILE_NAME_TEMPLATES.items()
        }
        payload = gzip.decompress(paths["data"].read_bytes())
        control_header, control_record = paths["control"].read_text().split("\n")
        delimiter = control_header.removeprefix("data_filename").partition(
            "data_total_records"
        )[0]
        assert control_header == CONTROL_HEADER.replace("|", delimiter)
        assert control_record.startswith(
            delimiter.join(
                [paths["data"].name, str(payload.count(b"\n")), base_name[-10:]]
            )
        )
        assert control_record.endswith(delimiter + md5(payload))
        assert (
            not paths["ddl"].read_bytes().endswith(b"\n") and marker.read_bytes() == b""
        )
        assert marker.stat().st_mtime_ns >= max(
            path.stat().st_mtime_ns for path in paths.values()
        )
        payloads[base_name[:-21]] = payload
    return payloads


def query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def count_rows(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with timezone-aware timestamps normalized to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    )
    return Counter(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(actual: Counter, expected: Counter) -> None:
    unexpected = list((actual - expected).items())[:3]
    missing = list((expected - actual).items())[:3]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"
