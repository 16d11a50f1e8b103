"""Read delivered bundles into typed DataFrames."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.errors import BundleError
from feedwright.formats import bundle, members
from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.formats.text import Tally, get_first_record, iter_record_blocks
from feedwright.frames import (
    Fields,
    repartition_across_cores,
    flat_map_rows,
    create_task_df,
)
from feedwright.functions.columns import quoted_name
from feedwright.session import qualify_path
from feedwright.sources.gzipped import (
    SPAN_COLUMNS,
    explode_block_records,
    parse_block_rows,
    file_spans,
    read_text_blocks,
)


@dataclass(frozen=True)
class StoredBundle:
    """A bundle in a storage directory, with access to its control and DDL metadata."""

    folder: str
    base: str
    delimiter: str = STANDARD_DIALECT.delimiter

    def path(self, kind: str) -> str:
        return storage.join(self.folder, bundle.file_name(self.base, kind))

    def has(self, kind: str) -> bool:
        return storage.is_file(self.path(kind))

    def require_complete(self) -> None:
        missing = [kind for kind in bundle.FILE_KINDS if not self.has(kind)]
        if missing:
            raise BundleError(
                f"{self.base} in {self.folder} has no {' or '.join(missing)} file"
            )

    def control(self) -> dict[str, str | int]:
        return bundle.parse_control(
            storage.read_text(self.path(bundle.CONTROL)), self.delimiter
        )

    def matching_control(self, line_count: int, checksum: str) -> dict[str, str | int]:
        """Return the control record after validating it against the data file's name, line count and checksum."""
        control = self.control()
        expected = (
            control["data_filename"],
            control["data_total_records"],
            control["checksum"],
        )
        actual = (bundle.file_name(self.base, bundle.DATA), line_count, checksum)
        if expected != actual:
            raise BundleError(
                f"the control file says {expected} but the data file is {actual}"
            )
        return control

    def ddl(self) -> str:
        return storage.read_text(self.path(bundle.DDL))

    def checked_spans(self, verify: bool) -> list[Fields]:
        """Return a complete bundle's data file spans. ``verify`` first validates the data against the control file."""
        self.require_complete()
        data_file = {"path": self.path(bundle.DATA)}
        if verify:
            stats = Tally.of_gzip(storage.read_chunks(data_file["path"]))
            self.matching_control(stats.line_count, stats.checksum)
        return [data_file | span for span in file_spans(data_file)]

    def schema(self) -> StructType:
        """Build the schema from header names and DDL types. The DDL may describe a whole table, not just the slice."""
        columns, header_names = bundle.parse_ddl(
            self.ddl(), self.delimiter
        ), self.header().split(self.delimiter)
        if [name for name, _ in columns] != header_names:
            types_by_name = dict(columns)
            if not types_by_name.keys() >= set(header_names):
                raise BundleError(
                    f"the DDL file of {self.base} does not describe all columns of its data file"
                )
            columns = [(name, types_by_name[name]) for name in header_names]
        return StructType.fromDDL(
            ", ".join(f"{quoted_name(name)} {data_type}" for name, data_type in columns)
        )

    def header(self) -> str:
        """Return the data file's first record, reading only the beginning of the file."""
        blocks = iter_record_blocks(
            members.inflate(storage.read_chunks(self.path(bundle.DATA))), legacy=False
        )
        header = next(
            (get_first_record(block.text, legacy=False) for block in blocks), None
        )
        if header is None:
            raise BundleError(f"the data file of {self.base} has no header")
        return header.decode()


def read_bundle(
    spark: SparkSession,
    folder: str,
    base: str,
    dialect: Dialect = STANDARD_DIALECT,
    *,
    verify: bool = True,
    position: str | None = None,
    share_parsing: bool = False,
) -> DataFrame:
    """Read a complete bundle using the types in its DDL file, with as much parallelism as its index allows.

    ``verify`` first checks the line count and checksum, which takes an extra pass over the data file.
    ``position`` names an extra column holding 1-based row numbers in file order.
    ``share_parsing`` shuffles the text to parse it in parallel. Use it for a large unindexed file, which only one
    task can decompress.
    """
    stored_bundle = StoredBundle(qualify_path(spark, folder), base, dialect.delimiter)
    blocks_df = _read_bundle_blocks(spark, [stored_bundle], dialect, verify)
    partitioned_df = (
        blocks_df.hint("rebalance", "first_record_no") if share_parsing else blocks_df
    )
    return parse_block_rows(
        partitioned_df,
        stored_bundle.schema(),
        dialect,
        has_header=True,
        position=position,
    )


def read_volumes(
    spark: SparkSession,
    folder: str,
    stem: str,
    run_time: datetime,
    dialect: Dialect = STANDARD_DIALECT,
    *,
    verify: bool = True,
) -> DataFrame:
    """Read a slice that was split into volumes by size. All volumes must be present."""
    folder = qualify_path(spark, folder)
    counts = bundle.parse_marker_volume_counts(
        (entry.name for entry in storage.list_folder(folder)), stem, run_time
    )
    if len(counts) != 1:
        raise BundleError(
            f"{folder} holds {len(counts)} sets of volumes of {bundle.build_base_name(stem, run_time)}"
        )
    [count] = counts
    bases = (
        bundle.build_base_name(bundle.build_volume_stem(stem, number, count), run_time)
        for number in range(1, count + 1)
    )
    volumes = [StoredBundle(folder, base, dialect.delimiter) for base in bases]
    return parse_block_rows(
        _read_bundle_blocks(spark, volumes, dialect, verify),
        volumes[0].schema(),
        dialect,
        has_header=True,
    )


def read_delivered_rows(
    manifest_df: DataFrame, schema: StructType, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Read a manifest's bundles as typed rows with a leading ``stem`` column. The bundles must share one schema."""
    return parse_block_rows(
        _read_manifest_blocks(manifest_df, dialect), schema, dialect, has_header=True
    )


def read_delivered_records(
    manifest_df: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Read ``stem``, ``record_no`` and the raw ``record`` text from a manifest's bundles. Headers are record 0."""
    return explode_block_records(
        _read_manifest_blocks(manifest_df, dialect), dialect.legacy
    ).select("stem", "record_no", "record")


def _read_manifest_blocks(manifest_df: DataFrame, dialect: Dialect) -> DataFrame:
    files_df = manifest_df.filter(col("data_filename").isNotNull()).select(
        "stem", concat_ws("/", "target", "data_filename").alias("path")
    )
    return read_text_blocks(
        repartition_across_cores(flat_map_rows(files_df, file_spans, SPAN_COLUMNS)),
        dialect.legacy,
    )


def _read_bundle_blocks(
    spark: SparkSession, bundles: Sequence[StoredBundle], dialect: Dialect, verify: bool
) -> DataFrame:
    """Validate the bundles and read their text blocks.

    Validation runs on executors unless there is only one index to read. The driver collects at most one span per part.
    """

    def get_spans_or_error(row: Fields) -> list[Fields]:
        try:
            return StoredBundle(**row).checked_spans(verify)
        except BundleError as error:
            return [{"error": str(error)}]

    span_schema = f"path string, {SPAN_COLUMNS}"
    if verify or len(bundles) > 1:
        bundles_df = create_task_df(
            spark, map(asdict, bundles), "folder string, base string, delimiter string"
        )
        spans = [
            row.asDict()
            for row in flat_map_rows(
                bundles_df, get_spans_or_error, f"{span_schema}, error string"
            ).collect()
        ]
        if error := next(filter(None, (span["error"] for span in spans)), None):
            raise BundleError(error)
    else:
        spans = bundles[0].checked_spans(verify)
    return read_text_blocks(create_task_df(spark, spans, span_schema), dialect.legacy)
