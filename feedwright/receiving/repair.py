"""Reissue legacy-dialect bundles with quotes escaped by doubling, so that standard CSV readers can parse them."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedwright import storage
from feedwright.errors import BundleError
from feedwright.formats import bundle, members
from feedwright.formats.dialect import Dialect
from feedwright.formats.text import Tally
from feedwright.frames import Fields, repartition_across_cores, flat_map_rows
from feedwright.operators.sealing import write_bundle
from feedwright.receiving.verification import (
    aggregate_bundle_metadata,
    data_files,
    refusal,
)
from feedwright.session import checkpoint, qualify_path, scratch_folder
from feedwright.sources.bundles import StoredBundle
from feedwright.sources.files import BYTE_SOURCE_COLUMNS, iter_file_chunks


def reissue_legacy_bundles(
    files: DataFrame, target: str, delimiter: str = "|"
) -> DataFrame:
    """Rewrite each valid bundle that contains NUL-escaped quotes to ``target``, keeping its file names.

    Each NUL before a quote is replaced with a quote and the control file's checksum is updated; no other bytes change.
    Returns ``base``, ``replaced_count`` and the statistics of the new data file.
    """
    dialect, target = Dialect(delimiter, legacy=True), qualify_path(
        files.sparkSession, target
    )
    affected = (
        aggregate_bundle_metadata(files)
        .filter(refusal(dialect).isNull() & (col("nul_quote_count") > 0))
        .select(
            "base",
            col("nul_quote_count").alias("replaced_count"),
            col("control").cast("binary"),
            col("ddl").cast("binary"),
        )
    )
    with scratch_folder(files.sparkSession, "work") as staging_folder:

        def reissue(source: Fields) -> Iterator[Fields]:
            tally = _ReissuedBundle(source).deliver(
                StoredBundle(target, source["base"], delimiter), staging_folder
            )
            yield dict(
                data_total_records=tally.line_count,
                plain_bytes=tally.plain_bytes,
                checksum=tally.checksum,
            )

        bundles = data_files(files).drop("stem", "run_rk").join(affected, "base")
        # Rows with inline content are already partitioned by size, so a second shuffle is not worth the cost.
        bundles = (
            repartition_across_cores(bundles) if "path" in files.columns else bundles
        )
        added_columns = "data_total_records bigint, plain_bytes bigint, checksum string"
        return checkpoint(
            flat_map_rows(
                bundles,
                reissue,
                added_columns,
                dropped=[*BYTE_SOURCE_COLUMNS, "control", "ddl"],
            )
        )


class _ReissuedBundle:
    """The repaired contents of a bundle, streamed from the source bundle."""

    def __init__(self, source: Fields):
        self._old = source
        self._tally = Tally()

    def deliver(self, target: StoredBundle, staging_folder: str) -> Tally:
        """Write the bundle unless an earlier attempt did. Raise if a different bundle of that name has a marker."""
        if not target.has(bundle.MARKER):
            write_bundle(target, self._content, staging_folder)
            return self._tally
        tally = Tally.of(self._repaired_text())
        if not storage.read_text(target.path(bundle.CONTROL)).endswith(tally.checksum):
            raise BundleError(
                f"{target.folder} already holds a different bundle named {target.base}"
            )
        return tally

    def _content(self, kind: str) -> Iterable[bytes]:
        if kind == bundle.DATA:
            self._tally = Tally()
            return members.deflate(map(self._tally.add, self._repaired_text()))
        if kind == bundle.CONTROL:
            checksum = self._tally.checksum.encode()
            return [self._old["control"][: -len(checksum)], checksum]
        return [self._old["ddl"]] if kind == bundle.DDL else []

    def _repaired_text(self) -> Iterator[bytes]:
        """Yield repaired chunks, carrying over each last byte in case a NUL and its quote span a chunk boundary."""
        last_byte = b""
        for chunk in members.inflate(iter_file_chunks(self._old)):
            repaired = (last_byte + chunk).replace(b'\x00"', b'""')
            yield repaired[:-1]
            last_byte = repaired[-1:]
        yield last_byte
