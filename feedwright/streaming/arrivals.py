"""Verify each bundle and record its arrival exactly once, as soon as all four of its files are present."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, struct, when
from pyspark.sql.streaming import DataStreamWriter

from feedwright import storage
from feedwright.formats import bundle
from feedwright.formats.dialect import LEGACY_DIALECT, Dialect
from feedwright.operators.batch_table import BatchTable, UpsertTable
from feedwright.receiving.verification import declared_checksum, extract_file_metadata
from feedwright.session import checkpoint
from feedwright.streaming.running import RestartableQuery

BATCHES_BETWEEN_COMPACTIONS = 100

_ARRIVAL_COLUMNS = "base string, run_rk string, ready_ts timestamp, wait_seconds bigint, checksum_ok boolean"
_TIMESTAMPED_CHECKSUM_TYPE = "struct<modified_ts timestamp, checksum string>"
_PENDING_COLUMNS = (
    "base string, run_rk string, kinds int, first_ts timestamp, ready_ts timestamp,"
    f" found {_TIMESTAMPED_CHECKSUM_TYPE}, claimed {_TIMESTAMPED_CHECKSUM_TYPE}"
)
_KIND_BITS = {kind: 1 << index for index, kind in enumerate(bundle.FILE_KINDS)}


class BundleArrivals(RestartableQuery):
    """Maintain a table of ``base``, ``ready_ts``, ``wait_seconds`` and ``checksum_ok`` from a stream of files.

    Files may arrive in any order and with any delay. Each data file is hashed by the task that reads it, so a
    bundle's state is just two timestamps and two checksums, retained only while the bundle is incomplete. Files
    redelivered after that are deduplicated against the arrivals table itself.
    """

    def __init__(
        self, files_df: DataFrame, folder: str, dialect: Dialect = LEGACY_DIALECT
    ):
        super().__init__(files_df, folder)
        self._files, self._dialect = files_df, dialect
        arrivals_table = BatchTable(
            self._spark, storage.join(self._output, "arrived"), _ARRIVAL_COLUMNS
        )
        self._arrived = UpsertTable(
            arrivals_table, lambda df: df, BATCHES_BETWEEN_COMPACTIONS
        )
        self._waiting = BatchTable(
            self._spark, storage.join(self._output, "waiting"), _PENDING_COLUMNS
        )

    def _writer(self) -> DataStreamWriter:
        return self._files.writeStream.foreachBatch(self._take)

    def read(self) -> DataFrame:
        return self._arrived.read().drop("run_rk")

    def _take(self, files_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Arrivals are committed first, so a replay skips them and stores only pending state."""
        updates_df = checkpoint(self._states(files_df))
        arrived_df = self._arrived.read().filter(
            col("run_rk") >= updates_df.agg(F.min("run_rk")).first()[0]
        )
        pending_df = updates_df.unionByName(self._waiting.read()).join(
            arrived_df, "base", "anti"
        )
        max_exprs = (
            F.max(name).alias(name) for name in ("ready_ts", "found", "claimed")
        )
        agg_exprs = (
            bit_or("kinds").alias("kinds"),
            F.min("first_ts").alias("first_ts"),
            *max_exprs,
        )
        bundles_df = checkpoint(pending_df.groupBy("base", "run_rk").agg(*agg_exprs))
        is_complete = col("kinds") == sum(_KIND_BITS.values())
        derived_columns = {
            "wait_seconds": expr(
                "(unix_micros(ready_ts) - unix_micros(first_ts)) DIV 1000000"
            ),
            "checksum_ok": (
                col("found.checksum") == col("claimed.checksum")
            ).eqNullSafe(True),
        }
        self._arrived.upsert(
            bundles_df.filter(is_complete)
            .withColumns(derived_columns)
            .select(arrived_df.columns),
            batch_id,
        )
        self._waiting.replace(bundles_df.filter(~is_complete), batch_id)

    def _states(self, files_df: DataFrame) -> DataFrame:
        """Map each file to a partial bundle state that covers only that file."""
        is_kind = {kind: col("kind") == kind for kind in bundle.FILE_KINDS}
        expected_checksum = declared_checksum(col("text"), self._dialect).alias(
            "checksum"
        )
        return extract_file_metadata(files_df).select(
            "base",
            "run_rk",
            coalesce(
                *(when(is_kind[kind], bit) for kind, bit in _KIND_BITS.items())
            ).alias("kinds"),
            *(col("modified_ts").alias(name) for name in ("first_ts", "ready_ts")),
            when(is_kind[bundle.DATA], struct("modified_ts", "checksum")).alias(
                "found"
            ),
            when(
                is_kind[bundle.CONTROL], struct("modified_ts", expected_checksum)
            ).alias("claimed"),
        )
