"""Streaming snapshot of the latest report for each key."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import DataStreamWriter

from feedwright.operators.batch_table import BatchTable, UpsertTable
from feedwright.plans.bulk import deliver_rows
from feedwright.streaming.running import RestartableQuery


class LatestSnapshot(RestartableQuery):
    """Maintains the report with the highest ``rank_by`` values (nulls lowest) and a ``report_count`` per ``key``.

    Key cardinality is unbounded, so keys are kept in the output table rather than in Spark's state store. Each batch
    is pre-aggregated to one row per key before the shuffle.
    """

    def __init__(
        self, stream_df: DataFrame, folder: str, key: str, rank_by: Sequence[str]
    ):
        super().__init__(stream_df, folder)
        self._key = key
        self._ranked = [
            *rank_by,
            *(name for name in stream_df.columns if name not in (key, *rank_by)),
        ]
        self._reports = stream_df.withColumn("report_count", lit(1).cast("bigint"))
        self._table = UpsertTable(
            BatchTable(self._spark, self._output, self._reports.schema), self._winners
        )

    def _writer(self) -> DataStreamWriter:
        return self._reports.writeStream.foreachBatch(self._table.upsert)

    def read(self) -> DataFrame:
        return self._table.read()

    def deliver(self, stem: str, target: str, run_time: datetime) -> DataFrame:
        """Deliver the current snapshot as a single bundle and return the manifest."""
        self.claim_run(run_time)
        return deliver_rows(self.read(), stem, target, run_time)

    def _winners(self, reports_df: DataFrame) -> DataFrame:
        latest_df = reports_df.groupBy(self._key).agg(
            F.max(struct(*self._ranked)).alias("winner"),
            F.sum("report_count").alias("report_count"),
        )
        return latest_df.select("*", "winner.*").select(*self._reports.columns)
