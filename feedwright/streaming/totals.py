"""Streaming aggregation of hourly control totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, max_by, struct, window
from pyspark.sql.streaming import DataStreamWriter

from feedwright.frames import force_evaluation
from feedwright.operators.batch_table import BatchTable, UpsertTable
from feedwright.streaming.running import RestartableQuery


class HourlyTotals(RestartableQuery):
    """Aggregates ``measures`` by ``keys`` and the ``hour_start`` (UTC) of ``time_col``, skipping null timestamps.

    Spark's state store holds one row per hour and key, so it grows with the time range rather than the data volume.
    Each batch upserts only the totals it changed.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        time_col: str,
        keys: Sequence[str],
        measures: Sequence[Column],
    ):
        super().__init__(stream_df, folder)
        self._keys = ["hour_start", *keys]
        hourly_df = stream_df.withColumn("hour_start", window(time_col, "1 hour").start)
        self._totals = hourly_df.groupBy(*self._keys).agg(*measures)
        self._batches = BatchTable(
            self._spark, self._output, self._stamped(self._totals, 0).schema
        )
        self._table = UpsertTable(self._batches, self._newest)

    def _writer(self) -> DataStreamWriter:
        return self._totals.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id > self._batches.last_batch_no():
            self._table.upsert(self._stamped(updates_df, batch_id), batch_id)
        else:
            # A replayed batch must still be computed, or Spark would not update its state.
            force_evaluation(updates_df)

    def read(self) -> DataFrame:
        return self._table.read().select(*self._totals.columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        measures = struct(*(name for name in df.columns if name not in self._keys))
        return (
            df.groupBy(*self._keys)
            .agg(max_by(measures, "batch_no").alias("row"))
            .select(*self._keys, "row.*")
        )

    @staticmethod
    def _stamped(totals_df: DataFrame, batch_id: int) -> DataFrame:
        return totals_df.withColumn("batch_no", lit(batch_id).cast("bigint"))
