"""Incremental staging of slices, to minimize the work left at bundle delivery time."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedwright.formats.dialect import STANDARD_DIALECT, Dialect
from feedwright.operators.ordering import range_sort
from feedwright.operators.slicing import EncodedSlices, fan_out, render
from feedwright.plans.bulk import deliver_slices
from feedwright.streaming.running import RestartableQuery


class StreamedSlices(RestartableQuery):
    """Appends each batch's encoded records to Spark's exactly-once file sink, partitioned by slice."""

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        conditions: Mapping[str, Column],
        order_by: Sequence[str],
        dialect: Dialect = STANDARD_DIALECT,
    ):
        super().__init__(stream_df, folder)
        self._slices = render(fan_out(stream_df, conditions), dialect, keys=order_by)

    def _writer(self) -> DataStreamWriter:
        return (
            self._slices.records.writeStream.format("parquet")
            .partitionBy("stem")
            .option("path", self._output)
        )

    def deliver(self, target: str, run_time: datetime) -> DataFrame:
        """Deliver the staged records as the same bundles a sorted batch run would produce, and return the manifest."""
        self.claim_run(run_time)
        records_df = self._slices.records
        staged_df = (
            self._spark.read.schema(records_df.schema)
            .parquet(self._output)
            .select(*records_df.columns)
        )
        return deliver_slices(
            EncodedSlices(
                range_sort(staged_df), self._slices.schema, self._slices.dialect
            ),
            target,
            run_time,
        )
