"""Base class for running this package's streaming queries."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedwright import storage
from feedwright.errors import DeliveryError
from feedwright.formats import bundle
from feedwright.session import qualify_path


class RestartableQuery(ABC):
    """A streaming query that stores its checkpoint and output under ``folder``."""

    def __init__(self, stream_df: DataFrame, folder: str):
        self._spark = stream_df.sparkSession
        folder = qualify_path(self._spark, folder)
        self._checkpoint = storage.join(folder, "checkpoint")
        self._output = storage.join(folder, "output")
        self._runs = storage.join(folder, "runs")

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured, but no trigger or checkpoint location."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Keep processing new input until the returned query is stopped."""
        return (
            self._writer()
            .trigger(processingTime=interval)
            .start(checkpointLocation=self._checkpoint)
        )

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self._writer().trigger(availableNow=True).start(
            checkpointLocation=self._checkpoint
        ).awaitTermination()

    def claim_run(self, run_time: datetime) -> None:
        """Record the last committed batch ID for ``run_time`` before delivering that run.

        A bundle marked complete is never overwritten, so a run can be retried only if no new batch has been committed.
        """
        commit_files = (
            entry.name
            for entry in storage.list_folder(storage.join(self._checkpoint, "commits"))
        )
        last_batch_id = str(
            max(map(int, filter(str.isdigit, commit_files)), default=-1)
        )
        run_file = storage.join(self._runs, bundle.format_run_stamp(run_time))
        if not storage.is_file(run_file):
            storage.write_text(run_file, last_batch_id, drafts=self._runs)
        elif storage.read_text(run_file) != last_batch_id:
            raise DeliveryError(
                f"rows have come since run {bundle.format_run_stamp(run_time)}; give them a new run time"
            )
