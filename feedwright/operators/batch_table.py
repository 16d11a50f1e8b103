"""Parquet tables with atomic commits, for loads that may be interrupted and retried.

Each batch is written to a new folder and becomes visible once its empty commit file exists. Nothing is rewritten
in place, so readers always see the last committed state. A table supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.frames import as_schema, create_local_df
from feedwright.functions.columns import named
from feedwright.session import qualify_path

_APPEND, _REPLACE = "append", "replace"


class _Commit(NamedTuple):
    batch_no: int
    mode: str
    attempt: str

    @property
    def name(self) -> str:
        return f"{self.batch_no:08d}-{self.mode}-{self.attempt}"


class BatchTable:
    """A table of numbered batches. Recommitting a batch number is a no-op, so replays are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._schema = as_schema(schema)
        self._partition_by = list(partition_by)

    def last_batch_no(self) -> int:
        """Return the highest committed batch number, or -1 for a new table."""
        return max((commit.batch_no for commit in self._commits()), default=-1)

    def live_batch_nos(self) -> list[int]:
        """Return the batch numbers in the current snapshot: the latest replace and all later appends."""
        return [commit.batch_no for commit in self._live(self._commits())]

    def read(self, batch_nos: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given batches. Later commits do not change the result."""
        selected_batch_nos = set(
            self.live_batch_nos() if batch_nos is None else batch_nos
        )
        folders = [
            self._data(commit)
            for commit in self._commits()
            if commit.batch_no in selected_batch_nos
        ]
        if not folders:
            return create_local_df(self._spark, [], self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .option("basePath", self._folder)
            .parquet(*folders)
        )
        return df.select(*map(named, self._schema.names))

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        self._commit(df, batch_no, _APPEND)

    def replace(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(df, batch_no, _REPLACE)

    def superseded_folders(self) -> list[str]:
        """Return the folders that predate the current snapshot. Callers may expire them once old readers have finished."""
        commits = self._commits()
        return [
            self._data(commit)
            for commit in commits[: len(commits) - len(self._live(commits))]
        ]

    def _commit(self, df: DataFrame, batch_no: int | None, mode: str) -> None:
        next_batch_no = self.last_batch_no() + 1
        commit = _Commit(
            next_batch_no if batch_no is None else batch_no, mode, uuid4().hex
        )
        if commit.batch_no >= next_batch_no:
            writer = df.select(*map(named, self._schema.names)).write
            writer.partitionBy(self._partition_by).parquet(self._data(commit))
            storage.with_retries(
                lambda: storage.write(
                    storage.join(self._folder, "_commits", commit.name), []
                )
            )

    def _commits(self) -> list[_Commit]:
        name_parts = (
            entry.name.split("-")
            for entry in storage.list_folder(storage.join(self._folder, "_commits"))
        )
        return sorted(
            _Commit(int(batch_no), mode, attempt)
            for batch_no, mode, attempt in name_parts
        )

    def _data(self, commit: _Commit) -> str:
        return storage.join(self._folder, f"commit_id={commit.name}")

    @staticmethod
    def _live(commits: list[_Commit]) -> list[_Commit]:
        return commits[
            max(
                (
                    index
                    for index, commit in enumerate(commits)
                    if commit.mode == _REPLACE
                ),
                default=0,
            ) :
        ]


def store_report(report: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` as the latest snapshot of the table in ``folder`` and read it back. Older snapshots are retained."""
    table = BatchTable(report.sparkSession, folder, report.schema)
    table.replace(report)
    return table.read()


class UpsertTable:
    """A table with one row per key. ``combine`` must reduce each key's rows to one, regardless of their order.

    Changes are appended and merged on read, and the table is compacted when it would exceed ``max_batches``.
    This avoids a full rewrite for each small upsert; with ``max_batches=1``, every upsert rewrites the table.
    """

    def __init__(
        self,
        batches: BatchTable,
        combine: Callable[[DataFrame], DataFrame],
        max_batches: int = 8,
    ):
        self._batches = batches
        self._combine = combine
        self._max_batches = max_batches

    def read(self) -> DataFrame:
        live_batch_nos = self._batches.live_batch_nos()
        df = self._batches.read(live_batch_nos)
        return self._combine(df) if len(live_batch_nos) > 1 else df

    def upsert(self, changes: DataFrame, batch_no: int | None = None) -> None:
        if len(self._batches.live_batch_nos()) < self._max_batches:
            self._batches.append(self._combine(changes), batch_no)
        else:
            self._batches.replace(
                self._combine(changes.unionByName(self._batches.read())), batch_no
            )
