"""Incremental feeds, which deliver only the rows added since their last successful run."""

import json
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feedwright import storage
from feedwright.errors import SpecError
from feedwright.formats import bundle
from feedwright.operators.sealing import BeforeFileHook
from feedwright.plans.export import export_feeds
from feedwright.plans.spec import FeedSpec
from feedwright.session import qualify_path

_BEGUN, _FINISHED = ".begun", ".finished"


@dataclass(frozen=True)
class IncrementalRun:
    """The time range a run covers, and whether it has been fully delivered."""

    since: datetime | None
    until: datetime
    finished: bool = False


class IncrementalFeed:
    """A feed whose SQL filters rows by the parameters ``:since`` (null on the first run) and ``:until``.

    Each run writes a state file to ``state_folder`` before it starts, and another after its markers are written. The
    next run first completes any unfinished run under its original run timestamp, so no rows are lost or duplicated
    regardless of where it was interrupted.
    """

    def __init__(self, spark: SparkSession, feed: FeedSpec, state_folder: str):
        self._spark, self._feed = spark, feed
        self._notes = storage.join(qualify_path(spark, state_folder), feed.name)

    def last_run(self) -> IncrementalRun | None:
        state_files = {entry.location for entry in storage.list_folder(self._notes)}
        latest_start_file = max(
            (path for path in state_files if path.endswith(_BEGUN)), default=None
        )
        if latest_start_file is None:
            return None
        bounds = json.loads(storage.read_text(latest_start_file))
        since, until = (
            bounds[name] and datetime.fromisoformat(bounds[name])
            for name in ("since", "until")
        )
        return IncrementalRun(
            since,
            until,
            finished=latest_start_file.removesuffix(_BEGUN) + _FINISHED in state_files,
        )

    def run(
        self, run_time: datetime, before_file: BeforeFileHook | None = None
    ) -> DataFrame:
        """Deliver the rows up to ``run_time`` and return the manifest. A naive ``run_time`` is treated as UTC."""
        run_time = (
            run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)
        )
        last_run = self.last_run()
        if last_run is None:
            pending_runs = [IncrementalRun(None, run_time)]
        elif run_time == last_run.until:
            pending_runs = [last_run]
        elif run_time < last_run.until or bundle.format_run_stamp(
            run_time
        ) <= bundle.format_run_stamp(last_run.until):
            raise SpecError(
                f"feed {self._feed.name} has run at {last_run.until}; a new run needs a later minute"
            )
        else:
            pending_runs = [
                run
                for run in (last_run, IncrementalRun(last_run.until, run_time))
                if not run.finished
            ]
        return reduce(
            DataFrame.union, [self._deliver(run, before_file) for run in pending_runs]
        )

    def _deliver(
        self, run: IncrementalRun, before_file: BeforeFileHook | None
    ) -> DataFrame:
        # ISO 8601 strings with a UTC offset are unambiguous regardless of the session time zone.
        bounds = {
            "since": run.since and run.since.isoformat(),
            "until": run.until.isoformat(),
        }
        self._note(run, _BEGUN, json.dumps(bounds))
        manifest_df = export_feeds(
            self._spark,
            [self._feed],
            run.until,
            parameters=bounds,
            before_file=before_file,
        )
        self._note(run, _FINISHED, "")
        return manifest_df

    def _note(self, run: IncrementalRun, suffix: str, text: str) -> None:
        state_file = storage.join(self._notes, f"{run.until:%Y%m%d%H%M}{suffix}")
        if not storage.is_file(state_file):
            storage.with_retries(
                lambda: storage.write_text(state_file, text, drafts=self._notes)
            )
