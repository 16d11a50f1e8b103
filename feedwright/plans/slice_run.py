"""Run one slice of a configured feed, from executing its SQL to building its delivery requests."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedwright import storage
from feedwright.errors import BundleError
from feedwright.formats import bundle, members
from feedwright.frames import Fields
from feedwright.functions.encoding import validate_columns
from feedwright.operators.delivery import layout_fields
from feedwright.operators.sealing import list_staged_parts
from feedwright.operators.staging import stage_rows
from feedwright.plans.spec import FeedSpec, Slice
from feedwright.session import qualify_path
from feedwright.sources.bundles import StoredBundle
from feedwright.sources.catalog import run_query, scan_table, table_columns


@dataclass(frozen=True)
class SliceRun:
    """Stages a slice and builds its delivery requests.

    ``target`` is where the bundle is sealed: either its final destination or a work folder.

    If the feed sets ``volume_bytes``, part files are limited to half that size uncompressed. Consecutive parts are
    grouped into volumes, each a bundle whose data file stays within the limit. Volumes need no shuffle and are sealed
    in parallel, so use them for tables too large for a single task.
    """

    spark: SparkSession
    feed: FeedSpec
    part: Slice
    run_time: datetime

    @property
    def staged(self) -> str:
        return qualify_path(
            self.spark, self.feed.staging_folder(self.part, self.run_time)
        )

    def claimed_places(self) -> list[str]:
        """Return the output paths of a valid slice. Two feeds sharing a path would deliver each other's rows."""
        if self.feed.problem(self.part):
            return []
        base = bundle.build_base_name(self.part.stem, self.run_time)
        return [
            self.feed.staging_folder(self.part, self.run_time),
            storage.join(self.feed.feed_location, base),
        ]

    def is_staged(self) -> bool:
        """Return whether the staging folder holds a completed write from this run, not another run on the same date."""
        return storage.is_file(self._staged_note)

    def stage(self, target: str, parameters: Mapping[str, Any] | None = None) -> Fields:
        """Validate the slice, stage it unless an earlier attempt's output is reusable, and return its header and DDL."""
        feed = self.feed
        feed.require_usable(self.part)
        df = self._select(parameters)
        validate_columns(df.schema, feed.text_dialect)
        ddl_columns = (
            table_columns(self.spark, feed.feed_table_db, feed.table_name)
            if feed.ddl_from == "table"
            else None
        )
        if self._needs_staging(qualify_path(self.spark, target)):
            max_part_bytes = feed.volume_bytes and max(feed.volume_bytes // 2, 1)
            stage_rows(
                df, self.staged, feed.text_dialect, feed.order_by, max_part_bytes
            )
            storage.with_retries(lambda: storage.write(self._staged_note, []))
        return layout_fields(df.schema, feed.text_dialect, ddl_columns)

    def orders(self, target: str, layout: Fields) -> list[dict[str, Any]]:
        empty_policy = dict(
            allow_empty=self.feed.allow_empty, fail_on_empty=self.feed.fail_on_empty
        )
        request = dict(
            layout,
            stem=self.part.stem,
            target=qualify_path(self.spark, target),
            **empty_policy,
        )
        if self.feed.volume_bytes is None:
            return [request | {"staged": self.staged}]
        volumes = self._volumes(layout["header"])
        return [
            request
            | {
                "stem": bundle.build_volume_stem(self.part.stem, number, len(volumes)),
                "parts": parts,
            }
            for number, parts in enumerate(volumes, 1)
        ]

    @property
    def _staged_note(self) -> str:
        return storage.join(
            self.staged, f"_run_{bundle.format_run_stamp(self.run_time)}"
        )

    def _select(self, parameters: Mapping[str, Any] | None) -> DataFrame:
        if self.feed.queries:
            return run_query(self.spark, self.part.sql, parameters)
        return scan_table(self.spark, self.feed.feed_table_db, self.feed.table_name)

    def _needs_staging(self, target: str) -> bool:
        """Return whether to stage the slice. All volumes must come from one write, so restarts reuse their parts."""
        if self.feed.volume_bytes is None:
            return not StoredBundle(
                target, bundle.build_base_name(self.part.stem, self.run_time)
            ).has(bundle.MARKER)
        if self.is_staged():
            return False
        file_names = (entry.name for entry in storage.list_folder(target))
        if bundle.parse_marker_volume_counts(file_names, self.part.stem, self.run_time):
            raise BundleError(
                f"volumes of {self.part.stem} are delivered but their parts are gone; start a new run"
            )
        return True

    def _volumes(self, header: str) -> list[list[str]]:
        """Group the part files into volumes, reserving space in each data file for the header and index."""
        capacity_bytes = self.feed.volume_bytes - sum(
            map(len, members.deflate([f"{header}\n".encode()]))
        )
        volumes, used_bytes = [[]], 0
        for part in list_staged_parts(self.staged):
            if part.size > members.EMPTY_MEMBER_BYTES:
                if (
                    volumes[-1]
                    and used_bytes
                    + part.size
                    + members.max_index_bytes(len(volumes[-1]) + 1)
                    > capacity_bytes
                ):
                    volumes.append([])
                    used_bytes = 0
                volumes[-1].append(part.location)
                used_bytes += part.size
        return volumes
