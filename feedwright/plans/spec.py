"""Feed specifications: source table, slices, output format and destination."""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Any

from feedwright import storage
from feedwright.errors import QueryError, SpecError
from feedwright.formats.dialect import Dialect

# Slice id used when a feed has no SQL and exports its whole table.
WHOLE_TABLE = "FEED_TBL"

MISSING_VALUE = "missing_value"
DUPLICATE_STEM = "duplicate_stem"
MISSING_SQL = "missing_sql"
UNFILLED_PLACEHOLDER = "unfilled_placeholder"
BAD_DELIMITER = "bad_delimiter"
BAD_NAME = "bad_name"

REQUIRED_SETTINGS = (
    "tmp_location",
    "feed_location",
    "feed_table_db",
    "table_name",
    "delimiter",
)
TEMPLATED_SETTINGS = ("tmp_location", "feed_location", "feed_table_db", "table_name")
_ALLOWED_VALUES = {
    "dialect": ("standard", "legacy"),
    "ddl_from": ("result", "table"),
    "allow_empty": (False, True),
    "fail_on_empty": (False, True),
}
_OPTIONAL_SETTINGS = (*_ALLOWED_VALUES, "time_zone", "order_by", "volume_bytes")
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class Slice:
    """A named query within a feed. ``stem`` is the prefix of its output file names."""

    slice_id: str
    stem: str
    sql: str | None = None


@dataclass(frozen=True)
class FeedSpec:
    """The configuration of one feed. Field names match the configuration keys; see the README.

    A spec can be constructed with missing values, so that a run can report the error and continue with other feeds.
    """

    name: str
    tmp_location: str | None
    feed_location: str | None
    feed_table_db: str | None
    table_name: str | None
    delimiter: str | None
    queries: tuple[Slice, ...] = ()
    dialect: str = "standard"
    time_zone: str = "UTC"
    ddl_from: str = "result"
    allow_empty: bool = False
    fail_on_empty: bool = False
    order_by: tuple[str, ...] = ()
    volume_bytes: int | None = None

    def __post_init__(self) -> None:
        for setting, choices in _ALLOWED_VALUES.items():
            if getattr(self, setting) not in choices:
                raise SpecError(
                    f"{setting} of feed {self.name} must be one of {choices}"
                )
        if self.volume_bytes is not None and not (
            isinstance(self.volume_bytes, int) and self.volume_bytes > 0
        ):
            raise SpecError(
                f"volume_bytes of feed {self.name} must be a positive whole number"
            )

    @classmethod
    def from_mapping(
        cls,
        name: str,
        settings: Mapping[str, Any],
        variables: Mapping[str, str] | None = None,
    ) -> "FeedSpec":
        """Parse a feed's configuration entry, substituting ``{variables}`` in its database, table and locations."""
        unknown_keys = set(settings) - {*REQUIRED_SETTINGS, *_OPTIONAL_SETTINGS, "sqls"}
        if unknown_keys:
            raise SpecError(
                f"feed {name} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        values = dict.fromkeys(REQUIRED_SETTINGS) | dict(settings)
        for setting in TEMPLATED_SETTINGS:
            values[setting] = values[setting] and _render_template(
                values[setting], {"ENV": "", **(variables or {})}
            )
        stems_by_id = values.pop("sqls", None) or {}
        if not all(
            isinstance(stems, Mapping) and stems for stems in stems_by_id.values()
        ):
            raise SpecError(
                f"each slice id of feed {name} must map at least one stem to its SQL"
            )
        queries = [
            Slice(str(key), str(stem), sql)
            for key, stems in stems_by_id.items()
            for stem, sql in stems.items()
        ]
        order_by = values.pop("order_by", None) or ()
        order_by = (order_by,) if isinstance(order_by, str) else tuple(order_by)
        return cls(name, **values, queries=tuple(queries), order_by=order_by)

    @property
    def text_dialect(self) -> Dialect:
        return Dialect(self.delimiter, self.dialect == "legacy", self.time_zone)

    def slices(self, slice_id: str | None = None) -> list[Slice]:
        """Return the feed's slices, optionally filtered by id. A feed without SQL has a single whole-table slice."""
        all_slices = self.queries or [Slice(WHOLE_TABLE, self.table_name)]
        selected = [
            slice_spec
            for slice_spec in all_slices
            if slice_id in (None, slice_spec.slice_id)
        ]
        if not selected:
            raise SpecError(f"feed {self.name} has no slice {slice_id!r}")
        return selected

    def problem(self, slice_spec: Slice) -> str | None:
        """Return the first validation error code for a slice, or None. Only the configuration is checked."""
        if not all(getattr(self, setting) for setting in REQUIRED_SETTINGS):
            return MISSING_VALUE
        if self._stem_counts[slice_spec.stem] > 1:
            return DUPLICATE_STEM
        if self.queries and slice_spec.sql is None:
            return MISSING_SQL
        if any(
            _PLACEHOLDER.search(getattr(self, setting))
            for setting in TEMPLATED_SETTINGS
        ):
            return UNFILLED_PLACEHOLDER
        if re.search(r'["\r\n\x00]', self.delimiter):
            return BAD_DELIMITER
        has_path_traversal = ".." in f"{self.tmp_location}/{self.feed_location}".split(
            "/"
        )
        if has_path_traversal or not all(
            map(storage.is_plain_name, (slice_spec.slice_id, slice_spec.stem))
        ):
            return BAD_NAME
        return None

    def require_usable(self, slice_spec: Slice) -> None:
        """Validate a slice, raising QueryError for missing SQL and SpecError for any other configuration error."""
        error_code = self.problem(slice_spec)
        if error_code:
            raise (QueryError if error_code == MISSING_SQL else SpecError)(
                f"{error_code} in feed {self.name}"
            )

    def staging_folder(self, slice_spec: Slice, run_time: datetime) -> str:
        """Return a slice's staging folder. Runs on the same date share it, each overwriting the previous output."""
        parents = [slice_spec.slice_id] if self.queries else []
        return storage.join(
            self.tmp_location, *parents, f"{slice_spec.stem}_{run_time:%Y%m%d}"
        )

    def placed_under(self, root: str) -> "FeedSpec":
        """Return a copy of the feed with its locations resolved relative to, and confined to, ``root``."""

        def prepend_root(location: str | None) -> str | None:
            return location and f"{root.rstrip('/')}/{location.strip('/')}"

        return replace(
            self,
            tmp_location=prepend_root(self.tmp_location),
            feed_location=prepend_root(self.feed_location),
        )

    @cached_property
    def _stem_counts(self) -> Counter:
        return Counter(slice_spec.stem for slice_spec in self.queries)


def _render_template(template: str, variables: Mapping[str, str]) -> str:
    return _PLACEHOLDER.sub(lambda match: variables.get(match[1], match[0]), template)
