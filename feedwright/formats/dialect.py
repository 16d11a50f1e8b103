"""Delimited text dialects supported for feeds."""

from dataclasses import dataclass

# Characters trimmed from both ends of a string: U+0000 through U+0020 (space).
TRIM_CHARS = "".join(map(chr, range(0x21)))

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
LEGACY_ZONELESS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


@dataclass(frozen=True)
class Dialect:
    """Options for serializing rows as delimited text.

    The standard dialect escapes quotes by doubling them. The ``legacy`` dialect, kept for receivers that depend on it,
    escapes them with NUL, writes TIMESTAMP_NTZ values with milliseconds, and omits empty rows in single-column
    feeds. ``time_zone`` applies only to time-zone-aware timestamps; the session time zone is ignored.
    """

    delimiter: str = "|"
    legacy: bool = False
    time_zone: str = "UTC"

    def csv_options(self) -> dict[str, str]:
        """Return the Spark CSV writer options for this dialect."""
        return {
            "sep": self.delimiter.replace("\\", "\\\\"),
            "escape": "" if self.legacy else '"',
            "emptyValue": "",
            "timeZone": self.time_zone,
            "timestampFormat": TIMESTAMP_FORMAT,
            "timestampNTZFormat": (
                LEGACY_ZONELESS_FORMAT if self.legacy else TIMESTAMP_FORMAT
            ),
        }


STANDARD_DIALECT = Dialect()

# For reading folders that mix both dialects: a NUL before a quote is treated as the legacy escape.
LEGACY_DIALECT = Dialect(legacy=True)
