"""Exceptions raised by the library."""

from pyspark.sql import DataFrame


class FeedError(Exception):
    """Base class for all feedwright errors."""


class SpecError(FeedError):
    """The feed configuration is invalid, or references a feed or slice that does not exist."""


class QueryError(FeedError):
    """A slice's SQL is missing, is not a query, or fails."""


class ColumnError(FeedError):
    """A result has columns that cannot be serialized as delimited text."""


class BundleError(FeedError):
    """Stored files are incomplete, corrupt, or inconsistent with their metadata."""


class NoInputError(BundleError):
    """A step cannot find the output of the previous step."""


class DeliveryError(FeedError):
    """At least one slice of a run was not delivered.

    If the run completed, ``manifest`` holds the status of every slice and ``failure_count`` the number that failed.
    """

    def __init__(
        self,
        message: str,
        manifest: DataFrame | None = None,
        failure_count: int | None = None,
    ):
        super().__init__(message)
        self.manifest = manifest
        self.failure_count = failure_count
