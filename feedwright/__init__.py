"""Export tables and SQL results as validated, delimited feeds with Spark, and verify and load such feeds."""

import sys

from pyspark import cloudpickle

from feedwright.errors import (
    BundleError,
    ColumnError,
    DeliveryError,
    FeedError,
    NoInputError,
    QueryError,
    SpecError,
)
from feedwright.formats.dialect import Dialect
from feedwright.operators.slicing import (
    assign,
    encode_slices,
    fan_out,
    split_into_volumes,
)
from feedwright.operators.work_files import reconcile_folders
from feedwright.plans.bulk import (
    deliver_changed_slices,
    deliver_missing_slices,
    deliver_rows,
    deliver_slices,
)
from feedwright.plans.config import parse_config, read_config
from feedwright.plans.export import export_feeds
from feedwright.plans.incremental import IncrementalFeed
from feedwright.plans.spec import FeedSpec, Slice
from feedwright.plans.steps import ExportSteps
from feedwright.session import build_session
from feedwright.sources.bundles import read_bundle, read_volumes
from feedwright.sources.files import read_folder

__all__ = [
    "BundleError",
    "ColumnError",
    "DeliveryError",
    "Dialect",
    "ExportSteps",
    "FeedError",
    "FeedSpec",
    "IncrementalFeed",
    "NoInputError",
    "QueryError",
    "Slice",
    "SpecError",
    "assign",
    "build_session",
    "deliver_changed_slices",
    "deliver_missing_slices",
    "deliver_rows",
    "deliver_slices",
    "encode_slices",
    "export_feeds",
    "fan_out",
    "parse_config",
    "read_bundle",
    "read_config",
    "read_folder",
    "read_volumes",
    "reconcile_folders",
    "split_into_volumes",
]

# Pickle the helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
