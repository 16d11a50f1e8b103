"""Delivers staged folders as bundles: one Spark job computes counts for all part files and then writes all bundles.

The input has one *delivery request* row per bundle. The output, the *manifest*, records the outcome of each request.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from feedwright import storage
from feedwright.errors import BundleError, DeliveryError, FeedError, SpecError
from feedwright.formats import bundle, members
from feedwright.formats.dialect import Dialect
from feedwright.formats.text import Counts, Tally
from feedwright.frames import Fields, flat_map_rows
from feedwright.functions.encoding import format_header
from feedwright.operators.sealing import (
    BeforeFileHook,
    BundleBuilder,
    list_staged_parts,
    write_bundle,
)
from feedwright.session import checkpoint, scratch_folder
from feedwright.sources.bundles import StoredBundle
from feedwright.sources.gzipped import COUNT_COLUMNS, count_file

DELIVERED = "delivered"
KEPT = "kept"
EMPTY = "empty"
INCOMPLETE = "incomplete"
FAILED = "failed"

# A request's records come from its staged folder or its list of part files. With neither, the request is empty.
DELIVERY_REQUEST_COLUMNS = (
    "stem string, target string, staged string, parts array<string>, business_date string, allow_empty boolean,"
    " fail_on_empty boolean, header string, ddl string, delimiter string, legacy boolean"
)
_REQUEST_ONLY_COLUMNS = "staged parts business_date allow_empty fail_on_empty header ddl delimiter legacy".split()
CONTROL_COLUMNS = (
    "data_filename string, data_total_records bigint, run_rk string, aws_insert_ts string, snap_dt string,"
    " business_date string, checksum string"
)
_RESULT_COLUMNS = f"base string, status string, error string, {CONTROL_COLUMNS}, row_count bigint, plain_bytes bigint"

_log = logging.getLogger(__name__)


def result_columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def layout_fields(
    schema: StructType,
    dialect: Dialect,
    ddl_columns: Sequence[tuple[str, str]] | None = None,
) -> dict[str, str | bool]:
    """Return the delivery request fields derived from a slice's schema and dialect."""
    return dict(
        header=format_header(schema, dialect),
        ddl=bundle.format_ddl(ddl_columns or result_columns(schema), dialect.delimiter),
        delimiter=dialect.delimiter,
        legacy=dialect.legacy,
    )


def build_delivery_requests(
    locations: DataFrame,
    schema: StructType,
    dialect: Dialect,
    business_date: Column | None = None,
) -> DataFrame:
    """Build delivery requests from rows of ``stem``, ``staged`` and ``target``, for slices that share one layout."""
    layout = {
        name: lit(value) for name, value in layout_fields(schema, dialect).items()
    }
    date_col = lit(business_date).cast("string")
    null_parts = lit(None).cast("array<string>")
    empty_policy = dict.fromkeys(("allow_empty", "fail_on_empty"), lit(False))
    return locations.withColumns(
        {**layout, **empty_policy, "parts": null_parts, "business_date": date_col}
    )


def deliver(
    requests: DataFrame, run_time: datetime, before_file: BeforeFileHook | None = None
) -> DataFrame:
    """Execute the requests eagerly and return the manifest. Columns not in DELIVERY_REQUEST_COLUMNS are passed through.

    The status of a request is one of:

    - ``delivered``: its four files were written, overwriting any left by an incomplete attempt.
    - ``kept``: its marker file already existed. Consumers may be reading the bundle, so it is validated but never
      rewritten. This also makes it safe to retry a lost task or a whole run.
    - ``empty``: nothing was staged, and nothing is written unless ``allow_empty`` is set. With ``fail_on_empty``,
      an ``error`` is also recorded.
    - ``failed``: see ``error``. Other requests are still processed.

    Control fields are read back from the target. ``before_file`` is called in the task with each file's name just
    before it is written; raising an exception from it aborts that bundle at that point.
    """
    with scratch_folder(requests.sparkSession, "work") as temp_folder:

        def process_request(request: Fields) -> Iterator[Fields]:
            stored = StoredBundle(
                request["target"],
                bundle.build_base_name(request["stem"], run_time),
                request["delimiter"],
            )
            try:
                result = _deliver_slice(
                    request, stored, run_time, temp_folder, before_file
                )
            except (FeedError, OSError) as error:
                result = {"status": FAILED, "error": str(error)}
            yield {"base": stored.base, **result}

        counted_df = _with_part_counts(requests, run_time)
        return checkpoint(
            flat_map_rows(
                counted_df,
                process_request,
                _RESULT_COLUMNS,
                dropped=_REQUEST_ONLY_COLUMNS,
            )
        )


def is_delivered() -> Column:
    """Return whether a manifest row's bundle is complete in its target."""
    return col("status").isin(DELIVERED, KEPT)


def require_success(manifest: DataFrame) -> DataFrame:
    """Return the manifest, or raise DeliveryError with the manifest and every failed slice if any row has an ``error``.

    Empty or incomplete slices that were skipped without an error are only logged.
    """
    undelivered_df = manifest.filter(
        col("error").isNotNull() | col("status").isin(EMPTY, INCOMPLETE)
    )
    failures, skipped_by_status = [], defaultdict(set)
    for stem, status, error in undelivered_df.select(
        "stem", "status", "error"
    ).collect():
        if error is None:
            skipped_by_status[status].add(stem)
        else:
            failures.append(f"{stem}: {status}, {error}")
    for status, stems in skipped_by_status.items():
        _log.warning("Withheld as %s: %s", status, ", ".join(sorted(stems)))
    if failures:
        raise DeliveryError(
            f"{len(failures)} not delivered. {'; '.join(sorted(failures))}",
            manifest,
            len(failures),
        )
    return manifest


def _with_part_counts(requests: DataFrame, run_time: datetime) -> DataFrame:
    """Replace ``parts`` with each part file's ``path`` and ``counts``, or its error (``fault``), computed on all cores.

    A request with no parts, or whose marker file already exists, gets one entry with a null path. Parts are distributed
    round-robin from their request's source partition and then shuffled back. A row's partition therefore depends on no
    other row, so a task retried after some markers have been written cannot affect the other requests.
    """

    def list_parts(request: Fields) -> list[Fields]:
        try:
            if StoredBundle(
                request["target"], bundle.build_base_name(request["stem"], run_time)
            ).has(bundle.MARKER):
                return [{"place": 0}]
            paths = (
                [part.location for part in list_staged_parts(request["staged"])]
                if request["staged"]
                else request["parts"]
            )
        except (FeedError, OSError) as error:
            return [{"place": 0, "fault": str(error)}]
        return [
            dict(place=index, path=path) for index, path in enumerate(paths or [None])
        ]

    def count_part(part: Fields) -> Iterator[Fields]:
        try:
            counts = (
                count_file(part, part["legacy"])._asdict() if part["path"] else None
            )
            yield {"counts": counts, "fault": part["fault"]}
        except (FeedError, OSError) as error:
            yield {"fault": str(error)}

    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    tagged_df = requests.withColumn("home", spark_partition_id())
    parts_df = flat_map_rows(
        tagged_df, list_parts, "place int, path string, fault string", dropped=["parts"]
    )
    repartitioned_df = parts_df.repartitionById(
        num_partitions, col("home") + col("place")
    )
    counted_df = flat_map_rows(
        repartitioned_df,
        count_part,
        f"counts struct<{COUNT_COLUMNS}>, fault string",
        dropped=["fault"],
    )
    parts = sort_array(collect_list(struct("place", "path", "counts", "fault"))).alias(
        "parts"
    )
    return (
        counted_df.repartitionById(num_partitions, "home")
        .groupBy(*tagged_df.drop("parts").columns)
        .agg(parts)
        .drop("home")
    )


def _deliver_slice(
    request: Fields,
    stored: StoredBundle,
    run_time: datetime,
    temp_folder: str,
    before_file: BeforeFileHook | None,
) -> Fields:
    if not storage.is_plain_name(request["stem"]):
        raise SpecError(f"{request['stem']!r} cannot begin a file name")
    if part_error := next(
        filter(None, (part["fault"] for part in request["parts"])), None
    ):
        raise BundleError(part_error)
    if stored.has(bundle.MARKER):
        stored.require_complete()
        tally = Tally()
        decompressed = members.inflate(storage.read_chunks(stored.path(bundle.DATA)))
        counts = Counts.of(
            map(tally.add, members.prefetch(decompressed)), request["legacy"]
        )
        status, checksum = KEPT, tally.checksum
    else:
        parts = [
            (part["path"], Counts(**part["counts"]))
            for part in request["parts"]
            if part["path"]
        ]
        if not (
            request["allow_empty"] or any(counts.plain_bytes for _, counts in parts)
        ):
            return {
                "status": EMPTY,
                "row_count": 0,
                "error": "it has no records" if request["fail_on_empty"] else None,
            }
        builder = BundleBuilder(request, parts, stored.base, run_time)
        write_bundle(stored, builder.content, temp_folder, before_file)
        status, counts, checksum = DELIVERED, builder.counts, builder.checksum
    control = stored.matching_control(counts.line_count, checksum)
    return {
        "status": status,
        **control,
        "row_count": counts.record_count - 1,
        "plain_bytes": counts.plain_bytes,
    }
