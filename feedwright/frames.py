"""DataFrame utilities for workloads where each row represents a file or bundle rather than a record."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
BATCH_ROWS = 10_000
TASKS_PER_CORE = 2

Fields = Mapping[str, Any]


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Iterable[Fields], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Missing fields become null."""
    schema = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_task_df(
    spark: SparkSession, rows: Iterable[Fields], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of expensive work items, such as bundles to package or file splits to read.

    Each row gets its own task, up to TASKS_PER_CORE tasks per core. The optimizer has no size statistics for the
    DataFrame, so it never mistakes data derived from these few rows for a table small enough to broadcast.
    """
    rows, sc = list(rows), spark.sparkContext
    task_count = max(min(len(rows), TASKS_PER_CORE * sc.defaultParallelism), 1)
    # Adjacent work items tend to be similar in size, so distribute them round-robin to reduce skew.
    interleaved_rows = [
        row for task_index in range(task_count) for row in rows[task_index::task_count]
    ]
    return spark.createDataFrame(
        sc.parallelize(interleaved_rows, task_count),
        as_schema(schema),
        verifySchema=False,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Fields]], Iterable[Fields]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's rows through ``func``, emitting batches bounded by row count and byte size."""
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
            if buffer_size >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[Fields], Iterable[Fields]],
    added_schema: str,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Return one row per result of ``func(row)``: input columns except ``dropped``, then ``added_schema`` columns."""
    passthrough_fields = [field for field in df.schema if field.name not in dropped]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_partition(rows: Iterator[Fields]) -> Iterator[Fields]:
        for row in rows:
            passthrough_values = {name: row[name] for name in passthrough_names}
            for result in func(row):
                yield {**passthrough_values, **result}

    return map_partitions(
        df,
        process_partition,
        StructType(passthrough_fields + as_schema(added_schema).fields),
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate every row of ``df`` and discard the output."""
    df.write.format("noop").mode("append").save()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition small rows that are expensive to process, such as file paths, evenly across all cores.

    The partition count is explicit because AQE would otherwise coalesce these few kilobytes into a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
