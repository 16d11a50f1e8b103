"""Array helpers for processing Arrow batches of text in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedwright.frames import as_schema

SLICE_BYTES = 4 << 20

Built = TypeVar("Built")


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's start offset plus the end offset."""
    _, offset_buffer, data_buffer = texts.buffers()
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``SLICE_BYTES`` of ``column`` each, to keep working arrays small."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = get_utf8_buffers(batch[column])
            start_rows = np.flatnonzero(
                np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1)
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([*start_rows, batch.num_rows])
            )
    # Python workers are reused across tasks, so Arrow's allocator would otherwise retain this task's peak memory.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], list],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``work``, which returns the columns of ``schema``, to every batch slice of ``df``."""
    arrow_schema = to_arrow_schema(as_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            yield pa.record_batch(work(batch), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that tasks call to obtain ``build(source)``.

    The result is built once per Python worker, so a tokenizer and its cache are reused across that worker's tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = build(state["source"])
        return state["built"]

    return get_or_build
