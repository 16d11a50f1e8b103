"""Exact BM25 nearest-neighbour search over a sharded index stored as files in the shared folder.

Every document queries every shard, so the cost is quadratic in the number of documents. Each task holds the query terms
of a few shards, the shard being searched, and the running top-k neighbours.
"""

import io
import posixpath
import struct
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from feedwright import storage
from feedwright.frames import Fields, flat_map_rows, force_evaluation
from feedwright.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from feedwright.llm.bm25 import PostingLists, Queries
from feedwright.session import scratch_folder

SHARD_DOCS = 2048
NO_NEIGHBOUR = -1

# The low bits of a score depend on summation order, so mask them to keep them from breaking ties between duplicates.
_SCORE_MASK = ~0xFF
_WORST_RANK = 0xFFFFFFFF
# Approximate per-task limits on shards, queries and neighbours. A small index is still spread across many tasks.
_TASK_SHARDS = 16
_TASK_QUERIES = 10_000
_TASK_NEIGHBOURS = 1 << 20
_MIN_TASKS = 24
# A serialized array is prefixed with its dtype and size, and each byte plane with its compressed length.
_ARRAY_HEADER, _PLANE_HEADER = "<3sq", "<q"


class StoredShard(NamedTuple):
    """A shard's file location and document indices. Across all shards, the indices are contiguous from 0."""

    location: str
    docs: np.ndarray


def write_shard(location: str, postings: PostingLists) -> None:
    _write_arrays(location, postings)


def build_subset_index(
    spark: SparkSession, index: Sequence[StoredShard], docs: np.ndarray, folder: str
) -> list[StoredShard]:
    """Build an index in ``folder`` containing only ``docs``, which must be sorted and are renumbered in that order."""
    all_docs = np.concatenate([shard.docs for shard in index])
    if len(docs) == len(all_docs):
        return list(index)
    offsets = lengths_to_offsets([len(shard.docs) for shard in index])
    selected = np.flatnonzero(np.isin(all_docs, docs))
    # Each document occupies the same fraction of its new shard as it did of its source shard.
    groups = [
        selected[start:end]
        for start, end in _group_into_unit_ranges(
            1 / np.diff(offsets)[offsets_to_parent_indices(offsets)[selected]]
        )
    ]
    shards = [
        StoredShard(
            storage.join(folder, str(shard_id)),
            np.searchsorted(docs, all_docs[group]).astype(np.int32),
        )
        for shard_id, group in enumerate(groups)
    ]

    def write_merged_shard(shard_id: int) -> None:
        group = groups[shard_id]
        sources = np.searchsorted(offsets, group, side="right") - 1
        parts = [
            _read_shard(index[src]).only(group[sources == src] - offsets[src])
            for src in np.unique(sources)
        ]
        write_shard(shards[shard_id].location, PostingLists.joined(parts))

    _run_in_tasks(spark, len(shards), write_merged_shard)
    return shards


def best_neighbours(
    spark: SparkSession, index: Sequence[StoredShard], depth: int
) -> np.ndarray:
    """Return one row per document with its top ``depth`` neighbours by descending score, excluding itself.

    Rows with fewer matches are padded with ``NO_NEIGHBOUR``. Ties go to the next document index after the query's,
    wrapping around, so that duplicates do not all select the same few neighbours.

    The result is memory-mapped from a temporary file with the same lifetime, so it need not fit in memory.
    """
    sizes = np.array([len(shard.docs) for shard in index])
    shards_per_task = min(_TASK_SHARDS, len(index) / _MIN_TASKS)
    weights = np.maximum(
        sizes / min(_TASK_QUERIES, _TASK_NEIGHBOURS / depth), 1 / shards_per_task
    )
    groups = [index[start:end] for start, end in _group_into_unit_ranges(weights)]
    with tempfile.TemporaryFile() as file:
        rankings = np.asarray(
            np.memmap(file, np.int32, "w+", shape=(sizes.sum(), depth))
        )
    with scratch_folder(spark, "rankings") as folder:

        def search_group(group_id: int) -> None:
            _write_arrays(
                storage.join(folder, str(group_id)),
                _search_neighbours(groups[group_id], index, depth),
            )

        _run_in_tasks(spark, len(groups), search_group)
        for group_id in range(len(groups)):
            query_docs, neighbours = _read_arrays(
                storage.join(folder, str(group_id)), 2
            )
            rankings[query_docs] = neighbours.reshape(-1, depth)
    return rankings


def _search_neighbours(
    query_shards: Sequence[StoredShard], index: Sequence[StoredShard], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices in ``query_shards`` and the top ``depth`` neighbours of each."""
    queries = Queries([_read_shard(shard) for shard in query_shards])
    query_docs = np.concatenate([shard.docs for shard in query_shards])
    num_docs = sum(len(shard.docs) for shard in index)
    # A rank packs the score (high bits) and index proximity to the query (low bits). Column 0 holds each row's minimum.
    top_k = np.zeros((queries.size, depth), np.int64)
    thresholds = np.ones(queries.size, np.int32)
    # Long documents tend to score high, so searching their shards first prunes most later candidates.
    for shard in sorted(index, key=lambda shard: len(shard.docs)):
        for band_start, band in _read_shard(shard).score_bands(queries):
            scores = band.view(np.int32)
            active = np.flatnonzero(scores.max(axis=0) >= thresholds)
            if len(active):
                scores = scores.T[active]
                rows, docs = np.divmod(
                    np.flatnonzero(scores >= thresholds[active, None]).astype(np.int32),
                    len(band),
                )
                distances = (
                    shard.docs[band_start + docs] - query_docs[active][rows]
                ) % num_docs
                ranks = (scores[rows, docs] & _SCORE_MASK).astype(
                    np.int64
                ) << 32 | _WORST_RANK
                top_k[active] = _merge_top_k(
                    top_k[active], rows, (ranks - distances) * (distances > 0)
                )
                thresholds[active] = np.maximum(top_k[active, 0] >> 32, 1)
    top_k = np.sort(top_k)[:, ::-1]
    return query_docs, np.where(
        top_k > 0,
        (query_docs[:, None] + (~top_k & _WORST_RANK)) % num_docs,
        NO_NEIGHBOUR,
    ).astype(np.int32)


def _merge_top_k(top_k: np.ndarray, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    counts = np.bincount(rows, minlength=len(top_k))
    merged = np.pad(top_k, ((0, 0), (counts.max(), 0)))
    merged[rows, concat_ranges(np.zeros_like(counts), counts)] = ranks
    merged.partition(counts.max())
    return merged[:, counts.max() :]


def _group_into_unit_ranges(weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split ``weights`` into contiguous ``(start, end)`` ranges that each sum to approximately 1."""
    starts = np.flatnonzero(
        np.diff(np.floor(np.cumsum(weights) - weights / 2), prepend=-1)
    )
    return pairwise([*starts.tolist(), len(weights)])


def _read_shard(shard: StoredShard) -> PostingLists:
    *arrays, size = _read_arrays(shard.location, len(PostingLists._fields))
    return PostingLists(*arrays, size.item())


def _write_arrays(location: str, arrays: Iterable[np.ndarray]) -> None:
    """Flatten, compress and write the arrays. Splitting into byte planes (byte shuffling) improves compression."""
    buffer = io.BytesIO()
    for array in map(np.ravel, arrays):
        buffer.write(struct.pack(_ARRAY_HEADER, array.dtype.str.encode(), array.size))
        for plane in _byte_planes(array):
            compressed = pa.compress(plane.tobytes(), "zstd", asbytes=True)
            buffer.write(struct.pack(_PLANE_HEADER, len(compressed)) + compressed)
    storage.with_retries(
        lambda: storage.write(
            location, [buffer.getvalue()], drafts=posixpath.dirname(location)
        )
    )


def _read_arrays(location: str, count: int) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(b"".join(storage.read_chunks(location)))
    for _ in range(count):
        dtype, size = _read_header(buffer, _ARRAY_HEADER)
        array = np.empty(size, dtype.decode())
        for plane in _byte_planes(array):
            compressed = buffer.read(*_read_header(buffer, _PLANE_HEADER))
            plane[:] = np.frombuffer(
                pa.decompress(compressed, size, "zstd", asbytes=True), np.uint8
            )
        yield array


def _read_header(buffer: io.BytesIO, header_format: str) -> tuple:
    return struct.unpack(header_format, buffer.read(struct.calcsize(header_format)))


def _byte_planes(array: np.ndarray) -> np.ndarray:
    return array.view(np.uint8).reshape(-1, array.itemsize).T


def _run_in_tasks(
    spark: SparkSession, num_tasks: int, task_fn: Callable[[int], None]
) -> None:
    """Call ``task_fn(i)`` in a separate Spark task for each ``i`` in ``range(num_tasks)``."""

    def run_task(row: Fields) -> list[Fields]:
        task_fn(row["id"])
        return []

    force_evaluation(
        flat_map_rows(
            spark.range(num_tasks, numPartitions=num_tasks), run_task, "done boolean"
        )
    )
