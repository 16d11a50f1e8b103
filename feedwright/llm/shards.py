"""Deterministically partition a corpus into evenly sized shards that co-locate similar documents.

A document's cluster key (the ``shelf`` column) combines its most frequent word, a proxy for language, with its size.
Shards that are uniform in both are the cheapest to score, since documents in different languages share few terms, as do
short texts. The low bits are salted with the row hash, which spreads even a huge group of duplicates over many keys.

1. A single pass computes corpus-wide BM25 statistics and samples cluster keys, weighted by document size.
2. The sampled keys define the boundaries of evenly sized ranges. Texts are compressed and shuffled to them once.
3. Each range is sorted by cluster key and split into shards.

Independently of sharding, documents are numbered by their sort key (the ``place`` column). It concatenates several
MinHashes of their words, so documents with more vocabulary in common tend to have closer sort keys.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from feedwright.llm.batches import (
    SLICE_BYTES,
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slices,
    get_utf8_buffers,
)
from feedwright.llm.bm25 import FREQUENCY_BITS, Postings, compute_idf
from feedwright.llm.terms import mix64, top_bits, word_hashes
from feedwright.session import scratch_tables

MINHASHES, MINHASH_BITS, ROW_BITS = 4, 11, 19
WORD_BITS, SIZE_BITS = 8, 32
SAMPLES_PER_RANGE = 32
# Cap on the sample size. Once it is reached, ranges grow and each is split into more shards.
MOST_DRAWS = 1 << 22

# Per-document overhead added to the text size. It limits the number of very short documents in a shard.
_ROW_OVERHEAD_BYTES = 512
# The statistics are stored in one vector: document frequencies, followed by total document, word and byte counts.
_TOTALS_OFFSET = 1 << FREQUENCY_BITS
_NUM_COUNTERS = _TOTALS_OFFSET + 3


@dataclass(frozen=True)
class CorpusStats:
    """Corpus-wide statistics needed by every task. The two arrays take at most about 5 MB, regardless of corpus size."""

    idf: Broadcast
    mean_length: float
    borders: Broadcast


def compute_corpus_stats(texts: DataFrame, shard_bytes: int) -> CorpusStats:
    """Compute BM25 statistics and range boundaries from the ``doc_id`` and ``text`` columns.

    A document is sampled if its priority (the ``reach`` column), its size divided by a uniform pseudorandom number, is
    at least the sampling interval. The interval depends on the corpus size, so it is chosen after the pass.
    """
    min_interval = shard_bytes / SAMPLES_PER_RANGE

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield sampled cluster keys with their sizes (``reach`` set), then counter indices with their counts (null)."""
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in slices(batches):
            (hashes, offsets), sizes = word_hashes(batch["text"]), _estimate_row_sizes(
                batch
            )
            np.add.at(counters, Postings.of(hashes, offsets).buckets(), 1)
            counters[_TOTALS_OFFSET:] += batch.num_rows, len(hashes), sizes.sum()
            priority = sizes * 2.0**32 / (1 + batch["row_hash"].to_numpy() % 2**32)
            candidates = pa.record_batch(
                {
                    "key": _compute_cluster_keys(batch, hashes, offsets),
                    "amount": sizes,
                    "reach": priority,
                }
            )
            yield candidates.filter(priority >= min_interval)
        indices = np.flatnonzero(counters)
        yield pa.record_batch(
            {
                "key": indices,
                "amount": counters[indices],
                "reach": pa.nulls(len(indices), pa.float64()),
            }
        )

    with scratch_tables(texts.sparkSession) as persist:
        partial_stats = _with_row_hash(texts).mapInArrow(
            summarize_partition, "key long, amount long, reach double"
        )
        stats = persist(
            partial_stats.groupBy("key", "reach").agg(F.sum("amount").alias("amount"))
        )
        counters = np.zeros(_NUM_COUNTERS)
        np.put(
            counters, *_collect_keys_and_amounts(stats.filter(col("reach").isNull()))
        )
        frequencies, (doc_count, word_count, byte_count) = np.split(
            counters, [_TOTALS_OFFSET]
        )
        interval = max(min_interval, float(byte_count) / MOST_DRAWS)
        cluster_keys, sizes = _collect_keys_and_amounts(
            stats.filter(col("reach") >= interval)
        )

    order = np.lexsort((sizes, cluster_keys))
    range_ids = np.cumsum(np.maximum(sizes[order], interval)) // (
        interval * SAMPLES_PER_RANGE
    )
    boundaries = np.unique(cluster_keys[order][np.diff(range_ids, prepend=0) > 0])
    broadcast = texts.sparkSession.sparkContext.broadcast
    return CorpusStats(
        broadcast(compute_idf(frequencies, doc_count)),
        word_count / max(doc_count, 1),
        broadcast(boundaries),
    )


def group_by_range(texts: DataFrame, corpus_stats: CorpusStats) -> GroupedData:
    """Add the sort key (``place``) and group rows by range id, with each group sorted by cluster key.

    Texts are compressed into ``packed`` for the shuffle, with their original size in ``text_bytes``;
    ``split_into_shards`` decompresses them.
    """

    def assign_ranges(batch: pa.RecordBatch) -> list:
        hashed_words = word_hashes(batch["text"])
        cluster_keys = _compute_cluster_keys(batch, *hashed_words)
        sort_keys = _compute_sort_keys(batch, *hashed_words)
        return [
            np.searchsorted(corpus_stats.borders.value, cluster_keys),
            cluster_keys,
            sort_keys,
            batch["doc_id"],
            *_compress_texts(batch),
        ]

    schema = (
        "range int, shelf long, place long, doc_id long, text_bytes long, packed binary"
    )
    with_ranges = map_slices(_with_row_hash(texts), assign_ranges, schema)
    # Ranges are evenly sized, so round-robin assignment balances tasks better than hash partitioning.
    partitioned = with_ranges.repartitionById(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "range"
    )
    return partitioned.sortWithinPartitions(*partitioned.columns).groupBy("range")


def split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a range into shards of about ``shard_bytes``. The last may be up to twice that, to avoid a small remainder."""
    buffer, buffered_bytes = [], 0
    for batch in slices(_decompress_texts(batches)):
        buffer.append(batch)
        buffered_bytes += _estimate_row_sizes(batch).sum()
        while buffered_bytes >= 2 * shard_bytes:
            rows = pa.concat_batches(buffer)
            cumulative_bytes = np.cumsum(_estimate_row_sizes(rows))
            last_index = np.searchsorted(cumulative_bytes, shard_bytes)
            yield rows[: last_index + 1]
            buffer = [rows[last_index + 1 :]]
            buffered_bytes = buffered_bytes - cumulative_bytes[last_index]
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _compress_texts(batch: pa.RecordBatch) -> tuple[np.ndarray, list[bytes]]:
    (data, offsets), codec = get_utf8_buffers(batch["text"]), pa.Codec("zstd")
    return np.diff(offsets), [
        codec.compress(data[start:end], asbytes=True)
        for start, end in pairwise(offsets)
    ]


def _decompress_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore ``text`` in slices of about ``SLICE_BYTES`` uncompressed bytes, regardless of the compression ratio."""
    codec = pa.Codec("zstd")
    for batch in batches:
        starts = np.flatnonzero(
            np.diff(
                lengths_to_offsets(batch["text_bytes"].to_numpy())[:-1] // SLICE_BYTES,
                prepend=-1,
            )
        )
        for rows in (
            batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
        ):
            payloads = zip(rows["packed"].to_pylist(), rows["text_bytes"].to_pylist())
            texts = pa.array(
                [
                    codec.decompress(compressed, size, asbytes=True)
                    for compressed, size in payloads
                ],
                pa.binary(),
            )
            yield rows.drop_columns(["text_bytes", "packed"]).append_column(
                "text", texts.view(pa.string())
            )


def _with_row_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("row_hash", xxhash64("doc_id", "text"))


def _collect_keys_and_amounts(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.select("key", "amount").toArrow()]


def _estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return np.diff(get_utf8_buffers(batch["text"])[1]) + _ROW_OVERHEAD_BYTES


def _compute_cluster_keys(
    batch: pa.RecordBatch, hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute cluster keys from the batch's word hashes, counting word frequencies by the top bits of each hash."""
    buckets = offsets_to_parent_indices(offsets) << WORD_BITS | top_bits(
        hashes, WORD_BITS
    )
    top_buckets = (
        np.bincount(buckets, minlength=batch.num_rows << WORD_BITS)
        .reshape(batch.num_rows, -1)
        .argmax(axis=1)
    )
    return _append_row_hash_bits(
        top_buckets << SIZE_BITS | _estimate_row_sizes(batch), batch
    )


def _compute_sort_keys(
    batch: pa.RecordBatch, hashes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute sort keys from the batch's word hashes. All MinHashes are 0 for a text with no words."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sort_keys = np.zeros(batch.num_rows, np.int64)
    for _ in range(MINHASHES):
        hashes = mix64(hashes)
        sort_keys <<= MINHASH_BITS
        sort_keys[nonempty_rows] |= top_bits(
            mix64(np.minimum.reduceat(hashes, offsets[nonempty_rows])), MINHASH_BITS
        )
    return _append_row_hash_bits(sort_keys, batch)


def _append_row_hash_bits(keys: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    return keys << ROW_BITS | top_bits(
        batch["row_hash"].to_numpy().view(np.uint64), ROW_BITS
    )
