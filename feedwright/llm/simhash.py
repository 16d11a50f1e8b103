"""Near-duplicate detection with SimHash. Only fingerprints are shuffled; ``hamming`` matches them by Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from feedwright.errors import SpecError
from feedwright.llm.batches import map_slices
from feedwright.llm.columns import (
    long_id,
    materialize,
    text_or_empty,
    drop_duplicate_rows,
)
from feedwright.llm.components import label_components
from feedwright.llm.hamming import FINGERPRINT_BITS, MAX_RADIUS, link_fingerprints
from feedwright.operators.skew import salted_left_join
from feedwright.session import scratch_tables

HASH_SEED = 42

_SHINGLES_AT_ONCE = 50_000


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (as a long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Words are split on ASCII whitespace,
    with A-Z lowercased. A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    shingles, so a tie gives 0. Two fingerprints are connected if their Hamming distance is at most ``radius``. Exact
    duplicates share a fingerprint, which is searched only once.

    A text with fewer than ``shingle_words`` words forms a single shingle; long texts are not truncated. A null text, or
    one with no words, has fingerprint 0 and is matched like any other. Every input row produces one output row,
    including duplicate rows and rows with a null or duplicate ``doc_id``. A component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    grouped = _with_representatives(docs, shingle_words, radius)
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each component found by ``group_near_duplicates``.

    If rows tie, only one is kept. All columns are preserved regardless of their names.
    """
    is_representative = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("text_hash") == col("leader.text_hash")
    )
    grouped = _with_representatives(docs, shingle_words, radius)
    key_counts = grouped.groupBy(
        struct("doc_id", "text_hash").alias("key"), is_representative.alias("keeps_one")
    ).count()
    duplicate_keys = key_counts.filter(~col("keeps_one") | (col("count") > 1)).drop(
        "count"
    )
    return drop_duplicate_rows(docs, struct(long_id(), _text_hash()), duplicate_keys)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as an unsigned integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, shingle_count, _SHINGLES_AT_ONCE):
        shingles = zip(
            *(
                words[offset : offset + _SHINGLES_AT_ONCE]
                for offset in range(start, start + width)
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.uint64)[0])


def _with_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's id, text hash and fingerprint, with its representative's id and text hash in ``leader``."""
    if shingle_words < 1 or not 0 <= radius <= MAX_RADIUS:
        raise SpecError(
            f"shingles need a word, and the radius must be from 0 to {MAX_RADIUS}"
        )
    texts = docs.select(long_id(), _text_hash(), text_or_empty())
    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints = materialize(
        map_slices(texts, partial(_fingerprint_slice, shingle_words), schema),
        "fingerprints",
    )
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "text_hash")
    with scratch_tables(docs.sparkSession) as persist:
        nodes = persist(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        components = label_components(
            nodes.toDF("node", "first"), link_fingerprints(nodes, radius)
        )
    representatives = components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup = salted_left_join(components, representatives, "component").select(
        col("node").alias("fingerprint"), "leader"
    )
    return salted_left_join(fingerprints, lookup, "fingerprint")


def _fingerprint_slice(shingle_words: int, batch: pa.RecordBatch) -> list:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    fingerprints = np.array(
        [fingerprint(text, shingle_words) for text in texts], np.uint64
    )
    return [batch["doc_id"], batch["text_hash"], fingerprints.view(np.int64)]


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")
