"""Pack lexically similar documents together into training sequences.

Spark tasks tokenize the documents and build a sharded BM25 index weighted by corpus-wide statistics. Unpacked documents
then query every shard (see ``neighbours``) and windows are filled from the rankings, repeating until all are packed.
Filling is sequential, so it runs in the calling process, which holds lengths and rankings but no text.
"""

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from feedwright import storage
from feedwright.errors import SpecError
from feedwright.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    cache_per_worker,
    concat_ranges,
    get_utf8_buffers,
)
from feedwright.llm.bm25 import IndexShard
from feedwright.llm.bpe import token_bytes
from feedwright.llm.columns import long_id, materialize, text_or_empty
from feedwright.llm.neighbours import (
    NO_NEIGHBOUR,
    SHARD_DOCS,
    StoredShard,
    best_neighbours,
    build_subset_index,
    write_shard,
)
from feedwright.llm.pretokens import CachedEncoder
from feedwright.llm.shards import (
    CorpusStats,
    split_into_shards,
    group_by_range,
    compute_corpus_stats,
)
from feedwright.llm.terms import word_hashes
from feedwright.operators.skew import broadcast_if_small
from feedwright.session import scratch_folder

SHARD_BYTES = 4 << 20
# Initial number of neighbours fetched per document, and the total budget across documents for later, deeper searches.
# Neither restricts a seed's candidates: a seed that exhausts its neighbours queries again.
INITIAL_SEARCH_DEPTH = 64
MAX_NEIGHBOURS_PER_BATCH = 1 << 24
# Broadcast threshold. A layout with more pieces would take over 100 MB per executor, so a shuffle join is used instead.
BROADCAST_PIECES = 1 << 20
# Stride between token id blocks, in windows. Keeps row size bounded regardless of document length.
WINDOWS_PER_BLOCK = 8

_TOKEN_ID_DTYPE = np.dtype("<i4")
_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LATIN_CODE_POINTS = range(0x250)
_SHORT_PRETOKEN = 48


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the ids into pieces that fill windows of ``window`` tokens.

    A seed document starts a window, which is filled with its top unpacked BM25 neighbours from the whole corpus. A
    neighbour that overflows is split, and its remainder becomes the next seed. A seed that exhausts its fetched
    neighbours is deferred to the next search and may meanwhile be packed as another seed's neighbour, so a document's
    pieces may be in non-adjacent sequences. If a seed has no neighbours left in the corpus, the next unpacked document
    continues the window, so only the last window can be short.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32`` (over the ids as
    little-endian int32), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``. Sequence ids are
    unique but not consecutive. ``tokenizer_path`` must point to a byte-level BPE file in ``tokenizers`` format.

    A null or empty text encodes to just ``eos_id``, and a long text spans as many windows as needed. Ties go to the
    next document in index order, so the result is independent of input partitioning. Duplicate rows and rows with a
    null or duplicate ``doc_id`` are packed as separate documents. Other columns are ignored; empty input gives empty
    output.
    """
    if window < 1 or shard_bytes < 1:
        raise SpecError("window and shard_bytes must be positive")
    tokenizer_json = storage.read_text(tokenizer_path)
    _require_byte_level(json.loads(tokenizer_json))
    spark = docs.sparkSession
    texts = docs.select(long_id(), text_or_empty())
    get_encoder = cache_per_worker(spark, _build_byte_level_encoder, tokenizer_json)
    corpus_stats = compute_corpus_stats(texts, shard_bytes)

    with scratch_folder(spark, "index") as folder:
        encoded = _encode_and_index(
            texts, corpus_stats, get_encoder, window, eos_id, shard_bytes, folder
        )
        blocks = materialize(encoded, "token-ids", compression="zstd")
        metadata = (
            blocks.filter("block_start = 0")
            .select("key", "shard", "doc_tokens", "place", "doc_id")
            .toArrow()
        )
        keys, lengths, index = _build_document_index(metadata, folder)
        runs = np.fromiter(
            _pack_all_documents(spark, index, lengths, window), np.dtype((np.int64, 2))
        )

    layout = spark.createDataFrame(
        _build_sequence_layout(
            keys[runs[:, 0]], runs[:, 1], window, len(corpus_stats.borders.value) + 1
        )
    )
    pieces = blocks.join(
        broadcast_if_small(materialize(layout, "layout"), BROADCAST_PIECES), "key"
    )
    # Slice and checksum pieces as bytes, so no additional Python workers start if the caller drops ``ids``.
    byte_offset = (col("start") - col("block_start")) * _TOKEN_ID_DTYPE.itemsize
    byte_length = col("length") * _TOKEN_ID_DTYPE.itemsize
    piece = col("block").substr((byte_offset + 1).cast("int"), byte_length.cast("int"))
    pieces = pieces.withColumns(
        {
            "ids_crc32": crc32(piece),
            "ids": arrow_udf(_decode_token_ids, "array<int>")(piece),
        }
    )
    return pieces.select(*_PIECE_COLUMNS, "ids")


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens`` and the ordered ``ids``, padded to ``window``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        flatten(sorted_pieces["ids"]).alias("ids")
    )
    padded = concat("ids", array_repeat(lit(pad_id), window - F.size("ids")))
    return sequences.select(
        "sequence_id", F.size("ids").alias("n_tokens"), padded.alias("ids")
    )


def compute_retrieval_order(
    score_fn: Callable[[int], np.ndarray], lengths: Sequence[int], window: int
) -> Iterator[int]:
    """Return the packing order for documents of the given ``lengths``. ``score_fn(seed)`` must score every document."""

    def get_ranking(seed: int) -> np.ndarray:
        scores = score_fn(seed)
        order = np.argsort(-scores, kind="stable")
        return np.append(order[(scores[order] > 0) & (order != seed)], NO_NEIGHBOUR)

    return iter(
        dict.fromkeys(
            doc for doc, _ in _fill_windows(get_ranking, np.array(lengths), window, 0)
        )
    )


def _fill_windows(
    get_ranking: Callable[[int], np.ndarray],
    remaining: np.ndarray,
    window: int,
    num_packed: int,
) -> Iterator[tuple[int, int]]:
    """Yield ``(document, token count)`` runs after the first ``num_packed`` tokens, updating ``remaining`` in place.

    A seed is skipped if its ranking neither fills the window nor ends in ``NO_NEIGHBOUR``.
    """
    for seed in range(len(remaining)):
        while remaining[seed]:
            ranking = get_ranking(seed)
            docs = np.append(
                seed, ranking[(ranking != NO_NEIGHBOUR) & (remaining[ranking] > 0)]
            )
            ends = np.cumsum(remaining[docs])
            budget = remaining[seed] + -(num_packed + remaining[seed]) % window
            if ends[-1] < budget and ranking[-1] != NO_NEIGHBOUR:
                break
            for doc in docs[: np.searchsorted(ends, budget) + 1].tolist():
                run_length = min(remaining[doc], budget)
                remaining[doc] -= run_length
                seed = doc
                budget = budget - run_length
                num_packed = num_packed + run_length
                yield doc, run_length


def _pack_all_documents(
    spark: SparkSession, index: Sequence[StoredShard], lengths: np.ndarray, window: int
) -> Iterator[tuple[int, int]]:
    """Yield the token runs of all documents, repeating the search over pending documents until none remain."""
    remaining = lengths.copy()
    depth = INITIAL_SEARCH_DEPTH
    prev_num_packed = None
    while len(pending := np.flatnonzero(remaining)):
        num_packed = lengths.sum() - remaining.sum()
        if num_packed == prev_num_packed:
            depth *= 4
        elif num_packed:
            depth = max(depth, min(4 * depth, MAX_NEIGHBOURS_PER_BATCH // len(pending)))
        prev_num_packed = num_packed
        with scratch_folder(spark, "index") as folder:
            rankings = best_neighbours(
                spark,
                build_subset_index(spark, index, pending, folder),
                min(depth, len(pending)),
            )
        for doc, run_length in _fill_windows(
            rankings.__getitem__, remaining[pending], window, num_packed
        ):
            remaining[pending[doc]] -= run_length
            yield pending[doc], run_length


def _encode_and_index(
    texts: DataFrame,
    corpus_stats: CorpusStats,
    get_encoder: Callable[[], CachedEncoder],
    window: int,
    eos_id: int,
    shard_bytes: int,
    folder: str,
) -> DataFrame:
    """Tokenize each row into blocks of ids, each with a unique ``key``. A row's blocks have consecutive keys.

    As a side effect, each index ``shard`` is written to ``folder``.
    """

    def encode_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        base_key = group_key[0].as_py() << 32
        for rows in split_into_shards(batches, shard_bytes):
            for row_indices in np.array_split(
                np.arange(len(rows)), -(-len(rows) // SHARD_DOCS)
            ):
                docs = rows.slice(row_indices[0], len(row_indices))
                shard = IndexShard(
                    *word_hashes(docs["text"]),
                    corpus_stats.idf.value,
                    corpus_stats.mean_length,
                )
                write_shard(storage.join(folder, str(base_key)), shard.lists)
                ids, offsets = get_encoder()(docs["text"])
                lengths = np.diff(offsets).astype(np.int64) + 1
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                doc_indices, starts, blocks = _split_into_blocks(
                    ids_with_eos, lengths, window
                )
                yield pa.record_batch(
                    {
                        "key": base_key + np.arange(len(blocks)),
                        "shard": np.full(len(blocks), base_key),
                        "place": docs["place"].take(doc_indices),
                        "doc_id": docs["doc_id"].take(doc_indices),
                        "doc_tokens": lengths[doc_indices],
                        "block_start": starts,
                        "block": blocks,
                    }
                )
                base_key += len(blocks)

    schema = "key long, shard long, place long, doc_id long, doc_tokens long, block_start long, block binary"
    return group_by_range(texts, corpus_stats).applyInArrow(encode_group, schema)


def _split_into_blocks(
    ids: np.ndarray, lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split concatenated ``ids`` into blocks, returning each block's document index, start in the document and bytes.

    Consecutive blocks overlap by one window, so every piece is fully contained in the block where it starts.
    """
    stride = WINDOWS_PER_BLOCK * window
    counts, ids = -(-lengths // stride), ids.astype(_TOKEN_ID_DTYPE, copy=False)
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
    starts = concat_ranges(np.zeros_like(counts), counts) * stride
    spans = zip(
        lengths_to_offsets(lengths)[doc_indices] + starts,
        np.minimum(lengths[doc_indices] - starts, stride + window),
    )
    return (
        doc_indices,
        starts,
        pa.array(
            (ids[offset : offset + size].tobytes() for offset, size in spans),
            pa.binary(),
        ),
    )


def _build_document_index(
    metadata: pa.Table, folder: str
) -> tuple[np.ndarray, np.ndarray, list[StoredShard]]:
    """Return document keys and lengths sorted by ``place``, and an index that numbers the documents in that order."""
    keys, shards, lengths, positions = (
        metadata[name].to_numpy() for name in ("key", "shard", "doc_tokens", "place")
    )
    order = np.lexsort(
        (
            keys,
            metadata["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy(),
            positions,
        )
    )
    shard_ids, sizes = np.unique(shards, return_counts=True)
    shard_docs = np.split(np.argsort(keys[order]).astype(np.int32), np.cumsum(sizes))
    index = [
        StoredShard(storage.join(folder, str(shard_id)), docs)
        for shard_id, docs in zip(shard_ids, shard_docs)
    ]
    return keys[order], lengths[order], index


def _build_sequence_layout(
    keys: np.ndarray, run_lengths: np.ndarray, window: int, num_groups: int
) -> pa.Table:
    """Split the concatenated runs into pieces at run and window boundaries. Each piece carries its block's ``key``.

    The high 32 bits of ``sequence_id`` partition the sequences into ``num_groups`` groups of equal size.
    """
    run_starts = lengths_to_offsets(run_lengths)
    window_starts = np.arange(0, run_starts[-1], window)
    bounds = np.union1d(run_starts, window_starts)
    keys = keys[np.searchsorted(run_starts, bounds[:-1], side="right") - 1]
    order = np.argsort(keys, kind="stable")
    keys, lengths, (window_indices, offsets) = (
        keys[order],
        np.diff(bounds)[order],
        np.divmod(bounds[order], window),
    )
    prefix_sums = lengths_to_offsets(lengths)[:-1]
    starts = prefix_sums - prefix_sums[np.searchsorted(keys, keys)]
    return pa.table(
        {
            "key": keys + starts // (WINDOWS_PER_BLOCK * window),
            "start": starts,
            "length": lengths,
            "sequence_id": window_indices * num_groups // max(len(window_starts), 1)
            << 32
            | window_indices,
            "offset": offsets,
        }
    )


def _decode_token_ids(pieces: pa.Array) -> pa.Array:
    data, offsets = get_utf8_buffers(
        pieces.cast(pa.large_binary()).view(pa.large_string())
    )
    return pa.ListArray.from_arrays(
        offsets // _TOKEN_ID_DTYPE.itemsize, data.view(_TOKEN_ID_DTYPE)
    )


def _require_byte_level(settings: dict) -> None:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        settings["model"].get("type") != "BPE"
        or settings["normalizer"]
        or not is_supported
    ):
        raise SpecError(
            "packing needs a byte-level BPE tokenizer without a normalizer or a prefix space"
        )
    vocabulary = settings["model"]["vocab"]
    merge_ids = [
        vocabulary["".join(merge).replace(" ", "")]
        for merge in settings["model"]["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)):
        raise SpecError(
            "packing needs a vocabulary whose ids follow the order of its merges"
        )


def _build_byte_level_encoder(tokenizer_json: str) -> CachedEncoder:
    """Build a cached encoder that produces the same ids as the ``tokenizers`` library.

    Short Latin pre-tokens use tiktoken, which applies the same merges several times faster. It falls back to
    ``tokenizers`` where the two could differ: added tokens, characters either may not recognize, and very long runs.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_token_prefixes = {
        token.content[0] for token in tokenizer.get_added_tokens_decoder().values()
    }
    is_plain_latin = (
        frozenset(map(chr, _LATIN_CODE_POINTS))
        .difference(added_token_prefixes)
        .issuperset
    )
    ranks = {
        token_bytes(token): token_id
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    fast_encoder = tiktoken.Encoding(
        "packing", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_pretoken(pretoken: str) -> list[int]:
        if len(pretoken) <= _SHORT_PRETOKEN and is_plain_latin(pretoken):
            return fast_encoder.encode_ordinary(pretoken)
        return tokenizer.encode(pretoken, add_special_tokens=False).ids

    return CachedEncoder(encode_pretoken)
