"""Byte-pair encoding and decoding for tokenizer files in the JSON format of the tokenizers library.

The library is used only to normalize pre-tokens and split them into words, as configured in the file. Merging and
decoding are implemented here and match the library's output without added special tokens, truncation or padding.

All three operators work row by row, without a shuffle. Null or empty text encodes to no ids, and null or empty ids
decode to an empty string. Texts are never truncated. Every input row produces one output row, including duplicate rows
and rows with a null or duplicate ``doc_id``. Other columns are ignored, and empty input produces empty output.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feedwright import storage
from feedwright.errors import SpecError
from feedwright.llm.batches import map_slices, lengths_to_offsets, cache_per_worker
from feedwright.llm.columns import long_id, text_or_empty
from feedwright.llm.pretokens import CachedEncoder, require_pretoken_consistency

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_REMOVED_ID = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Byte-level vocabularies map printable bytes to themselves and all other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each row's ``text``, returning ``doc_id`` and the token ``ids``."""
    get_codec = _broadcast_codec(docs, tokenizer_path)
    texts = docs.select(long_id(), text_or_empty())
    return map_slices(
        texts,
        lambda batch: [batch[0], get_codec().encode(batch[1])],
        "doc_id long, ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text``. Special tokens are kept; null and unknown ids are skipped."""
    get_codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    return encoded_df.select(long_id(), "ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each row's ``text`` in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""
    get_codec = _broadcast_codec(docs, tokenizer_path)

    def encode_and_decode(batch: pa.RecordBatch) -> list:
        ids = get_codec().encode(batch["text"])
        return [batch["doc_id"], ids, get_codec().decode(ids)]

    return map_slices(
        docs.select(long_id(), text_or_empty()),
        encode_and_decode,
        "doc_id long, ids array<int>, decoded string",
    )


class MergeTable:
    """BPE merge rules, given in rank order as (left id, right id, merged id)."""

    def __init__(self, merges: Iterable[tuple[int, int, int]], id_count: int):
        # Ranks are stored pre-shifted, so adding a position gives a heap entry. The last dict is for _REMOVED_ID.
        self._ranks = [{} for _ in range(id_count + 1)]
        self._products = []
        for rank, (left, right, merged_id) in enumerate(merges):
            self._ranks[left][right] = rank << _POSITION_BITS
            self._products.append(merged_id)

    def apply(self, symbols: list[int]) -> list[int]:
        """Apply merges until none remain, lowest rank first, breaking ties by leftmost position.

        The symbols form a doubly linked list, and a min-heap holds the candidate pairs. Stale entries, whose symbols
        have changed since they were pushed, are skipped when popped, so a word of n symbols takes O(n log n) time.
        """
        ranks = self._ranks
        merged_ids = self._products
        length = len(symbols)
        # Append a sentinel that never merges. It follows the last symbol and, as index -1, precedes the first.
        nodes, heap = [*symbols, _REMOVED_ID], []
        prev_links = list(range(-1, length))
        next_links = list(range(1, length + 2))
        for left, symbol in enumerate(symbols):
            if (rank := ranks[symbol].get(nodes[left + 1])) is not None:
                heap.append(rank + left)
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            right = next_links[left]
            if ranks[nodes[left]].get(nodes[right]) != entry - left:
                continue
            merged_id = nodes[left] = merged_ids[entry >> _POSITION_BITS]
            nodes[right] = _REMOVED_ID
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            if (rank := ranks[nodes[prev_pos]].get(merged_id)) is not None:
                heappush(heap, rank + prev_pos)
            if (rank := ranks[merged_id].get(nodes[next_pos])) is not None:
                heappush(heap, rank + left)
        return [node for node in nodes if node != _REMOVED_ID]


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")


class Codec:
    """Encodes and decodes Arrow arrays using the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        _validate_tokenizer_settings(settings)
        encode_pretoken = _PretokenEncoder(settings, Tokenizer.from_str(tokenizer_json))
        require_pretoken_consistency(encode_pretoken, encode_pretoken)
        self._encoder = CachedEncoder(encode_pretoken)

        self._decodes_bytes = settings["decoder"] is not None
        to_bytes = token_bytes if self._decodes_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in settings["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
            pa.binary(),
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._encoder(texts)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode ids to text. A byte-level decoder concatenates token bytes; without one, tokens are space-joined."""
        # The last entry of the vocabulary array is null, and all out-of-range ids map to it.
        ids = np.clip(
            id_lists.flatten().fill_null(-1).to_numpy(), -1, len(self._spellings) - 1
        )
        is_known = self._is_known[ids]
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids[is_known]))
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(tokens, b"").tolist()
            ],
            pa.string(),
        )


class _PretokenEncoder:
    """Splits a pre-token into added tokens and words, and applies BPE merges to each word."""

    def __init__(self, settings: dict, tokenizer: Tokenizer):
        model = settings["model"]
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end = model.get("end_of_word_suffix") or ""
        self._ids = vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_rules = (
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._merges = MergeTable(merge_rules, max(vocab.values()) + 1)
        self._added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        added_patterns = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split

    def __call__(self, pretoken: str) -> list[int]:
        ids = []
        for part in self._split_added(pretoken):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._split(self._normalize(part)):
                symbols = [
                    *map(self._ids.get, word[:-1]),
                    self._ids.get(word[-1] + self._word_end),
                ]
                if None in symbols:
                    symbols = [symbol for symbol in symbols if symbol is not None]
                ids += self._merges.apply(symbols)
        return ids


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    if model.get("type") != "BPE":
        unsupported.append(f"a model of type {model.get('type')}")
    if settings["pre_tokenizer"] is None:
        unsupported.append("no pre-tokenizer")
    if settings["decoder"] is not None and settings["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"a decoder of type {settings['decoder']['type']}")
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        if any(token[option] for token in settings["added_tokens"]):
            unsupported.append(f"added tokens that are {option}")
    if unsupported:
        raise SpecError(f"cannot use a tokenizer with {', '.join(unsupported)}")


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], Codec]:
    tokenizer_json = storage.read_text(tokenizer_path)
    _validate_tokenizer_settings(json.loads(tokenizer_json))
    return cache_per_worker(df.sparkSession, Codec, tokenizer_json)
