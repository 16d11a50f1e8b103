"""Split texts into pre-tokens: substrings that a tokenizer encodes the same way regardless of context.

A pre-token ends where a space or line feed follows a non-whitespace character, so it consists of a word, its
punctuation and any leading whitespace. Splitting is lossless: concatenating the pre-tokens restores the text.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedwright.errors import SpecError
from feedwright.llm.batches import get_utf8_buffers

CACHE_BYTES = 32 << 20

_CACHE_SCHEMA = pa.schema(
    {"pretoken": pa.large_string(), "ids": pa.large_list(pa.int32())}
)
_OFFSET_BYTES = 16
# Non-ASCII whitespace, plus the SentencePiece space marker.
_MULTIBYTE_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    ord("▁"),
)
_PROBE_TEXT = "One of the  words,\nit's 12 \n\n\t3 é\xa0 x▁ in the end. "

EncodeFn = Callable[[str], Sequence[int]]


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens of a batch. Text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def strings(self) -> np.ndarray:
        return self.distinct.to_numpy(zero_copy_only=False)


def cut(texts: pa.Array) -> PreTokens:
    data, text_offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[_follows_multibyte_whitespace(data, after_multibyte)]
    ] = False
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    return PreTokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(bounds, text_offsets),
    )


def require_pretoken_consistency(
    encode_text: EncodeFn, encode_pretoken: EncodeFn, prefix: str = ""
) -> None:
    """Raise ``SpecError`` unless a probe text encodes the same whole as per pre-token (with ``prefix`` prepended)."""
    pretokens = cut(pa.array([prefix + _PROBE_TEXT]))
    piecewise_ids = [
        token
        for pretoken in pretokens.strings()[pretokens.codes]
        for token in encode_pretoken(pretoken)
    ]
    if piecewise_ids != list(encode_text(_PROBE_TEXT)):
        raise SpecError(
            "this tokenizer's tokens depend on text beyond the nearest white space"
        )


class CachedEncoder:
    """Encodes whole texts, calling ``encode_pretoken`` only on cache misses.

    The cache is an Arrow batch, so hits allocate no Python objects. When it exceeds ``cache_bytes``, the entries with
    the fewest uses per byte are evicted.
    """

    def __init__(self, encode_pretoken: EncodeFn, cache_bytes: int = CACHE_BYTES):
        self._encode = encode_pretoken
        self._cache_bytes = cache_bytes
        self._cache = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)
        self._uses = np.zeros(0, np.float32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pretokens = cut(texts)
        cache_indices = self._enter(pretokens.distinct)
        self._uses[cache_indices] += np.bincount(
            pretokens.codes, minlength=len(cache_indices)
        )
        id_lists = self._cache["ids"].take(cache_indices).take(pretokens.codes)
        if self._cache.nbytes > self._cache_bytes:
            self._forget()
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[pretokens.offsets],
        )

    def _enter(self, distinct: pa.Array) -> np.ndarray:
        """Encode and insert any uncached pre-tokens, then return the cache index of each pre-token."""
        input_indices = (
            pc.index_in(self._cache["pretoken"], value_set=distinct)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct), -1)
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = self._cache.num_rows + np.arange(len(misses))
        uncached = distinct.take(misses)
        id_lists = list(map(self._encode, uncached.to_numpy(zero_copy_only=False)))
        entries = pa.record_batch([uncached, id_lists], schema=_CACHE_SCHEMA)
        self._cache, self._uses = pa.concat_batches([self._cache, entries]), np.pad(
            self._uses, (0, len(misses))
        )
        return cache_indices

    def _forget(self) -> None:
        """Evict entries down to 75% of the byte limit. Use counts are halved so the cache adapts to corpus drift."""
        sizes = (
            pc.binary_length(self._cache["pretoken"]).to_numpy()
            + 4 * self._cache["ids"].value_lengths().to_numpy()
        )
        priority_order = np.argsort((sizes + _OFFSET_BYTES) / self._uses)
        retained = priority_order[
            np.cumsum(sizes[priority_order] + _OFFSET_BYTES) <= 0.75 * self._cache_bytes
        ]
        self._cache, self._uses = self._cache.take(retained), self._uses[retained] / 2


def _follows_multibyte_whitespace(
    data: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions that directly follow a multibyte whitespace character."""
    whitespace_codes = [
        int.from_bytes(chr(code_point).encode()) for code_point in _MULTIBYTE_WHITESPACE
    ]
    prev_bytes = sum(
        data[np.maximum(positions - lag, 0)].astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    return np.isin(prev_bytes, whitespace_codes) | np.isin(
        prev_bytes & 0xFFFF, whitespace_codes
    )
