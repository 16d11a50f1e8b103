"""Vectorized 64-bit hashing of lowercased words, without creating a Python string per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedwright.llm.batches import lengths_to_offsets, concat_ranges, get_utf8_buffers

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 lead byte and sequence length for the punctuation and symbol blocks U+0080 to U+00BF and U+2000 to U+2FFF.
_SYMBOL_WIDTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}
_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO
    return values


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the offsets at which each text's words begin.

    A word is a contiguous sequence of letters and digits.
    """
    space_terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts), pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    data, text_offsets = get_utf8_buffers(space_terminated)
    padded = data.tobytes() + bytes(_LANE_BYTES)
    in_word = np.frombuffer(bytearray(padded.translate(_IS_WORD_BYTE)), bool)
    for lead_byte, width in _SYMBOL_WIDTH_BY_LEAD_BYTE.items():
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    return _hash_spans(padded, starts, ends - starts), np.searchsorted(
        starts, text_offsets
    )


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span in 8-byte lanes. Most words fit in one lane; longer words add the hashes of their extra lanes."""
    lane_view = np.ndarray(len(padded) - _LANE_BYTES + 1, "<u8", padded, strides=(1,))

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            lane_view[positions] & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
        )

    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    extra_lanes = (lengths[long_spans] - 1) // _LANE_BYTES
    span_ids = np.repeat(long_spans, extra_lanes)
    offsets = concat_ranges(np.ones_like(extra_lanes), extra_lanes) * _LANE_BYTES
    lane_hashes = mix64(
        hash_lanes(starts[span_ids] + offsets, lengths[span_ids] - offsets)
        + offsets.view(np.uint64)
    )
    hashes[long_spans] += np.add.reduceat(
        lane_hashes, lengths_to_offsets(extra_lanes)[:-1]
    )
    return hashes
