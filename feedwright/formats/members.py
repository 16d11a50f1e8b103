"""Multi-member gzip files (RFC 1952).

Members compressed by parallel tasks form a valid gzip file when concatenated. The file ends with an empty member
that stores an index of member offsets in its header's extra field. Standard readers skip the index; ours uses it
to split a large file across tasks, even though gzip is not normally splittable.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Any, NamedTuple, TypeVar

from feedwright.errors import BundleError

# On feed text, level 4 takes about half the time of the default level and produces files about 10% larger.
COMPRESSION_LEVEL = 4
HADOOP_COMPRESSION_LEVEL = "FOUR"

EMPTY_MEMBER_BYTES = 20
MAX_CHUNK_BYTES = 1 << 20
_CHUNKS_BEFORE_PREFETCH = 2

# Some readers reject member headers larger than 32 KiB.
INDEX_MAX_BYTES = 32_100
_INDEX_MAX_SPLIT_POINTS = 2_000
_INDEX_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
_INDEX_SUBFIELD = b"FW"
_EMPTY_BODY = b"\x03\x00" + bytes(8)
_GZIP_WBITS = 16 + zlib.MAX_WBITS

Piece = TypeVar("Piece")


class TruncatedGzipError(BundleError):
    """An otherwise valid gzip stream ends in the middle of a member."""


class SplitPoint(NamedTuple):
    """An offset where both a gzip member and a record begin. The header is record 0."""

    offset: int
    record_no: int


class Inflater:
    """Decompresses consecutive members into bounded chunks, validating each member's length and CRC.

    ``checked_bytes`` is the total uncompressed size of the members validated so far.
    """

    def __init__(self) -> None:
        self.checked_bytes = self._plain_bytes = 0
        self._member = zlib.decompressobj(_GZIP_WBITS)

    def feed(self, compressed: bytes) -> Iterator[bytes]:
        while True:
            if self._member.eof:
                compressed = compressed.lstrip(b"\x00")
                if not compressed:
                    return
                self._member = zlib.decompressobj(_GZIP_WBITS)
            snapshot = self._member.copy()
            try:
                decompressed = self._member.decompress(compressed, MAX_CHUNK_BYTES)
            except zlib.error as error:
                yield from _inflate_until_error(snapshot, compressed)
                raise BundleError(f"not valid gzip: {error}") from error
            compressed = (
                self._member.unused_data
                if self._member.eof
                else self._member.unconsumed_tail
            )
            self._plain_bytes += len(decompressed)
            if self._member.eof:
                self.checked_bytes = self._plain_bytes
            if decompressed:
                yield decompressed
            elif not compressed:
                return

    def finish(self) -> None:
        if not self._member.eof:
            raise TruncatedGzipError("the gzip data is cut off")


def inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a gzip stream. On corrupt input, yield the bytes before the corruption, then raise BundleError."""
    inflater = Inflater()
    for chunk in chunks:
        yield from inflater.feed(chunk)
    inflater.finish()


def prefetch(chunks: Iterator[Piece]) -> Iterator[Piece]:
    """Prefetch the next chunk on a background thread so that decompression and hashing overlap.

    The first few chunks are read synchronously, because most files are too small to justify starting a thread.
    """
    yield from islice(chunks, _CHUNKS_BEFORE_PREFETCH)
    chunk = next(chunks, None)
    with ThreadPoolExecutor(max_workers=1) as pool:
        while chunk is not None:
            future = pool.submit(next, chunks, None)
            yield chunk
            chunk = future.result()


def deflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Compress ``chunks`` into one gzip member. The header has no timestamp, so the output is deterministic."""
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def build_index_member(split_points: Sequence[SplitPoint], index_offset: int) -> bytes:
    """Build the index member to append at ``index_offset``, sampling split points evenly if there are too many."""
    stride = math.ceil(len(split_points) / _INDEX_MAX_SPLIT_POINTS)
    values = [
        value for split_point in split_points[::stride] for value in split_point
    ] + [index_offset]
    payload = struct.pack(f"<{len(values)}Q", *values)
    extra_header = struct.pack("<H2sH", len(payload) + 4, _INDEX_SUBFIELD, len(payload))
    return _INDEX_HEADER + extra_header + payload + _EMPTY_BODY


def max_index_bytes(split_point_count: int) -> int:
    """Return an upper bound on the index size for the given number of split points."""
    return len(build_index_member([SplitPoint(0, 0)], 0)) + 16 * min(
        split_point_count, _INDEX_MAX_SPLIT_POINTS
    )


def read_index(tail: bytes, file_size: int) -> list[SplitPoint]:
    """Read split points from a file's tail. Return only the file start if the index is missing or does not match."""
    member = tail[max(tail.rfind(_INDEX_HEADER), 0) :]
    packed_pairs = member[len(_INDEX_HEADER) + 6 : -len(_EMPTY_BODY) - 8]
    if packed_pairs and len(packed_pairs) % 16 == 0:
        split_points = [
            SplitPoint(*pair) for pair in struct.iter_unpack("<2Q", packed_pairs)
        ]
        if build_index_member(split_points, file_size - len(member)) == member:
            return split_points
    return [SplitPoint(0, 0)]


def _inflate_until_error(decompressor: Any, compressed: bytes) -> Iterator[bytes]:
    """Bisect the input to recover the bytes before the corruption, since a failed zlib call discards its output."""
    while len(compressed) > 1:
        first_half = compressed[: len(compressed) // 2]
        trial = decompressor.copy()
        try:
            decompressed = trial.decompress(first_half)
        except zlib.error:
            compressed = first_half
        else:
            decompressor, compressed = trial, compressed[len(first_half) :]
            yield decompressed
