"""Streaming checksums, counts and chunking for feed text. Record and field parsing is left to Spark."""

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from feedwright.formats import members

# Limits the bytes buffered per record, since an unmatched quote can turn the rest of a file into a single record.
LONGEST_RECORD_BYTES = 64 << 20

_LF, _QUOTE = b'\n"'


class Tally:
    """Running checksum and line count of a file's uncompressed content, including the header. Ignores quoting.

    ``first_line`` is truncated to LONGEST_RECORD_BYTES.
    """

    def __init__(self) -> None:
        self.plain_bytes = self.line_count = self.nul_quote_count = 0
        self.first_line = bytearray()
        self._md5 = hashlib.md5(usedforsecurity=False)
        self._last_byte = b""

    @classmethod
    def of(cls, chunks: Iterable[bytes]) -> "Tally":
        tally = cls()
        for chunk in chunks:
            tally.add(chunk)
        return tally

    @classmethod
    def of_gzip(cls, compressed_chunks: Iterable[bytes]) -> "Tally":
        return cls.of(members.prefetch(members.inflate(compressed_chunks)))

    def add(self, chunk: bytes) -> bytes:
        """Update the checksum and counts, returning ``chunk`` unchanged for pass-through use in a stream."""
        if chunk:
            if not self.line_count:
                self.first_line += chunk.partition(b"\n")[0][
                    : LONGEST_RECORD_BYTES - len(self.first_line)
                ]
            if self._last_byte == b"\0" or b"\0" in chunk:
                self.nul_quote_count += (self._last_byte + chunk).count(b'\0"')
            self._md5.update(chunk)
            self.plain_bytes += len(chunk)
            self.line_count += int(
                np.count_nonzero(np.frombuffer(chunk, np.uint8) == _LF)
            )
            self._last_byte = chunk[-1:]
        return chunk

    @property
    def checksum(self) -> str:
        return self._md5.hexdigest()


class Counts(NamedTuple):
    """Line and record counts for a text segment. Segments can be counted in parallel and merged afterwards."""

    plain_bytes: int = 0
    line_count: int = 0
    record_count: int = 0
    opens_quote: bool = False
    ends_line: bool = True

    @classmethod
    def of(cls, chunks: Iterable[bytes], legacy: bool = False) -> "Counts":
        scanner = _RecordScanner(legacy)
        plain_bytes = 0
        record_count = 0
        for chunk in filter(None, chunks):
            plain_bytes += len(chunk)
            record_count += len(scanner.record_ends(chunk))
        return cls(
            plain_bytes,
            scanner.line_count,
            record_count,
            scanner.in_quotes,
            scanner.last_byte == _LF,
        )

    @property
    def at_record_end(self) -> bool:
        return self.ends_line and not self.opens_quote

    def followed_by(self, other: "Counts") -> "Counts":
        """Merge with the next segment's counts. An open quote inverts which line feeds in ``other`` end records."""
        return Counts(
            self.plain_bytes + other.plain_bytes,
            self.line_count + other.line_count,
            self.record_count
            + (
                other.line_count - other.record_count
                if self.opens_quote
                else other.record_count
            ),
            self.opens_quote != other.opens_quote,
            other.ends_line if other.plain_bytes else self.ends_line,
        )


class RecordBlock(NamedTuple):
    """A block of complete records, or a fragment of a truncated or oversized record."""

    records_before: int
    text: bytes
    is_whole: bool


def iter_record_blocks(chunks: Iterable[bytes], legacy: bool) -> Iterator[RecordBlock]:
    """Regroup a stream into record-aligned blocks, preserving every byte.

    Trailing incomplete text is yielded as a fragment, and a record over LONGEST_RECORD_BYTES as multiple fragments.
    """
    scanner = _RecordScanner(legacy)
    records_before = 0
    buffer = bytearray()
    is_whole = True
    for chunk in filter(None, chunks):
        ends, offset = scanner.record_ends(chunk), 0
        if len(ends) and not is_whole:
            yield RecordBlock(records_before, bytes(buffer) + chunk[: ends[0]], False)
            records_before = records_before + 1
            buffer = bytearray()
            is_whole = True
            offset = ends[0]
            ends = ends[1:]
        if len(ends):
            yield RecordBlock(
                records_before, bytes(buffer) + chunk[offset : ends[-1]], True
            )
            records_before = records_before + len(ends)
            buffer = bytearray()
            offset = ends[-1]
        buffer += chunk[offset:]
        if len(buffer) > LONGEST_RECORD_BYTES or not is_whole:
            for start in range(0, len(buffer), members.MAX_CHUNK_BYTES):
                yield RecordBlock(
                    records_before,
                    bytes(buffer[start : start + members.MAX_CHUNK_BYTES]),
                    False,
                )
            buffer, is_whole = bytearray(), False
    if buffer:
        yield RecordBlock(records_before, bytes(buffer), False)


def get_first_record(block: bytes, legacy: bool) -> bytes | None:
    """Return the block's first complete record without its line feed, or None if there is none."""
    ends = _RecordScanner(legacy).record_ends(block)
    return block[: ends[0] - 1] if len(ends) else None


class _RecordScanner:
    """Finds record terminators (unquoted line feeds), tracking quote state across chunk boundaries."""

    def __init__(self, legacy: bool) -> None:
        self.line_count = 0
        self.in_quotes = False
        self.last_byte = _LF
        self._legacy = legacy

    def record_ends(self, chunk: bytes) -> np.ndarray:
        """Return the exclusive end offset of each record that ends in ``chunk``, which must not be empty."""
        data = np.frombuffer(chunk, np.uint8)
        offsets = np.flatnonzero((data == _LF) | (data == _QUOTE))
        is_line_feed = data[offsets] == _LF
        is_quote = ~is_line_feed
        if self._legacy:
            is_quote &= np.where(offsets > 0, data[offsets - 1], self.last_byte) != 0
        in_quotes = np.logical_xor.accumulate(is_quote) ^ self.in_quotes
        self.line_count += int(is_line_feed.sum())
        self.in_quotes ^= bool(is_quote.sum() % 2)
        self.last_byte = chunk[-1]
        return offsets[is_line_feed & ~in_quotes] + 1
