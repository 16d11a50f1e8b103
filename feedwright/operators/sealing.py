"""Finalize bundles: the delivery step that runs in a single task per bundle.

A bundle has one data file and an MD5 of the whole file, which cannot be derived from the digests of its parts.
One pass over each file is therefore unavoidable. To keep it cheap, parts arrive already encoded, compressed and
counted. They are copied unchanged and decompressed only for hashing, one megabyte at a time.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime

from feedwright import storage
from feedwright.errors import BundleError, DeliveryError
from feedwright.formats import bundle, members
from feedwright.formats.text import Counts
from feedwright.frames import Fields
from feedwright.sources.bundles import StoredBundle

BeforeFileHook = Callable[[str], None]

_PART_NAME = re.compile(r"part-(\d+)(?:-.*[-.]c(\d+))?\.txt(?:\.gz)?")


def list_staged_parts(folder: str) -> list[storage.Entry]:
    """List a staged folder's part files in row order. Sorts numerically, as lexicographic order breaks at task 100000."""
    if not storage.is_folder(folder):
        raise BundleError(f"the staged folder {folder} is gone")
    matches = (
        (_PART_NAME.fullmatch(entry.name), entry)
        for entry in storage.list_folder(folder)
    )
    sorted_parts = sorted(
        (*map(int, match.groups("0")), entry) for match, entry in matches if match
    )
    return [entry for *_, entry in sorted_parts]


def write_bundle(
    destination: StoredBundle,
    get_content: Callable[[str], Iterable[bytes]],
    scratch_dir: str,
    before_file: BeforeFileHook | None = None,
) -> None:
    """Write ``get_content(kind)`` for each of the four files, marker last, so a failure never leaves a marker."""
    for kind in bundle.FILE_KINDS:
        if before_file:
            _run_before_file_hook(before_file, bundle.file_name(destination.base, kind))
        storage.with_retries(
            lambda kind=kind: storage.write(
                destination.path(kind), get_content(kind), scratch_dir
            )
        )


class BundleBuilder:
    """Generate the contents of a new bundle. The control file describes the data file as it was last streamed."""

    def __init__(
        self,
        request: Fields,
        parts: Sequence[tuple[str, Counts]],
        base: str,
        run_time: datetime,
    ):
        self._order = request
        self._parts = parts
        self._base = base
        self._run_time = run_time
        self.counts, self.checksum = Counts(), ""

    def content(self, kind: str) -> Iterable[bytes]:
        if kind == bundle.DATA:
            return self._data_file()
        if kind == bundle.CONTROL:
            record = bundle.build_control_record(
                self._base,
                self._run_time,
                self.counts.line_count,
                self.checksum,
                self._order["business_date"],
            )
            return [bundle.format_control(record, self._order["delimiter"]).encode()]
        return [self._order["ddl"].encode()] if kind == bundle.DDL else []

    def _data_file(self) -> Iterator[bytes]:
        header = f"{self._order['header']}\n".encode()
        md5 = hashlib.md5(header, usedforsecurity=False)
        counts = Counts.of([header])
        compressed_header = b"".join(members.deflate([header]))
        yield compressed_header
        offset = len(compressed_header)
        hashed_bytes = len(header)
        split_points = [members.SplitPoint(0, 0)]
        for index, (part_path, part_counts) in enumerate(self._parts):
            if index and counts.at_record_end:
                split_points.append(members.SplitPoint(offset, counts.record_count))
            for compressed, decompressed in members.prefetch(
                _iter_stored_and_plain_chunks(part_path)
            ):
                md5.update(decompressed)
                offset = offset + len(compressed)
                hashed_bytes = hashed_bytes + len(decompressed)
                yield compressed
            counts = counts.followed_by(part_counts)
            if hashed_bytes != counts.plain_bytes:
                raise BundleError(f"{part_path} has changed since it was counted")
        if len(split_points) > 1:
            yield members.build_index_member(split_points, offset)
        self.counts, self.checksum = counts, md5.hexdigest()


def _run_before_file_hook(before_file: BeforeFileHook, file_name: str) -> None:
    try:
        before_file(file_name)
    except Exception as error:
        raise DeliveryError(f"stopped before {file_name}: {error}") from error


def _iter_stored_and_plain_chunks(part_path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield a part file as (compressed, decompressed) chunks of bounded size; either may be empty."""
    inflater = members.Inflater()
    for chunk in storage.read_chunks(part_path):
        decompressed_chunks = inflater.feed(chunk)
        yield chunk, next(decompressed_chunks, b"")
        yield from ((b"", decompressed) for decompressed in decompressed_chunks)
    inflater.finish()
