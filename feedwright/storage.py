"""Byte-level access to local, HDFS and object-store locations, usable inside Spark tasks.

Spark's writers cannot produce a single file with a given name, and its readers skip empty files such as markers, so
these operations use Arrow's file systems. Locations use the same format as Spark: ``scheme://authority/path``
without percent-encoding, or a local path.
"""

import os
import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import NamedTuple, TypeVar

from pyarrow import fs

from feedwright.errors import SpecError

CHUNK_BYTES = 1 << 20
RETRY_PAUSES = (0.1, 0.5, 2.5)

_LOCATION = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?=/)(?://([^/]*))?)?(.*)", re.DOTALL
)
_ARROW_SCHEMES = {"": "file", "s3a": "s3", "s3n": "s3"}
_SCHEMES_WITH_RENAME = ("file", "hdfs", "viewfs")
# S3 limits the size of an object that can be copied in a single request.
_MAX_COPY_BYTES = {"s3": 5 << 30}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}

Result = TypeVar("Result")


class Entry(NamedTuple):
    """A file or directory in a listing. ``name`` is relative to the listed directory."""

    name: str
    location: str
    is_file: bool
    size: int | None
    modified: datetime | None


def has_scheme(location: str) -> bool:
    return _LOCATION.fullmatch(location).group(1) is not None


def is_same_location(location: str, other: str) -> bool:
    """Return whether two paths or URIs, such as ``file:/a`` and ``file:///a``, refer to the same location."""
    return _split(location) == _split(other)


def is_plain_name(name: str) -> bool:
    """Return whether ``name`` is a single path segment that cannot escape its parent directory."""
    return name not in ("", ".", "..") and not re.search(r"[/\x00-\x1f]", name)


def join(folder: str, *parts: str) -> str:
    """Join ``parts`` onto ``folder``, rejecting path traversal because names often come from data."""
    segments = "/".join(parts).split("/")
    if not all(map(is_plain_name, segments)):
        raise SpecError(f"{'/'.join(parts)!r} is not a path inside {folder}")
    return "/".join([folder.rstrip("/"), *segments])


def unique_location(folder: str, prefix: str) -> str:
    return join(folder, f"{prefix}-{uuid.uuid4().hex}")


def get_file_size(location: str) -> int | None:
    """Return the file size in bytes, or None if there is no file at ``location``."""
    filesystem, path = resolve_file_system(location)
    return filesystem.get_file_info(path).size


def is_file(location: str) -> bool:
    return get_file_size(location) is not None


def is_folder(location: str) -> bool:
    filesystem, path = resolve_file_system(location)
    return filesystem.get_file_info(path).type == fs.FileType.Directory


def list_folder(folder: str, recursive: bool = False) -> list[Entry]:
    """List a directory's entries. Returns an empty list if the directory does not exist."""
    folder = folder.rstrip("/")
    filesystem, path = resolve_file_system(folder)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=True, recursive=recursive)
    )
    names = (info.path[len(path) :].lstrip("/") for info in file_infos)
    return [
        Entry(name, f"{folder}/{name}", info.is_file, info.size, info.mtime)
        for name, info in zip(names, file_infos)
    ]


def read_chunks(
    location: str, start: int = 0, end: int | None = None
) -> Iterator[bytes]:
    """Stream a file, or the bytes from ``start`` up to ``end``, in constant memory."""
    filesystem, path = resolve_file_system(location)
    with filesystem.open_input_file(path) as source:
        end = source.size() if end is None else end
        for offset in range(start, end, CHUNK_BYTES):
            yield source.read_at(min(CHUNK_BYTES, end - offset), offset)


def read_text(location: str) -> str:
    return b"".join(read_chunks(location)).decode()


def write(location: str, chunks: Iterable[bytes], drafts: str | None = None) -> None:
    """Create or overwrite a file.

    If a ``drafts`` directory is given, the data is written to a temp file there and published only once complete.
    A failed upload then leaves no partial file at ``location``, and two attempts of a task cannot interleave writes.
    If renaming from ``drafts`` to ``location`` is not possible, a hidden temp directory next to the target is used.
    """
    folder = posixpath.dirname(location)
    make_folder(folder)
    if drafts is None:
        _upload(location, chunks)
    elif _can_rename(drafts, folder):
        _write_via_temp_file(
            location, chunks, join(drafts, f".{uuid.uuid4().hex}.draft")
        )
    else:
        with ScratchFolder(folder, ".drafts") as temp_dir:
            _write_via_temp_file(
                location,
                chunks,
                join(temp_dir, f"{posixpath.basename(location)}.draft"),
            )


def write_text(location: str, text: str, drafts: str | None = None) -> None:
    write(location, [text.encode()], drafts)


def make_folder(folder: str) -> None:
    """Create a directory and its parents. This is a no-op on object stores, which have no directories."""
    if _split(folder)[0] in _SCHEMES_WITH_RENAME:
        filesystem, path = resolve_file_system(folder)
        filesystem.create_dir(path)


class ScratchFolder:
    """Context manager that creates a uniquely named temporary directory under ``parent`` and deletes it on exit.

    This is the only delete operation the module exposes.
    """

    def __init__(self, parent: str, prefix: str):
        self._location = unique_location(parent, prefix)

    def __enter__(self) -> str:
        make_folder(self._location)
        return self._location

    def __exit__(self, *_) -> None:
        if is_folder(self._location):
            filesystem, path = resolve_file_system(self._location)
            with_retries(lambda: filesystem.delete_dir(path))


@contextmanager
def mounted(address: str, store: fs.FileSystem, root: str) -> Iterator[None]:
    """Map ``address``, such as ``s3a://bucket``, to the ``root`` directory of ``store`` within a ``with`` block.

    Use this for stores that need a custom endpoint or credentials. It also applies to tasks started in the block.
    """
    key = "{}://{}/".format(*_split(address))
    _connections[key] = store, root
    try:
        yield
    finally:
        del _connections[key]


def with_retries(action: Callable[[], Result]) -> Result:
    """Run an idempotent action, retrying potentially transient storage errors with backoff."""
    for delay in RETRY_PAUSES:
        try:
            return action()
        except (FileNotFoundError, PermissionError):
            raise
        except OSError:
            time.sleep(delay)
    return action()


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and its path within that file system."""
    scheme, authority, path = _split(location)
    if scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath(path)
    base_uri = f"{scheme}://{authority}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + path


def _split(location: str) -> tuple[str, str, str]:
    scheme, authority, path = _LOCATION.fullmatch(location).groups("")
    return _ARROW_SCHEMES.get(scheme, scheme), authority, path


def _can_rename(source_folder: str, destination_folder: str) -> bool:
    *source_fs_key, source_path = _split(source_folder)
    scheme, authority, destination_path = _split(destination_folder)
    if scheme not in _SCHEMES_WITH_RENAME or source_fs_key != [scheme, authority]:
        return False
    return (
        scheme != "file"
        or os.stat(source_path).st_dev == os.stat(destination_path).st_dev
    )


def _write_via_temp_file(
    location: str, chunks: Iterable[bytes], temp_location: str
) -> None:
    size = _upload(temp_location, chunks)
    (filesystem, path), (_, temp_path), scheme = (
        resolve_file_system(location),
        resolve_file_system(temp_location),
        _split(location)[0],
    )
    if scheme in _SCHEMES_WITH_RENAME:
        filesystem.move(temp_path, path)
    elif size <= _MAX_COPY_BYTES.get(scheme, size):
        filesystem.copy_file(temp_path, path)
    else:
        _upload(location, read_chunks(temp_location))


def _upload(location: str, chunks: Iterable[bytes]) -> int:
    filesystem, path = resolve_file_system(location)
    with filesystem.open_output_stream(path, compression=None) as sink:
        bytes_written = sum(map(sink.write, chunks))
    file_size = filesystem.get_file_info(path).size
    if file_size != bytes_written:
        raise OSError(f"{path} holds {file_size} of the {bytes_written} bytes sent")
    return bytes_written
