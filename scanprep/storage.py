"""File system access from Python, on both the driver and executors.

Locations are Hadoop-style paths without percent-encoding: ``file:/mnt/scans``, ``hdfs://name/scans``,
``s3a://bucket/scans`` or ``gs://bucket/scans``. Credentials come from the deployment environment.

File names on a mount can contain arbitrary bytes, but Spark strings are UTF-8. Listings therefore escape each invalid
UTF-8 byte as the private-use code point U+10FF00 plus the byte value, which is unescaped on open or write.
"""

from __future__ import annotations

import contextlib
import io
import os
import posixpath
import re
import shutil
import stat
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyarrow import fs

try:
    import boto3
except ImportError:
    boto3 = None

READ_AHEAD_BYTES = 64 * 1024
PARTIAL_PREFIX = ".partial-"
KEYS_PER_PAGE = 1000

_LOCATION = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*|)", re.DOTALL
)
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_ATOMIC_UPLOADS = {"s3", "gcs"}
_BYTE_ESCAPE_BASE = 0x10FF00
# Matches surrogate-escaped invalid bytes, and valid characters that collide with our escape range.
_NEEDS_ESCAPING = re.compile(r"[\udc80-\udcff\U0010ff80-\U0010ffff]")
_ESCAPE_TO_SURROGATE = {
    _BYTE_ESCAPE_BASE + byte: 0xDC00 + byte for byte in range(0x80, 0x100)
}
_FILE_TYPES = {stat.S_IFREG: fs.FileType.File, stat.S_IFDIR: fs.FileType.Directory}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class Entry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    is_folder: bool
    size_bytes: int | None = None
    modified_micros: int | None = None


class _MountedFileSystem:
    """A pyarrow-style interface to a mounted file system that, unlike pyarrow, supports non-UTF-8 file names."""

    type_name = "local"

    def get_file_info(self, path: str) -> fs.FileInfo:
        try:
            status = os.stat(_encode_path(path))
        except (FileNotFoundError, NotADirectoryError):
            return fs.FileInfo(path, fs.FileType.NotFound)
        file_type = _FILE_TYPES.get(stat.S_IFMT(status.st_mode), fs.FileType.Unknown)
        return fs.FileInfo(
            path, file_type, mtime_ns=status.st_mtime_ns, size=status.st_size
        )

    def open_output_stream(self, path: str, compression: None) -> BinaryIO:
        return open(_encode_path(path), "wb")

    def create_dir(self, path: str) -> None:
        os.makedirs(_encode_path(path), exist_ok=True)

    def move(self, source: str, target: str) -> None:
        os.replace(_encode_path(source), _encode_path(target))

    def delete_dir(self, path: str) -> None:
        shutil.rmtree(_encode_path(path))


def join(folder: str, relative_path: str) -> str:
    """Join ``relative_path`` to ``folder``, rejecting path traversal."""
    if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} does not name a file inside {folder}")
    return f"{folder.rstrip('/')}/{relative_path}"


def get_path(location: str) -> str:
    """Strip the scheme and host from a location."""
    parts = _LOCATION.fullmatch(location)
    return parts["path"] if parts else location


def without_wildcards(location: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)


def is_folder(location: str) -> bool:
    return _get_file_info(location).type == fs.FileType.Directory


def make_folder(location: str) -> None:
    store, path = _resolve(location)
    store.create_dir(path)


def is_file(location: str) -> bool:
    return _get_file_info(location).is_file


def file_status(location: str) -> tuple[int | None, int | None]:
    """Return a file's size in bytes and modification time in microseconds, or ``(None, None)`` if it is missing."""
    info = _get_file_info(location)
    return (info.size, info.mtime_ns // 1000) if info.is_file else (None, None)


def list_folder(location: str) -> Iterator[Entry]:
    """List a folder's direct children, including hidden and empty files. A missing folder yields nothing.

    Object store listings include sizes and modification times. Mounts would need a stat call per file,
    so they omit both; use ``file_status`` to fetch them.
    """
    store, path = _resolve(location)
    if store.type_name == "local":
        yield from _list_mounted_folder(_encode_path(path))
        return
    for info in store.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        if info.is_file:
            yield Entry(info.base_name, False, info.size, info.mtime_ns // 1000)
        else:
            yield Entry(info.base_name, True)


def supports_paginated_listing(location: str) -> bool:
    """Return whether ``list_keys`` is supported. It needs S3 and boto3, as pyarrow can only list an entire prefix."""
    parts = _LOCATION.fullmatch(location)
    return (
        bool(boto3 and parts)
        and _SCHEME_ALIASES.get(parts["scheme"], parts["scheme"]) == "s3"
    )


def list_keys(
    location: str, after: str = "", recursive: bool = True
) -> Iterator[Entry]:
    """Paginate through the objects under a prefix in key order, starting after the relative key ``after``."""
    parts = _LOCATION.fullmatch(location)
    client = boto3.client("s3")
    prefix = f"{parts['path'].rstrip('/')}/".lstrip("/")
    request = {
        "Bucket": parts["host"],
        "Prefix": prefix,
        "StartAfter": prefix + after,
        "MaxKeys": KEYS_PER_PAGE,
    }
    while True:
        page = client.list_objects_v2(
            **request, **({} if recursive else {"Delimiter": "/"})
        )
        for obj in page.get("Contents", ()):
            name = obj["Key"][len(prefix) :]
            modified_micros = round(obj["LastModified"].timestamp() * 1e6)
            yield Entry(name, name.endswith("/"), obj["Size"], modified_micros)
        if not page["IsTruncated"]:
            return
        request["ContinuationToken"] = page["NextContinuationToken"]


def open_file(location: str) -> BinaryIO:
    """Open a file for random access, so that a header can be read without loading the pixel data."""
    store, path = _resolve(location)
    if store.type_name == "local":
        return open(_encode_path(path), "rb", buffering=READ_AHEAD_BYTES)
    return io.BufferedReader(store.open_input_file(path), READ_AHEAD_BYTES)


def read_file(location: str) -> bytes:
    with open_file(location) as stream:
        return stream.read()


class StagingFolder:
    """A hidden, per-run staging folder for in-progress writes to ``folder``. Creates both folders.

    It is a sibling of the target folder, so even a killed run leaves no partial files in the target. It is
    nested inside the target only if files cannot be moved in from outside, such as at a mount root. Object
    stores need no staging.
    """

    def __init__(self, folder: str, beside: bool = True):
        self._folder, self.path = folder, None
        store, path = _resolve(folder)
        if store.type_name in _ATOMIC_UPLOADS:
            store.create_dir(path)
            return
        name = f"{PARTIAL_PREFIX}{uuid.uuid4().hex}"
        self.path = f"{path}/{name}"
        sibling_path = f"{posixpath.dirname(path.rstrip('/'))}/{name}"
        store.create_dir(self.path)
        if beside:
            with contextlib.suppress(OSError):
                store.move(self.path, sibling_path)
                self.path = sibling_path

    def close(self) -> None:
        """Delete the staging folder, including any partial files left by killed tasks."""
        if self.path is not None:
            store = _resolve(self._folder)[0]
            with contextlib.suppress(OSError):
                store.delete_dir(self.path)


def write_file(
    location: str, content: bytes, workspace: StagingFolder | None = None
) -> None:
    """Write a file atomically, so that partial content is never visible even if the task fails or runs twice.

    Tasks that write many files share the ``StagingFolder`` of an ancestor folder.
    """
    store, path = _resolve(location)
    if store.type_name in _ATOMIC_UPLOADS:
        _upload(store, path, content)
    elif workspace is None:
        with contextlib.closing(
            StagingFolder(location.rpartition("/")[0], beside=False)
        ) as staging_folder:
            write_file(location, content, staging_folder)
    else:
        temp_path = f"{workspace.path}/{uuid.uuid4().hex}"
        _upload(store, temp_path, content)
        try:
            store.move(temp_path, path)
        except OSError:
            store.create_dir(posixpath.dirname(path))
            store.move(temp_path, path)


def _upload(
    store: fs.FileSystem | _MountedFileSystem, path: str, content: bytes
) -> None:
    with store.open_output_stream(path, compression=None) as stream:
        stream.write(content)


def _list_mounted_folder(path: bytes) -> Iterator[Entry]:
    """Stream the entries, so that a folder of any size is listed in constant memory."""
    if not os.path.isdir(path):
        return
    with os.scandir(path) as children:
        for child in children:
            name = _NEEDS_ESCAPING.sub(
                _escape_character, child.name.decode(errors="surrogateescape")
            )
            if child.is_dir(follow_symlinks=False):
                yield Entry(name, True)
            elif child.is_file():
                yield Entry(name, False)


def _escape_character(character: re.Match) -> str:
    return "".join(
        chr(_BYTE_ESCAPE_BASE + byte)
        for byte in character[0].encode(errors="surrogateescape")
    )


def _encode_path(path: str) -> bytes:
    return (path if path.isascii() else path.translate(_ESCAPE_TO_SURROGATE)).encode(
        errors="surrogateescape"
    )


def _get_file_info(location: str) -> fs.FileInfo:
    store, path = _resolve(location)
    return store.get_file_info(path)


def _resolve(location: str) -> tuple[fs.FileSystem | _MountedFileSystem, str]:
    parts = _LOCATION.fullmatch(location)
    if parts is None or parts["scheme"] == "file":
        return _MountedFileSystem(), os.path.abspath(
            parts["path"] if parts else location
        )
    root = f"{_SCHEME_ALIASES.get(parts['scheme'], parts['scheme'])}://{parts['host'] or ''}"
    if root not in _connections:
        _connections[root] = fs.FileSystem.from_uri(f"{root}/")
    store, prefix = _connections[root]
    return store, prefix.rstrip("/") + parts["path"]
