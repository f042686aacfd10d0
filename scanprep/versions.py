"""Versioned output folders.

Spark's overwrite mode deletes the old output before writing the new one, so a failed rerun loses the data.
Instead, each write goes to the next ``vNNNNNN`` subfolder and is committed by adding a marker file.
Readers use the latest committed version. Versions are never deleted. Assumes one writer per folder at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

from scanprep import storage

MARKER = "_COMMITTED"

_VERSION_NAME = re.compile(r"v\d{6,}")
_log = logging.getLogger(__name__)


def next_version(folder: str) -> str:
    """Return the path for the next write, numbered after all existing versions, committed or not."""
    return version_folder(folder, max(_list_version_numbers(folder), default=0) + 1)


def commit(version_path: str, note: str = "") -> None:
    """Write the commit marker, making a fully written version visible to readers."""
    storage.write_file(f"{version_path}/{MARKER}", note.encode())
    _log.info("Published %s", version_path)


def read_commit_note(version_path: str) -> str:
    return storage.read_file(f"{version_path}/{MARKER}").decode()


def version_folder(folder: str, number: int) -> str:
    return storage.join(folder, f"v{number:06d}")


def version_number(version_path: str) -> int:
    return int(version_path.rpartition("/v")[2])


def list_committed_versions(folder: str) -> Iterator[str]:
    """Return an iterator over the committed version paths, newest first."""
    version_paths = (
        version_folder(folder, number)
        for number in sorted(_list_version_numbers(folder), reverse=True)
    )
    return (path for path in version_paths if storage.is_file(f"{path}/{MARKER}"))


def latest_version(folder: str) -> str | None:
    return next(list_committed_versions(folder), None)


def current(path: str) -> str:
    """Resolve ``path`` to its latest committed version, or to itself if unversioned (written by another tool)."""
    version_path = latest_version(path)
    if version_path is None and _list_version_numbers(path):
        raise FileNotFoundError(f"No write to {path} has finished.")
    return version_path or path


def _list_version_numbers(folder: str) -> list[int]:
    if not storage.is_folder(folder):
        return []
    subfolders = (
        entry.name for entry in storage.list_folder(folder) if entry.is_folder
    )
    return [int(name[1:]) for name in subfolders if _VERSION_NAME.fullmatch(name)]
