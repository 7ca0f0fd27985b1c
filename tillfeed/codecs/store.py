"""Read and write individual files under a shared root from inside a task."""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property

from pyarrow import fs

_MAX_NAME_BYTES = 255
_BUFFER_BYTES = 1 << 18
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.tmp")
_LISTED_TYPES = (fs.FileType.File, fs.FileType.Directory)


def safe_path(*names: str) -> str:
    """Sanitize and join untrusted names, preventing path traversal and overlong path components.

    Long names are truncated to their last 255 bytes. Manifests record the full name.
    """
    sanitized = (
        re.sub(r"[/\\\x00-\x1f]", "_", name).encode()[-_MAX_NAME_BYTES:]
        for name in names
    )
    return "/".join(
        name.decode(errors="ignore") if name.strip(b".") else "_" for name in sanitized
    )


class FileStore:
    """A folder identified by a URI. The connection is opened lazily by the task that uses it."""

    def __init__(self, root_uri: str):
        self._root_uri = re.sub("^s3[an]:", "s3:", root_uri)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._root_uri)

    def entries(self, folder: str) -> Iterator[tuple[str, int | None]]:
        """List a folder as ``(path, mtime)`` pairs, with mtime in microseconds or None for folders.

        Temporary files from ``write`` and special files such as pipes are skipped. A subfolder
        deleted since it was listed is treated as empty, but the root must exist.
        """
        filesystem, root = self._location
        selector = fs.FileSelector(
            posixpath.join(root, folder), allow_not_found=bool(folder)
        )
        for entry in filesystem.get_file_info(selector):
            if entry.type in _LISTED_TYPES and not _TEMP_FILE_PATTERN.fullmatch(
                entry.base_name
            ):
                mtime_micros = entry.mtime_ns // 1000 if entry.is_file else None
                yield posixpath.join(folder, entry.base_name), mtime_micros

    def has(self, path: str) -> bool:
        filesystem, root = self._location
        return filesystem.get_file_info(posixpath.join(root, path)).is_file

    def open(self, path: str) -> io.BufferedReader:
        """Open a file for random-access reads."""
        filesystem, root = self._location
        return io.BufferedReader(
            filesystem.open_input_file(posixpath.join(root, path)), _BUFFER_BYTES
        )

    def read(self, path: str) -> bytes:
        filesystem, root = self._location
        with filesystem.open_input_stream(
            posixpath.join(root, path), compression=None
        ) as stream:
            return stream.read()

    def read_version(self, path: str, mtime_micros: int) -> bytes | None:
        """Read the file version listed by ``entries``, or return None if since deleted or modified.

        Raises if the root is also missing, as the file may be intact in an unreachable store.
        """
        filesystem, root = self._location
        try:
            content = self.read(path)
        except OSError:
            if (
                self.has(path)
                or filesystem.get_file_info(root).type != fs.FileType.Directory
            ):
                raise
            return None
        file_info = filesystem.get_file_info(posixpath.join(root, path))
        # Some stores round mtime down for single-file lookups, but not in listings.
        return (
            content
            if file_info.is_file and file_info.mtime_ns // 1000 <= mtime_micros
            else None
        )

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically by writing to a hidden temporary file and renaming it."""
        filesystem, root = self._location
        target = posixpath.join(root, path)
        folder = posixpath.dirname(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        filesystem.move(temp_path, target)

    def land(
        self, vendor: str, label: str, file_name: str, content: bytes
    ) -> tuple[str | None, str | None]:
        """Store a delivered file as ``vendor/label-digest/file_name`` and return ``(path, error)``.

        The content hash gives different files distinct paths, so nothing is overwritten and task
        retries are idempotent. Raises if the store cannot be opened at all.
        """
        filesystem, root = self._location
        path = safe_path(
            vendor, f"{label}-{hashlib.sha256(content).hexdigest()[:16]}", file_name
        )
        try:
            if not filesystem.get_file_info(posixpath.join(root, path)).is_file:
                self.write(path, [content])
        except (OSError, ValueError) as error:
            return None, str(error)
        return path, None
