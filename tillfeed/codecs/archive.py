"""Extract the files from a download, which may be a ZIP archive."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

STATUS_LANDED = "landed"
_READ_CHUNK_BYTES = 1 << 20


class ArchiveMember(NamedTuple):
    member_no: int
    status: str
    file_name: str | None = None
    content: bytes | None = None


def unpack(file_name: str | None, content: bytes | None) -> Iterator[ArchiveMember]:
    """Yield a download's files, or a single record whose status explains why there are none."""
    if file_name is None or content is None:
        yield ArchiveMember(0, "no_file")
    elif file_name.lower().endswith(".zip"):
        yield from _iter_members(content)
    else:
        yield ArchiveMember(0, STATUS_LANDED, file_name, content)


def _iter_members(content: bytes) -> Iterator[ArchiveMember]:
    """Validate the whole archive, then yield its members, holding one in memory at a time."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entries = [entry for entry in archive.infolist() if not entry.is_dir()]
        for entry in entries:
            with archive.open(entry) as member:
                while member.read(_READ_CHUNK_BYTES):
                    pass
    except MemoryError:
        raise
    except Exception:
        yield ArchiveMember(0, "bad_archive")
        return
    if not entries:
        yield ArchiveMember(0, "empty_archive")
    for member_no, entry in enumerate(entries):
        yield ArchiveMember(
            member_no,
            STATUS_LANDED,
            entry.filename.rpartition("/")[2],
            archive.read(entry),
        )
