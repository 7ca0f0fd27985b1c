"""Streaming data source for new and modified files in a folder, including empty and hidden files.

Modification times cannot be used as offsets, since a copied file may arrive with an old timestamp.
Instead, each poll writes the unseen file versions to numbered manifests, and the offset is the
manifest count. A poll that finds nothing therefore triggers no batch, and a replayed batch contains
the same files. The listing is merged with a sorted index of all seen versions, so only one folder
per level is held in memory. A poll is committed once that index has been replaced.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator
from itertools import chain, islice

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tillfeed.codecs.store import FileStore

FILES_PER_MANIFEST = 50_000

_INDEX_FILE = "index.json"
# A file's path and its modification time in microseconds.
FileVersion = tuple[str, int]


class FolderSource(DataSource):
    """Options: ``folder`` (source URI), ``log`` (manifest URI) and ``skip`` (subfolders to exclude)."""

    @classmethod
    def name(cls) -> str:
        return "tillfeed_folder"

    def schema(self) -> str:
        return "path string, micros long"

    def streamReader(self, schema: StructType) -> FolderReader:
        folder, log = (FileStore(self.options[name]) for name in ("folder", "log"))
        return FolderReader(folder, log, self.options.get("skip", "").split(","))


class FolderReader(DataSourceStreamReader):
    def __init__(
        self, folder: FileStore, log: FileStore, excluded_paths: Iterable[str] = ()
    ):
        self._folder = folder
        self._log = log
        self._skipped = frozenset(excluded_paths)

    def initialOffset(self) -> dict:
        return {"lists": 0}

    def latestOffset(self) -> dict:
        start = end = next(self._index())[0]
        unseen = _sorted_difference(self._walk(""), islice(self._index(), 1, None))
        while versions := list(islice(unseen, FILES_PER_MANIFEST)):
            self._write(f"{end}.json", versions)
            end += 1
        if end > start:
            added = chain.from_iterable(
                self._read(f"{n}.json") for n in range(start, end)
            )
            seen = heapq.merge(islice(self._index(), 1, None), added)
            self._write(_INDEX_FILE, chain([(end,)], seen))
        return {"lists": end}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(manifest_id)
            for manifest_id in range(start["lists"], end["lists"])
        ]

    def read(self, partition: InputPartition | None) -> Iterator[FileVersion]:
        if partition is not None:
            yield from self._read(f"{partition.value}.json")

    def _walk(self, folder: str) -> Iterator[FileVersion]:
        """Recursively yield the files under a folder, sorted by path."""
        entries = self._folder.entries(folder)
        for path, mtime_micros in sorted(
            entries, key=lambda e: e[0] + ("/" if e[1] is None else "")
        ):
            if mtime_micros is not None:
                yield path, mtime_micros
            elif path not in self._skipped:
                yield from self._walk(path)

    def _index(self) -> Iterator[tuple]:
        """Read the index: the manifest count, followed by all seen file versions in sorted order."""
        return self._read(_INDEX_FILE) if self._log.has(_INDEX_FILE) else iter([(0,)])

    def _read(self, name: str) -> Iterator[tuple]:
        with self._log.open(name) as lines:
            yield from (tuple(json.loads(line)) for line in lines)

    def _write(self, name: str, records: Iterable[tuple]) -> None:
        self._log.write(
            name, (f"{json.dumps(record)}\n".encode() for record in records)
        )


def _sorted_difference(
    versions: Iterator[FileVersion], seen: Iterator[FileVersion]
) -> Iterator[FileVersion]:
    """Yield the versions that are not in ``seen``. Both inputs must be sorted."""
    seen_version = next(seen, None)
    for version in versions:
        while seen_version is not None and seen_version < version:
            seen_version = next(seen, None)
        if version != seen_version:
            yield version
