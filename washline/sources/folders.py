"""Directory helpers for any file system Spark can write to. Only directories created by this run can be deleted."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_PUBLISHED = "_PUBLISHED"


@dataclass(frozen=True)
class Folder:
    """A path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Folder) and other.path == self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path) or not len(
            entries := file_system.listStatus(path)
        ):
            return []
        # Fetch all paths as one string, "{first,second}", to avoid a Py4J call (about 1 ms) per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return f",{joined_paths[1:-1]}".split(
            f",{paths[0].toString().rpartition('/')[0]}/"
        )[1:]

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        file_system, path = self._resolve()
        return bool(file_system.globStatus(path))

    def stamp(self) -> str:
        """Return a fingerprint that changes when this path is replaced or its files are added, removed or resized."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return ""
        summary = file_system.getContentSummary(path)
        modified_at = file_system.getFileStatus(path).getModificationTime()
        return (
            f"{self.uri} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def numbered(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        matches = (
            re.fullmatch(rf"{re.escape(prefix)}(-?[0-9]+)", name)
            for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def make(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def mark(self, marker: str) -> None:
        """Write an empty marker file to record that a step is complete. Spark ignores names that start with ``_``."""
        (self / marker).write_bytes(b"")

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a file at this path. Intended for small files."""
        file_system, path = self._resolve()
        stream = file_system.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def claim(self, name: str) -> ClaimedFolder:
        """Return a child path owned by this run. Raise ``FileExistsError`` if it already exists."""
        folder = ClaimedFolder(self.spark, (self / name).path)
        if folder.exists():
            raise FileExistsError(folder.path)
        return folder

    def temporary(self, prefix: str) -> ClaimedFolder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self.claim(f"{prefix}-{uuid.uuid4().hex}")
        folder.make()
        file_system, path = folder._resolve()
        file_system.deleteOnExit(path)
        return folder

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)


class ClaimedFolder(Folder):
    """A path that did not exist when this run claimed it, so its contents belong to this run and can be deleted."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)


@dataclass(frozen=True)
class VersionedOutput:
    """An output that each run fully replaces by writing a new version subdirectory: ``v1``, ``v2`` and so on.

    Readers use the latest published version, so a failed or interrupted run never exposes partial output.
    Cleanup of superseded versions is left to the storage retention policy.
    """

    folder: Folder

    def latest(self) -> Folder | None:
        """Return the latest published version, or ``None`` if there is none."""
        versions = (
            self.folder / f"v{number}" for number in reversed(self.folder.numbered("v"))
        )
        return next(
            (version for version in versions if version.is_marked(_PUBLISHED)), None
        )

    @contextmanager
    def publishing(self) -> Iterator[ClaimedFolder]:
        """Yield the next version's directory and publish it if the block exits without an error."""
        version = self.folder.claim(f"v{max(self.folder.numbered('v'), default=0) + 1}")
        yield version
        version.mark(_PUBLISHED)

    def withdraw(self, version: ClaimedFolder) -> None:
        """Delete a version published by this run.

        The marker is deleted first, so an interruption never leaves a partial version visible to readers.
        """
        ClaimedFolder(version.spark, (version / _PUBLISHED).path).remove()
        version.remove()
