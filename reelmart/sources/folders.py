"""Folder operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI, resolved with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format Spark uses for file paths."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString().replace(":///", ":/", 1)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the folder. This is atomic on every file system."""
        fs, path = (self / marker)._resolve()
        fs.create(path, True).close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path. Intended for small files."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as file:
            file.write(content)

    def marked_children(self, marker: str) -> list[str]:
        """Return the sorted names of the subfolders that contain the ``marker`` file."""
        return sorted(
            status.getPath().getParent().getName()
            for status in (self / "*" / marker)._glob()
        )

    def find(self, pattern: str) -> list[str]:
        """Recursively find paths whose base name matches a glob pattern."""
        matches, level = [], self
        while (level / "*")._glob():
            matches += [
                status.getPath().toString() for status in (level / pattern)._glob()
            ]
            level /= "*"
        return matches

    def move_to(self, destination: "Folder") -> None:
        """Rename the folder within its file system."""
        fs, path = self._resolve()
        if not fs.rename(path, destination._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {destination.path}")

    def _glob(self) -> Sequence[JavaObject]:
        fs, pattern = self._resolve()
        return fs.globStatus(pattern) or []

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A randomly named folder that is owned by the current run and therefore safe to delete."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder immediately."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)
