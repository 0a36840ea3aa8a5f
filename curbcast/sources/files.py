"""Directory listing and small text file I/O on any file system that Spark supports.

This module never reads or writes table data, and never deletes or overwrites files.
"""

import os
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import get_java_class
from pyspark.sql import SparkSession

# Larger JVM responses are split into two packets, and the second is delayed by about 40 ms.
_CHUNK_BYTES = 4096


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a path or URI. ``location / "name"`` returns a child."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        fs = self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # On local disks Hadoop would write checksum files and then reject manually edited files.
        checksum_fs_class = getattr(
            self.spark._jvm, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        if get_java_class(checksum_fs_class).isInstance(fs):
            return fs.getRawFileSystem()
        return fs

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden children, or an empty list for a missing path."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def resolved(self) -> str:
        """Return the normalized absolute path, resolving symbolic links on local disks."""
        if self._system.getUri().getScheme() == "file":
            return os.path.realpath(self._path.toUri().getPath())
        return self._system.makeQualified(self._path).toString()

    def staging(self) -> "Location":
        """Return a unique sibling path for staging a write, hidden from Spark's readers."""
        return Location(
            self.spark, f"{self._path.getParent().toString()}/_new-{uuid.uuid4().hex}"
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to a target that must not exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._path)) as stream:
            chunks = iter(lambda: bytes(stream.readNBytes(_CHUNK_BYTES)), b"")
            return b"".join(chunks).decode(errors="replace")

    def write_text(self, text: str) -> None:
        """Atomically create a small text file."""
        staged = self.staging()
        with closing(self._system.create(staged._path, False)) as stream:
            stream.write(text.encode())
        staged.move_to(self)
