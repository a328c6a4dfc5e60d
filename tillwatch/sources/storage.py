"""Atomic publishing of directories on any Hadoop-compatible file system.

Output is written to a hidden staging directory, which Spark's readers skip, and then renamed into
place. A visible directory is therefore always complete, and nothing is ever overwritten.
"""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A handle to a Hadoop file system directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._location)

    def has(self, name: str) -> bool:
        """Return whether the directory contains the entry ``name``."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self._files.isDirectory(self._location):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the entry ``name``, or by default of this path."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def encloses(self, path: str) -> bool:
        """Return whether ``path`` is this directory or one of its descendants."""
        return Folder(self.spark, path).address().startswith(self.address())

    def address(self) -> str:
        """Return the directory's fully qualified URI with a trailing slash."""
        return self._files.makeQualified(self._location).toString() + "/"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file if it does not exist."""

        def write_text(path: str) -> None:
            with closing(
                self._files.create(Folder(self.spark, path)._location)
            ) as stream:
                stream.write(text.encode())

        self.publish(name, write_text)

    def reserve(self, prefix: str) -> str:
        """Return a unique entry name and register it as owned by this instance."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically create the subdirectory ``name`` with ``write_fn(path)``, unless it exists.

        Return whether it was written. Safe to retry after a completed or interrupted call.
        """
        if self.has(name):
            return False
        self._rename(self._attempt(write_fn), name)
        return True

    def publish_partitions(self, write_fn: Callable[[str], None]) -> list[str]:
        """Publish the ``column=value`` partitions from ``write_fn(path)``; return their names."""
        staging_name = self._attempt(write_fn)
        staged_entries = Folder(self.spark, f"{self.path}/{staging_name}").names()
        partitions = [name for name in staged_entries if "=" in name]
        for name in partitions:
            self._rename(f"{staging_name}/{name}", name)
        self.discard_own(staging_name)
        return partitions

    def discard_own(self, name: str) -> None:
        """Delete an entry only if this instance created it."""
        if name in self._made:
            self._files.delete(self._child(name), True)
            self._made.remove(name)

    def _attempt(self, write_fn: Callable[[str], None]) -> str:
        staging_name = self.reserve("_attempt")
        write_fn(f"{self.path}/{staging_name}")
        return staging_name

    def _rename(self, old_name: str, new_name: str) -> None:
        if self.has(new_name) or not self._files.rename(
            self._child(old_name), self._child(new_name)
        ):
            raise OSError(
                f"cannot publish {self.path}/{new_name}; is another job writing there?"
            )
        self._made.discard(old_name)
        self._made.add(new_name)
