"""File operations on any Hadoop-compatible file system that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CHUNK_BYTES = 4096
_LINE_END = re.compile(b"[\r\n]")


class Entry:
    """A file or folder in a directory listing. Its type and size are fetched lazily."""

    def __init__(self, folder: str, status: JavaObject):
        self._status = status
        self.name: str = status.getPath().getName()
        self.path = f"{folder}/{self.name}"

    @property
    def is_folder(self) -> bool:
        return self._status.isDirectory()

    @property
    def size(self) -> int:
        return self._status.getLen()


class Storage:
    """Wrapper for the Hadoop file system of ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def holds_files(self, path: str) -> bool:
        """Return whether a path is a file, or a folder that directly contains Parquet files."""
        parquet_glob = self._path(f"{path}/*.parquet")
        return self._files.isFile(self._path(path)) or bool(
            self._files.globStatus(parquet_glob)
        )

    def entries(self, folder: str) -> list[Entry]:
        """List a folder's entries, sorted by name."""
        return sorted(self.scan(folder), key=lambda entry: entry.name)

    def scan(self, folder: str) -> Iterator[Entry]:
        """Yield a folder's entries unsorted, skipping ``_`` and ``.`` prefixes as Spark does."""
        if self._files.isDirectory(self._path(folder)):
            for status in self._files.listStatus(self._path(folder)):
                entry = Entry(folder, status)
                if not entry.name.startswith(("_", ".")):
                    yield entry

    def first_line(self, path: str) -> str | None:
        """Return the first line of a UTF-8 file, or None if the file is empty."""
        stream = self._files.open(self._path(path))
        try:
            chunks = [stream.readNBytes(_CHUNK_BYTES)]
            while chunks[-1] and not _LINE_END.search(chunks[-1]):
                chunks.append(stream.readNBytes(_CHUNK_BYTES))
        finally:
            stream.close()
        head = b"".join(chunks)
        return _LINE_END.split(head)[0].decode("utf-8-sig", "replace") if head else None

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._files.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; an existing target is never overwritten."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, temp_folder: str) -> None:
        """Recursively delete a temporary folder that the caller created in this run."""
        self._files.delete(self._path(temp_folder), True)
