"""File metadata and small-file I/O for any file system that Spark can read."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileEntry:
    """A file or folder. ``modified`` is its modification time in epoch milliseconds."""

    path: str
    modified: int


def base_name(path: str) -> str:
    """Return the last segment of a path."""
    return path.rpartition("/")[2]


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def watch_files(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader for all new files, overriding the one-week default ``maxFileAge``."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def find(self, path: str) -> FileEntry | None:
        """Return the file or folder at ``path``, or None if it does not exist."""
        target = self._path(path)
        if not self._fs.exists(target):
            return None
        status = self._fs.getFileStatus(target)
        return FileEntry(status.getPath().toString(), status.getModificationTime())

    def children(self, folder: str) -> list[str]:
        """List the paths in a folder, excluding those that Spark treats as hidden."""
        statuses = (
            self._fs.globStatus(self._path(f"{literal_path(folder)}/[^_.]*")) or ()
        )
        return sorted(status.getPath().toString() for status in statuses)

    def is_occupied(self, path: str) -> bool:
        """Return whether ``path`` is a file or a non-empty folder."""
        target = self._path(path)
        return self._fs.exists(target) and self._fs.listStatusIterator(target).hasNext()

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/_{name}.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(folder))

    def move(self, path: str, new_path: str) -> None:
        """Move a file or folder to ``new_path``, which must not already exist."""
        target = self._path(self.qualify(new_path))
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(path), target):
            raise FileExistsError(f"Could not move {path} to {new_path}")

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller has just created."""
        self._fs.delete(self._path(folder), True)
