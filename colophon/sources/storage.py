"""File system operations that jobs need beyond reading and writing DataFrames."""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Object stores implement a move as a copy, so moves run concurrently.
MAX_CONCURRENT_MOVES = 16

# Prefixes that this module, Hadoop and Spark use for in-progress writes.
_STAGING_PREFIXES = ("_draft-", "_temporary", ".spark-staging-")


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class Storage:
    """A wrapper around a path's file system, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def visible_names(self, directory: str) -> list[str]:
        """List the sorted names in a directory, excluding hidden ones that Spark's readers skip."""
        return [
            name for name in self._names(directory) if not name.startswith(("_", "."))
        ]

    def unfinished(self, directory: str) -> list[str]:
        """List the staging paths of uncommitted writes in a directory."""
        return [
            f"{directory}/{name}"
            for name in self._names(directory)
            if name.startswith(_STAGING_PREFIXES)
        ]

    def usage(self, path: str) -> StorageUsage:
        """Return the file count and total bytes at or below a path, including hidden files."""
        if not self.exists(path):
            return StorageUsage(0, 0)
        summary = self._files.getContentSummary(self._path(path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def data_files(self, directory: str) -> dict[str, int]:
        """Recursively map the relative path of each file visible to Spark's readers to its size."""
        file_sizes = {}
        for entry in (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        ):
            name = entry.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            if entry.isDirectory():
                nested_sizes = self.data_files(f"{directory}/{name}")
                file_sizes |= {
                    f"{name}/{path}": size for path, size in nested_sizes.items()
                }
            else:
                file_sizes[name] = entry.getLen()
        return file_sizes

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        with self.drafting(path) as staging_path:
            stream = self._files.create(self._path(staging_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def drafting(self, path: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to the new ``path`` if the block succeeds."""
        self._require_free(path)
        parent = self._path(self.qualified(path)).getParent().toString()
        staging_path = f"{parent}/_draft-{uuid4().hex}"
        yield staging_path
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Fails if the target already exists."""
        self._require_free(target)
        self._files.mkdirs(self._path(self.qualified(target)).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, source_to_target: Mapping[str, str]) -> None:
        """Move the source paths to their targets concurrently."""
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(self.move, source_to_target.keys(), source_to_target.values())
            )

    def remove(self, path: str) -> None:
        """Delete a file, or recursively delete a directory."""
        self._files.cancelDeleteOnExit(self._path(path))
        self._files.delete(self._path(path), True)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._path(temp_dir))
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def _names(self, directory: str) -> list[str]:
        entries = (
            self._files.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def _require_free(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
