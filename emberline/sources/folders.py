"""Path operations on any Hadoop-compatible file system: local, HDFS or cloud storage."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper providing file operations that the DataFrame API lacks.

    It only deletes directories that it created during the same run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, recursively."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as one string, "{path,path}", to avoid several JVM calls per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        prefix = f"{self.uri}/"
        return sorted(entry[:-1] for entry in listing.split(prefix)[1:])

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not exist. Its parent directory must exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set modification times one second apart so a stream reads the files in this order."""
        now_s = int(time.time())
        for age_s, name in enumerate(reversed(names)):
            self._files.setTimes(self.child(name)._path, 1_000 * (now_s - age_s), -1)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a staging file and renaming it."""
        staging_file = self.child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(staging_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_file.move_to(self.child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self.child(name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def adopt(self, staging_dir: Folder, name: str) -> Callable[[], object]:
        """Move `staging_dir` to a new subdirectory and return a callback that deletes it.

        The subdirectory is created empty if `staging_dir` doesn't exist.
        """
        child = self.child(name)
        staging_dir.create()
        staging_dir.move_to(child)
        return lambda: self._files.delete(child._path, True)

    def child_until_exit(self, prefix: str) -> Folder:
        """Create a subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is deleted when the `with` block exits."""
        child = self._new_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._path, True)

    def _new_child(self, prefix: str) -> Folder:
        child = self.child(f"{prefix}-{uuid.uuid4().hex}")
        child.create()
        return child

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
