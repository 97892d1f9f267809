"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._pattern = re.sub(r"([*?\[\]{}\\])", r"\\\1", path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        matches = (
            self._system.globStatus(self._new_path(f"{self._pattern}/{pattern}")) or []
        )
        return sorted(status.getPath().toString() for status in matches)

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, path: str) -> None:
        """Rename within the file system. The destination must not exist, but its parent must."""
        if not self._system.rename(self._path, self._new_path(path)):
            raise OSError(f"could not move {self._path.toString()} to {path}")

    def remove(self) -> None:
        """Delete recursively. Use only on directories created by this process."""
        self._system.delete(self._path, True)
