"""File listing and small-file I/O through the Spark session's Hadoop file systems."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, name: str) -> str:
        """Return an entry's fully qualified path, in the same format that listings use."""
        return self._fs.makeQualified(
            self._hadoop_path(f"{self.path}/{name}")
        ).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this folder that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = (
            self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def files(self, suffix: str) -> list[str]:
        """Return the sorted full paths of non-empty files ending in ``suffix``, non-recursively.

        If this folder's path points to a file, only that file is considered.
        """
        root = self._hadoop_path(self.path)
        statuses = self._fs.listStatus(root) if self._fs.exists(root) else []
        paths = (
            item.getPath().toString()
            for item in statuses
            if item.isFile() and item.getLen()
        )
        return sorted(path for path in paths if path.endswith(suffix))

    def read_bytes(self, path: str, max_bytes: int | None = None) -> bytes:
        """Read a small file in full, or the first ``max_bytes`` bytes of any file."""
        with closing(self._fs.open(self._hadoop_path(path))) as stream:
            return bytes(
                stream.readAllBytes()
                if max_bytes is None
                else stream.readNBytes(max_bytes)
            )

    def create(self, path: str, content: str | bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._hadoop_path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if not self._fs.rename(temp_path, self._hadoop_path(path)):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a folder, creating the target's parent first."""
        self._fs.mkdirs(self._hadoop_path(target).getParent())
        self._fs.rename(self._hadoop_path(source), self._hadoop_path(target))
