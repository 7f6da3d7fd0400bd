"""Control file I/O and directory listings on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_path_class(jvm: Any) -> Any:
    """Return Hadoop's Path class, cached because each lookup scans all of Spark's jars."""
    return getattr(jvm, "org.apache.hadoop.fs.Path")


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, which supports HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._path = _get_hadoop_path_class(spark._jvm)(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob, or None."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[-1].getPath().getName() if matches else None

    def fingerprint(self) -> str:
        """Return a fingerprint string that changes when files are added under this path."""
        summary = self._files.getContentSummary(self._path)
        return f"{self.absolute()}: {summary.getFileCount()} files, {summary.getLength()} bytes"

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a file in this directory. Never overwrites an existing file."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if target.exists() or not self._files.rename(temp_file._path, target._path):
            raise FileExistsError(target.path)


class ManagedFolder(HadoopPath):
    """A new, uniquely named directory. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
