"""Path utilities for any Hadoop-compatible file system that Spark can access.

Existing data is never overwritten. New content is written to a hidden staging directory and
then renamed to the next numbered directory, such as ``version-0000002``. Commits are therefore
atomic for readers, and a failed run leaves the latest version intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

VERSION_PREFIX = "version"


def format_folder_name(prefix: str, number: int) -> str:
    """Return a zero-padded directory name that sorts in numeric order."""
    return f"{prefix}-{number:07d}"


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """List the sorted entry names matching a glob; empty if the directory does not exist."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def write_json(self, value: Any) -> None:
        """Write a small JSON file, such as settings or a report. Fails if the file exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(json.dumps(value, indent=2).encode())

    def read_json(self) -> Any:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def last_number(self, prefix: str) -> int:
        """Return the highest committed subdirectory number for ``prefix``, or 0 if none exist."""
        statuses = self._matches(f"{prefix}-{'[0-9]' * 7}")
        return (
            int(statuses[-1].getPath().getName().rpartition("-")[2]) if statuses else 0
        )

    def newest(self, prefix: str = VERSION_PREFIX) -> HadoopPath:
        """Return the latest committed subdirectory for ``prefix``."""
        number = self.last_number(prefix)
        if not number:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return self / format_folder_name(prefix, number)

    @contextmanager
    def publishing(self, prefix: str = VERSION_PREFIX) -> Iterator[HadoopPath]:
        """Yield a staging path and commit it as the next numbered subdirectory on success.

        Nothing is committed if the caller deletes the path or never writes to it.
        """
        target_dir = self / format_folder_name(prefix, self.last_number(prefix) + 1)
        staging_root = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir = staging_root / target_dir.name
        try:
            yield staging_dir
            if not staging_dir.exists():
                return
            if target_dir.exists() or not self._files.rename(
                staging_dir._path, target_dir._path
            ):
                raise FileExistsError(
                    f"cannot publish {target_dir.path}: another writer was first"
                )
        finally:
            staging_root.discard()

    def discard(self) -> None:
        """Delete this directory recursively. Use only on paths the caller created in this run."""
        self._files.delete(self._path, True)

    def _matches(self, pattern: str) -> Any:
        return self._files.globStatus((self / pattern)._path) or []
