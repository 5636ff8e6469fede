"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path, including the file system's scheme and host."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._at(""))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entries of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others from the JVM."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        matches = self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def size(self, name: str = "") -> int:
        """Return the total size of a subdirectory in bytes, including nested directories."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def new_scratch(self, prefix: str) -> str:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_scratch(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary subdirectory that is deleted when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)
