"""Helpers for small metadata files on the session's Hadoop file system. Nothing here deletes or overwrites."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Capability reported by object stores, where a file becomes visible only on close and a rename is a copy.
_ABORTABLE_STREAM_CAPABILITY = "fs.capability.outputstream.abortable"


class Folder:
    """A directory that may not exist yet. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def create(self) -> str:
        """Create the directory and return its fully qualified URI."""
        self._system.mkdirs(self._entry(""))
        return self._system.makeQualified(self._entry("")).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._system.exists(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        paths = (
            status.getPath().toString()
            for status in self._system.globStatus(self._entry(pattern)) or []
        )
        depth = len(pattern.split("/"))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read(name))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._system.getContentSummary(self._entry("")).getLength()

    def rename(self, src: str, dst: str) -> None:
        """Rename a fully written file or directory. The destination must not exist."""
        if self.has(dst) or not self._system.rename(self._entry(src), self._entry(dst)):
            raise FileExistsError(f"{self.path}/{dst}")

    def publish(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        needs_temp_file = not self._system.hasPathCapability(
            self._entry(name), _ABORTABLE_STREAM_CAPABILITY
        )
        write_name = f"{name}.{uuid.uuid4().hex}.draft" if needs_temp_file else name
        stream = self._system.create(self._entry(write_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if needs_temp_file:
            self.rename(write_name, name)

    def publish_json(self, name: str, value: Any) -> None:
        """Serialize a value to JSON and write it atomically with :meth:`publish`."""
        self.publish(name, json.dumps(value))
