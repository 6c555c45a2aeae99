"""Versioned result tables with atomic updates.

Overwriting a plain Parquet directory deletes before it writes, so a job that fails in between loses data. Here every
write goes to new directories, and a small commit file then lists the directories that make up the table. Nothing is
deleted; :meth:`VersionedTable.superseded_folders` lists what a retention job may remove. Concurrent writers are not
supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skypass.sources.folder import Folder
from skypass.sources.parquet import write_table

_UNPARTITIONED = ("",)


def new_write_id() -> str:
    """Return a unique write ID. The letter prefix stops Spark from inferring a numeric partition type."""
    return f"w{uuid.uuid4().hex}"


class VersionedTable:
    """A table laid out as ``path/[part_column=value/]write=id/``, replaced in full or by partition."""

    def __init__(self, spark: SparkSession, path: str, part_column: str | None = None):
        self.spark = spark
        self.part_column = part_column
        self._root = Folder(spark, path)
        self.path = self._root.path

    def _n_commits(self) -> int:
        """Count commits by exponential search. Versions are consecutive, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._root.has(f"_commits/{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 2, key=is_missing
        )

    def _last_commit(self) -> dict[str, Any]:
        """Return the latest commit: ``notes``, ``schema`` and ``parts`` (partition to directory, or None if empty)."""
        version = self._n_commits()
        return (
            json.loads(self._root.read(f"_commits/{version}.json"))
            if version
            else {"parts": {}, "notes": {}}
        )

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._root.has("_commits/1.json")

    @property
    def parts(self) -> set[str]:
        """The committed partition values as strings, including empty partitions."""
        return set(self._last_commit()["parts"])

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata recorded with the latest commit."""
        return self._last_commit()["notes"]

    def folders(self, parts: Iterable[object] | None = None) -> list[str]:
        """Return the data directories of the current version, optionally limited to the given partitions."""
        partition_dirs = self._last_commit()["parts"]
        selected_dirs = (
            partition_dirs.values()
            if parts is None
            else (partition_dirs.get(str(part)) for part in parts)
        )
        return [f"{self.path}/{folder}" for folder in selected_dirs if folder]

    def superseded_folders(self) -> list[str]:
        """List directories of replaced or uncommitted writes, safe to delete once no writer or older reader is active."""
        write_dirs = self._root.find("*/write=*" if self.part_column else "write=*")
        return sorted(
            {f"{self.path}/{folder}" for folder in write_dirs} - set(self.folders())
        )

    def read(self, parts: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of all partitions, or of the given ones. Later writes do not affect the result."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        schema = StructType.fromJson(self._last_commit()["schema"])
        if folders := self.folders(parts):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
                .select(*schema.names)
            )
        return self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )

    def stage(self, df: DataFrame) -> str:
        """Write rows without making them visible to readers, and return the write ID."""
        write_id = new_write_id()
        if self.part_column:
            write_table(
                df.withColumn("write", F.lit(write_id)),
                self.path,
                [self.part_column, "write"],
                append=True,
            )
        else:
            write_table(df, f"{self.path}/write={write_id}")
        return write_id

    def commit(
        self,
        write_id: str,
        schema: StructType,
        parts: Iterable[object] = _UNPARTITIONED,
        **notes: Any,
    ) -> None:
        """Atomically replace the given partitions, or a whole unpartitioned table, with a staged write."""
        partition_dirs = self._last_commit()["parts"]
        for part in parts:
            folder = (
                f"{self.part_column}={part}/write={write_id}"
                if self.part_column
                else f"write={write_id}"
            )
            partition_dirs[str(part)] = folder if self._root.has(folder) else None
        commit = {"parts": partition_dirs, "notes": notes, "schema": schema.jsonValue()}
        self._root.publish(f"_commits/{self._n_commits() + 1}.json", json.dumps(commit))

    def replace(
        self, df: DataFrame, parts: Iterable[object] = _UNPARTITIONED, **notes: Any
    ) -> None:
        """Stage ``df`` and commit it, replacing the given partitions or a whole unpartitioned table."""
        self.commit(self.stage(df), df.schema, parts, **notes)
