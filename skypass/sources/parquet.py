"""Parquet writers for result tables. Jobs never overwrite data: an existing path is an error unless appending."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from skypass.session import session_settings

# Concurrent writers let a task write several partitions at once instead of sorting its rows by partition first.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_WRITE_SETTINGS = {
    _CONCURRENT_WRITERS_SETTING: "8",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_NON_ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

# Small row groups limit the memory used by the concurrent writers.
_PARTITIONED_ROW_GROUP_BYTES = 16 * 1024 * 1024

# Snappy cannot compress high-cardinality doubles. Zstandard compresses their leading bytes even at its fastest level.
_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    adaptive: bool = True,
    rows_per_group: int | None = None,
    dense: bool = False,
) -> None:
    """Write Parquet without a shuffle. Dictionary encoding is disabled for doubles, whose values rarely repeat.

    Set ``adaptive=False`` for plans with explicit partitioning and join strategies. This avoids re-optimising the plan
    after every stage, which takes seconds for the orbit models. Use ``rows_per_group`` for input that is already
    sorted, by partition columns first, and must keep that order. ``dense`` enables Zstandard compression, which is
    worthwhile for large, long-lived tables.
    """
    options = {
        f"parquet.enable.dictionary#{f.name}": False
        for f in df.schema
        if isinstance(f.dataType, DoubleType)
    }
    if dense:
        options |= _ZSTD_OPTIONS
    if partition_by:
        options["parquet.block.size"] = _PARTITIONED_ROW_GROUP_BYTES
    settings = _WRITE_SETTINGS if adaptive else _WRITE_SETTINGS | _NON_ADAPTIVE_SETTINGS
    if rows_per_group:
        options["parquet.block.row.count.limit"], settings = (
            rows_per_group,
            settings | {_CONCURRENT_WRITERS_SETTING: "0"},
        )
    with session_settings(df.sparkSession, settings):
        df.write.options(**options).parquet(
            path, "append" if append else "error", list(partition_by) or None
        )


def store(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back. ``options`` are passed to :func:`write_table`."""
    write_table(df, path, partition_by, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
