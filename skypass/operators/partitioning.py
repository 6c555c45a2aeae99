"""Partition sizing for stages that produce far more rows than they read.

Adaptive query execution sizes a stage by its input, so it would assign a few megabytes of orbits, which expand to
billions of samples, to a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A few seconds of work, and few enough rows for a task to sort in memory.
_ROWS_PER_TASK = 4_000_000
_MAX_PARTITIONS = 200_000


def default_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def partitions_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return the partition count for ``n_rows`` output rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(min(n_rows / _ROWS_PER_TASK, _MAX_PARTITIONS) / cores), 1
    )


def estimate_partitions(df: DataFrame, fanout: Column | int) -> int:
    """Estimate the partition count for expanding each row of ``df`` into ``fanout`` rows.

    A batch DataFrame is scanned once for the estimate, which is cheap compared with the expansion itself.
    """
    if df.isStreaming:
        return default_partitions(df.sparkSession)
    (n_rows,) = df.agg(F.sum(F.lit(fanout).cast("double"))).first()
    return partitions_for_rows(df.sparkSession, n_rows or 0)


def repartition_by_key(
    df: DataFrame, key: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Hash-partition ``df`` by ``key`` into a fixed number of partitions.

    The key is listed twice on purpose. Otherwise Spark removes this exchange after an aggregation on the same key, and
    then coalesces that aggregation's small partitions.
    """
    return df.repartition(partitions or default_partitions(df.sparkSession), *key, *key)


def split_into_batches(
    df: DataFrame, key: Sequence[str], n_rows: float, rows_per_batch: int
) -> list[DataFrame]:
    """Split ``df`` by a hash of ``key`` into batches that each produce about ``rows_per_batch`` output rows.

    ``n_rows`` is the total output row count. Processing the batches sequentially needs scratch space for only one.
    """
    n_batches = math.ceil(n_rows / rows_per_batch)
    if n_batches <= 1:
        return [df]
    return [
        df.where(F.pmod(F.xxhash64(*key), n_batches) == batch_id)
        for batch_id in range(n_batches)
    ]
