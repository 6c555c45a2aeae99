"""Shared utilities for model training jobs."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_TASK = 25_000
_HOLDOUT_MODULUS = 5


def assign_split() -> Column:
    """Assign every fifth object ID to ``test`` and the rest to ``train``, so no object appears in both splits."""
    return F.when(F.col("object_id") % _HOLDOUT_MODULUS == 0, "test").otherwise("train")


@contextmanager
def repeatable_rows(
    df: DataFrame, key: Sequence[str]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the DataFrame, cached with deterministic partitioning and row order, and its row count.

    A seeded estimator draws random numbers per partition and in row order. The layout must therefore depend only on
    the data for a rerun, or a partition recomputed after executor loss, to produce the same model.
    """
    n_rows = df.count()
    cached_df = (
        df.repartition(max(math.ceil(n_rows / _ROWS_PER_TASK), 1), *key)
        .sortWithinPartitions(*key)
        .persist()
    )
    try:
        yield cached_df, n_rows
    finally:
        cached_df.unpersist()
