"""Group consecutive ticks into runs (gaps and islands).

Each key has at most one row per tick, so no group is larger than the time grid.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_consecutive_ticks(
    df: DataFrame, key: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per key and maximal run, with ``first_tick``, ``last_tick``, ``n_ticks`` and any ``agg_exprs``.

    List the most selective key column first: Spark uses it as the sort prefix, which it compares without reading the row.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("tick"))
    run_aggs = (
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.count("*").alias("n_ticks"),
    )
    return (
        df.withColumn("_run", F.col("tick") - row_number)
        .groupBy(*key, "_run")
        .agg(*run_aggs, *agg_exprs)
        .drop("_run")
    )
