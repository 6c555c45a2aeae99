"""Skew-resistant window operations that never load an object's full history into one task.

Rows are sorted within short time buckets. Context from other buckets comes from a summary with one row per bucket, so
even for the most skewed key a task processes at most one bucket, or 144 summary rows per day of history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skypass.functions.time import MICROS_PER_MINUTE, period_index
from skypass.operators.joins import salt_skewed_keys

PROBES_PER_TASK = 100_000

_BUCKET_US = 10 * MICROS_PER_MINUTE


def with_adjacent_rows(
    df: DataFrame, key: str, order: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, along with its ``previous`` and ``next`` rows.

    ``order`` must start with a timestamp column and be unique within a key. The adjacent rows are structs of the
    ``order`` and ``value_cols`` columns, or null where there is no such row.
    """
    bucketed = df.withColumn("_bucket", period_index(order[0], _BUCKET_US))
    row_struct = F.struct(*order, *value_cols)

    key_window = Window.partitionBy(key).orderBy("_bucket")
    summary_aggs = (
        F.min(row_struct).alias("first"),
        F.max(row_struct).alias("last"),
        F.count("*").alias("n"),
    )
    bucket_summary = bucketed.groupBy(key, "_bucket").agg(*summary_aggs)
    bucket_context = bucket_summary.select(
        key,
        "_bucket",
        F.lag("last").over(key_window).alias("_before"),
        F.lead("first").over(key_window).alias("_after"),
        (F.sum("n").over(key_window) - F.col("n")).alias("_offset"),
    )

    bucket_window = Window.partitionBy(key, "_bucket").orderBy(*order)
    return bucketed.join(bucket_context.hint("merge"), [key, "_bucket"]).select(
        *df.columns,
        (F.col("_offset") + F.row_number().over(bucket_window)).alias("position"),
        F.coalesce(F.lag(row_struct).over(bucket_window), "_before").alias("previous"),
        F.coalesce(F.lead(row_struct).over(bucket_window), "_after").alias("next"),
    )


def asof_join_max(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    probe_time: str,
    fact_time: str,
    value_col: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """As-of join each probe row to the maximum ``value_col`` among facts with the same key at or before its time.

    If ``strict`` is true, facts with an equal timestamp are excluded. The value is null if no fact matches. Probe rows
    are independent of each other, so buckets that are still skewed are split further by salting.
    """
    fact_rows = facts.groupBy(key, F.col(fact_time).alias("_time")).agg(
        F.max(value_col).alias(value_col)
    )
    probe_rows, fact_rows = (
        df.withColumns(
            {"_bucket": period_index("_time", _BUCKET_US), "_probe": F.lit(is_probe)}
        )
        for df, is_probe in (
            (probes.withColumn("_time", F.col(probe_time)), True),
            (fact_rows, False),
        )
    )

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        probe_rows.unionByName(fact_rows, allowMissingColumns=True)
        .groupBy(key, "_bucket")
        .agg(F.max(value_col).alias(value_col), F.bool_or("_probe").alias("probed"))
        .withColumn(value_col, F.max(value_col).over(preceding_window))
        .where("probed")
        .drop("probed")
    )
    # A carried-forward row has a null timestamp, so it sorts first within its bucket.
    lookup_df = fact_rows.unionByName(carried_forward, allowMissingColumns=True)
    bucket_sizes = probe_rows.groupBy(key, "_bucket").count()
    probe_rows, lookup_df, salted_keys = salt_skewed_keys(
        probe_rows,
        lookup_df,
        bucket_sizes,
        by=probes.columns,
        tile_rows=PROBES_PER_TASK,
    )

    tie_break = F.desc("_probe") if strict else F.asc("_probe")
    running_window = (
        Window.partitionBy(*salted_keys)
        .orderBy("_time", tie_break)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = probe_rows.unionByName(lookup_df, allowMissingColumns=True).withColumn(
        value_col, F.max(value_col).over(running_window)
    )
    return merged.where("_probe").select(*probes.columns, value_col)
