"""Exact percentiles for groups of any size. The built-in ``percentile`` keeps a whole group in one task's memory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each bin has a relative width of about 0.02%. The full range of doubles needs fewer than six million bins.
_BINS_PER_LOG_UNIT = 4096


def exact_percentiles(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group and one column per quantile p, interpolated at position p(n - 1) of the sorted values.

    A fine-grained histogram identifies the few bins that contain the target positions, and only the distinct values in
    those bins are sorted. ``df`` is scanned twice.
    """
    binned = df.where(F.col(value_col).isNotNull()).select(
        group_col,
        F.col(value_col).alias("value"),
        F.floor(F.asinh(F.col(value_col) * 1e9) * _BINS_PER_LOG_UNIT).alias("bin"),
    )
    positions = {
        name: (F.col("total") - 1) * quantile for name, quantile in quantiles.items()
    }

    def in_range(position):
        return (position >= F.col("start")) & (
            position < F.col("start") + F.col("count")
        )

    group_window = Window.partitionBy(group_col)
    bins = binned.groupBy(group_col, "bin").count()
    bins = bins.withColumns(
        {
            "total": F.sum("count").over(group_window),
            "start": F.sum("count").over(group_window.orderBy("bin")) - F.col("count"),
        }
    )
    matches = F.array(
        *(
            in_range(round_fn(position))
            for position in positions.values()
            for round_fn in (F.floor, F.ceil)
        )
    )
    bins = bins.where(F.array_contains(matches, True)).drop("count")

    bin_window = Window.partitionBy(group_col, "bin").orderBy("value")
    values = (
        binned.join(bins, [group_col, "bin"])
        .groupBy(group_col, "bin", "total", "start", "value")
        .count()
    )
    values = values.withColumn(
        "start", F.col("start") + F.sum("count").over(bin_window) - F.col("count")
    )

    def interpolate(position):
        lower, upper = (
            F.max(F.when(in_range(round_fn(position)), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return values.groupBy(group_col).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )
