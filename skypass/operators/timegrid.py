"""Regular time grids, and helpers that expand rows to one row per tick without a join.

Each row carries a *span*: a grid's start and step plus a range of tick numbers. Long spans are split into blocks, the
relatively few block rows are repartitioned, and each task then generates its ticks locally. This avoids shuffling the
large cross product of rows and ticks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    UNIX_EPOCH,
    ceil_div,
    day_fraction,
    julian_midnight,
    to_micros,
)
from skypass.operators.partitioning import (
    estimate_partitions,
    partitions_for_rows,
    repartition_by_key,
)

BLOCK_TICKS = 8192

# ``end_tick`` is exclusive.
SPAN = ("start_us", "step_us", "first_tick", "end_tick")


@dataclass(frozen=True)
class TimeGrid:
    """A grid of ``n_ticks`` timestamps, ``step_us`` apart. Integer microseconds avoid drift for steps such as 0.1 s."""

    start_us: int
    step_us: int
    n_ticks: int

    @classmethod
    def of(
        cls, start: datetime | None = None, step_seconds: float = 1, days: float = 5
    ) -> Self:
        """Create a grid covering ``days`` days from ``start`` (now by default). The end is exclusive."""
        if not (math.isfinite(step_seconds) and math.isfinite(days)):
            raise ValueError(
                f"step and span must be finite, got {step_seconds} s and {days} days"
            )
        step_us = math.floor(step_seconds * MICROS_PER_SECOND + 0.5)
        if step_us <= 0:
            raise ValueError(
                f"the step must be at least one microsecond, got {step_seconds} s"
            )
        span_us = max(math.floor(days * MICROS_PER_DAY + 0.5), 0)
        return cls(
            to_micros(start or datetime.now(UTC)), step_us, -(-span_us // step_us)
        )

    @property
    def end_us(self) -> int:
        """The exclusive end of the grid, one step after the last tick."""
        return self.start_us + self.n_ticks * self.step_us

    def ts(self, tick: Column) -> Column:
        """Convert a tick number to a timestamp."""
        return F.timestamp_micros(tick.cast("long") * self.step_us + self.start_us)

    def first_tick_from(self, ts: Column | str) -> Column:
        """Return the number of the first tick at or after ``ts``, which may lie outside the grid."""
        return ceil_div(F.unix_micros(ts) - self.start_us, self.step_us)

    def since(self, start_us: int) -> Self:
        """Return the subgrid of ticks at or after ``start_us``."""
        n_skipped = min(
            max(-((self.start_us - start_us) // self.step_us), 0), self.n_ticks
        )
        return replace(
            self,
            start_us=self.start_us + n_skipped * self.step_us,
            n_ticks=self.n_ticks - n_skipped,
        )

    def days(self) -> list[date]:
        """Return the UTC dates that contain at least one tick."""
        days, remaining = [], self
        while remaining.n_ticks:
            unix_day = remaining.start_us // MICROS_PER_DAY
            days.append(UNIX_EPOCH.date() + timedelta(days=unix_day))
            remaining = remaining.since((unix_day + 1) * MICROS_PER_DAY)
        return days


def with_julian_date(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the two-part Julian date: ``jd`` at UTC midnight and the day fraction ``fr``."""
    return df.withColumns({"jd": julian_midnight(ts_col), "fr": day_fraction(ts_col)})


def time_grid(
    spark: SparkSession, grid: TimeGrid, partitions: int | None = None
) -> DataFrame:
    """Return the grid as a DataFrame with columns ``tick``, ``ts``, ``jd`` and ``fr``."""
    ticks = spark.range(
        0, grid.n_ticks, 1, partitions or partitions_for_rows(spark, grid.n_ticks)
    ).toDF("tick")
    return with_julian_date(ticks.withColumn("ts", grid.ts(F.col("tick"))))


def with_span(
    df: DataFrame,
    start_us: Column | int,
    step_us: Column | int,
    first_tick: Column | int,
    end_tick: Column | int,
) -> DataFrame:
    """Add the span columns and drop rows whose span is empty."""
    values = (start_us, step_us, first_tick, end_tick)
    spans = df.withColumns(
        {
            name: F.lit(value).cast("long")
            for name, value in zip(SPAN, values, strict=True)
        }
    )
    return spans.where("first_tick < end_tick")


def with_whole_grid(df: DataFrame, grid: TimeGrid) -> DataFrame:
    """Add a span covering the entire grid to each row."""
    return with_span(df, grid.start_us, grid.step_us, 0, grid.n_ticks)


def split_spans(spans: DataFrame) -> DataFrame:
    """Split spans into blocks. Splitting in two passes keeps the exploded arrays small even for very long spans."""
    for size in (BLOCK_TICKS**2, BLOCK_TICKS):
        spans = spans.selectExpr(
            "*", f"explode(sequence(first_tick, end_tick - 1, {size})) AS _from"
        ).selectExpr(
            "* EXCEPT (first_tick, end_tick, _from)",
            "_from AS first_tick",
            f"_from + least(end_tick - _from, {size}) AS end_tick",
        )
    return spans


def spread_spans(
    spans: DataFrame, key: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Split spans into blocks and repartition them, so that even a single long span uses every core."""
    partitions = partitions or estimate_partitions(
        spans, F.expr("end_tick - first_tick")
    )
    return repartition_by_key(split_spans(spans), [*key, "first_tick"], partitions)


def grid_spans(
    df: DataFrame, grid: TimeGrid, key: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Return repartitioned spans covering the entire grid for each row. ``key`` uniquely identifies an input row.

    If the grid fits in one block, the result is partitioned by ``key``, so downstream windows and aggregations on that
    key need no shuffle.
    """
    partitions = partitions or estimate_partitions(df, grid.n_ticks)
    spans = with_whole_grid(df, grid)
    return (
        repartition_by_key(spans, key, partitions)
        if grid.n_ticks <= BLOCK_TICKS
        else spread_spans(spans, key, partitions)
    )


def day_spans(df: DataFrame, grid: TimeGrid, key: Sequence[str]) -> DataFrame:
    """Like :func:`grid_spans`, but split at UTC midnight and add a ``day`` column. Partitions are sized for one day."""
    unix_days = F.sequence(
        F.lit(grid.start_us // MICROS_PER_DAY), F.lit(grid.end_us // MICROS_PER_DAY)
    )
    daily_df = df.withColumn("day", F.explode(unix_days)).withColumn(
        "day", F.date_from_unix_date("day")
    )
    midnight_us = F.unix_date("day").cast("long") * MICROS_PER_DAY
    first_tick = F.greatest(
        grid.first_tick_from(F.timestamp_micros(midnight_us)), F.lit(0)
    )
    end_tick = F.least(
        grid.first_tick_from(F.timestamp_micros(midnight_us + MICROS_PER_DAY)),
        F.lit(grid.n_ticks),
    )
    partitions = estimate_partitions(
        df, min(grid.n_ticks, MICROS_PER_DAY // grid.step_us + 1)
    )
    return spread_spans(
        with_span(daily_df, grid.start_us, grid.step_us, first_tick, end_tick),
        key,
        partitions,
    )


def explode_ticks(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per tick, replacing the span columns with ``tick`` and ``ts``."""
    ticks = spans.drop("tick", "ts").selectExpr(
        "*", "explode(sequence(first_tick, end_tick - 1)) AS tick"
    )
    return ticks.selectExpr(
        "*", "timestamp_micros(start_us + tick * step_us) AS ts"
    ).drop(*SPAN)
