"""Lossy trajectory compression with a guaranteed error bound."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS
from skypass.functions.earth import SURFACE_GRAVITY_KMS2
from skypass.functions.time import MICROS_PER_SECOND
from skypass.operators.timegrid import TimeGrid

_MAX_STRIDE = 24


def _compute_stride(grid: TimeGrid, tolerance_km: float) -> int:
    """Return the stride in ticks over which free fall's deviation from the chord, g t^2 / 8, is within tolerance."""
    seconds = math.sqrt(8 * tolerance_km / SURFACE_GRAVITY_KMS2)
    return min(int(seconds * MICROS_PER_SECOND / grid.step_us), _MAX_STRIDE)


def downsample(
    samples: DataFrame, key: Sequence[str], grid: TimeGrid, tolerance_km: float
) -> DataFrame:
    """Return ``key``, ``tick`` and position for enough samples to linearly interpolate the rest within tolerance.

    Ticks are split into segments that share endpoints. A segment's interior samples are dropped only if the segment is
    complete and each one is verified to be within tolerance of the chord. The endpoints of every contiguous run are
    therefore retained, and a non-physical trajectory, such as that of a long-expired orbit, is not downsampled.
    """
    stride = _compute_stride(grid, tolerance_km)
    if stride < 2:
        return samples.select(*key, "tick", *POSITION_COLS)

    segment_start = f"tick - tick % {stride}"
    segment_starts = f"if({segment_start} = tick, array(tick - {stride}, tick), array({segment_start}))"
    exploded = samples.selectExpr("*", f"explode({segment_starts}) AS base")
    segments = exploded.groupBy(*key, "base").agg(
        *(
            F.expr(f"max(if(tick = base + {i}, {c}, NULL)) AS {c}{i}")
            for i in range(stride + 1)
            for c in POSITION_COLS
        )
    )

    def is_near_chord(i: int) -> str:
        offsets = [
            f"({c}{i} - {c}0 - ({c}{stride} - {c}0) * {i / stride}d)"
            for c in POSITION_COLS
        ]
        return f"{' + '.join(f'{offset} * {offset}' for offset in offsets)} <= {tolerance_km**2}"

    within_tolerance = " AND ".join(is_near_chord(i) for i in range(1, stride))
    retained = segments.selectExpr(
        "*", f"explode(sequence(0, if({within_tolerance}, 0, {stride - 1}))) AS i"
    )
    position_exprs = (
        f"array({', '.join(f'{c}{i}' for i in range(stride))})[i] AS {c}"
        for c in POSITION_COLS
    )
    return retained.selectExpr(*key, "base + i AS tick", *position_exprs).where(
        "x_km IS NOT NULL"
    )
