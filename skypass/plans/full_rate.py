"""Jobs that compute results at 1 s and 0.1 s resolution without evaluating every tick."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS, RECORD_COLS, RECORD_KEY_COLS
from skypass.functions.scalars import clamp
from skypass.functions.shapes import BoundingBox
from skypass.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND
from skypass.operators import near_earth
from skypass.operators.ephemeris import ground_track, filter_successful
from skypass.operators.geodesy import with_geodetic
from skypass.operators.joins import skew_join
from skypass.operators.overflights import count_outcomes
from skypass.operators.partitioning import estimate_partitions, repartition_by_key
from skypass.operators.regions import bounding_boxes, in_box, create_region_table
from skypass.operators.timegrid import TimeGrid
from skypass.plans import standard
from skypass.sources.scratch import materialize

_MAX_SUBDIVISIONS = 32

# Stratified sampling: maximum boundary crossings per revolution or day, and the error bound in standard deviations.
_CROSSINGS_PER_REVOLUTION = 6
_SAFETY_SIGMAS = 6

_COPIES_PER_TILE = 100_000


def _refine_brackets(
    brackets: DataFrame, box: BoundingBox, width_us: int, parts: int
) -> tuple[DataFrame, int]:
    """Split each bracket into ``parts`` subintervals and keep the first that ends on the other side of the boundary."""
    subinterval_us = -(-width_us // parts)
    samples = (
        near_earth.with_coefficients(brackets)
        .withColumn("part", F.explode(F.lit(list(range(1, parts)))))
        .withColumn(
            "ts",
            F.expr(
                f"timestamp_micros(least(low_us + part * {subinterval_us}L, high_us))"
            ),
        )
    )
    # Keep failed samples: the trajectory continues through a failure between two valid ticks, and the crossing lies on it.
    positions = with_geodetic(
        near_earth.with_state(samples, POSITION_COLS, keep_failed=True)
    )
    has_crossed = box.holds(F.col("lat_deg"), F.col("lon_deg")) == F.col("entering")
    first_crossings = positions.groupBy(*brackets.columns).agg(
        F.min(F.when(has_crossed, F.col("part")).otherwise(parts)).alias("part")
    )
    refined_bounds = {
        "low_us": F.expr(f"least(low_us + (part - 1) * {subinterval_us}L, high_us)"),
        "high_us": F.expr(f"least(low_us + part * {subinterval_us}L, high_us)"),
    }
    return first_crossings.withColumns(refined_bounds).drop("part"), subinterval_us


def find_crossing_times(
    orbits: DataFrame, grid: TimeGrid, box: BoundingBox, tolerance_seconds: float
) -> DataFrame:
    """Find the crossing time between each pair of consecutive ticks on opposite sides of the box's boundary.

    Each such bracket is narrowed iteratively by evaluating the model inside it, until its midpoint is within tolerance.
    """
    record_window = Window.partitionBy("sat_id", *RECORD_KEY_COLS).orderBy("tick")
    inside_flags = ground_track(orbits, grid, state=POSITION_COLS).select(
        *RECORD_COLS,
        "tick",
        box.holds(F.col("lat_deg"), F.col("lon_deg")).alias("inside"),
    )
    crossings = (
        inside_flags.withColumns(
            {
                "next_tick": F.lead("tick").over(record_window),
                "entering": F.lead("inside").over(record_window),
            }
        )
        .where("next_tick = tick + 1 AND entering != inside")
        .select(*RECORD_KEY_COLS, grid.ts(F.col("tick")).alias("tick_ts"), "entering")
    )
    crossings = materialize(crossings, "crossings")
    brackets = repartition_by_key(
        crossings.join(orbits, list(RECORD_KEY_COLS)),
        RECORD_KEY_COLS,
        estimate_partitions(crossings, _MAX_SUBDIVISIONS),
    )
    brackets = brackets.withColumns(
        {
            "low_us": F.unix_micros("tick_ts"),
            "high_us": F.unix_micros("tick_ts") + grid.step_us,
        }
    )

    width_us = grid.step_us
    target_width_us = max(int(2 * tolerance_seconds * MICROS_PER_SECOND), 1)
    while width_us > target_width_us:
        remaining_iterations = math.ceil(
            math.log(width_us / target_width_us, _MAX_SUBDIVISIONS)
        )
        brackets, width_us = _refine_brackets(
            brackets,
            box,
            width_us,
            parts=math.ceil((width_us / target_width_us) ** (1 / remaining_iterations)),
        )
    return brackets.selectExpr(
        *RECORD_COLS,
        "tick_ts",
        "if(entering, 'enter', 'exit') AS event",
        "timestamp_micros(low_us + (high_us - low_us) div 2) AS edge_ts",
    )


def _build_sampling_plan(
    orbits: DataFrame, grid: TimeGrid, max_error_share: float
) -> DataFrame:
    """Return each distinct orbit with the number of strata to split the time grid into.

    Only a stratum that contains a boundary crossing contributes error, with a variance of 1/6 on average. So n strata
    and c crossings give a standard error of sqrt(c / 6) / n, bounded by that of n fair Bernoulli trials. The errors of
    duplicate orbits add up instead of cancelling, so the work saved by deduplication is spent on finer strata.
    """
    target_sigma = max_error_share / _SAFETY_SIGMAS
    revolutions = (
        F.col("max_revolutions") + (grid.end_us - grid.start_us) / MICROS_PER_DAY + 1
    )
    max_strata = min(math.ceil((0.5 / target_sigma) ** 2), max(grid.n_ticks, 1))
    n_strata = F.ceil(
        clamp(
            F.col("count")
            * F.sqrt(revolutions * _CROSSINGS_PER_REVOLUTION / 6)
            / target_sigma,
            1,
            max_strata,
        )
    )
    distinct_orbits = near_earth.with_max_revolutions(
        orbits.groupBy(*ELEMENT_COLS).count(), grid.start_us, grid.end_us
    )
    return distinct_orbits.select(
        F.struct(*ELEMENT_COLS).alias("orbit"), n_strata.alias("n_strata")
    )


def estimate_hit_counts(
    orbits: DataFrame, grid: TimeGrid, box: BoundingBox, max_error_share: float
) -> DataFrame:
    """Estimate each record's hit count on a fine grid by stratified sampling, within ``max_error_share`` of the tick count.

    One tick per time stratum is selected by a hash of the orbit, which avoids aliasing between the orbital period and
    the strata and keeps reruns deterministic.
    """
    sampling_plan = _build_sampling_plan(orbits, grid, max_error_share).withColumn(
        "orbit_no", F.monotonically_increasing_id()
    )
    sampling_plan = materialize(sampling_plan, "sampling-plan")
    seeded_orbits = sampling_plan.select(
        "orbit_no", "orbit.*", "n_strata", F.xxhash64("orbit").alias("seed")
    )
    seeded_orbits = repartition_by_key(
        seeded_orbits,
        ["orbit_no"],
        estimate_partitions(sampling_plan, F.col("n_strata")),
    )
    samples = (
        near_earth.with_coefficients(seeded_orbits, covered_only=True)
        .selectExpr("*", "explode(sequence(0, n_strata - 1)) AS stratum")
        .selectExpr(
            "*",
            f"stratum * {grid.n_ticks} div n_strata AS first_tick",
            f"(stratum + 1) * {grid.n_ticks} div n_strata - first_tick AS n_ticks",
        )
        .withColumn(
            "ts",
            grid.ts(
                F.expr(
                    "first_tick + pmod(xxhash64(seed, stratum), greatest(n_ticks, 1))"
                )
            ),
        )
        .drop(
            "n_strata",
            "seed",
            "stratum",
            "first_tick",
            *(name for name in ELEMENT_COLS if name != "epoch"),
        )
    )
    hits = in_box(
        with_geodetic(filter_successful(near_earth.with_state(samples, POSITION_COLS))),
        box,
    )
    estimates = sampling_plan.join(
        hits.groupBy("orbit_no")
        .agg(F.sum("n_ticks").alias("approx_hits"))
        .hint("merge"),
        "orbit_no",
    )
    records = orbits.select(*RECORD_COLS, F.struct(*ELEMENT_COLS).alias("orbit"))
    record_estimates = skew_join(
        records,
        estimates,
        ["orbit"],
        by=RECORD_KEY_COLS,
        tile_rows=_COPIES_PER_TILE,
        how="left",
    )
    return record_estimates.select(
        *RECORD_COLS, F.coalesce("approx_hits", F.lit(0)).alias("approx_hits")
    )


def overflight_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exactly how many seconds of the day each satellite is over the standard region or has no valid state."""
    grid = TimeGrid.of(standard.START, step_seconds=1, days=1)
    boxes = bounding_boxes(create_region_table(spark, [standard.WIDE_REGION]))
    return count_outcomes(standard.load_catalog_orbits(spark, data_dir), grid, boxes)


def pass_edge_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the day's entry and exit times for the standard region, to within 0.1 s."""
    orbits = standard.load_catalog_orbits(spark, data_dir)
    return find_crossing_times(
        orbits, standard.DAY_PLAN, standard.WIDE_BOX, tolerance_seconds=0.1
    )


def approx_full_rate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each satellite's hit count over five days at 0.1 s resolution, to within 1% of the tick count."""
    grid = TimeGrid.of(standard.START, step_seconds=0.1, days=5)
    return estimate_hit_counts(
        standard.load_catalog_orbits(spark, data_dir),
        grid,
        standard.WIDE_BOX,
        max_error_share=0.01,
    )
