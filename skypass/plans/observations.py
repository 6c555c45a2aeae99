"""Jobs that use only measured position fixes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS, SUBPOINT_COLS
from skypass.functions.time import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    floor_div,
    utc_day,
)
from skypass.functions.vectors import subtract, add_scaled, alias_components, vector
from skypass.operators.fixes import (
    MEASURED,
    frame_name,
    to_inertial_frame,
    is_usable,
    project_fixes,
    usable_fixes,
    with_subpoint,
)
from skypass.operators.regions import join_regions
from skypass.operators.timegrid import with_julian_date
from skypass.plans import standard
from skypass.sources.parquet import store
from skypass.sources.scratch import new_scratch_path
from skypass.sources.tables import read_table

# A sketch keeps about 2^13 hashes: it is exact up to that many objects and has a standard error of 1.1% beyond that.
_SKETCH_LG_NOM_ENTRIES = 13


def resample_fixes(fixes: DataFrame, step_us: int, max_gap_us: int) -> DataFrame:
    """Resample each object's TEME position to a regular grid, interpolating between fixes at most ``max_gap_us`` apart.

    Each fix is exploded to the few grid points within the maximum gap, and each grid point keeps the nearest fix on
    either side. This takes a single aggregation, so no per-object sort or separate deduplication is needed. Among
    fixes with the same timestamp, the highest ``fix_id`` is used.
    """
    measured = to_inertial_frame(project_fixes(fixes.where(is_usable()))).withColumn(
        "us", F.unix_micros("ts")
    )
    first_us, last_us = (
        floor_div(F.col("us") + offset_us, step_us) * step_us
        for offset_us in (-max_gap_us, max_gap_us)
    )
    candidates = (
        measured.withColumn(
            "mark_us",
            F.explode(F.sequence(first_us, last_us, F.lit(step_us).cast("long"))),
        )
        .withColumn("gap_us", F.abs(F.col("us") - F.col("mark_us")))
        .where(F.col("gap_us") <= max_gap_us)
    )
    candidate = F.struct(
        (-F.col("gap_us")).alias("nearness"), "fix_id", "gap_us", *MEASURED
    )
    grid_points = candidates.groupBy("mark_us", "object_id").agg(
        F.max(F.when(F.col("us") <= F.col("mark_us"), candidate)).alias("before"),
        F.max(F.when(F.col("us") >= F.col("mark_us"), candidate)).alias("after"),
    )

    gap_us = F.col("before.gap_us") + F.col("after.gap_us")
    start = vector(MEASURED, "before.")
    end = vector(MEASURED, "after.")
    position = add_scaled(
        start,
        subtract(end, start),
        F.col("before.gap_us") / F.greatest(gap_us, F.lit(1)),
    )
    return grid_points.where(gap_us <= max_gap_us).select(
        "object_id",
        F.timestamp_micros("mark_us").alias("ts"),
        *alias_components(position, POSITION_COLS),
        (gap_us > 0).alias("interpolated"),
    )


def join_fixes_to_regions(fixes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each usable fix to every bounding box that contains its subpoint."""
    return join_regions(with_subpoint(usable_fixes(fixes)), boxes)


def summarize_observed_visits(fixes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Aggregate the fix count, distinct days, time range and minimum altitude per region and object."""
    return (
        join_fixes_to_regions(fixes, boxes)
        .groupBy("region_id", "object_id")
        .agg(
            F.count("*").alias("n_fixes"),
            F.count_distinct(utc_day("ts")).alias("n_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("alt_km").alias("min_alt_km"),
        )
    )


def build_daily_visitor_sketches(fixes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the fix count and a bounded-size theta ``sketch`` of object IDs per region and day."""
    by_region_day = join_fixes_to_regions(fixes, boxes).groupBy(
        "region_id", utc_day("ts").alias("day")
    )
    return by_region_day.agg(
        F.count("*").alias("n_fixes"),
        F.theta_sketch_agg("object_id", _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
    )


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct objects per region and day from the sketches, plus a total per region with a null ``day``."""
    overall = sketches.groupBy("region_id").agg(
        F.sum("n_fixes").alias("n_fixes"),
        F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES).alias("sketch"),
    )
    combined = sketches.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        "region_id",
        "day",
        "n_fixes",
        F.theta_sketch_estimate("sketch").alias("approx_objects"),
    )


def fix_julian_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-part Julian date of every row in the position feed."""
    return with_julian_date(
        read_table(spark, data_dir, "position_fixes").select("fix_id", "ts")
    )


def fix_ground_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latitude, longitude and altitude of every usable fix, regardless of its reference frame."""
    geolocated = with_subpoint(
        usable_fixes(read_table(spark, data_dir, "position_fixes"))
    )
    return geolocated.select(
        "fix_id", "object_id", "ts", frame_name().alias("frame"), *SUBPOINT_COLS
    )


def fix_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample measured positions to the one-minute prediction grid, interpolating across gaps of up to 90 s."""
    return resample_fixes(
        read_table(spark, data_dir, "position_fixes"),
        MICROS_PER_MINUTE,
        90 * MICROS_PER_SECOND,
    )


def observed_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the objects observed over each watched region."""
    return summarize_observed_visits(
        read_table(spark, data_dir, "position_fixes"),
        standard.load_watch_boxes(spark, data_dir),
    )


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily visitor sketches per watched region, then estimate daily and overall distinct visitors from them."""
    fixes = read_table(spark, data_dir, "position_fixes")
    boxes = standard.load_watch_boxes(spark, data_dir)
    return estimate_distinct_visitors(
        store(
            build_daily_visitor_sketches(fixes, boxes),
            new_scratch_path(spark, "visitor-sketches"),
        )
    )
