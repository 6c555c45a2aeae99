"""Jobs that analyse orbit changes and reconstruct past positions from the element set archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.functions.earth import axis_km
from skypass.functions.time import MICROS_PER_DAY, instant, micros_between, utc_day
from skypass.operators.ephemeris import propagate_spans
from skypass.operators.geodesy import with_geodetic
from skypass.operators.near_earth import OK
from skypass.operators.regions import with_inside_flag
from skypass.operators.timegrid import TimeGrid, spread_spans
from skypass.operators.timeline import with_adjacent_rows
from skypass.operators.versions import (
    OBJECT_KEY,
    get_all_versions,
    decode_object_sets,
    get_effective_spans,
)
from skypass.plans import standard
from skypass.sources.parquet import store
from skypass.sources.scratch import materialize, new_scratch_path
from skypass.sources.tables import read_table


def _axis_history(element_sets: DataFrame) -> DataFrame:
    versions = get_all_versions(element_sets, ["mean_motion_rev_day"]).where(
        "mean_motion_rev_day > 0"
    )
    return versions.select("object_id", "epoch", "set_id", axis_km().alias("axis_km"))


def validity_intervals(element_sets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version with its validity interval, number and count of sets issued for its epoch."""
    versions = (
        decode_object_sets(element_sets)
        .groupBy("object_id", F.col("epoch").alias("valid_from"))
        .agg(
            F.max(F.struct("received_at", "set_id")).alias("last"),
            F.count_distinct("set_id").alias("n_issues"),
        )
    )
    return with_adjacent_rows(versions, "object_id", ["valid_from"]).selectExpr(
        "object_id",
        "valid_from",
        "next.valid_from AS valid_to",
        "int(position) AS version_no",
        "last.set_id",
        "n_issues",
    )


def find_axis_jumps(element_sets: DataFrame, min_rise_km: float) -> DataFrame:
    """Return the versions whose semi-major axis exceeds the previous version's by more than ``min_rise_km``."""
    axis_changes = with_adjacent_rows(
        _axis_history(element_sets), "object_id", ["epoch"], ["set_id", "axis_km"]
    ).selectExpr(
        "object_id",
        "epoch",
        "set_id",
        "previous.epoch AS prev_epoch",
        "previous.set_id AS prev_set_id",
        "axis_km - previous.axis_km AS rise_km",
    )
    return axis_changes.where(F.col("rise_km") > min_rise_km)


def fit_axis_trends(
    element_sets: DataFrame, origin: datetime, min_versions: int
) -> DataFrame:
    """Fit a per-object linear regression of semi-major axis on days since ``origin``, using mergeable aggregates."""
    days_since_origin = micros_between(instant(origin), "epoch") / MICROS_PER_DAY
    has_variance = F.min("axis_km") < F.max("axis_km")
    by_object = (
        _axis_history(element_sets)
        .withColumn("days", days_since_origin)
        .groupBy("object_id")
    )
    return by_object.agg(
        F.count("*").alias("n_versions"),
        F.when(has_variance, F.regr_slope("axis_km", "days"))
        .otherwise(0.0)
        .alias("slope_km_day"),
        F.when(has_variance, F.regr_intercept("axis_km", "days"))
        .otherwise(F.min("axis_km"))
        .alias("axis_at_t0_km"),
        F.when(has_variance, F.regr_r2("axis_km", "days")).alias("r_squared"),
    ).where(F.col("n_versions") >= min_versions)


def reconstruct_overflights(
    element_sets: DataFrame, grid: TimeGrid, boxes: DataFrame
) -> DataFrame:
    """Count samples, failures and hits per object and day, using the version in effect at each tick."""
    states = propagate_spans(
        spread_spans(
            materialize(get_effective_spans(element_sets, grid), "version-spans"),
            OBJECT_KEY,
        )
    )
    version_counts = (
        with_inside_flag(with_geodetic(states), boxes)
        .groupBy("object_id", utc_day("ts").alias("day"), "set_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("error") != OK).alias("failed"),
            F.count_if("inside").alias("hit"),
        )
    )
    return version_counts.groupBy("object_id", "day").agg(
        F.sum("n").alias("n_samples"),
        F.count("*").alias("n_versions"),
        F.sum("failed").alias("n_failed"),
        F.sum("hit").alias("n_hits"),
    )


def element_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each object's element set history with the validity interval of each version."""
    return store(
        validity_intervals(read_table(spark, data_dir, "element_sets")),
        new_scratch_path(spark, "history"),
    )


def orbit_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely engine burns, which invalidate earlier forecasts, as semi-major axis increases of more than 1 km."""
    return find_axis_jumps(read_table(spark, data_dir, "element_sets"), min_rise_km=1)


def decay_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rate at which each object's orbit decays or rises."""
    return fit_axis_trends(
        read_table(spark, data_dir, "element_sets"), standard.START, min_versions=3
    )


def historical_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct five days of historical overflights from the archive."""
    element_sets = read_table(spark, data_dir, "element_sets")
    return reconstruct_overflights(
        element_sets, standard.FORECAST, standard.load_watch_boxes(spark, data_dir)
    )
