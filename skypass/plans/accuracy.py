"""Forecast accuracy, measured against position fixes and later element sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS, POSITION_COLS
from skypass.functions.time import MICROS_PER_DAY, micros_between, period_index
from skypass.functions.vectors import alias_components, vector
from skypass.operators.ephemeris import states_at, filter_successful
from skypass.operators.fixes import (
    MEASURED,
    to_inertial_frame,
    miss_km,
    usable_fixes,
    with_subpoint,
)
from skypass.operators.geodesy import with_geodetic
from skypass.operators.joins import skew_join
from skypass.operators.partitioning import repartition_by_key
from skypass.operators.quantiles import exact_percentiles
from skypass.operators.regions import join_regions
from skypass.operators.versions import (
    get_all_versions,
    decode_object_sets,
    with_effective_version,
)
from skypass.plans import standard
from skypass.sources.scratch import materialize
from skypass.sources.tables import read_table

_VERSIONS_PER_TILE = 128


def _predict_at_fixes(fixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the state predicted by the version effective at each fix.

    The fixes are materialized because the as-of join reads them more than once.
    """
    return states_at(
        with_effective_version(
            materialize(fixes, "usable-fixes"), decode_object_sets(sets)
        )
    )


def compute_residuals(fixes: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each usable fix with its effective version, the propagation error code and the miss distance."""
    predicted = _predict_at_fixes(to_inertial_frame(usable_fixes(fixes)), sets)
    return predicted.select(
        "fix_id",
        "object_id",
        "ts",
        "set_id",
        "tsince_min",
        "error",
        miss_km().alias("miss_km"),
    )


def region_agreement(fixes: DataFrame, sets: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count the fixes in each region according to both observation and prediction, and according to only one."""
    observed = with_subpoint(usable_fixes(fixes)).selectExpr(
        "object_id", "ts", "struct(lat_deg, lon_deg) AS observed"
    )
    with_predictions = with_geodetic(
        filter_successful(_predict_at_fixes(observed, sets))
    )
    unpivoted = with_predictions.selectExpr(
        """stack(2, true, observed.lat_deg, observed.lon_deg, lat_deg, lon_deg,
            false, lat_deg, lon_deg, observed.lat_deg, observed.lon_deg)
            AS (is_observed, lat_deg, lon_deg, other_lat, other_lon)"""
    )
    # Test the other subpoint against each matched region to avoid joining the observed and predicted matches.
    other_in_box = "other_lat BETWEEN box.min_lat AND box.max_lat AND other_lon BETWEEN box.min_lon AND box.max_lon"
    counts = (
        join_regions(
            unpivoted,
            boxes.selectExpr("*", "struct(min_lat, max_lat, min_lon, max_lon) AS box"),
        )
        .withColumn("agrees", F.expr(other_in_box))
        .groupBy("region_id")
        .agg(
            F.expr("count_if(is_observed AND agrees) AS n_both"),
            F.expr("count_if(is_observed AND NOT agrees) AS n_observed_only"),
            F.expr("count_if(NOT is_observed AND NOT agrees) AS n_predicted_only"),
        )
    )
    all_regions = (
        boxes.select("region_id")
        .join(counts.hint("merge"), "region_id", "left")
        .fillna(0)
    )
    return all_regions.selectExpr(
        "*",
        "try_divide(n_both, n_both + n_observed_only + n_predicted_only) AS agreement",
    )


def version_misses(sets: DataFrame, max_age_days: int) -> DataFrame:
    """Compute the miss distance between each version's forecast and each later version, at the later one's epoch.

    The join key is object and day, so only versions less than ``max_age_days`` apart, give or take a day, are paired.
    Skewed keys, from objects with very many versions, are salted across multiple tasks.
    """
    epoch_states = states_at(get_all_versions(sets).withColumn("ts", F.col("epoch")))
    versions = materialize(
        epoch_states.select("object_id", "set_id", *ELEMENT_COLS, *POSITION_COLS),
        "versions",
    )
    day_no = period_index("epoch", MICROS_PER_DAY)
    later = versions.where("x_km IS NOT NULL").select(
        "object_id",
        day_no.alias("day_no"),
        F.col("set_id").alias("later_set_id"),
        F.col("epoch").alias("ts"),
        *alias_components(vector(POSITION_COLS), MEASURED),
    )
    earlier = repartition_by_key(versions.drop(*POSITION_COLS), ["set_id"])
    earlier = earlier.withColumn(
        "day_no", F.explode(F.sequence(day_no, day_no + max_age_days))
    )
    age_us = micros_between("epoch", "ts")
    pairs = skew_join(
        later,
        earlier,
        ["object_id", "day_no"],
        by=["later_set_id"],
        tile_rows=_VERSIONS_PER_TILE,
    )
    return filter_successful(
        states_at(pairs.where((age_us > 0) & (age_us < max_age_days * MICROS_PER_DAY)))
    ).select(
        "object_id",
        "set_id",
        "later_set_id",
        (age_us / MICROS_PER_DAY).alias("age_days"),
        miss_km().alias("miss_km"),
        *ELEMENT_COLS,
    )


def summarize_errors_by_age(errors: DataFrame) -> DataFrame:
    """Return the count, mean, median, 95th percentile and maximum of miss distances by forecast age in whole days."""
    errors = materialize(
        errors.select(F.floor("age_days").cast("int").alias("age_days"), "miss_km"),
        "misses",
    )
    stats = errors.groupBy("age_days").agg(
        F.count("*").alias("n_pairs"),
        F.avg("miss_km").alias("mean_km"),
        F.max("miss_km").alias("max_km"),
    )
    percentiles = exact_percentiles(
        errors, "age_days", "miss_km", {"p50_km": 0.5, "p95_km": 0.95}
    )
    return stats.join(percentiles, "age_days").select(
        "age_days", "n_pairs", "mean_km", "p50_km", "p95_km", "max_km"
    )


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate orbits to the timestamps of the measured fixes and report each prediction's residual."""
    return compute_residuals(
        read_table(spark, data_dir, "position_fixes"),
        read_table(spark, data_dir, "element_sets"),
    )


def overflight_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often prediction and measurement agree that a satellite was over each watched region."""
    fixes = read_table(spark, data_dir, "position_fixes")
    sets = read_table(spark, data_dir, "element_sets")
    return region_agreement(fixes, sets, standard.load_watch_boxes(spark, data_dir))


def prediction_error_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast error growth over one week, which indicates how far ahead a search is reliable."""
    return summarize_errors_by_age(
        version_misses(read_table(spark, data_dir, "element_sets"), max_age_days=7)
    )
