"""Anomaly detection for element sets that are well formed but implausible.

For each object and each of a few slowly changing features, medians over its history give a baseline rate, trend line
and scatter. A feature is considered normal if it is consistent with the trend, the previous version or the next
version. A persistent change, such as an engine burn, therefore stops being flagged once a second set confirms it, and
an outlier does not cause valid adjacent versions to be flagged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.functions.earth import J2, WGS72_RADIUS_KM, axis_km
from skypass.functions.time import MICROS_PER_DAY
from skypass.operators.joins import lookup_join
from skypass.operators.timeline import with_adjacent_rows
from skypass.operators.versions import OBJECT_KEY, get_all_versions
from skypass.sources.scratch import materialize
from skypass.sources.tables import read_table


class _FeatureTolerance(NamedTuple):
    """A feature's minimum scatter and its daily growth: a fixed amount plus a fraction of the median rate."""

    least: float
    per_day: float
    share_of_rate: float


# Drag varies by tens of percent with upper-atmosphere conditions, whereas nodal precession is steady.
_FEATURES = {
    "axis_km": _FeatureTolerance(1e-2, 3e-3, 0.1),
    "eccentricity": _FeatureTolerance(1e-6, 5e-7, 0.1),
    "inclination_deg": _FeatureTolerance(3e-4, 1e-4, 0.1),
    "raan_deg": _FeatureTolerance(1e-3, 2e-3, 3e-4),
}

# With fewer versions than these, a single outlier could determine the median.
_MIN_VERSIONS_FOR_TREND = 3
_MIN_VERSIONS_FOR_RATE = 4
_MIN_VERSIONS_FOR_SCATTER = 6

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745
_MEDIAN_ACCURACY = 1000


def _approx_median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)


def _wrap_difference(feature: str, difference: Column) -> Column:
    return (
        difference - 360 * F.rint(difference / 360)
        if feature == "raan_deg"
        else difference
    )


def _detrended_change(feature: str, reference: str, rate: Column) -> Column:
    """Return a feature's change from the ``reference`` version, minus the change expected from ``rate``."""
    elapsed_days = F.col("day") - F.col(f"{reference}.day")
    return _wrap_difference(
        feature, F.col(feature) - F.col(f"{reference}.{feature}") - rate * elapsed_days
    )


def _steps(versions: DataFrame) -> DataFrame:
    """Return each version's features, those of its adjacent versions, and its J2 nodal precession rate."""
    semi_latus_rectum = axis_km() * (1 - F.col("eccentricity") ** 2) / WGS72_RADIUS_KM
    degrees_per_day = 360 * F.col("mean_motion_rev_day")
    precession = (
        -1.5
        * J2
        * degrees_per_day
        * F.cos(F.radians("inclination_deg"))
        / semi_latus_rectum**2
    )
    features = versions.withColumns(
        {
            "day": F.unix_micros("epoch") / MICROS_PER_DAY,
            "axis_km": F.coalesce(axis_km(), F.lit(0.0)),
            "precession": F.coalesce(precession, F.lit(0.0)),
        }
    ).select("object_id", "set_id", "epoch", "day", "precession", *_FEATURES)
    return with_adjacent_rows(features, "object_id", ["epoch"], ["day", *_FEATURES])


def _median_rates(steps: DataFrame) -> DataFrame:
    """Return each object's first version as ``origin`` and the median daily change of each feature."""

    def compute_step_rate(feature: str) -> Column:
        expected_rate = F.col("precession") if feature == "raan_deg" else F.lit(0.0)
        return expected_rate + _detrended_change(feature, "previous", expected_rate) / (
            F.col("day") - F.col("previous.day")
        )

    rate_aggs = (
        F.when(
            F.count("*") >= _MIN_VERSIONS_FOR_RATE,
            _approx_median(compute_step_rate(name)),
        )
        .otherwise(_approx_median("precession") if name == "raan_deg" else 0.0)
        .alias(f"rate_{name}")
        for name in _FEATURES
    )
    origin = F.min(F.struct("day", *_FEATURES)).alias("origin")
    return steps.groupBy("object_id").agg(
        F.count("*").alias("n_versions"), origin, *rate_aggs
    )


def _baseline_stats(steps_with_rates: DataFrame) -> DataFrame:
    """Return each object's trend intercept relative to its first version, and the scatter between consecutive ones."""
    aggs = []
    for name in _FEATURES:
        rate = F.col(f"rate_{name}")
        scatter = (
            _approx_median(F.abs(_detrended_change(name, "previous", rate)))
            / _MAD_PER_SIGMA
        )
        aggs.append(
            _approx_median(_detrended_change(name, "origin", rate)).alias(
                f"level_{name}"
            )
        )
        aggs.append(
            F.when(F.count("*") >= _MIN_VERSIONS_FOR_SCATTER, scatter).alias(
                f"scatter_{name}"
            )
        )
    return steps_with_rates.groupBy("object_id").agg(*aggs)


def _score_feature(feature: str, fleet_scatter: float) -> Column:
    """Return a struct of the feature's lowest ``score`` against the trend and adjacent versions, and its name."""
    tolerance = _FEATURES[feature]
    rate = F.col(f"rate_{feature}")
    scatter = F.greatest(
        f"scatter_{feature}", F.lit(max(fleet_scatter, tolerance.least))
    )
    daily_growth = tolerance.per_day + tolerance.share_of_rate * F.abs(rate)
    trend_score = (
        F.abs(
            _wrap_difference(
                feature,
                _detrended_change(feature, "origin", rate) - F.col(f"level_{feature}"),
            )
        )
        / scatter
    )
    adjacent_scores = (
        F.abs(_detrended_change(feature, adjacent, rate))
        / (scatter + daily_growth * F.abs(F.col("day") - F.col(f"{adjacent}.day")))
        for adjacent in ("previous", "next")
    )
    score = F.least(
        F.when(F.col("n_versions") >= _MIN_VERSIONS_FOR_TREND, trend_score),
        *adjacent_scores,
    )
    return F.struct(score.alias("score"), F.lit(feature).alias("feature"))


def score_versions(versions: DataFrame, threshold: float) -> DataFrame:
    """Compute each version's anomaly ``score``: the deviation of its ``worst_feature`` in units of baseline scatter.

    Deviation is measured against the trend or an adjacent version, whichever fits best. Each object's scatter is
    floored at the fleet median. The score is null for objects with only one version.
    """
    steps = materialize(_steps(versions), "version-steps")
    rates = materialize(_median_rates(steps), "usual-rates")
    n_objects = rates.count()
    steps_with_rates = lookup_join(
        steps, rates, OBJECT_KEY, salt=["set_id"], lookup_rows=n_objects
    )
    baselines = materialize(_baseline_stats(steps_with_rates), "usual-levels")
    fleet_scatter = baselines.agg(
        *(_approx_median(f"scatter_{name}").alias(name) for name in _FEATURES)
    ).first()

    max_score = F.greatest(
        *(_score_feature(name, fleet_scatter[name] or 0.0) for name in _FEATURES)
    )
    scored = lookup_join(
        steps_with_rates, baselines, OBJECT_KEY, salt=["set_id"], lookup_rows=n_objects
    ).withColumn("worst", max_score)
    return scored.select(
        "object_id",
        "set_id",
        "epoch",
        "n_versions",
        "worst.score",
        F.when(F.col("worst.score").isNotNull(), F.col("worst.feature")).alias(
            "worst_feature"
        ),
        (F.col("worst.score") > threshold).eqNullSafe(True).alias("is_anomaly"),
        F.col("next").isNull().alias("is_current"),
    )


def element_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every version against its object's baseline to detect bad element sets before they affect a search."""
    return score_versions(
        get_all_versions(read_table(spark, data_dir, "element_sets")), threshold=10
    )
