"""Association of unidentified position fixes with catalogued objects."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skypass.columns import ELEMENT_COLS
from skypass.functions.time import MICROS_PER_HOUR, period_start
from skypass.functions.vectors import dot, alias_components, norm, unit, vector
from skypass.operators.cells import get_shell_id, get_shell_ids_between, get_bucket_key
from skypass.operators.drift import NODE, POLE, near_earth_circle_bounds
from skypass.operators.ephemeris import prepare_orbits_at, states_at
from skypass.operators.equations import filter_without_pushdown
from skypass.operators.fixes import (
    MEASURED,
    RADIUS_RANGE_KM,
    to_inertial_frame,
    is_measurement,
    miss_km,
    project_fixes,
)
from skypass.operators.joins import skew_join
from skypass.operators.partitioning import split_into_batches
from skypass.operators.versions import OBJECT_KEY, get_current_versions
from skypass.sources.scratch import materialize
from skypass.sources.tables import read_table

# Within one slot, an orbital plane precesses by a few times the match tolerance.
_SLOT_US = 2 * MICROS_PER_HOUR
_SHELL_KM = 25
_FIXES_PER_TILE = 65_536

# A batch of this size can be broadcast, so the join runs in the tasks that propagate the objects.
_FIXES_PER_PORTION = 200_000

_FIX_DIRECTION = ("to_fix_x", "to_fix_y", "to_fix_z")


def _get_slot_bounds(orbits: DataFrame, slots: DataFrame) -> DataFrame:
    """Bound each ``orbit``'s position per time slot by a radius range and its offset from a circular reference path."""
    prepared = prepare_orbits_at(
        orbits.withColumn("orbit", F.struct(*ELEMENT_COLS)),
        slots,
        OBJECT_KEY,
        samples_each=10,
    )
    midpoint_exprs = (
        f"{_SLOT_US // 2}L AS reach_us",
        "timestamp_micros(unix_micros(instant) + reach_us) AS ts",
    )
    bounds = near_earth_circle_bounds(prepared.selectExpr("*", *midpoint_exprs)).where(
        "may_work"
    )
    return bounds.withColumnsRenamed({"instant": "slot", "ts": "middle_ts"})


def _is_within_along_track_range(tolerance_rad: float) -> Column:
    """Check whether a fix is within tolerance of the object's along-track position at the fix's timestamp."""
    (x, y, z), (node_x, node_y), (pole_x, pole_y, pole_z) = (
        vector(_FIX_DIRECTION),
        map(F.col, NODE),
        vector(POLE),
    )
    along_node = x * node_x + y * node_y
    across_node = pole_z * (y * node_x - x * node_y)
    across_node += z * (pole_x * node_y - pole_y * node_x)
    phase = F.col("phase_rad") + F.col("pace_rad_us") * (
        F.unix_micros("ts") - F.unix_micros("middle_ts")
    )
    max_angle = F.col("off_course_rad") + tolerance_rad
    return (max_angle >= math.pi) | (
        along_node * F.cos(phase) + across_node * F.sin(phase) >= F.cos(max_angle)
    )


def _find_candidate_pairs(
    fixes: DataFrame, orbits: DataFrame, max_distance_km: float
) -> DataFrame:
    """Find the (fix, orbit) pairs that may be within ``max_distance_km``, without a cross join.

    Objects are propagated once per time slot that contains a fix, rather than once per fix, and joined to the fixes in
    the radial shells they can reach during that slot. A dot product then prunes out-of-plane fixes, and an along-track
    phase check prunes most of the rest.
    """
    sin_tolerance = max_distance_km / RADIUS_RANGE_KM[0]
    tolerance_rad = math.asin(max(sin_tolerance, 0)) if sin_tolerance < 1 else math.pi
    observations = fixes.select(
        "fix_id",
        "ts",
        "instant",
        "venue",
        *MEASURED,
        *alias_components(unit(vector(MEASURED)), _FIX_DIRECTION),
    )
    min_radius_km = F.col("floor_km") - max_distance_km
    max_radius_km = F.least(
        F.col("ceiling_km") + max_distance_km, F.lit(RADIUS_RANGE_KM[1])
    )
    shell_ids = F.when(
        min_radius_km <= max_radius_km,
        get_shell_ids_between(min_radius_km, max_radius_km, _SHELL_KM),
    )
    objects = _get_slot_bounds(orbits, fixes).withColumn("shell", F.explode(shell_ids))
    objects = objects.withColumn("venue", get_bucket_key("shell", "slot"))

    in_plane = (
        F.abs(dot(vector(_FIX_DIRECTION), vector(POLE)))
        <= F.col("off_plane_rad") + tolerance_rad
    )
    join_condition = in_plane & F.col("instant").between(F.col("slot"), F.col("slot"))
    pairs = skew_join(
        observations,
        objects,
        ["venue"],
        by=["fix_id"],
        tile_rows=_FIXES_PER_TILE,
        condition=join_condition,
    )
    return filter_without_pushdown(
        pairs, _is_within_along_track_range(tolerance_rad)
    ).select("fix_id", "ts", *MEASURED, "object_id", "orbit.*")


def _partition_by_bucket(fixes: DataFrame) -> DataFrame:
    """Add each fix's time slot as ``instant`` and its (shell, slot) join key as ``venue``, then cluster by that key."""
    with_slots = fixes.withColumn("instant", period_start("ts", _SLOT_US))
    return with_slots.withColumn(
        "venue",
        get_bucket_key(get_shell_id(norm(vector(MEASURED)), _SHELL_KM), "instant"),
    ).sort("venue")


def _match_fixes(
    fixes: DataFrame, orbits: DataFrame, max_distance_km: float
) -> DataFrame:
    return (
        states_at(_find_candidate_pairs(fixes, orbits, max_distance_km))
        .withColumn("distance_km", miss_km())
        .where(F.col("distance_km") <= max_distance_km)
        .groupBy("fix_id")
        .agg(
            F.count("*").alias("n_candidates"),
            F.min(F.struct("distance_km", "object_id")).alias("nearest"),
        )
    )


def associate_fixes(
    fixes: DataFrame, sets: DataFrame, max_distance_km: float
) -> DataFrame:
    """For each unidentified measurement, count the current orbits within ``max_distance_km`` and return the nearest."""
    unidentified = project_fixes(
        fixes.where(F.col("object_id").isNull() & is_measurement())
    ).drop("object_id")
    unidentified = materialize(
        _partition_by_bucket(
            to_inertial_frame(unidentified.dropDuplicates(["fix_id"]))
        ),
        "unidentified-fixes",
    )
    orbits = materialize(
        get_current_versions(sets).select("object_id", *ELEMENT_COLS), "current-orbits"
    )
    batches = split_into_batches(
        unidentified, ["instant"], unidentified.count(), _FIXES_PER_PORTION
    )
    batch_matches = [
        materialize(_match_fixes(batch, orbits, max_distance_km), "matches")
        for batch in batches
    ]
    matches = reduce(DataFrame.unionByName, batch_matches)
    return unidentified.join(matches.hint("merge"), "fix_id", "left").selectExpr(
        "fix_id",
        "ts",
        "coalesce(n_candidates, 0) AS n_candidates",
        "nearest.object_id",
        "nearest.distance_km",
    )


def fix_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every unidentified fix against the predicted positions of the whole catalogue, within 25 km."""
    fixes = read_table(spark, data_dir, "position_fixes")
    sets = read_table(spark, data_dir, "element_sets")
    return associate_fixes(fixes, sets, max_distance_km=25)
