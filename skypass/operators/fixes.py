"""Validation of position fixes (measured positions) and comparison with predicted positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.columns import POSITION_COLS
from skypass.functions.earth import to_inertial
from skypass.functions.time import MICROS_PER_HOUR, micros_between
from skypass.functions.vectors import distance, alias_components, norm, vector
from skypass.operators.geodesy import FRAMES, with_geodetic

MEASURED = ("measured_x_km", "measured_y_km", "measured_z_km")

RADIUS_RANGE_KM = (6_000, 500_000)
MAX_DELAY_US = MICROS_PER_HOUR


def normalize_frame() -> Column:
    """Return the frame name, trimmed and lower-cased."""
    return F.lower(F.trim("frame"))


def _validation_checks() -> dict[str, Column]:
    """Return the measurement checks keyed by failure status. The first failing check determines the status."""
    return {
        "no_time": F.col("ts").isNotNull(),
        "bad_frame": normalize_frame().isin(*FRAMES),
        "bad_position": norm(vector(POSITION_COLS)).between(*RADIUS_RANGE_KM),
    }


def is_measurement() -> Column:
    """Return whether the fix has a timestamp, a known frame and a plausible position."""
    has_time, has_frame, has_position = _validation_checks().values()
    return has_time & has_frame & has_position


def is_usable() -> Column:
    """Return whether the fix is a valid measurement with a non-null ``object_id``."""
    return F.col("object_id").isNotNull() & is_measurement()


def fix_status() -> Column:
    """Return ``ok`` for a usable fix received within an hour after measurement, otherwise the failure reason."""
    status = F.when(F.col("object_id").isNull(), "no_object")
    for failure_status, check in _validation_checks().items():
        status = status.when(~check.eqNullSafe(True), failure_status)
    delay_us = micros_between("ts", "received_at")
    return (
        status.when(delay_us < 0, "early")
        .when(delay_us > MAX_DELAY_US, "late")
        .otherwise("ok")
    )


def project_fixes(fixes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the columns for position calculations. The frame becomes the ``inertial`` flag so rows are fixed-width."""
    return fixes.select(
        "fix_id",
        "object_id",
        "ts",
        (normalize_frame() == "teme").alias("inertial"),
        *POSITION_COLS,
        *extra_cols,
    )


def frame_name() -> Column:
    """Return the frame name of a fix from :func:`project_fixes`."""
    return F.when(F.col("inertial"), "teme").otherwise("ecef")


def usable_fixes(fixes: DataFrame) -> DataFrame:
    """Filter to usable fixes, apply :func:`project_fixes` and deduplicate repeated deliveries by ``fix_id``."""
    return project_fixes(fixes.where(is_usable())).dropDuplicates(["fix_id"])


def with_subpoint(fixes: DataFrame) -> DataFrame:
    """Add the subpoint to fixes from :func:`project_fixes`."""
    return with_geodetic(fixes, frame_name())


def to_inertial_frame(fixes: DataFrame) -> DataFrame:
    """Replace the frame and position from :func:`project_fixes` with the TEME position in the ``MEASURED`` columns."""
    position = vector(POSITION_COLS)
    teme = [
        F.when(F.col("inertial"), original).otherwise(converted)
        for original, converted in zip(
            position, to_inertial(position, "ts"), strict=True
        )
    ]
    return fixes.select("*", *alias_components(teme, MEASURED)).drop(
        "inertial", *POSITION_COLS
    )


def miss_km() -> Column:
    """Return the distance between the measured and predicted positions in the same row."""
    return distance(vector(MEASURED), vector(POSITION_COLS))
