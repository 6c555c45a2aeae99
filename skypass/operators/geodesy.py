"""Convert Cartesian positions to WGS84 latitude, longitude and altitude."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypass.columns import SUBPOINT_COLS
from skypass.functions.earth import WGS84_E2, WGS84_FLATTENING, WGS84_RADIUS_KM
from skypass.functions.time import sidereal_degrees, sidereal_degrees_sql
from skypass.operators.equations import (
    NAN,
    Equations,
    add_working_columns,
    solve,
    working,
)

FRAMES = ("teme", "ecef")

_POLAR_AXIS_RATIO = 1 - WGS84_FLATTENING


def _bowring_step(k: int, sine: str, cosine: str) -> Equations:
    """Return the equations for iteration ``k`` of Bowring's method (1976).

    ``sine`` and ``cosine`` are the unnormalized sine and cosine of the reduced latitude. The outputs ``north`` and
    ``outward`` are those of the geodetic latitude, so no iteration needs trigonometric functions.
    """
    return {
        f"scale{k}": f"try_divide(1, sqrt({sine} * {sine} + {cosine} * {cosine}))",
        f"sin_b{k}": f"{sine} * scale{k}",
        f"cos_b{k}": f"{cosine} * scale{k}",
        f"north{k}": f"z + {WGS84_E2 * WGS84_RADIUS_KM / _POLAR_AXIS_RATIO} * sin_b{k} * sin_b{k} * sin_b{k}",
        f"outward{k}": f"axial - {WGS84_E2 * WGS84_RADIUS_KM} * cos_b{k} * cos_b{k} * cos_b{k}",
    }


_SUBPOINT = {
    **{axis: f"coalesce({axis}_km, {NAN})" for axis in "xyz"},
    "axial": "sqrt(x * x + y * y)",
    **_bowring_step(1, "z", f"({_POLAR_AXIS_RATIO} * axial)"),
    **_bowring_step(2, f"({_POLAR_AXIS_RATIO} * north1)", "outward1"),
    "east": "degrees(atan2(y, x)) - turn",
    "lat_deg": "degrees(atan2(north2, outward2))",
    "lon_deg": "if(axial = 0, 0, east - 360 * rint(east / 360))",
    "alt_km": f"""try_divide(
        axial * outward2 + z * north2
            - {WGS84_RADIUS_KM} * sqrt(outward2 * outward2 + {1 - WGS84_E2} * north2 * north2),
        sqrt(north2 * north2 + outward2 * outward2))""",
}


def with_geodetic(df: DataFrame, frame: Column | str = "teme") -> DataFrame:
    """Add ``lat_deg``, ``lon_deg`` and ``alt_km``, computed from ``x_km``, ``y_km`` and ``z_km``.

    ``frame`` is ``teme`` (inertial, which also requires ``ts``), ``ecef`` (Earth-fixed) or a column of those values.
    """
    if isinstance(frame, Column):
        df = df.withColumn(
            working("turn"),
            F.when(frame == "teme", sidereal_degrees("ts")).otherwise(0.0),
        )
    elif frame in FRAMES:
        df = add_working_columns(
            df, {"turn": sidereal_degrees_sql("ts") if frame == "teme" else "0d"}
        )
    else:
        raise ValueError(f"frame must be one of {FRAMES}, got {frame!r}")
    return solve(
        df, _SUBPOINT, results={name: f"nanvl({name}, NULL)" for name in SUBPOINT_COLS}
    )
